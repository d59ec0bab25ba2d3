"""Removal of runs of lines that an earlier document, or the same one, already holds.

A text is cut into lines at line breaks, after sentence ends, and after words whose own hash
says so, about one in four. Equal passages are therefore cut alike wherever they stand, also
inside a long sentence or a text without stops; only the words before their first cut and after
their last one are not compared. Winnowing picks, from every window of consecutive lines with at
least ``window`` words, the line of the smallest hash. The lines from a pick on that make up
``window`` words are its fingerprint.

Fingerprints travel as bare hashes with their places, and those that occur once end there. The
places of the others, but for the first one of each, are joined to runs. For the fingerprints at
both ends of a run, the lines around their first places are looked up, and the run is extended as
far as the lines around it agree. Any run of lines with twice ``window`` words that
occurs earlier is found, and so is a single line of ``window`` words. Results do not depend on how
the table is split into files or batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.llm import words
from memberlake.llm.batches import small_batches
from memberlake.tables import freeze

_STOPS = np.zeros(256, bool)
_STOPS[[33, 46, 63]] = True  # ! . ?

# A line also ends after each word whose hash is divisible by this.
PIECE = 4

# A fingerprint's place in a block of texts is the only one there, the first of several, or a later one.
_ONLY, _FIRST, _LATER = range(3)


def line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts, their written lines and their sentences start."""
    cut, stop = data[:-1] == 10, _STOPS[data]
    stop[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False
    cut[1:] |= words.WHITE[data[1:-1]] & stop[:-2]
    return np.union1d(offsets[:-1][offsets[1:] > offsets[:-1]], np.flatnonzero(cut) + 1)


def _lines(data: np.ndarray, offsets: np.ndarray):
    """Of all lines with words: text, number there, hash, words, and where they start.

    Lines without words belong to the line before them.
    """
    begin, end, _ = words.spans(words.WHITE[data], offsets)
    total = words.sums(data)
    final = words.hashes(data, begin, end, total) % np.uint64(PIECE) == 0
    starts = np.union1d(line_starts(data, offsets), begin[1:][final[:-1]])
    line, heads = np.unique(np.searchsorted(starts, begin, "right") - 1, return_index=True)
    counts = np.diff(np.concatenate([heads, [len(begin)]]))
    ends = end[heads + counts - 1] if len(heads) else end
    text = np.searchsorted(offsets, starts[line], "right") - 1
    number = np.arange(len(line)) - np.searchsorted(text, text)
    return text, number, words.hashes(data, begin[heads], ends, total), counts, starts[line]


def _pick(texts: np.ndarray, hashes: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Picked lines, and the last line of the window that starts with each of them."""
    total = np.concatenate([[0], np.cumsum(counts)])
    last = np.searchsorted(total, total[:-1] + window) - 1
    whole = last < len(texts)
    whole[whole] = texts[last[whole]] == texts[whole]
    start = np.flatnonzero(whole)
    best = start.copy()
    for lag in range(1, int((last[start] - start).max(initial=0)) + 1):
        inside = np.flatnonzero(start + lag <= last[start])
        smaller = hashes[start[inside] + lag] < hashes[best[inside]]
        best[inside[smaller]] = start[inside[smaller]] + lag
    picks = np.unique(best)
    picks = picks[whole[picks]]
    return picks, last[picks]


def _prints(window: int):
    """Fingerprints with their first line and number of lines, and what place it is in its block."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            rank = np.argsort(pc.sort_indices(batch.column(1), null_placement="at_start").to_numpy())
            doc_key = batch.column(0).to_numpy()
            for data, offsets in words.blocks(batch.column(2)):
                text, number, hashes, counts, _ = _lines(data, offsets)
                picks, last = _pick(text, hashes, counts, window)
                chain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(hashes) * words.powers(len(hashes)), dtype=np.uint64)])
                key = words.mix((chain[last + 1] - chain[picks]) * words.powers(len(hashes) + 1, down=True)[picks])
                own, line = text[picks] + row, number[picks]
                order = np.argsort(key)
                same = np.concatenate([[False], key[order][1:] == key[order][:-1]])[: len(order)]
                kind, group = np.full(len(key), _ONLY, np.int8), np.cumsum(~same)
                several = order[np.bincount(group, minlength=1)[group] > 1]
                several = several[np.lexsort((line[several], doc_key[own[several]], rank[own[several]], key[several]))]
                heads = np.concatenate([[True], key[several][1:] != key[several][:-1]])[: len(several)]
                first = several[np.maximum.accumulate(np.where(heads, np.arange(len(several)), 0))]
                equal = (doc_key[own[several]] == doc_key[own[first]]) & (line[several] == line[first])
                kind[several] = np.where(equal, _FIRST, _LATER)
                source = pa.array(own)
                columns = [
                    pa.array(key.view(np.int64)), batch.column(0).take(source), batch.column(1).take(source),
                    pa.array(line * 256 + last - picks + 1), pa.array(kind),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["print", "doc_key", "doc_id", "place", "kind"])
                row += len(offsets) - 1
        words.release()

    return prints


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by fingerprint, then by document and place, those with more than one place.

    ``first`` marks the first place of each fingerprint.
    """
    head, waiting = None, None  # first row of the last fingerprint, and that row if it may be alone
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc_key, place, kind = (batch.column(i).to_numpy() for i in (0, 1, 3, 4))
        new = np.concatenate([[head is None or key[0] != head[0]], key[1:] != key[:-1]])
        at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first_key, first_place = doc_key[at], place[at]
        if not new[0]:
            first_key[at < 0], first_place[at < 0] = head[1:]
            if waiting is not None:
                yield waiting
        first = (kind != _LATER) & (doc_key == first_key) & (place == first_place)
        stays = ~new | np.append(~new[1:], False) | (kind != _ONLY)
        done = pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 3)), pa.array(first)], ["print", "doc_key", "place", "first"])
        yield done.filter(pa.array(stays))
        head, waiting = (key[-1], first_key[-1], first_place[-1]), None if stays[-1] else done.slice(len(key) - 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of lines covered by the places of each document, with the fingerprints at both ends."""
    for batch in batches:
        places = batch.column(1)
        doc = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy())
        place, prints = (places.flatten().field(name).to_numpy() for name in ("place", "print"))
        order = np.lexsort((place, doc))
        doc, place, prints = doc[order], place[order], prints[order]
        start, end = place >> 8, (place >> 8) + (place & 255)
        heads = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])[: len(doc)])
        tails = np.append(heads[1:], len(doc)) - 1
        columns = [batch.column(0).take(pa.array(doc[heads])), *map(pa.array, (start[heads], end[tails], prints[heads], prints[tails]))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_key", "start", "end", "head", "tail"])


def _outline(texts: pa.Array) -> pa.Array:
    """Short hashes of each text's lines, and their numbers of words up to 255."""
    hashes, counts = [], []
    for data, offsets in words.blocks(texts):
        text, _, found, size, _ = _lines(data, offsets)
        edges = np.searchsorted(text, np.arange(len(offsets)))
        short, size = _short(found), np.minimum(size, 255).astype(np.uint8)
        hashes += [short[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)]
        counts += [size[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)]
    words.release()
    return pa.StructArray.from_arrays([pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())], ["hashes", "counts"])


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _surroundings(window: int):
    """For each fingerprint, the lines with ``window`` words before it, nearest first, and behind it."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, before, after = [], [], []
            for hashes, counts, places in zip(*batch.columns, strict=True):
                hashes, total = np.frombuffer(hashes.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint8)
                total = np.concatenate([[0], np.cumsum(total, dtype=np.int64)])
                place = places.values.field("place").to_numpy()
                first, end = place >> 8, (place >> 8) + (place & 255)
                low, high = np.searchsorted(total, total[first] - window), np.searchsorted(total, total[end] + window)
                prints.append(places.values.field("print"))
                before += [hashes[a:b][::-1].tobytes() for a, b in zip(low, first, strict=True)]
                after += [hashes[a:b].tobytes() for a, b in zip(end, high, strict=True)]
            columns = [pa.chunked_array(prints, pa.int64()).combine_chunks(), pa.array(before, pa.binary()), pa.array(after, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["print", "before", "after"])

    return surroundings


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 10) -> DataFrame:
    """Runs of lines that occur earlier, in order of document number, then place.

    Returns ``doc_key`` (a hash of number and text), the run's first line ``start`` and the line
    behind it ``end``, and the short hashes of the lines around the first occurrence, ``before`` and
    ``after``. Rows equal in number and text count as one document.
    """
    if not 0 < window < 256:
        raise ValueError("a window has 1 to 255 words")
    spark, key = docs.sparkSession, F.xxhash64(doc_id, text).alias("doc_key")
    rows = docs.select(key, F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    prints = rows.mapInArrow(_prints(window), f"print long, doc_key long, doc_id {kind}, place long, kind byte")
    # A very common fingerprint is sent to one task once for each block; its later places are spread.
    dealt = prints.repartition(F.when(F.col("kind") == _LATER, F.xxhash64("doc_key", "place")).otherwise(F.col("print")))
    dealt = dealt.sortWithinPartitions("print", "doc_id", "doc_key", "place")
    with small_batches(spark):
        found = freeze(dealt.mapInArrow(_with_company, "print long, doc_key long, place long, first boolean"), "prints")
    places = F.collect_list(F.struct("print", "place")).alias("places")
    later = found.filter("NOT first").groupBy("doc_key").agg(places)
    runs = freeze(later.mapInArrow(_runs, "doc_key long, start long, end long, head long, tail long"), "runs")

    edges = runs.select(F.col("head").alias("print")).union(runs.select("tail")).distinct()
    asked = found.filter("first").join(edges, "print").dropDuplicates(["print"]).groupBy("doc_key").agg(places)
    outline = F.arrow_udf(_outline, "hashes binary, counts binary")
    # Joining whole texts first costs some traffic, but only these few are then cut into lines again.
    origins = rows.select("doc_key", "text").join(asked, "doc_key").dropDuplicates(["doc_key"])
    around = origins.select(outline("text").alias("o"), "places").select("o.*", "places").mapInArrow(_surroundings(window), "print long, before binary, after binary")
    with small_batches(spark):
        around = freeze(around, "surroundings")
    before, after = around.select(F.col("print").alias("head"), "before"), around.select(F.col("print").alias("tail"), "after")
    return runs.join(before, "head").join(after, "tail").select("doc_key", "start", "end", "before", "after")


def _reach(own: np.ndarray, first: bytes) -> int:
    """How many leading elements of ``own`` agree with those of ``first``."""
    other = np.frombuffer(first, np.uint32)
    size = min(len(own), len(other))
    differs = np.flatnonzero(own[:size] != other[:size])
    return int(differs[0]) if len(differs) else size


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the given runs of lines; those without runs stay as they are."""
    changed, kept, row = runs.is_valid(), [], 0
    runs = runs.filter(changed)
    for data, offsets in words.blocks(texts.filter(changed)):
        text, _, hashes, _, starts = _lines(data, offsets)
        edges, starts, short = np.searchsorted(text, np.arange(len(offsets))), np.append(starts, len(data)), _short(hashes)
        own = runs.slice(row, len(offsets) - 1)
        row += len(own)
        found = own.flatten()
        start, end, before, after = (found.field(name) for name in ("start", "end", "before", "after"))
        marks = np.zeros(len(data) + 1, np.int64)
        doc = np.repeat(np.arange(len(own)), pc.list_value_length(own).to_numpy())
        for i, a, b, x, y in zip(doc.tolist(), start.to_pylist(), end.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True):
            low, high = edges[i], edges[i + 1]
            a -= _reach(short[low : low + a][::-1], x)
            b += _reach(short[low + b : high], y)
            marks[starts[low + a]] += 1
            marks[starts[low + b] if low + b < high else offsets[i + 1]] -= 1
        stays = np.cumsum(marks[:-1]) == 0
        total = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
        kept.append(pa.Array.from_buffers(pa.string(), len(own), [None, pa.py_buffer(total), pa.py_buffer(data[stays])]))
    words.release()
    return pc.replace_with_mask(texts, changed, pa.concat_arrays(kept).cast(texts.type)) if kept else texts


def drop_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with repeated runs of lines taken out of ``text``, and a column ``runs_removed``
    (in place of one of that name), above 0 for changed texts. All rows stay; null and empty texts
    stay as they are.
    """
    columns = [c for c in docs.columns if c.lower() != "runs_removed"]
    found = repeated_runs(docs, doc_id, text, window).groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "end", "before", "after")).alias("_runs")
    )
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.xxhash64(doc_id, text).alias("_key"))
    joined = keyed.join(found, keyed["_key"] == found["doc_key"], "left")
    # Otherwise a later filter on the text would have it worked out twice.
    once = F.arrow_udf(_without, "string").asNondeterministic()
    new = once(F.col("_row").getField(text), F.col("_runs"))
    return joined.select(
        *[(new if c == text else F.col("_row").getField(c)).alias(c) for c in columns],
        F.coalesce(F.size("_runs"), F.lit(0)).alias("runs_removed"),
    )
