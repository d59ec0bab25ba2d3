"""How far the vocabulary of a source lies from those of the other sources of its language.

Terms are counted by sorting, without a table of all of them. For each shard of texts, pointers to
the starts of words are sorted by the bytes behind them, by multikey quicksort with eight bytes as
a character. Equal terms then form runs, and the documents in a run give the term's document
frequency and its count in every source. Spark adds up the runs of all shards.

Shares are whole numbers, parts of a thousand million, so all sums and ranks are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlake.llm import words
from memberlake.tables import freeze

SHARD = 8 << 20  # bytes of text whose words are sorted together

# Bytes between terms: ASCII other than letters. All other characters take bytes from 128 on.
_BETWEEN = np.arange(256) < 128
_BETWEEN[65:91] = _BETWEEN[97:123] = False

_RUNS = "lang string, source string, term string, count long, docs long"


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The eight bytes from each start on as a number; bytes behind the end count as 0."""
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)
    found = windows[np.minimum(starts, len(windows) - 1)].view(">u8").ravel().astype(np.uint64)
    missing = np.clip(8 - (ends - starts), 0, 8)
    return np.where(missing < 8, found >> (8 * (missing & 7)).astype(np.uint64) << (8 * (missing & 7)).astype(np.uint64), 0)


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the terms, and the number of each one's run of equal terms in that order."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    key = _characters(data, starts, ends)
    order = np.argsort(key)
    key, depth = key[order], 8
    new = np.concatenate([np.ones(1, bool), key[1:] != key[:-1]])[: len(order)]
    at = np.flatnonzero(ends[order] - starts[order] >= depth)
    while True:
        # Only terms that go on and have company are left to sort, each within its run.
        run = np.cumsum(new)
        sizes = np.bincount(run, minlength=1)
        at = at[sizes[run[at]] > 1]
        if not len(at):
            return order, run - 1
        mine = order[at]
        if depth < 64:
            key = _characters(data, starts[mine] + depth, ends[mine])
        else:  # the few long ones that agree so far, by their whole rest
            rest = [data[a + depth : b].tobytes() for a, b in zip(starts[mine], ends[mine], strict=True)]
            rank = {value: i for i, value in enumerate(sorted(set(rest)))}
            key = np.array([rank[value] for value in rest], np.uint64)
        inner = np.lexsort((key, run[at]))
        order[at], key = mine[inner], key[inner]
        new[at[1:]] |= (key[1:] != key[:-1]) & (run[at][1:] == run[at][:-1])
        depth = depth + 8 if depth < 64 else 1 << 62
        at = at[ends[order[at]] - starts[order[at]] >= depth]


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between each start and end as strings."""
    sizes = ends - starts
    total = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)
    buffers = [None, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(data[place])]
    return pa.Array.from_buffers(pa.string(), len(sizes), buffers)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        row = 0
        for data, offsets in words.blocks(batch.column(2), SHARD):
            data, own = words.LOWER[data], groups[row : row + len(offsets) - 1]
            row += len(own)
            starts, ends, before = words.spans(_BETWEEN[data], offsets)
            if not len(starts):
                continue
            order, run = sort_pointers(data, starts, ends)
            # Documents of one group get neighbouring ranks, so that one sort brings together a
            # term's words by document and by group.
            by_group = np.argsort(own, kind="stable")
            rank = np.empty_like(by_group)
            rank[by_group] = np.arange(len(own))
            held = np.sort(run * len(own) + np.repeat(rank, np.diff(before))[order])
            first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]]))
            term, group = held[first] // len(own), own[by_group[held[first] % len(own)]]
            head = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (group[1:] != group[:-1])]))
            docs, ends_at = np.diff(np.append(head, len(first))), np.append(first, len(held))
            count = ends_at[np.append(head[1:], len(first))] - first[head]
            one = order[np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))]
            columns = [
                lang.dictionary.take(pa.array(group[head] // len(source.dictionary))),
                source.dictionary.take(pa.array(group[head] % len(source.dictionary))),
                _gather(data, starts[one], ends[one]).take(pa.array(term[head])),
                pa.array(count), pa.array(docs),
            ]
            for start in range(0, len(head), 1 << 16):
                yield pa.RecordBatch.from_arrays([c.slice(start, 1 << 16) for c in columns], ["lang", "source", "term", "count", "docs"])
        words.release()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences (``count``) and documents (``docs``) of every term by language and source.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in lower case. Missing
    texts, languages and sources count as empty strings.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    return rows.mapInArrow(_runs, _RUNS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term among ``total``, in parts of a thousand million, with 5 added to each count."""
    wide = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * wide(count + 5), wide(total + 5 * terms))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of differences between every two columns of the shares of each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            own = batch.column(1).filter(pa.array(lang.indices.to_numpy() == code))
            shares = own.flatten().to_numpy().reshape(len(own), -1)
            total = totals.setdefault(name, np.zeros((shares.shape[1],) * 2, np.int64))
            for i in range(shares.shape[1]):
                total[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
    for name, total in totals.items():
        one, other = np.divmod(np.arange(total.size), len(total))
        columns = [pa.array([name] * total.size, pa.string()), pa.array(one), pa.array(other), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "one", "other", "value"])


def audit(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 30, top: int = 50
) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    A language keeps the terms in at least ``least_docs`` of its documents. Rows of part ``pair``
    give, for each source and each ``item`` (another source), the sum of the differences between
    their terms' shares, 0 without kept terms. Those of part ``term`` give the ``top`` terms whose
    share in the source exceeds that in the language most, and the excess. ``rank`` counts from 1
    in each source and part by falling ``value``, then by ``item``. An empty table gives no rows.
    """
    counts = term_counts(docs, text, lang, source)
    held = F.collect_list(F.struct("source", "count"))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"), held.alias("held"))
    kept = freeze(kept.filter(F.col("docs") >= least_docs), "terms")

    # One row for each language, with its sources in order and their sums over kept terms.
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))])
    entries = kept.select("lang", "term", F.explode("held").alias("one")).select("lang", "term", "one.*")
    sums = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sums = groups.distinct().join(sums, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    langs = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("all"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = freeze(langs.join(terms, "lang", "left").select("lang", "sources", "all", F.coalesce("terms", F.lit(0)).alias("terms")), "languages")

    by_source = F.map_from_entries("held")
    shares = F.transform("sources", lambda s: _share(F.coalesce(by_source[s["source"]], F.lit(0)), s["total"], F.col("terms")))
    sums = kept.join(langs.drop("all"), "lang").select("lang", shares.alias("shares")).mapInArrow(
        _distances, "lang string, one long, other long, value long"
    ).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    sides = reduce(
        lambda rows, side: rows.select("*", F.posexplode("sources").alias(side, f"{side}_source")), ["one", "other"], langs.select("lang", "sources")
    ).filter("one <> other")
    pairs = sides.join(sums, ["lang", "one", "other"], "left").select(
        "lang", F.col("one_source.source").alias("source"), F.lit("pair").alias("part"),
        F.col("other_source.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"),
    )

    totals = langs.select("lang", "terms", "all", F.explode("sources").alias("s")).select("lang", "terms", "all", "s.*")
    whole = kept.select("lang", "term", F.col("count").alias("everywhere"), F.explode("held").alias("one")).select("lang", "term", "everywhere", "one.*")
    excess = _share(F.col("count"), F.col("total"), F.col("terms")) - _share(F.col("everywhere"), F.col("all"), F.col("terms"))
    apart = whole.join(totals, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = apart.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)
