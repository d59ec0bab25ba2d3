"""Packing of tokenised documents into training sequences with a controlled source mixture.

Every source has a queue of documents. Deficit round-robin serves the queues: in each round,
which fills one sequence, a source earns tokens in proportion to its target share and spends
them on pieces of its documents; what it could not spend, or had to borrow, it carries on.

Documents are packed in blocks of about equal size, all at once. A hash deals them to the blocks,
so that each holds every source in its part of the whole, however the table is sorted. A block
starts with the deficits that the blocks before it leave behind; those follow from token counts alone, so they are
known before any block is packed. A block's last tokens go into sequences whose lengths are
powers of two, so that nothing has to be padded.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memberlake.llm import words
from memberlake.llm.bpe import byte_of_character
from memberlake.tables import freeze

# Tokens of a block on average, at most.
BLOCK_TOKENS = 2_000_000
# Shorter pieces are cut only at the end of a document or a sequence.
SHORTEST_PIECE = 256
# Words that the general tokenizer gets at a time.
AT_ONCE = 2_000
# Encoded words that a worker keeps, and characters of texts that it splits into words at a time.
FAST, LEAN = (300_000, 1 << 20), (150_000, 1 << 18)

MARKS = ",."
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?")

_TOKENISED = "number long, doc_id {id}, source {source}, ids binary, doc_tokens long"
_PACKED = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of whole texts from a byte-level tokenizer that drops white space and case.

    For such a tokenizer the ids of a text are those of its space-separated parts, one after
    the other, so that each distinct part is encoded once. New parts made of Latin letters, by
    far the most, are merged in one go by a faster library from the same vocabulary.
    """

    END = "\0"  # stands for the end of a word

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as source:
            model = json.load(source)["model"]
        self._build(model["vocab"], model["merges"], model["end_of_word_suffix"])

    def _build(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str) -> None:
        """Ranks for merging: first a word's last byte and its end, then the merges in order."""
        byte, end = byte_of_character(), self.END.encode()
        spell = lambda token: bytes(byte[c] for c in token.removesuffix(suffix)) + end * token.endswith(suffix)
        singles = [c for c in byte if byte[c]]
        order = [c + suffix for c in singles] + [a + b for a, b in merges] + singles
        ranks: dict[bytes, int] = {}
        for token in order:
            ranks.setdefault(spell(token), len(ranks))
        ids = {spell(token): number for token, number in vocabulary.items() if "\u0100" not in token}
        self.ids = np.array([ids[token] for token in ranks] + [0], "<u4")
        self.ends = np.array([token[-1:] == end for token in ranks] + [True])
        self.merger = tiktoken.Encoding("words", pat_str="[^\0]*\0", mergeable_ranks=ranks | {end: len(ranks)}, special_tokens={})

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts; a comma or stop after a Latin word is a word of its own."""
        latin = list(filter(LATIN.fullmatch, parts))
        if latin:
            text = (self.END.join(latin) + self.END).lower()
            for mark in MARKS:
                text = text.replace(mark + self.END, self.END + mark + self.END)
            found = np.array(self.merger.encode_ordinary(text))
            counts = np.array([2 if part[-1] in MARKS else 1 for part in latin])
            bounds = (4 * np.flatnonzero(self.ends[found])[np.cumsum(counts) - 1] + 4).tolist()
            ids, start = self.ids[found].tobytes(), 0
            for part, end in zip(latin, bounds, strict=True):
                self.known[part] = ids[start:end]
                start = end
        others = list(parts.difference(latin))
        for start in range(0, len(others), AT_ONCE):
            some = others[start : start + AT_ONCE]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[part] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str], kept: int = FAST[0]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > kept:
            self.known.clear()
        if new := set().union(*split).difference(self.known):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _groups(texts: Iterable[str], size: int = FAST[1]) -> Iterator[list[str]]:
    """Consecutive texts, together of about ``size`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _tokenise(tokenizer: str, end_id: int, lean: bool):
    kept, size = LEAN if lean else FAST

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            row = 0
            for texts in _groups(words.strings(batch.column(2)), size):
                ids = [found + end for found in encoder.encode(texts, kept)]
                columns = [
                    pa.array(np.arange(number, number + len(ids))), batch.column(0).slice(row, len(ids)), batch.column(1).slice(row, len(ids)),
                    pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "source", "ids", "doc_tokens"])
                row += len(ids)
                number += len(ids)
        # The worker goes on to other work; the next task learns its own words.
        encoder.known.clear()
        words.release()

    return tokenise


def serve(
    queues: list[deque], shares: list[float], deficits: list[float], size: int
) -> Iterator[tuple[int, int, int]]:
    """Pieces (document, start, length) in the order in which round-robin serves the queues.

    A queue holds pairs of a document and its length. Each round gives a source ``size`` tokens
    times its share; a piece needs ``SHORTEST_PIECE`` tokens of credit, or the document's rest.
    """
    total = sum(shares) or 1.0
    quanta = [max(size * share / total, 1e-6) for share in shares]
    starts = [0] * len(queues)
    turn = [s for s, queue in enumerate(queues) if queue]
    while turn:
        wait = min((min(SHORTEST_PIECE, queues[s][0][1] - starts[s]) - deficits[s]) / quanta[s] for s in turn)
        rounds = max(1, int(np.ceil(wait)))
        for s in turn:
            deficits[s] += rounds * quanta[s]
            queue = queues[s]
            while queue:
                document, length = queue[0]
                left = length - starts[s]
                if deficits[s] < min(SHORTEST_PIECE, left):
                    break
                taken = min(left, int(deficits[s]))
                yield document, starts[s], taken
                deficits[s] -= taken
                starts[s] += taken
                if taken == left:
                    queue.popleft()
                    starts[s] = 0
        turn = [s for s in turn if queues[s]]


def _pack(size: int):
    def pack(key: tuple, docs: pa.Table, targets: pa.Table) -> pa.Table:
        docs = docs.sort_by("number")  # the same result if a task runs again
        ids, counts = docs["ids"].to_pylist(), docs["doc_tokens"].to_pylist()
        place = {source: i for i, source in enumerate(targets["queue"].to_pylist())}
        queues = [deque() for _ in place]
        for row, (source, n) in enumerate(zip(docs["source"].to_pylist(), counts, strict=True)):
            queues[place[source]].append((row, n))
        served = serve(queues, targets["share"].to_pylist(), targets["deficit"].to_pylist(), size)
        row, start, length = np.array(list(served), np.int64).reshape(-1, 3).T
        # Cut the served stream into full sequences, then into powers of two.
        at = np.concatenate([[0], np.cumsum(length)])
        rest = int(at[-1]) % size
        powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        bounds = np.concatenate([np.arange(0, at[-1] - rest + 1, size), at[-1] - rest + np.cumsum(powers, dtype=np.int64)])
        cuts = np.union1d(at, bounds)
        begin, end = cuts[:-1], cuts[1:]
        piece = np.searchsorted(at, begin, "right") - 1
        sequence = np.searchsorted(bounds, begin, "right") - 1
        row, start = row[piece], start[piece] + begin - at[piece]
        pieces = [ids[r][4 * a : 4 * b] for r, a, b in zip(row, start, start + end - begin, strict=True)]
        return pa.table({
            "doc_id": docs["doc_id"].combine_chunks().take(pa.array(row)),
            "start": start, "length": end - begin, "ids": pa.array(pieces, pa.binary()),
            "doc_tokens": docs["doc_tokens"].combine_chunks().take(pa.array(row)),
            "sequence_id": (key[0].as_py() << 24) + sequence, "offset": begin - bounds[sequence],
        })

    return pack


def pack(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, mixture: dict[str, float] | None = None,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", block_tokens: int = BLOCK_TOKENS,
    lean: bool = False,
) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``size`` tokens (a power of two).

    ``tokenizer`` is the path of a tokenizer file that drops white space. ``mixture`` gives
    each source's target weight (0 if not named); by default that is its share of all tokens.
    Returns a row for each piece of a document: its first token's place in the document, its
    length and ids (binary, four little-endian bytes each), the document's tokens with the
    end token, its sequence and its place there. A null text is empty and yields its end token;
    rows with a null source form a source of their own; other columns of ``docs`` are left out.
    ``lean`` workers need less memory and more time, for the same result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    kinds = {"id": rows.schema["doc_id"].dataType.simpleString(), "source": rows.schema["source"].dataType.simpleString()}
    tokenised = freeze(rows.mapInArrow(_tokenise(tokenizer, end_id, lean), _TOKENISED.format(**kinds)), "tokenised")
    total = tokenised.agg(F.sum("doc_tokens")).first()[0] or 0
    dealt = F.pmod(F.xxhash64("number"), F.lit(max(1, -(-total // block_tokens))))
    tokenised = tokenised.withColumn("block", dealt)

    counts = tokenised.groupBy("block", "source").agg(F.sum("doc_tokens").alias("n"))
    if mixture is None:
        target = F.sum("n").over(Window.partitionBy("source"))
    else:
        weights = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair]) if mixture else F.lit(None)
        target = F.coalesce(F.try_element_at(weights, F.col("source").cast("string")), F.lit(0.0)) if mixture else F.lit(1.0)
    by_source = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("block", "source", target.alias("share"), F.coalesce(F.sum("n").over(by_source), F.lit(0)).alias("served"), "n")
    # One row for each block: few enough to be summed up in order by one task.
    in_order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n").alias("n")).select("block", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    shares = counts.groupBy("source").agg(F.first("share").alias("share")).agg(F.sum("share").alias("all"))
    targets = counts.join(blocks, "block").crossJoin(F.broadcast(shares)).select(
        F.col("block").alias("of_block"), F.col("source").alias("queue"), F.col("share").cast("double").alias("share"),
        (F.col("before") * F.col("share") / F.greatest("all", F.lit(1e-9)) - F.col("served")).alias("deficit"),
    )
    return tokenised.groupBy("block").cogroup(targets.groupBy("of_block")).applyInArrow(_pack(size), _PACKED.format(id=kinds["id"]))
