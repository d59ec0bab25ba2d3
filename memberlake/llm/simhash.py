"""Near-duplicate documents by SimHash fingerprints, compared with pigeonring filtering.

A 64-bit fingerprint is cut into a ring of segments, one more than the bits that may differ
(rounded up to a power of two). If two fingerprints differ in few enough bits, then from some
segment on, every chain of consecutive segments stays within its proportional share of the
difference. The first two segments of such a chain differ in one bit at most, and the first
in none, which makes them a key to look up; the rest of the chain is checked next, and only
then the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlake.llm import words
from memberlake.llm.components import components
from memberlake.tables import freeze

SEED = 42
_FEW = 6  # longer runs of equal keys are linked by search instead of pair by pair


def text_fingerprint(text: str, shingle: int) -> int:
    """Each bit is that of the majority of the hashes of the text's word shingles.

    Words are runs of characters other than ASCII white space, with A to Z in lower case. A
    text of fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(shingle)), strict=False)) if len(parts) > shingle else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """SimHash of each text as a signed 64-bit number; a null text gives 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t, shingle) for t in words.strings(texts)], np.uint64)
        words.release()
        return pa.array(found.view(np.int64))

    return prints(F.col(text) if isinstance(text, str) else text)


def _segments(bits: int) -> int:
    return 1 << bits.bit_length()


def _keys(prints: DataFrame, bits: int) -> DataFrame:
    """Rows (key, ring, node): for each segment, the fingerprint turned so that it comes first,
    keyed by it and the next one.

    Next segments that differ in one bit have different parities, so it is enough to look up
    the one-bit changes of the odd ones.
    """
    width = 64 // _segments(bits)
    turned = [
        F.col("print") if not i else F.shiftleft("print", i * width).bitwiseOR(F.shiftrightunsigned("print", 64 - i * width))
        for i in range(_segments(bits))
    ]
    rows = prints.select("node", F.posexplode(F.array(*turned)).alias("segment", "ring"))
    head = F.shiftrightunsigned("ring", 64 - 2 * width)
    rows = rows.withColumn("head", head)
    odd = F.bit_count(F.col("head").bitwiseAND(F.lit((1 << width) - 1))) % 2 == 1
    near = F.array(*[F.col("head").bitwiseXOR(F.lit(0 if b < 0 else 1 << b)) for b in range(-1, width)])
    heads = F.when(odd, near).otherwise(F.array("head"))
    return rows.select("segment", "ring", "node", F.explode(heads).alias("head")).select(
        F.xxhash64("segment", "head").alias("key"), "ring", "node"
    )


def _close(change: np.ndarray, bits: int) -> np.ndarray:
    """Whether differences keep to the chain's budgets, and then to ``bits`` in all."""
    segments = _segments(bits)
    width, left = 64 // segments, np.arange(len(change))
    for chain in range(3, segments + 1):
        budget = chain * bits // segments if chain < segments else bits
        some = np.bitwise_count(change[left] >> np.uint64(64 - chain * width)) <= budget
        left = left[some]
    result = np.zeros(len(change), bool)
    result[left[np.bitwise_count(change[left]) <= bits]] = True
    return result


def _search(ring: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among many fingerprints, one for each found."""
    waiting = np.arange(len(ring))
    while len(waiting):
        found, waiting = [waiting[:1]], waiting[1:]
        while found:
            for one in (group := found.pop()):
                near = np.bitwise_count(ring[waiting] ^ ring[one]) <= bits
                if near.any():
                    new, waiting = waiting[near], waiting[~near]
                    found.append(new)
                    yield np.full(len(new), one), new
            del group


def _link(bits: int):
    def links_of(key, ring, node) -> pa.RecordBatch:
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.concatenate([heads, [len(key)]]))
        ends = np.repeat(np.where(sizes <= _FEW, heads + sizes, 0), sizes)
        pairs = []
        for lag in range(1, _FEW):
            first = np.flatnonzero(np.arange(len(key)) + lag < ends)
            first = first[_close(ring[first] ^ ring[first + lag], bits)]
            pairs.append((first, first + lag))
        for head, size in zip(heads[sizes > _FEW], sizes[sizes > _FEW], strict=True):
            pairs += [(head + a, head + b) for a, b in _search(ring[head : head + size], bits)]
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by key; the last key's rows wait for the next batch."""
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, ring, node = (c.to_numpy() for c in batch.columns)
            ring = ring.view(np.uint64)
            last = int(np.searchsorted(key, key[-1]))
            if last or (held and held[-1][0][-1] != key[0]):
                held.append((key[:last], ring[:last], node[:last]))
                whole = [np.concatenate(x) for x in zip(*held, strict=True)]
                if len(whole[0]):
                    yield links_of(*whole)
                held = []
            held.append((key[last:], ring[last:], node[last:]))
        if held:
            yield links_of(*[np.concatenate(x) for x in zip(*held, strict=True)])

    return link


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3
) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or by way of others.

    Fingerprints are linked if at most ``bits`` bits differ. Returns for every row its
    ``doc_id``, ``fingerprint`` (signed 64 bits) and ``component_id``, the smallest document
    number of its group. Null texts count as empty. Rows with a null number get their group's
    smallest number, which is null if no row of the fingerprint's group has one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("fingerprint"))
    rows = freeze(rows, "fingerprints")
    distinct = freeze(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    numbered = distinct.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("print"))
    group = distinct.select(F.col("fingerprint").alias("print"), F.col("smallest"))
    if bits:
        keyed = _keys(numbered, bits).repartition("key").sortWithinPartitions("key")
        found = components(keyed.mapInArrow(_link(bits), "a long, b long"))
        joined = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
            F.col("fingerprint").alias("print"), "smallest", F.coalesce("component", "fingerprint").alias("root")
        )
        roots = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
        group = joined.join(roots, "root").select("print", F.col("component_id").alias("smallest"))
    return rows.join(group, rows["fingerprint"] == group["print"]).select(
        "doc_id", "fingerprint", F.col("smallest").alias("component_id")
    )
