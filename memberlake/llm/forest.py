"""Documents that share most of their word shingles, found by an LSH forest of min-hashes.

For each text, ``TREES`` labels of eight min-hashes are kept, one byte for each. Every label gives
one order of all texts, in which texts that share many shingles tend to share a long prefix and
hence to stand together. Texts that agree in the first ``LEAST`` hashes form a region; a region of
more than ``REGION`` texts is cut where its neighbours agree least, so crowded regions are searched
at a greater depth. Orders are dealt out by range, so that the largest region is spread over tasks.

Within a region all pairs are compared by their whole signatures. Each text names its few best
partners, which are confirmed on the full sets of shingles and joined to groups, so that a group of
copies costs a few links for each member and not one for each pair. Texts that may still have a
partner outside their group are then sorted again, this time with their full sets, and every region
is settled exactly.

Two texts with a similarity of 0.8 miss all regions with a probability of about 1 in 100,000.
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
from memberlake.llm.components import components
from memberlake.tables import freeze

TREES, DEPTH, LEAST = 16, 8, 3
REGION, SLICE = 1024, 8192
SETS = 64 << 20  # bytes of full sets in a region
HASHES = TREES * DEPTH
# Pairs are confirmed from this estimate on, four standard errors below a similarity of 0.8.
ESTIMATE = 0.65
PARTNERS = 2  # named by each text in each region, besides the one with most partners

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, HASHES, np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of word shingles in order, and the number of them before each text's end.

    A text of fewer than ``size`` words is one shingle, and one without words has none.
    """
    data = words.LOWER[data]
    starts, ends, before = words.spans(words.WHITE[data], offsets)
    found, counts = words.hashes(data, starts, ends), np.diff(before)
    place = np.arange(len(found)) - np.repeat(before[:-1], counts)
    left = np.repeat(counts, counts) - place  # words from here to the end of the text
    total, padded = np.zeros(len(found), np.uint64), np.concatenate([found, np.zeros(size, np.uint64)])
    for i, factor in enumerate(words.powers(size + 1)[1:]):
        total += np.where(left > i, padded[i : i + len(found)], 0) * factor
    whole = (left >= size) | (place == 0)
    text, total = np.repeat(np.arange(len(counts)), counts)[whole], words.mix(total[whole])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _signatures(size: int):
    """For each text: number of shingles, a hash of its whole set, and its signature."""

    def signatures(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in words.blocks(texts):
            sets, before = shingle_sets(data, offsets, size)
            counts = np.diff(before)
            filled = np.flatnonzero(counts)
            heads, short = before[filled], (sets >> np.uint64(32)).astype(np.uint32)
            digest, lowest = np.zeros(len(counts), np.uint64), np.zeros((len(counts), HASHES), np.uint8)
            if len(filled):
                digest[filled] = words.mix(np.add.reduceat(words.mix(sets), heads) + counts[filled].astype(np.uint64))
                for i, (factor, mask) in enumerate(zip(_FACTORS, _MASKS, strict=True)):
                    least = np.minimum.reduceat(short * factor ^ mask, heads)
                    lowest[filled, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
            marks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(HASHES), len(counts), [None, pa.py_buffer(lowest)])
            columns = [pa.array(counts), pa.array(digest.view(np.int64)), marks.cast(pa.binary())]
            found.append(pa.StructArray.from_arrays(columns, ["size", "digest", "marks"]))
        words.release()
        return pa.concat_arrays(found) if found else pa.array([], _MARKED)

    return F.arrow_udf(signatures, "size long, digest long, marks binary")


_MARKED = pa.struct([("size", pa.int64()), ("digest", pa.int64()), ("marks", pa.binary())])


def _shared(labels: np.ndarray) -> np.ndarray:
    """How many leading hashes each label shares with the one before it; -1 for the first."""
    equal = labels[1:] == labels[:-1]
    return np.concatenate([[-1], np.where(equal.all(axis=1), DEPTH, equal.argmin(axis=1))])


def _regions(shared: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where regions start and end, none with more than ``REGION`` texts or ``SETS`` bytes."""
    edges = np.append(np.flatnonzero(shared < LEAST), len(shared)).tolist()
    total = np.concatenate([[0], np.cumsum(size)])
    todo, done = list(zip(edges[:-1], edges[1:], strict=True)), [len(shared)]
    while todo:
        low, high = todo.pop()
        if high - low <= 2 or (high - low <= REGION and total[high] - total[low] <= SETS):
            done.append(low)
            continue
        # The place of least agreement in the middle half, so that few cuts are needed.
        quarter = (high - low) // 4
        cut = low + max(quarter, 1) + int(shared[low + max(quarter, 1) : high - quarter].argmin())
        todo += [(low, cut), (cut, high)]
    return np.sort(done)


def _whole_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Sorted rows in pieces of whole regions, with their signatures and where regions start."""

    def within(last: bool):
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        tree, marks = batch.column(0).to_numpy(), batch.column(4).cast(pa.binary(HASHES))
        marks = np.frombuffer(marks.buffers()[1], np.uint8).reshape(-1, HASHES)[marks.offset : marks.offset + len(marks)]
        shared = _shared(marks.reshape(-1, TREES, DEPTH)[np.arange(len(tree)), tree])
        shared[1:][tree[1:] != tree[:-1]] = -1
        size = pc.binary_length(batch.column(5)).to_numpy() if batch.num_columns > 5 else np.zeros(len(tree), int)
        edges = _regions(shared, size)
        if not last and len(edges) > 2:  # the last region may go on
            edges = edges[:-1]
        return batch, marks, edges

    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= SLICE or size >= 2 * SETS:
            batch, marks, edges = within(False)
            yield batch, marks, edges
            held = [batch.slice(edges[-1])]
            rows, size = held[0].num_rows, held[0].nbytes
    if rows:
        yield within(True)


def _partners(marks, sizes, groups, edges, least: float, wanted: int):
    """Pairs of each text with its ``wanted`` best partners outside its group and with the one that
    has most partners; and the texts that have more."""
    ends, pairs = np.repeat(edges[1:], np.diff(edges)), []
    enough = int(np.floor((ESTIMATE * 255 + 1) / 256 * HASHES))  # one byte in 256 agrees by chance
    for lag in range(1, int(np.diff(edges).max(initial=0))):
        one = np.flatnonzero(np.arange(len(ends)) + lag < ends)
        other = one + lag
        low, high = np.minimum(sizes[one], sizes[other]), np.maximum(sizes[one], sizes[other])
        near = (groups[one] != groups[other]) & (low >= least * high)
        one, other = one[near], other[near]
        agree = np.count_nonzero(marks[one] == marks[other], axis=1)
        pairs.append(np.stack([one, other, agree])[:, agree >= enough])
    one, other, agree = np.concatenate(pairs, axis=1) if pairs else np.zeros((3, 0), np.int64)
    one, other, agree = np.concatenate([one, other]), np.concatenate([other, one]), np.concatenate([agree, agree])
    degree = np.bincount(one, minlength=len(ends))
    take = np.zeros(len(one), bool)
    for key, most in ((agree, wanted), (degree[other], min(wanted, 1))):
        order = np.lexsort((other, -key, one))
        place = np.arange(len(order)) - np.searchsorted(one[order], one[order])
        take[order[place < most]] = True
    more = np.zeros(len(ends), bool)
    more[one[~take]] = True
    return one[take], other[take], np.flatnonzero(more)


def _name(least: float, wanted: int):
    """Pairs of partners; ``b`` is null for texts that have more of them."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, marks, edges in _whole_regions(batches):
            node, sizes, groups = (batch.column(i).to_numpy() for i in range(1, 4))
            a, b, more = _partners(marks[: edges[-1]], sizes, groups, edges, least, wanted)
            second = pa.array(node[np.concatenate([b, more])], mask=np.arange(len(b) + len(more)) >= len(b))
            yield pa.RecordBatch.from_arrays([pa.array(node[np.concatenate([a, more])]), second], ["a", "b"])

    return name


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets have in common."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    run = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    several = np.bincount(run) > 1
    column, owner = (np.cumsum(several) - 1)[run[several[run]]], owner[several[run]]
    total = np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), 2048):
        low, high = np.searchsorted(column, (start, start + 2048))
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def _settle(least: int):
    """Links that connect, within each region, all that is connected there."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, edges in _whole_regions(batches):
            node, sizes, groups = (batch.column(i).to_numpy() for i in range(1, 4))
            links = [np.zeros((2, 0), np.int64)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if (groups[low:high] == groups[low]).all():
                    continue
                both = _common([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(5).slice(low, high - low)])
                own = sizes[low:high]
                known = groups[low:high, None] == groups[low:high]
                linked = known | (100 * both >= least * (own[:, None] + own - both))
                waiting, found = np.ones(high - low, bool), []
                while waiting.any():
                    one = found.pop() if found else int(waiting.argmax())
                    waiting[one] = False
                    new = np.flatnonzero(linked[one] & waiting)
                    waiting[new] = False
                    found += new.tolist()
                    new = new[~known[one, new]]
                    links.append(np.stack([np.full(len(new), low + one), low + new]))
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return settle


def _full(size: int):
    """The set of shingles of each text, as sorted 64-bit numbers."""

    def full(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in words.blocks(texts):
            sets, before = shingle_sets(data, offsets, size)
            found += [sets[i:j].tobytes() for i, j in zip(before[:-1], before[1:], strict=True)]
        return pa.array(found, pa.binary())

    return F.arrow_udf(full, "binary")


def _similar(size: int, least: int):
    """Whether two texts share at least ``least`` in 100 of the shingles found in either."""

    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        result = []
        for start in range(0, len(ones), 64):
            sets = []
            for texts in (ones.slice(start, 64), others.slice(start, 64)):
                blocks = [shingle_sets(data, offsets, size) for data, offsets in words.blocks(texts)]
                sets.append([found[i:j] for found, before in blocks for i, j in zip(before[:-1], before[1:], strict=True)])
            for one, other in zip(*sets, strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                result.append(100 * both >= least * (len(one) + len(other) - both))
        return pa.array(result, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, least: int = 80
) -> DataFrame:
    """Group the documents that are linked, directly or by way of others.

    Documents are linked if ``least`` in 100 of the distinct shingles in either are in both, by
    their words without white space and with A to Z in lower case. Texts without words, null ones
    included, are linked with nothing. Returns for every row its ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest number in its group; null numbers count as the largest.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    with small_batches(spark):
        marked = freeze(rows.select("row", "doc_id", _signatures(shingle)("text").alias("m")).select("row", "doc_id", "m.*"), "signatures")
    # Equal sets are one node; one of its rows stands for it.
    nodes = marked.filter("size > 0").groupBy(F.col("digest").alias("node")).agg(
        F.min("doc_id").alias("smallest"), F.min("row").alias("row"), F.first("size").alias("size"), F.first("marks").alias("marks")
    )
    nodes = freeze(nodes, "sets")

    def orders(nodes: DataFrame, *more: str) -> DataFrame:
        label = F.expr(f"substring(marks, tree * {DEPTH} + 1, {DEPTH})")
        trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
        rows = nodes.select(trees, "node", "size", "group", "marks", *more)
        return rows.repartitionByRange("tree", label, "node").sortWithinPartitions("tree", label, "node")

    def texts_of(wanted: DataFrame) -> DataFrame:
        named = wanted.join(nodes.select("node", "row"), "node")
        return rows.select("row", "text").join(named, "row").dropDuplicates(["node"]).select("node", "text")

    found = orders(nodes.withColumn("group", F.col("node"))).mapInArrow(_name(least / 100, PARTNERS), "a long, b long")
    found = freeze(found.distinct(), "partners")
    pairs = freeze(found.filter("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    texts = freeze(texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "texts")
    both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
    with small_batches(spark):
        links = freeze(both.select("a", "b", _similar(shingle, least)("one", "other").alias("good")).filter("good").select("a", "b"), "links")
    groups = components(links)

    waiting = found.filter("b IS NULL").select(F.col("a").alias("node")).distinct()
    left = nodes.join(waiting, "node", "left_semi").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    apart = orders(left).mapInArrow(_name(least / 100, 0), "node long, b long").select("node").distinct()
    left = freeze(left.join(apart, "node", "left_semi"), "open")
    with small_batches(spark):
        sets = freeze(texts_of(left.select("node")).select("node", _full(shingle)("text").alias("set")), "full-sets")
        settled = freeze(orders(left.join(sets, "node"), "set").mapInArrow(_settle(least), "a long, b long"), "settled")
    groups = components(links.union(settled))
    roots = nodes.join(groups, "node", "left").select("node", "smallest", F.coalesce("component", "node").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    roots = roots.join(smallest, "root").select("node", "component_id")
    return marked.join(roots, (F.col("digest") == F.col("node")) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
