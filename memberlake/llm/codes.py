"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers, so that every distance and every mean is exact and results do not
depend on the order of rows or additions. Distances come from dot products by BLAS, which only
knows floating point: numbers are broken into limbs, small enough for each product of two limb
matrices to stay below 2**53, and the products are put together again as 64-bit integers.

The codebooks are small (``parts`` times ``entries`` entries). Each round sends them to the tasks,
and every task returns one sum and count for each entry, whatever the number of its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS = 4096  # vectors compared with a codebook at a time


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and component; ``width`` is the length of the vectors they are for."""

    entries: np.ndarray
    width: int
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as sums of limbs times powers of ``2**bits``, the lowest first."""
    limbs = []
    while np.abs(numbers).max(initial=0) >> bits:
        limbs.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*limbs, numbers.astype(np.float64)]


def exact_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot products of every row with every other one, exact if they fit 64 bits."""
    bits = (53 - max(rows.shape[1] - 1, 1).bit_length()) // 2
    total = np.zeros((len(rows), len(others)), np.int64)
    against = _limbs(others, bits)
    for i, a in enumerate(_limbs(rows, bits)):
        for j, b in enumerate(against):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the first of equals, and the squared distance to it."""
    distance = (book * book).sum(axis=1) - 2 * exact_products(rows, book)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(rows)), best] + (rows * rows).sum(axis=1)


def _limit(width: int) -> int:
    """Largest component for which squared distances fit 64 bits."""
    return isqrt((2**63 - 1) // max(width, 1)) // 2


def _whole(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be coded, and their scaled components, rounded down."""
    if not width:
        return np.zeros(len(vectors), bool), np.zeros((0, 0), np.int64)
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    values = np.floor(values * scale)
    usable = fits.to_numpy(zero_copy_only=False).copy()
    good = (np.abs(values) <= _limit(width)).all(axis=1)  # false for missing and non-finite ones too
    usable[usable] = good
    return usable, values[good].astype(np.int64)


def _coded(rows: np.ndarray, books: Codebooks) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its number, the rows' components there, nearest entries and distances."""
    size = books.entries.shape[2]
    rows = np.pad(rows, ((0, 0), (0, len(books.entries) * size - rows.shape[1])))
    for part, book in enumerate(books.entries):
        own = np.ascontiguousarray(rows[:, part * size : (part + 1) * size])
        yield part, own, *nearest_entries(own, book)


def _sums(books: Codebooks):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = books.entries.shape
        total, count = np.zeros((parts, entries, size), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                _, rows = _whole(batch.column(0).slice(start, _ROWS), books.width, books.scale)
                for part, own, best, _ in _coded(rows, books):
                    np.add.at(total[part], best, own)
                    count[part] += np.bincount(best, minlength=entries)
        part, entry = np.nonzero(count)
        if len(part):
            held = total[part, entry]
            sums = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * size, pa.int32()), pa.array(held.ravel()))
            columns = [pa.array(part), pa.array(entry), pa.array(count[part, entry]), sums]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "count", "sums"])

    return sums


def _usable(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def fit(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
    rounds: int = 4, scale: int = 1024,
) -> Codebooks:
    """Codebooks from all vectors, starting with those of the smallest numbers.

    Vectors are cut into ``parts`` of equal length; missing last components count as 0. Each
    round assigns every vector to its nearest entries and moves each entry to the mean of what it
    was given, rounded down; entries without any stay. Vectors that are null, of another length
    than the first one, or hold a component that is missing, not finite or too large for exact
    distances take no part. Without any vector the codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).filter(_usable("vector") & (F.size("vector") > 0))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    head = rows.orderBy(*order).first()
    width = len(head["vector"]) if head else 0
    size = -(-width // parts)
    if not width:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0, scale)
    same = (F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x.cast("double") * scale) <= float(_limit(width)))
    first = rows.filter(same).orderBy(*order).limit(entries).toArrow().column("vector").combine_chunks()
    seeds = np.pad(_whole(first, width, scale)[1], ((0, 0), (0, parts * size - width)))
    books = Codebooks(np.ascontiguousarray(seeds.reshape(-1, parts, size).transpose(1, 0, 2)), width, scale)
    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    for _ in range(rounds):
        found = rows.select("vector").mapInArrow(_sums(books), "part long, entry long, count long, sums array<long>")
        moved = books.entries.copy()
        for part, entry, count, *total in found.groupBy("part", "entry").agg(F.sum("count"), *sums).collect():
            moved[part, entry] = [int(x) // count for x in total]
        books = Codebooks(moved, width, scale)
    return books


def encode(vector: str | Column, books: Codebooks) -> Column:
    """Struct of ``code``, two hexadecimal digits for each part, and ``error``, the squared distance
    between the scaled vector and its entries. Both are null for vectors that ``fit`` leaves out."""

    @F.arrow_udf("code string, error long")
    def codes(vectors: pa.Array) -> pa.Array:
        found, errors = [], []
        for start in range(0, len(vectors), _ROWS):
            usable, rows = _whole(vectors.slice(start, _ROWS), books.width, books.scale)
            code, error = np.zeros((len(usable), len(books.entries)), np.uint8), np.zeros(len(usable), np.int64)
            if usable.any():
                for part, _, best, distance in _coded(rows, books):
                    code[usable, part] = best
                    error[usable] += distance
            digits, size = code.tobytes().hex(), 2 * code.shape[1]
            found += [digits[i * size : (i + 1) * size] if u else None for i, u in enumerate(usable)]
            errors.append(pa.array(error, mask=~usable))
        error = pa.concat_arrays(errors) if errors else pa.array([], pa.int64())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), error], ["code", "error"])

    return codes(F.col(vector) if isinstance(vector, str) else vector)
