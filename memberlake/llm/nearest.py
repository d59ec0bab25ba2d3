"""Exact search for the vectors of the highest inner product, as a Voronoi join.

Adding one component to every vector, so that all get the same length, turns the highest inner
product into the smallest distance. Vectors are grouped by the nearest of some pivots. From a
summary of each cell (pivot, radius, number of vectors) follows how far the wanted neighbours
of a group of queries can lie at most, and hence which cells can hold any. Only these cells are
sent to the group, and each pair of a part of a cell and a part of a group is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.tables import freeze

# Vectors in a cell on average and in a part of one; queries in a group; pivots at most.
CELL, GROUP, PIVOTS = 8192, 4096, 256

_EXACT = float(1 << 53)  # whole numbers up to here are exact as doubles


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; missing last components count as zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def _assign(pivots: np.ndarray, longest: float):
    """Nearest pivot and the distance to it, with vectors made equally long and queries level."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            square, query = (rows * rows).sum(axis=1), batch.column(2).to_numpy(zero_copy_only=False)
            lift = np.where(query, 0.0, np.sqrt(np.maximum(longest - square, 0)))
            size = max(rows.shape[1], pivots.shape[1] - 1)
            lifted = np.zeros((len(rows), size + 1))
            lifted[:, : rows.shape[1]], lifted[:, -1] = rows, lift
            against = np.zeros((len(pivots), size + 1))
            against[:, : pivots.shape[1] - 1], against[:, -1] = pivots[:, :-1], pivots[:, -1]
            far = (lifted * lifted).sum(axis=1)[:, None] + (against * against).sum(axis=1) - 2 * lifted @ against.T
            cell = far.argmin(axis=1)
            distance = np.sqrt(np.maximum(far[np.arange(len(cell)), cell], 0))
            columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "query", "cell", "distance"])

    return assign


def needed_cells(
    pivots: np.ndarray, data: dict[int, tuple[int, float]], queries: dict[int, float], k: int
) -> list[tuple[int, int]]:
    """Pairs of a query cell and a data cell that may hold one of the ``k`` nearest of a query.

    ``data`` gives each data cell's number of vectors and radius, ``queries`` each query cell's
    radius. One vector more than ``k`` is counted, since a query may be among the data.
    """
    cells = np.array(sorted(data), int)
    counts, radii = np.array([data[c] for c in cells]).reshape(-1, 2).T
    pairs = []
    for own, radius in queries.items():
        apart = np.sqrt(((pivots[cells] - pivots[own]) ** 2).sum(axis=1))
        most = apart + radii + radius
        order = np.argsort(most)
        reached = np.searchsorted(np.cumsum(counts[order]), k + 1)
        bound = most[order[reached]] if reached < len(order) else np.inf
        # A little more than the bound, for rounding.
        pairs += [(own, int(c)) for c in cells[apart - radii - radius <= bound * (1 + 1e-9) + 1e-6]]
    return pairs


def _products(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact, and held to the range of 64 bits."""
    size = max(ours.shape[1], theirs.shape[1])
    ours, theirs = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (ours, theirs))
    longest = np.sqrt((ours * ours).sum(axis=1).max(initial=0) * (theirs * theirs).sum(axis=1).max(initial=0))
    if longest < _EXACT:
        return (ours @ theirs.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (ours, theirs)]
    return np.clip(whole[0] @ whole[1].T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _solve(k: int):
    """The best ``k`` of a part of a cell for each query of a part of a group."""

    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        data = data.sort_by("id")
        names, owners = data["id"].to_numpy(), queries["owner"].to_numpy()
        vectors, wanted = _matrix(data["vector"]), _matrix(queries["wanted"])
        found = [(owners[:0], names[:0], names[:0])]
        for start in range(0, len(wanted) if len(names) else 0, 256):
            scores = _products(wanted[start : start + 256], vectors)
            # Ties go to the smaller number, which stands first; one more, for the query itself.
            best = np.argsort(~scores, axis=1, kind="stable")[:, : k + 1]
            owner = np.repeat(owners[start : start + 256], best.shape[1])
            rows = owner, names[best].ravel(), np.take_along_axis(scores, best, 1).ravel()
            found.append([x[owner != rows[1]] for x in rows])
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return solve


def _groups(queries: dict[int, int], size: int) -> dict[int, int]:
    """Put query cells together, one after the other, until a group has ``size`` queries."""
    groups, group, held = {}, 0, 0
    for cell in sorted(queries):
        groups[cell] = group
        held += queries[cell]
        if held >= size:
            group, held = group + 1, 0
    return groups


def search(vectors: DataFrame, k: int = 20, cell: int = CELL, group: int = GROUP) -> DataFrame:
    """The ``k`` other vectors of the highest inner product with each query, ranked from 1.

    ``vectors`` has columns ``id`` (long), ``vector`` (array of doubles that are whole numbers)
    and ``query`` (boolean). Vectors that are null, or hold a null or non-finite component, take
    no part. Ties go to the smaller id; rows of a query's own id are never its result. Returns
    ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("id", "vector", F.coalesce("query", F.lit(False)).alias("query")).filter(F.col("id").isNotNull() & finite)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = rows.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0))).first()
    wanted = min(PIVOTS, max(1, total // cell))
    sample = [r[0] for r in rows.select("vector").orderBy(F.xxhash64("id")).limit(wanted).collect()] or [[0.0]]
    pivots = _matrix(pa.array(sample, pa.list_(pa.float64())))
    lift = np.sqrt(np.maximum(longest - (pivots * pivots).sum(axis=1), 0))
    pivots = np.concatenate([pivots, lift[:, None]], axis=1)

    # A query is data as well, and lies elsewhere as such.
    both = rows.withColumn("query", F.explode(F.when(F.col("query"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    schema = "id long, vector array<double>, query boolean, cell int, distance double"
    placed = freeze(both.mapInArrow(_assign(pivots, longest), schema), "cells")
    cells = placed.groupBy("query", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
    data = {r["cell"]: (r["n"], r["radius"]) for r in cells if not r["query"]}
    queries = {r["cell"]: r["radius"] for r in cells if r["query"]}
    asked = {r["cell"]: r["n"] for r in cells if r["query"]}
    groups = _groups(asked, group)
    needed = {(groups[own], other) for own, other in needed_cells(pivots, data, queries, k)}
    parts = {g: -(-sum(n for c, n in asked.items() if groups[c] == g) // group) for g in groups.values()}

    # Each pair of parts is a unit; a row goes to the units of its own part.
    spark = vectors.sparkSession
    pairs = [(g, parts[g], c, -(-data[c][0] // cell)) for g, c in sorted(needed)]
    pairs = F.broadcast(spark.createDataFrame(pairs, "group int, group_parts int, of_cell int, cell_parts int"))
    of_group = F.broadcast(spark.createDataFrame(list(groups.items()), "own_cell int, own_group int"))
    number = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    unit = ("group", "of_cell", "group_part", "cell_part")
    theirs = placed.filter("not query").join(pairs, F.col("cell") == F.col("of_cell")).select(
        "id", "vector", "group", "of_cell", every("group_parts").alias("group_part"), number("cell_parts").cast("int").alias("cell_part")
    )
    ours = placed.filter("query").join(of_group, F.col("cell") == F.col("own_cell")).join(pairs, F.col("own_group") == F.col("group"))
    ours = ours.select(
        F.col("id").alias("owner"), F.col("vector").alias("wanted"), F.col("group").alias("g"), F.col("of_cell").alias("c"),
        number("group_parts").cast("int").alias("gp"), every("cell_parts").alias("cp"),
    )
    units = theirs.groupBy(*unit).cogroup(ours.groupBy("g", "c", "gp", "cp"))
    found = units.applyInArrow(_solve(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
