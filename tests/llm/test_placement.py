"""Vector search against brute force, and shards of equal size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlake.llm import nearest, sharding
from memberlake.tables import scratch_path

SCHEMA = "id long, vector array<double>, query boolean"


@pytest.mark.parametrize("size", [30, 10_000])
def test_search_finds_what_brute_force_finds(spark, size):
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (6, 8))
    vectors = (centres[rng.integers(0, 6, 600)] + rng.integers(-2, 3, (600, 8))).astype(float)
    rows = [(i, v.tolist(), i % 20 == 0) for i, v in enumerate(vectors)]
    odd = [(600, None, True), (601, [None, 1.0], True), (602, [float("nan")], False)]
    found = nearest.search(spark.createDataFrame(rows + odd, SCHEMA), 5, size, size).collect()
    expected = set()
    for i in range(0, 600, 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:5]
        expected |= {(i, rank, j, int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == 150


def test_search_of_an_empty_table(spark):
    assert nearest.search(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_fill_shards_evenly_and_move_little(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 97 + 8).alias("size"), sharding.slot_of("id").alias("slot"))
    held = sharding.slot_bytes(rows)
    first = sharding.edit_map({}, held, 10)
    more = sharding.edit_map(first, held, 11)
    for placed, shards in ((first, 10), (more, 11)):
        loads = np.zeros(shards)
        for slot, shard in placed.items():
            loads[shard] += held.get(slot, 0)
        assert loads.max() < 1.02 * loads.mean() and loads.min() > 0.98 * loads.mean()
    assert sum(first[s] != more[s] for s in first) < len(first) / 3
    folder = scratch_path(spark, "map")
    sharding.store_map(spark, folder, first, 1)
    sharding.store_map(spark, folder, more, 2)
    stored = sharding.read_map(spark, folder).drop("version")
    assert {r["slot"]: r["shard"] for r in stored.collect()} == more
    placed = sharding.place(rows, stored, ["id"]).toPandas()
    for _, own in placed.groupby("shard"):
        assert sorted(own.position) == list(range(len(own)))
