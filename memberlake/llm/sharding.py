"""Shards of near-equal size through a fixed number of slots.

Rows are hashed into slots, whose number never changes; a small map says which shard holds
each slot. The map is made from the bytes in each slot. When shards are added, or the data has
shifted, it is edited rather than made anew: only slots that must move do. Every edit is stored
as a new version, so that older data can still be found.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """A row's slot, from a hash of its key columns; nulls are hashed like other values."""
    return F.pmod(F.xxhash64(F.lit(slots), *keys), F.lit(slots)).cast("int")


def slot_bytes(rows: DataFrame, size: str = "size", slot: str = "slot") -> dict[int, int]:
    """Bytes in each slot that has any; as many numbers as there are slots at most."""
    return {r[0]: r[1] or 0 for r in rows.groupBy(slot).agg(F.sum(size)).collect()}


def edit_map(current: dict[int, int], held: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Slot-to-shard map for ``shards`` shards of near-equal bytes, with few changes.

    Slots keep their shard as long as it holds no more than its fair part; what is left over,
    like the slots of shards that are gone, goes to the emptiest shards, largest slots first. An
    empty ``current`` map gives a new one.
    """
    fair = sum(held.values()) / shards
    load, placed, moving = [0] * shards, {}, []
    for slot in sorted(range(slots), key=lambda s: (-held.get(s, 0), s)):
        shard = current.get(slot, shards)
        if shard < shards and load[shard] + held.get(slot, 0) <= fair:
            load[shard] += held.get(slot, 0)
            placed[slot] = shard
        else:
            moving.append(slot)
    emptiest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in moving:
        size, placed[slot] = emptiest[0]
        heapq.heapreplace(emptiest, (size + held.get(slot, 0), placed[slot]))
    return placed


def store_map(spark: SparkSession, folder: str, placed: dict[int, int], version: int) -> DataFrame:
    """Write one version of a map below ``folder`` and read it back: slot, shard.

    A version is written once; to store it again is an error.
    """
    path = f"{folder}/version={version}"
    rows = sorted(placed.items())
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the newest: slot, shard, version."""
    versions = spark.read.parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == version)


def place(rows: DataFrame, placed: DataFrame, order: list[str], slot: str = "slot") -> DataFrame:
    """Add each row's ``shard`` and its ``position`` there, counted from 0 without gaps.

    Rows are numbered within their slot, in the order given, after those of the shard's slots
    before it; no task needs more than one slot's rows.
    """
    counts = rows.groupBy(slot).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.join(F.broadcast(counts), slot).select(
        F.col(slot).alias("_slot"), "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy(slot).orderBy(*order)))
    joined = numbered.join(F.broadcast(starts), F.col(slot) == F.col("_slot"))
    position = (F.col("_start") + F.col("_number") - 1).alias("position")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], "shard", position)
