"""Counting and ranking helpers that stay distributed.

A ranking numbers rows by a global order. A window without ``partitionBy`` would
move every row into one task, so ``with_row_number`` numbers rows after a range-
partitioned sort instead: each partition is counted, the per-partition offsets
(one row per partition, a proven size bound) are broadcast, and every row adds its
offset to its position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlake.tables import freeze


def count_by(df: DataFrame, keys: Sequence[str] | str, total: str = "total") -> DataFrame:
    """Row count per non-null key value (nulls are left out, like pandas' groupby count)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(total))


def with_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "position", as_type: str = "int"
) -> DataFrame:
    """Add a 1-based row number by ``order`` without funnelling rows into one task.

    ``as_type`` is the number's type: ``int`` for rankings of groups, ``bigint`` where
    the numbered rows are member rows, which can outgrow ``int``.

    The sorted, tagged rows are written once (``freeze``) so both passes see the same order.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = freeze(sorted_rows, "ranked")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast(as_type))
        .drop("_part", "_mid", "_offset")
    )


def ranked_counts(counts: DataFrame, key: str, total: str = "total", name: str = "position") -> DataFrame:
    """Number count rows by ``total`` descending, then ``key`` ascending (code point order)."""
    return with_row_number(counts, [F.col(total).desc(), F.col(key).asc()], name)


def top_counts(counts: DataFrame, key: str, k: int, offset: int = 0, total: str = "total") -> DataFrame:
    """The rows at positions ``offset + 1 .. offset + k`` of ``ranked_counts``, as a top-k.

    ``orderBy().limit()`` plans as a distributed top-k (``TakeOrderedAndProject``),
    so only ``offset + k`` rows per partition travel.
    """
    ordered = counts.orderBy(F.col(total).desc(), F.col(key).asc())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(k)


def best_per_group(counts: DataFrame, group: str, key: str, total: str = "total") -> DataFrame:
    """Per ``group``, the ``key`` with the highest ``total``, ties to the smallest key.

    ``min(struct(-total, key))`` is an ordinary partial aggregate, so a group with
    many keys never has to sit in one task.
    """
    best = counts.groupBy(group).agg(
        F.min(F.struct((-F.col(total)).alias("neg"), F.col(key).alias("k"))).alias("_best")
    )
    return best.select(
        group, F.col("_best.k").alias(key), (-F.col("_best.neg")).alias(total)
    )


def with_running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the inclusive running sum of ``value`` in ``order``, without a single-task window.

    Each range partition sums its own rows (a window over one partition, which the
    sort keeps balanced); per-partition totals become broadcast offsets.
    """
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )
    tagged = freeze(tagged, "running")
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.sum(value).over(
        Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local)
        .drop("_part", "_mid", "_offset")
    )
