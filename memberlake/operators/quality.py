"""Data-quality checks and reconciliations between source, warehouse, archive and serving.

All checks are aggregations or anti/semi joins on the member code. Keys are reduced
to their distinct non-null values before any join, so the join sides are as small
as the key sets, and Spark's adaptive execution may broadcast a side only after
measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from memberlake.functions.dates import parse_day_first_date, status_date_text
from memberlake.functions.text import normal_form
from memberlake.schema import PLACEHOLDER, RAW_COLUMNS, RAW_TEXT_COLUMNS


def distinct_keys(df: DataFrame, key: str = "member_id") -> DataFrame:
    """Distinct non-null values of ``key``."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def duplicate_keys(df: DataFrame, columns: Sequence[str], key: str = "member_id") -> DataFrame:
    """Non-null keys on two or more rows: ``rows`` and ``distinct_rows`` over ``columns``.

    Whole rows are counted first (nulls group together), so a hot key holding
    many exact repeats is collapsed by the partial aggregate before any shuffle.
    """
    per_row = df.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def key_quality(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS, key: str = "member_id") -> DataFrame:
    """One row: total rows, null-key rows, distinct keys, repeated keys and repeated rows."""
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_key_rows"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") >= 2), True)).alias("repeated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct"), F.lit(0)))
        .cast("bigint")
        .alias("repeated_rows"),
    )


def column_value_profile(df: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Per text column: rows, nulls, empty, placeholder, padded, distinct values and max length.

    The columns are unpivoted into ``(column_name, value)`` rows in one scan, then
    counted per distinct value before the per-column totals.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    padded = v.startswith(" ") | v.endswith(" ")
    totals = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == F.lit(""), F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        F.coalesce(F.sum(F.when(v == F.lit(PLACEHOLDER), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("placeholder"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).cast("bigint").alias("padded"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    # A column of an empty table has its row of zeros all the same.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    counts = [c for c in totals.columns if c not in ("column_name", "max_length")]
    return names.join(totals, "column_name", "left").fillna(0, subset=counts)


def token_inventory(df: DataFrame, column: str = "modality", separator: str = "+") -> DataFrame:
    """Untrimmed bundle parts with trimmed and normal forms and their occurrence counts."""
    bundles = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    tokens = (
        bundles.select(F.explode(F.split(F.col(column), "[" + separator + "]")).alias("token"), "n")
        .groupBy("token")
        .agg(F.sum("n").alias("rows"))
    )
    return tokens.select(
        "token", F.trim("token").alias("trimmed"), normal_form("token").alias("normal_form"), "rows"
    )


def name_variants(df: DataFrame, column: str = "consultant") -> DataFrame:
    """Stored values sharing a normal form with another stored value, with row counts."""
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    normalised = values.select(normal_form(column).alias("normal_form"), F.col(column).alias("variant"), "rows")
    # Distinct values are few per normal form, so one window pass replaces a self-join
    # and runs the Python normaliser once.
    per_form = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return normalised.withColumn("_values", per_form).where(F.col("_values") >= 2).drop("_values")


def _rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    # Null keys form one group, so null-key rows are counted in the same pass.
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def key_reconciliation(source: DataFrame, warehouse: DataFrame, key: str = "member_id") -> DataFrame:
    """One row comparing the distinct non-null keys of two tables, plus their null-key rows.

    Both tables are reduced to one row per key; a full outer join of the two (null
    keys never match) is then summed in a single aggregate.
    """
    s = _rows_per_key(source, key, "_s")
    w = _rows_per_key(warehouse, key, "_w")
    k = F.col(key)
    has_s, has_w = F.col("_s").isNotNull(), F.col("_w").isNotNull()
    return s.join(w, key, "full_outer").agg(
        F.count(F.when(k.isNotNull() & has_s, True)).alias("source_keys"),
        F.count(F.when(k.isNotNull() & has_w, True)).alias("warehouse_keys"),
        F.count(F.when(k.isNotNull() & has_s & has_w, True)).alias("both"),
        F.count(F.when(k.isNotNull() & has_s & ~has_w, True)).alias("source_only"),
        F.count(F.when(k.isNotNull() & has_w & ~has_s, True)).alias("warehouse_only"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_s"))), F.lit(0)).cast("bigint").alias("source_null_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_w"))), F.lit(0)).cast("bigint").alias("warehouse_null_rows"),
    )


def orphan_rows(warehouse: DataFrame, source: DataFrame, key: str = "member_id") -> DataFrame:
    """Rows of ``warehouse`` with a non-null key found nowhere in ``source``."""
    return warehouse.where(F.col(key).isNotNull()).join(distinct_keys(source, key), key, "left_anti")


def stale_members(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Members whose source shows a later visit than the insert-only warehouse holds."""
    src = (
        source.where(F.col("member_id").isNotNull())
        .select("member_id", parse_day_first_date(status_date_text("last_status")).alias("d"))
        .groupBy("member_id")
        .agg(F.max("d").alias("source_visit"))
    )
    wh = (
        warehouse.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.max("last_visit_date").alias("warehouse_visit"))
    )
    return (
        wh.join(src, "member_id")
        .where(F.col("source_visit") > F.col("warehouse_visit"))
        .select(
            "member_id",
            "warehouse_visit",
            "source_visit",
            F.datediff("source_visit", "warehouse_visit").alias("days_behind"),
        )
    )


def archive_serving_reconciliation(archive: DataFrame, serving: DataFrame, key: str = "member_id") -> DataFrame:
    """One row: archive and serving row counts, pending archive rows, served and serving-only keys.

    Pending rows are the backfill candidates: archive rows whose key is null or
    found in no serving row.
    """
    a = _rows_per_key(archive, key, "_a")
    s = _rows_per_key(serving, key, "_s")
    k = F.col(key)
    has_a, has_s = F.col("_a").isNotNull(), F.col("_s").isNotNull()
    return a.join(s, key, "full_outer").agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("archive_rows"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("serving_rows"),
        F.coalesce(F.sum(F.when(k.isNull() | ~has_s, F.col("_a"))), F.lit(0)).cast("bigint").alias("pending_rows"),
        F.count(F.when(k.isNotNull() & has_a & has_s, True)).alias("served_keys"),
        F.count(F.when(k.isNotNull() & has_s & ~has_a, True)).alias("serving_only_keys"),
    )
