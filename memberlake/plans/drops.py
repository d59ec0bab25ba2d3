"""Batch views over the daily file drops (``member_drops``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.functions.dates import parse_day_first_date, status_date_text
from memberlake.operators.approx import utc_date
from memberlake.plans.sql import dmy_date, status_date
from memberlake.schema import RAW_COLUMNS
from memberlake.tables import read_table


def distinct_drop_rows(drops: DataFrame) -> DataFrame:
    """Each distinct raw record once, with its first arrival, that copy's file and its copy count.

    ``min(struct(arrived_at, drop_file))`` picks the earliest copy, smallest file name
    on a tie, as a partial aggregate.
    """
    return (
        drops.groupBy(*RAW_COLUMNS)
        .agg(
            F.min(F.struct("arrived_at", "drop_file")).alias("_first"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            *RAW_COLUMNS,
            F.col("_first.arrived_at").alias("first_arrived_at"),
            F.col("_first.drop_file").alias("first_drop_file"),
            "copies",
        )
    )


def lateness_profile(drops: DataFrame) -> DataFrame:
    """Per drop file: arrival, rows, dated rows and the range of visit lag in days."""
    visit = parse_day_first_date(status_date_text("last_status"))
    lag = F.datediff(utc_date("arrived_at"), visit)
    return drops.groupBy("drop_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(visit).alias("dated_rows"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def stream_distinct_drop_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Overlapping drop files collapsed to distinct raw records."""
    return distinct_drop_rows(read_table(spark, tables, "member_drops"))


STREAM_DISTINCT_DROP_ROWS_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)}, min(arrived_at) AS first_arrived_at,
       arg_min(drop_file, (arrived_at, drop_file)) AS first_drop_file, count(*) AS copies
FROM member_drops GROUP BY ALL
"""


def drop_lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How far the visits of each drop file lag behind its arrival."""
    return lateness_profile(read_table(spark, tables, "member_drops"))


DROP_LATENESS_PROFILE_SQL = f"""
SELECT drop_file, min(arrived_at) AS arrived_at, count(*) AS rows, count(v) AS dated_rows,
       CAST(min(lag) AS INT) AS min_lag_days, CAST(max(lag) AS INT) AS max_lag_days
FROM (SELECT drop_file, arrived_at, {dmy_date(status_date('last_status'))} AS v,
             datediff('day', {dmy_date(status_date('last_status'))},
                      CAST(timezone('UTC', arrived_at) AS DATE)) AS lag
      FROM member_drops)
GROUP BY drop_file
"""
