"""Approximate aggregates: distinct members and age or absence quantiles.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a mergeable
quantile summary) are partial aggregates with a fixed-size state, so a group holding
a third of all rows costs one small sketch per partition, not one large task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.functions.dates import age_years, as_date
from memberlake.functions.text import distinct_bundle_parts

# Relative standard deviation of the distinct-count sketch (1%, well inside 5%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_by(df: DataFrame, group, of: str = "member_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ``of`` per non-null ``group`` value, as ``estimated_members``."""
    return (
        df.where(F.col(group).isNotNull() if isinstance(group, str) else F.lit(True))
        .groupBy(group)
        .agg(F.approx_count_distinct(of, rsd).cast("double").alias("estimated_members"))
    )


def utc_date(ts: str) -> F.Column:
    """Calendar date of a TIMESTAMP in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def approx_distinct_members_by_arrival_month(drops: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct members per calendar month (UTC) of file arrival."""
    months = drops.select(F.trunc(utc_date("arrived_at"), "month").alias("arrival_month"), "member_id")
    return months.groupBy("arrival_month").agg(
        F.approx_count_distinct("member_id", rsd).cast("double").alias("estimated_members")
    )


def approx_age_quartiles_by_modality(
    members: DataFrame, as_of: dt.date | str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per activity: rows with an age, and approximate 25th, 50th and 75th age percentiles."""
    aged = members.select(
        F.explode(distinct_bundle_parts("modality")).alias("modality"),
        age_years("birth_date", as_of).alias("age"),
    ).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return aged.groupBy("modality").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "modality",
        "n",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def approx_absence_median_by_consultant(
    members: DataFrame, as_of: dt.date | str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per consultant: dated rows and the approximate median days since the last visit."""
    days = F.datediff(as_date(as_of), F.col("last_visit_date"))
    rows = members.where(F.col("consultant").isNotNull() & F.col("last_visit_date").isNotNull())
    return rows.groupBy("consultant").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(days, 0.5, accuracy).cast("int").alias("median_days_absent"),
    )
