"""What is known about each member over all tables: one current record, and the history of visits.

Both read the raw source, the file drops, the warehouse and the archive, and reduce each member's
rows on every partition before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlake.functions.dates import parse_day_first_date, status_date_text
from memberlake.operators.cleanse import cleanse_members
from memberlake.schema import CLEAN_COLUMNS, PLACEHOLDER, RAW_COLUMNS

KEY = "member_id"

# Columns in which the typed placeholder says nothing.
UNSTATED = ("consultant", "referral")


def _known(column: str) -> Column:
    value = F.col(column)
    return value.isNotNull() & (value != PLACEHOLDER) if column in UNSTATED else value.isNotNull()


def master_record(raw: list[DataFrame], clean: list[DataFrame]) -> DataFrame:
    """One row per member code, each column settled on its own.

    ``raw`` tables are cleansed first; invalid dates count as missing. The last visit is the latest
    in any table, with the latest time known for that day. Every other column takes its value from
    the row with the latest visit that has one, the smallest value of several. Each column's winner
    is the smallest pair of (how old, value), so one partial aggregate settles them all, and neither
    repeated rows nor their order matter. Rows without a member code are left out.
    """
    tables = [cleanse_members(t.select(*RAW_COLUMNS)) for t in raw] + [t.select(*CLEAN_COLUMNS) for t in clean]
    rows = reduce(DataFrame.unionByName, tables).where(F.col(KEY).isNotNull())
    age = F.coalesce(-F.unix_date("last_visit_date"), F.lit(2**31 - 1))
    visit = F.struct("last_visit_date", "last_visit_time")
    settled = [c for c in CLEAN_COLUMNS if c not in (KEY, "last_visit_date", "last_visit_time")]
    best = [F.min(F.when(_known(c), F.struct(age.alias("age"), F.col(c).alias("value")))).alias(c) for c in settled]
    found = rows.groupBy(KEY).agg(F.max(F.when(F.col("last_visit_date").isNotNull(), visit)).alias("visit"), *best)
    return found.select(KEY, *[F.col(f"{c}.value").alias(c) for c in settled], "visit.*").select(*CLEAN_COLUMNS)


def _visit_days(raw: list[DataFrame], clean: list[DataFrame]) -> DataFrame:
    """Member code and day of every known visit, as often as tables hold it."""
    visits = [t.select(KEY, parse_day_first_date(status_date_text("last_status")).alias("day")) for t in raw]
    visits += [t.select(KEY, F.col("last_visit_date").alias("day")) for t in clean]
    return reduce(DataFrame.unionByName, visits).where(F.col(KEY).isNotNull() & F.col("day").isNotNull())


def visit_history(raw: list[DataFrame], clean: list[DataFrame], min_days: int = 180) -> DataFrame:
    """Per member: number of known visit days, the first and last, and the gaps between them.

    ``longest_gap_days`` is null for a single day; ``returns`` counts gaps of at least ``min_days``
    days. A day counts once, however many rows and tables hold it. The set of days is built up on
    each partition and has at most one element for each day of the calendar.
    """
    days = _visit_days(raw, clean).groupBy(KEY).agg(F.array_sort(F.collect_set("day")).alias("days"))
    later = F.slice("days", 2, F.greatest(F.size("days") - 1, F.lit(0)))
    gaps = days.withColumn("gaps", F.zip_with(later, F.slice("days", 1, F.size(later)), lambda b, a: F.datediff(b, a)))
    return gaps.select(
        KEY,
        F.size("days").cast("bigint").alias("visits"),
        F.array_min("days").alias("first_visit"),
        F.array_max("days").alias("last_visit"),
        F.array_max("gaps").alias("longest_gap_days"),
        F.size(F.filter("gaps", lambda gap: gap >= min_days)).cast("bigint").alias("returns"),
    )


def retention_by_cohort(raw: list[DataFrame], clean: list[DataFrame]) -> DataFrame:
    """Members by month of their first visit, and how many of them came in each later month or after it.

    Every month with a visit of any member has a row from the cohort's own month on, also when nobody
    of the cohort is left. Members are counted by first and last month first; what is joined
    afterwards has at most one row for each pair of months of the calendar.
    """
    days = _visit_days(raw, clean)
    spans = days.groupBy(KEY).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    left = spans.groupBy(F.trunc("first", "month").alias("cohort_month"), F.trunc("last", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("leaving")
    )
    cohorts = left.groupBy("cohort_month").agg(F.sum("leaving").alias("members"))
    months = days.select(F.trunc("day", "month").alias("month")).distinct()
    rows = cohorts.join(months, F.col("month") >= F.col("cohort_month")).join(left, ["cohort_month", "month"], "left")
    onwards = Window.partitionBy("cohort_month").orderBy(F.col("month").desc())
    return rows.select("cohort_month", "month", "members", F.coalesce(F.sum("leaving").over(onwards), F.lit(0)).alias("remaining"))
