"""Dashboard reports over cleansed member rows.

Every report is a lazy DataFrame: filters reach the Parquet scan, counts are
partially aggregated before the shuffle, and rankings stay distributed
(see ``memberlake.operators.ranking``). Date bounds are inclusive; leaving one out
means no bound on that side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlake.functions.dates import age_years, as_date, coerced_date
from memberlake.functions.text import bundle_parts, distinct_bundle_parts, recode
from memberlake.operators.ranking import (
    best_per_group,
    count_by,
    ranked_counts,
    top_counts,
    with_row_number,
)
from memberlake.schema import NO_INSTRUCTOR, REFERRAL_RECODES

DateLike = dt.date | str | None


def _in_period(d: Column, start: DateLike, end: DateLike) -> Column:
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= as_date(start))
    if end is not None:
        cond = cond & (d <= as_date(end))
    return cond


def with_age(members: DataFrame, as_of: DateLike, name: str = "age") -> DataFrame:
    """Members plus whole-year age as of ``as_of`` (the dashboard's reporting view)."""
    birth = coerced_date(members, "birth_date")
    return members.withColumn(name, age_years(birth, as_of if as_of else F.current_date()))


def visit_month(c: str = "last_visit_date") -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(c), "month")


def visit_date_domain(members: DataFrame) -> DataFrame:
    """Distinct non-null last-visit dates, the choice of report dates."""
    return (
        members.where(F.col("last_visit_date").isNotNull())
        .select(F.col("last_visit_date").alias("visit_date"))
        .distinct()
    )


def period_bounds(members: DataFrame) -> DataFrame:
    """One row with the earliest and latest non-null last-visit dates."""
    return members.agg(
        F.min("last_visit_date").alias("first_visit"), F.max("last_visit_date").alias("last_visit")
    )


def longest_absent(members: DataFrame, since: DateLike = None, k: int = 1) -> DataFrame:
    """The ``k`` rows last seen earliest on or after ``since``, with ``position``.

    Ties on the date go to the smallest member code, null codes first.
    """
    rows = members.where(_in_period(F.col("last_visit_date"), since, None))
    top = rows.orderBy(
        F.col("last_visit_date").asc(), F.col("member_id").asc_nulls_first()
    ).limit(k).select("member_id", "last_visit_date")
    # At most k rows remain, so a plain window is safe here.
    w = Window.orderBy(F.col("last_visit_date").asc(), F.col("member_id").asc_nulls_first())
    return top.withColumn("position", F.row_number().over(w))


def consultant_counts(members: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows per non-null consultant among members last seen in the period."""
    rows = members.where(_in_period(F.col("last_visit_date"), start, end))
    return count_by(rows, "consultant")


def consultant_ranking(members: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return ranked_counts(consultant_counts(members, start, end), "consultant")


def top_consultant(members: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return top_counts(consultant_counts(members, start, end), "consultant", 1)


def instructor_counts(members: DataFrame) -> DataFrame:
    return count_by(members, "instructor")


def instructor_ranking(members: DataFrame) -> DataFrame:
    return ranked_counts(instructor_counts(members), "instructor")


def top_instructor(members: DataFrame, placeholder: str = NO_INSTRUCTOR) -> DataFrame:
    """The real instructor with the most members; the no-instructor value is excluded by value."""
    counts = instructor_counts(members).where(F.col("instructor") != F.lit(placeholder))
    return top_counts(counts, "instructor", 1)


def instructor_second_place(members: DataFrame) -> DataFrame:
    """The literal second row of the instructor ranking, whatever it holds."""
    return top_counts(instructor_counts(members), "instructor", 1, offset=1)


def modality_counts(members: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Occurrences of each trimmed activity among members last seen in the period.

    Bundles are counted first (a handful of distinct texts), then split: the
    explode runs on the aggregated rows, not on every member.
    """
    rows = members.where(_in_period(F.col("last_visit_date"), start, end))
    bundles = count_by(rows, "modality", "n")
    return (
        bundles.select(F.explode(bundle_parts("modality")).alias("modality"), "n")
        .groupBy("modality")
        .agg(F.sum("n").alias("total"))
    )


def modality_ranking(members: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return ranked_counts(modality_counts(members, start, end), "modality")


def top_modalities(members: DataFrame, start: DateLike = None, end: DateLike = None, k: int = 2) -> DataFrame:
    # At most k rows remain, so a plain window is safe here.
    top = top_counts(modality_counts(members, start, end), "modality", k)
    w = Window.orderBy(F.col("total").desc(), F.col("modality").asc())
    return top.select(F.row_number().over(w).alias("position"), "modality", "total")


def referral_breakdown(members: DataFrame, recodes=REFERRAL_RECODES) -> DataFrame:
    """Rows per referral channel with the placeholder relabelled; nulls left out."""
    relabelled = members.select(recode("referral", recodes).alias("referral"))
    return ranked_counts(count_by(relabelled, "referral"), "referral")


def age_distribution(members: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows per whole-year age; null birth dates form one null-age row."""
    return (
        members.select(age_years("birth_date", as_of).alias("age"))
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def lapsed_members(members: DataFrame, as_of: DateLike, min_days: int = 180) -> DataFrame:
    """Rows whose last visit lies at least ``min_days`` days before ``as_of``."""
    days = F.datediff(as_date(as_of), F.col("last_visit_date"))
    return (
        members.where(F.col("last_visit_date").isNotNull())
        .select("member_id", "last_visit_date", days.alias("days_absent"))
        .where(F.col("days_absent") >= min_days)
    )


def consultant_lapse_rate(members: DataFrame, as_of: DateLike, min_days: int = 180) -> DataFrame:
    """Per consultant: rows, rows lapsed at least ``min_days`` days, and their share."""
    days = F.datediff(as_date(as_of), F.col("last_visit_date"))
    return (
        members.where(F.col("consultant").isNotNull() & F.col("last_visit_date").isNotNull())
        .groupBy("consultant")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(days >= min_days, True)).alias("lapsed"),
        )
        .withColumn("lapse_rate", F.col("lapsed") / F.col("members"))
    )


def consultant_counts_by_month(members: DataFrame) -> DataFrame:
    """Rows per visit month and non-null consultant."""
    rows = members.where(F.col("last_visit_date").isNotNull()).select(
        visit_month().alias("visit_month"), "consultant"
    )
    return count_by(rows, ["visit_month", "consultant"])


def top_consultant_by_month(members: DataFrame) -> DataFrame:
    return best_per_group(consultant_counts_by_month(members), "visit_month", "consultant")


def modality_counts_by_month(members: DataFrame) -> DataFrame:
    """Occurrences of each trimmed activity per visit month (bundles counted first)."""
    rows = members.where(F.col("last_visit_date").isNotNull()).select(
        visit_month().alias("visit_month"), "modality"
    )
    bundles = count_by(rows, ["visit_month", "modality"], "n")
    return (
        bundles.select("visit_month", F.explode(bundle_parts("modality")).alias("modality"), "n")
        .groupBy("visit_month", "modality")
        .agg(F.sum("n").alias("total"))
    )


def visit_hour_profile(members: DataFrame) -> DataFrame:
    """Rows per hour of day (0-23) of the last visit; rows without a time form one null-hour row."""
    return (
        members.select(F.hour("last_visit_time").alias("visit_hour"))
        .groupBy("visit_hour")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def referral_counts_by_month(members: DataFrame, recodes=REFERRAL_RECODES) -> DataFrame:
    """Rows per visit month and referral channel, the placeholder relabelled; nulls left out."""
    rows = members.where(F.col("last_visit_date").isNotNull()).select(
        visit_month().alias("visit_month"), recode("referral", recodes).alias("referral")
    )
    return count_by(rows, ["visit_month", "referral"])


def instructor_modality_load(members: DataFrame) -> DataFrame:
    """Rows per instructor and activity; an activity listed twice in a row counts once."""
    bundles = count_by(members, ["instructor", "modality"], "n")
    return (
        bundles.select("instructor", F.explode(distinct_bundle_parts("modality")).alias("modality"), "n")
        .groupBy("instructor", "modality")
        .agg(F.sum("n").alias("members"))
    )


def _pairs(parts: Column) -> Column:
    # All (a, b) with a < b from a sorted array of distinct parts; bundles are short.
    return F.flatten(
        F.transform(
            parts,
            lambda x, i: F.transform(
                F.slice(parts, i + 2, F.greatest(F.size(parts) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("activity_a"), y.alias("activity_b")),
            ),
        )
    )


def modality_cooccurrence(members: DataFrame) -> DataFrame:
    """Rows listing each unordered pair of different activities together."""
    bundles = count_by(members, "modality", "n").select(
        F.array_sort(distinct_bundle_parts("modality")).alias("parts"), "n"
    )
    pairs = bundles.where(F.size("parts") >= 2).select(F.explode(_pairs(F.col("parts"))).alias("p"), "n")
    return pairs.groupBy(
        F.col("p.activity_a").alias("activity_a"), F.col("p.activity_b").alias("activity_b")
    ).agg(F.sum("n").alias("rows"))


def modality_age_profile(members: DataFrame, as_of: DateLike) -> DataFrame:
    """Per activity: rows listing it, rows with an age, and min, max and mean age."""
    aged = members.where(F.col("modality").isNotNull()).select(
        "modality", age_years("birth_date", as_of).alias("age")
    )
    cells = aged.groupBy("modality", "age").agg(F.count(F.lit(1)).alias("n"))
    exploded = cells.select(F.explode(distinct_bundle_parts("modality")).alias("modality"), "age", "n")
    return exploded.groupBy("modality").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("age").isNotNull(), F.col("n"))), F.lit(0)).alias("aged_rows"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        (F.sum(F.col("age") * F.col("n")) / F.sum(F.when(F.col("age").isNotNull(), F.col("n")))).alias(
            "mean_age"
        ),
    )


__all__ = [
    "with_age",
    "visit_month",
    "visit_date_domain",
    "period_bounds",
    "longest_absent",
    "consultant_counts",
    "consultant_ranking",
    "top_consultant",
    "instructor_ranking",
    "top_instructor",
    "instructor_second_place",
    "modality_counts",
    "modality_ranking",
    "top_modalities",
    "referral_breakdown",
    "age_distribution",
    "lapsed_members",
    "consultant_lapse_rate",
    "consultant_counts_by_month",
    "top_consultant_by_month",
    "modality_counts_by_month",
    "instructor_modality_load",
    "modality_cooccurrence",
    "modality_age_profile",
    "with_row_number",
    "visit_hour_profile",
    "referral_counts_by_month",
]
