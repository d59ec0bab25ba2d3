"""The dashboard's dated answers for every span of months, worked out from monthly counts.

A user picks a first and a last month; the table already holds the answer, so no choice needs a new
scan of the members. The members are counted once by month. Running sums over the months then give
the total of any span as the difference of two of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.operators.ranking import count_by
from memberlake.operators.reports import _in_period, consultant_counts_by_month, modality_counts_by_month, visit_month

SPAN = ["first_month", "last_month"]


def _span_totals(monthly: DataFrame, value: str, months: list[dt.date]) -> DataFrame:
    """Totals of each value over every span of months, where it occurs at all."""
    held = monthly.groupBy(value).agg(F.map_from_entries(F.collect_list(F.struct("visit_month", "total"))).alias("held"))
    all_months = F.array(*map(F.lit, months)).cast("array<date>")
    add = lambda sums, month: F.array_append(sums, F.element_at(sums, -1) + F.coalesce(F.try_element_at("held", month), F.lit(0)))
    sums = F.aggregate(all_months, F.array(F.lit(0).cast("bigint")), add)
    starts = held.select(value, sums.alias("sums"), F.posexplode(all_months).alias("i", "first_month"))
    spans = starts.select("*", F.posexplode(all_months).alias("j", "last_month")).where("i <= j")
    return spans.select(*SPAN, value, F.expr("sums[j + 1] - sums[i]").alias("total")).where("total > 0")


def _best(totals: DataFrame, value: str, names: list[str]) -> DataFrame:
    """The most frequent values of each span side by side, ties to the smallest text."""
    order = Window.partitionBy(*SPAN).orderBy(F.desc("total"), value)
    top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= len(names))
    pick = lambda place, c: F.max(F.when(F.col("place") == place, F.col(c)))
    columns = [pick(i, c).alias(n) for i, name in enumerate(names, 1) for c, n in ((value, name), ("total", f"{name}_total"))]
    return top.groupBy(*SPAN).agg(*columns)


def _answers(members: DataFrame, consultants: DataFrame, modalities: DataFrame) -> DataFrame:
    """Answers for all spans; ``members`` needs a column ``visit_month``, the others are counts."""
    per_month = count_by(members, "visit_month").withColumn("everyone", F.lit("all"))
    # At most one row for each month of the calendar.
    months = [row["visit_month"] for row in per_month.select("visit_month").distinct().orderBy("visit_month").collect()]
    spans = _span_totals(per_month, "everyone", months).select(*SPAN, F.col("total").alias("members"))
    top = _best(_span_totals(consultants, "consultant", months), "consultant", ["top_consultant"])
    activities = _best(_span_totals(modalities, "modality", months), "modality", ["top_modality", "second_modality"])
    # A span's first month holds a visit, hence its earliest one; null codes are the smallest.
    absent = members.groupBy(F.col("visit_month").alias("first_month")).agg(F.min(F.struct("last_visit_date", "member_id")).alias("a"))
    absent = absent.select("first_month", F.col("a.member_id").alias("absent_member"), F.col("a.last_visit_date").alias("absent_since"))
    joined = spans.join(top, SPAN, "left").join(activities, SPAN, "left").join(absent, "first_month")
    return joined.select(
        *SPAN, "members", "top_consultant", "top_consultant_total", "top_modality", "top_modality_total",
        "second_modality", "second_modality_total", "absent_member", "absent_since",
    )


def period_answers(members: DataFrame) -> DataFrame:
    """One row for each pair of months with visits: who and what led, and who was absent longest.

    Spans run from the first day of ``first_month`` to the end of ``last_month``. Members without a
    visit date are left out. Their number grows with the square of the months, not with the members.
    """
    dated = members.where(F.col("last_visit_date").isNotNull())
    return _answers(dated.withColumn("visit_month", visit_month()), consultant_counts_by_month(dated), modality_counts_by_month(dated))


def answers_between(members: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The same answers for one period from ``start`` to ``end``, both inclusive; none without visits.

    ``first_month`` and ``last_month`` are replaced by ``start_date`` and ``end_date``.
    """
    chosen = members.where(_in_period(F.col("last_visit_date"), start, end))
    # The whole period counts as a single month.
    whole = lambda rows, value: rows.groupBy(value).agg(F.sum("total").alias("total")).withColumn("visit_month", F.lit(start))
    found = _answers(
        chosen.withColumn("visit_month", F.lit(start)),
        whole(consultant_counts_by_month(chosen), "consultant"), whole(modality_counts_by_month(chosen), "modality"),
    )
    return found.withColumnsRenamed({"first_month": "start_date", "last_month": "end_date"}).withColumn("end_date", F.lit(end))
