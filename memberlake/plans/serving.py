"""Dashboard reports over the serving table (``serving_members``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.operators import periods, reports
from memberlake.plans import defaults as d
from memberlake.plans.sql import age, parts
from memberlake.tables import read_table

_PERIOD = f"last_visit_date BETWEEN DATE '{d.PERIOD_START}' AND DATE '{d.PERIOD_END}'"


def _serving(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "serving_members")


def members_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Every served member with whole-year age as of the audit day."""
    return reports.with_age(_serving(spark, tables), d.AUDIT_AS_OF)


MEMBERS_ENRICHED_SQL = f"SELECT *, {age('birth_date', d.AUDIT_AS_OF)} AS age FROM serving_members"


def visit_date_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct last-visit dates of served members."""
    return reports.visit_date_domain(_serving(spark, tables))


VISIT_DATE_DOMAIN_SQL = (
    "SELECT DISTINCT last_visit_date AS visit_date FROM serving_members WHERE last_visit_date IS NOT NULL"
)


def period_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest and latest last-visit dates, the default report period."""
    return reports.period_bounds(_serving(spark, tables))


PERIOD_BOUNDS_SQL = (
    "SELECT min(last_visit_date) AS first_visit, max(last_visit_date) AS last_visit FROM serving_members"
)


def longest_absent_member(spark: SparkSession, tables: str) -> DataFrame:
    """The served member absent longest among those last seen on or after the start date."""
    return reports.longest_absent(_serving(spark, tables), d.ABSENT_SINCE, 1).select(
        "member_id", "last_visit_date"
    )


LONGEST_ABSENT_MEMBER_SQL = f"""
SELECT member_id, last_visit_date FROM serving_members
WHERE last_visit_date >= DATE '{d.ABSENT_SINCE}'
ORDER BY last_visit_date ASC, member_id ASC NULLS FIRST LIMIT 1
"""


def longest_absent_members_top(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 served members absent longest since the start date, ranked."""
    return reports.longest_absent(_serving(spark, tables), d.ABSENT_SINCE, d.ABSENT_TOP_K).select(
        "position", "member_id", "last_visit_date"
    )


LONGEST_ABSENT_MEMBERS_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_visit_date, member_id NULLS FIRST) AS INT) AS position,
       member_id, last_visit_date
FROM serving_members WHERE last_visit_date >= DATE '{d.ABSENT_SINCE}'
ORDER BY last_visit_date, member_id NULLS FIRST LIMIT {d.ABSENT_TOP_K}
"""


def consultant_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Members per consultant last seen in the report period, ranked."""
    return reports.consultant_ranking(_serving(spark, tables), d.PERIOD_START, d.PERIOD_END).select(
        "consultant", "total", "position"
    )


CONSULTANT_RANKING_SQL = f"""
SELECT consultant, count(*) AS total,
       CAST(row_number() OVER (ORDER BY count(*) DESC, consultant) AS INT) AS position
FROM serving_members WHERE {_PERIOD} AND consultant IS NOT NULL GROUP BY consultant
"""


def top_consultant(spark: SparkSession, tables: str) -> DataFrame:
    """The consultant with the most members last seen in the report period."""
    return reports.top_consultant(_serving(spark, tables), d.PERIOD_START, d.PERIOD_END).select(
        "consultant", "total"
    )


TOP_CONSULTANT_SQL = f"""
SELECT consultant, count(*) AS total FROM serving_members
WHERE {_PERIOD} AND consultant IS NOT NULL GROUP BY consultant ORDER BY total DESC, consultant LIMIT 1
"""


def instructor_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Members per instructor, no-instructor placeholder included, ranked."""
    return reports.instructor_ranking(_serving(spark, tables)).select("instructor", "total", "position")


INSTRUCTOR_RANKING_SQL = """
SELECT instructor, count(*) AS total,
       CAST(row_number() OVER (ORDER BY count(*) DESC, instructor) AS INT) AS position
FROM serving_members WHERE instructor IS NOT NULL GROUP BY instructor
"""


def top_instructor(spark: SparkSession, tables: str) -> DataFrame:
    """The real instructor with the most served members."""
    return reports.top_instructor(_serving(spark, tables)).select("instructor", "total")


TOP_INSTRUCTOR_SQL = """
SELECT instructor, count(*) AS total FROM serving_members
WHERE instructor IS NOT NULL AND instructor <> 'SEM PROFESSOR'
GROUP BY instructor ORDER BY total DESC, instructor LIMIT 1
"""


def instructor_second_place(spark: SparkSession, tables: str) -> DataFrame:
    """The second row of the instructor ranking, whatever it holds."""
    return reports.instructor_second_place(_serving(spark, tables)).select("instructor", "total")


INSTRUCTOR_SECOND_PLACE_SQL = """
SELECT instructor, count(*) AS total FROM serving_members
WHERE instructor IS NOT NULL GROUP BY instructor ORDER BY total DESC, instructor LIMIT 1 OFFSET 1
"""


def modality_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Activity popularity among members last seen in the report period, ranked."""
    return reports.modality_ranking(_serving(spark, tables), d.PERIOD_START, d.PERIOD_END).select(
        "modality", "total", "position"
    )


_MODALITY_TOTALS = f"""
SELECT part AS modality, count(*) AS total
FROM (SELECT unnest({parts('modality')}) AS part FROM serving_members
      WHERE {_PERIOD} AND modality IS NOT NULL)
GROUP BY part
"""

MODALITY_RANKING_SQL = f"""
SELECT modality, total, CAST(row_number() OVER (ORDER BY total DESC, modality) AS INT) AS position
FROM ({_MODALITY_TOTALS})
"""


def top_modalities(spark: SparkSession, tables: str) -> DataFrame:
    """The two most popular activities in the report period."""
    return reports.top_modalities(_serving(spark, tables), d.PERIOD_START, d.PERIOD_END, 2)


TOP_MODALITIES_SQL = f"""
SELECT position, modality, total FROM ({MODALITY_RANKING_SQL}) WHERE position <= 2
"""


def referral_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Members per referral channel, not-stated placeholder relabelled."""
    return reports.referral_breakdown(_serving(spark, tables)).select("referral", "total", "position")


REFERRAL_BREAKDOWN_SQL = """
SELECT referral, count(*) AS total,
       CAST(row_number() OVER (ORDER BY count(*) DESC, referral) AS INT) AS position
FROM (SELECT CASE WHEN referral = '-' THEN 'NÃO INFORMADO' ELSE referral END AS referral
      FROM serving_members WHERE referral IS NOT NULL)
GROUP BY referral
"""


def age_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Served members per whole-year age as of the audit day."""
    return reports.age_distribution(_serving(spark, tables), d.AUDIT_AS_OF)


AGE_DISTRIBUTION_SQL = f"""
SELECT {age('birth_date', d.AUDIT_AS_OF)} AS age, count(*) AS members FROM serving_members GROUP BY 1
"""


def lapsed_members(spark: SparkSession, tables: str) -> DataFrame:
    """Served members last seen at least 180 days before the lapse reference day."""
    return reports.lapsed_members(_serving(spark, tables), d.LAPSE_AS_OF, d.LAPSE_MIN_DAYS)


LAPSED_MEMBERS_SQL = f"""
SELECT member_id, last_visit_date,
       CAST(datediff('day', last_visit_date, DATE '{d.LAPSE_AS_OF}') AS INT) AS days_absent
FROM serving_members
WHERE last_visit_date IS NOT NULL
  AND datediff('day', last_visit_date, DATE '{d.LAPSE_AS_OF}') >= {d.LAPSE_MIN_DAYS}
"""


def modality_age_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Age range and mean age per activity among served members."""
    return reports.modality_age_profile(_serving(spark, tables), d.AUDIT_AS_OF)


MODALITY_AGE_PROFILE_SQL = f"""
SELECT modality, count(*) AS rows, count(age) AS aged_rows,
       min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age
FROM (SELECT unnest(list_distinct({parts('modality')})) AS modality,
             {age('birth_date', d.AUDIT_AS_OF)} AS age
      FROM serving_members WHERE modality IS NOT NULL)
GROUP BY modality
"""


def visit_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Served members per hour of day of their last visit, to plan front-desk and instructor shifts."""
    return reports.visit_hour_profile(_serving(spark, tables))


VISIT_HOUR_PROFILE_SQL = """
SELECT CAST(hour(last_visit_time) AS INT) AS visit_hour, count(*) AS members FROM serving_members GROUP BY 1
"""


def dashboard_period_answers(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard's dated answers for every span of months that a user can pick."""
    return periods.period_answers(_serving(spark, tables))


def _top_of_span(source: str, value: str, place: int) -> str:
    return f"""(SELECT {{}} FROM (
        SELECT {value}, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {value}) AS place
        FROM {source} r WHERE r.month BETWEEN a.month AND b.month GROUP BY {value}) WHERE place = {place})"""


def _top_columns(name: str, source: str, value: str, place: int) -> str:
    top = _top_of_span(source, value, place)
    return f"{top.format(value)} AS {name}, {top.format('n')} AS {name}_total"


DASHBOARD_PERIOD_ANSWERS_SQL = f"""
WITH visits AS (
  SELECT *, CAST(date_trunc('month', last_visit_date) AS DATE) AS month FROM serving_members WHERE last_visit_date IS NOT NULL
), consultants AS (SELECT month, consultant FROM visits WHERE consultant IS NOT NULL),
activities AS (SELECT month, unnest({parts('modality')}) AS activity FROM visits WHERE modality IS NOT NULL),
months AS (SELECT DISTINCT month FROM visits)
SELECT a.month AS first_month, b.month AS last_month,
  (SELECT count(*) FROM visits r WHERE r.month BETWEEN a.month AND b.month) AS members,
  {_top_columns('top_consultant', 'consultants', 'consultant', 1)},
  {_top_columns('top_modality', 'activities', 'activity', 1)},
  {_top_columns('second_modality', 'activities', 'activity', 2)},
  (SELECT member_id FROM visits r WHERE r.month BETWEEN a.month AND b.month
   ORDER BY last_visit_date, member_id NULLS FIRST LIMIT 1) AS absent_member,
  (SELECT min(last_visit_date) FROM visits r WHERE r.month BETWEEN a.month AND b.month) AS absent_since
FROM months a JOIN months b ON a.month <= b.month
"""
