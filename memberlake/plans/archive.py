"""Reports over the whole archive (``member_archive``) and drop-arrival estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.operators import approx, reports
from memberlake.plans import defaults as d
from memberlake.plans.sql import age, parts
from memberlake.tables import read_table


def _archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "member_archive")


def consultant_ranking_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Members per consultant and calendar month of last visit."""
    return reports.consultant_counts_by_month(_archive(spark, tables))


CONSULTANT_RANKING_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month, consultant, count(*) AS total
FROM member_archive WHERE last_visit_date IS NOT NULL AND consultant IS NOT NULL GROUP BY 1, 2
"""


def top_consultant_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """The consultant with the most members in each month of last visit."""
    return reports.top_consultant_by_month(_archive(spark, tables))


TOP_CONSULTANT_BY_MONTH_SQL = f"""
SELECT visit_month, consultant, total FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_month ORDER BY total DESC, consultant) AS rn
  FROM ({CONSULTANT_RANKING_BY_MONTH_SQL})) WHERE rn = 1
"""


def modality_ranking_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Activity popularity per calendar month of last visit."""
    return reports.modality_counts_by_month(_archive(spark, tables))


MODALITY_RANKING_BY_MONTH_SQL = f"""
SELECT visit_month, modality, count(*) AS total FROM (
  SELECT CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month,
         unnest({parts('modality')}) AS modality
  FROM member_archive WHERE last_visit_date IS NOT NULL AND modality IS NOT NULL)
GROUP BY 1, 2
"""


def instructor_modality_load(spark: SparkSession, tables: str) -> DataFrame:
    """Members per instructor and activity."""
    return reports.instructor_modality_load(_archive(spark, tables))


INSTRUCTOR_MODALITY_LOAD_SQL = f"""
SELECT instructor, modality, count(*) AS members FROM (
  SELECT instructor, unnest(list_distinct({parts('modality')})) AS modality
  FROM member_archive WHERE instructor IS NOT NULL AND modality IS NOT NULL)
GROUP BY 1, 2
"""


def modality_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """How often two different activities are listed in one bundle."""
    return reports.modality_cooccurrence(_archive(spark, tables))


MODALITY_COOCCURRENCE_SQL = f"""
WITH p AS (
  SELECT row_number() OVER () AS rid, unnest(list_distinct({parts('modality')})) AS part
  FROM member_archive WHERE modality IS NOT NULL)
SELECT a.part AS activity_a, b.part AS activity_b, count(*) AS rows
FROM p a JOIN p b ON a.rid = b.rid AND a.part < b.part
GROUP BY 1, 2
"""


def consultant_lapse_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per consultant, the share of archive rows lapsed at least 180 days."""
    return reports.consultant_lapse_rate(_archive(spark, tables), d.LAPSE_AS_OF, d.LAPSE_MIN_DAYS)


CONSULTANT_LAPSE_RATE_SQL = f"""
SELECT consultant, count(*) AS members,
       count(*) FILTER (WHERE datediff('day', last_visit_date, DATE '{d.LAPSE_AS_OF}') >= {d.LAPSE_MIN_DAYS}) AS lapsed,
       lapsed / members AS lapse_rate
FROM member_archive WHERE consultant IS NOT NULL AND last_visit_date IS NOT NULL GROUP BY consultant
"""


def referral_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Members per referral channel and month of last visit, to follow how channels perform over time."""
    return reports.referral_counts_by_month(_archive(spark, tables))


REFERRAL_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month,
       CASE WHEN referral = '-' THEN 'NÃO INFORMADO' ELSE referral END AS referral, count(*) AS total
FROM member_archive WHERE last_visit_date IS NOT NULL AND referral IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_members_by_consultant(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct members per consultant (within 5%)."""
    return approx.approx_distinct_by(_archive(spark, tables), "consultant")


APPROX_DISTINCT_MEMBERS_BY_CONSULTANT_SQL = """
SELECT consultant, CAST(count(DISTINCT member_id) AS DOUBLE) AS estimated_members
FROM member_archive WHERE consultant IS NOT NULL GROUP BY consultant
"""


def approx_distinct_members_by_drop_month(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct members arriving in file drops per calendar month (within 5%)."""
    return approx.approx_distinct_members_by_arrival_month(read_table(spark, tables, "member_drops"))


APPROX_DISTINCT_MEMBERS_BY_DROP_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', arrived_at)) AS DATE) AS arrival_month,
       CAST(count(DISTINCT member_id) AS DOUBLE) AS estimated_members
FROM member_drops GROUP BY 1
"""


def approx_age_quantiles_by_modality(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate age quartiles per activity."""
    return approx.approx_age_quartiles_by_modality(_archive(spark, tables), d.AUDIT_AS_OF)


def approx_absence_median_by_consultant(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median days since the last visit per consultant."""
    return approx.approx_absence_median_by_consultant(_archive(spark, tables), d.AUDIT_AS_OF)


AGE_ROWS_BY_MODALITY_SQL = f"""
SELECT unnest(list_distinct({parts('modality')})) AS modality, {age('birth_date', d.AUDIT_AS_OF)} AS age
FROM member_archive WHERE modality IS NOT NULL
"""
