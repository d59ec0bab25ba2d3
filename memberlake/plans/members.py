"""Jobs over all tables that know a member, and the plan for members without an instructor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.operators import assign, histories
from memberlake.plans.source import read_source, read_warehouse
from memberlake.plans.sql import CLEANSE_SELECT, dmy_date, status_date
from memberlake.tables import read_table


def member_master_record(spark: SparkSession, tables: str) -> DataFrame:
    """One current record per member, filled in from every table that knows the member."""
    raw = [read_source(spark, tables), read_table(spark, tables, "member_drops")]
    return histories.master_record(raw, [read_warehouse(spark, tables), read_table(spark, tables, "member_archive")])


_VALUES = {
    "birth_date": "birth_date IS NOT NULL",
    "sex": "sex IS NOT NULL",
    "consultant": "consultant <> '-'",
    "instructor": "instructor IS NOT NULL",
    "modality": "modality IS NOT NULL",
    "referral": "referral <> '-'",
}
_CLEAN = "member_id, birth_date, sex, consultant, instructor, modality, referral, last_visit_date, last_visit_time"


def _latest(column: str, known: str) -> str:
    return f"""(SELECT {column} FROM rows r WHERE r.member_id = m.member_id AND {known}
        ORDER BY last_visit_date DESC NULLS LAST, {column} LIMIT 1) AS {column}"""


MEMBER_MASTER_RECORD_SQL = f"""
WITH rows AS (
  SELECT {CLEANSE_SELECT} FROM member_source UNION ALL SELECT {CLEANSE_SELECT} FROM member_drops
  UNION ALL SELECT {_CLEAN} FROM warehouse_members UNION ALL SELECT {_CLEAN} FROM member_archive)
SELECT member_id, {", ".join(_latest(c, known) for c, known in _VALUES.items())},
  (SELECT max(last_visit_date) FROM rows r WHERE r.member_id = m.member_id) AS last_visit_date,
  (SELECT last_visit_time FROM rows r WHERE r.member_id = m.member_id AND last_visit_date IS NOT NULL
   ORDER BY last_visit_date DESC, last_visit_time DESC NULLS LAST LIMIT 1) AS last_visit_time
FROM (SELECT DISTINCT member_id FROM rows WHERE member_id IS NOT NULL) m
"""


def member_visit_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each member's known visits across all tables, with long absences and returns after half a year."""
    raw = [read_source(spark, tables), read_table(spark, tables, "member_drops")]
    return histories.visit_history(raw, [read_warehouse(spark, tables), read_table(spark, tables, "member_archive")], 180)


_STATUS_DAY = dmy_date(status_date("last_status"))
_DAYS = f"""days AS (
  SELECT DISTINCT member_id, day FROM (
    SELECT member_id, {_STATUS_DAY} AS day FROM member_source UNION ALL SELECT member_id, {_STATUS_DAY} FROM member_drops
    UNION ALL SELECT member_id, last_visit_date FROM warehouse_members
    UNION ALL SELECT member_id, last_visit_date FROM member_archive)
  WHERE member_id IS NOT NULL AND day IS NOT NULL)"""
MEMBER_VISIT_HISTORY_SQL = f"""
WITH {_DAYS}, gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY member_id ORDER BY day) AS gap FROM days)
SELECT member_id, count(*) AS visits, min(day) AS first_visit, max(day) AS last_visit,
  max(gap)::INTEGER AS longest_gap_days, count(*) FILTER (gap >= 180) AS returns
FROM gaps GROUP BY member_id
"""


def retention_by_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Per month of first known visit, how many members were still seen in each later month."""
    raw = [read_source(spark, tables), read_table(spark, tables, "member_drops")]
    return histories.retention_by_cohort(raw, [read_warehouse(spark, tables), read_table(spark, tables, "member_archive")])


RETENTION_BY_COHORT_SQL = f"""
WITH {_DAYS}, spans AS (
  SELECT date_trunc('month', min(day))::DATE AS cohort_month, date_trunc('month', max(day))::DATE AS last_month
  FROM days GROUP BY member_id)
SELECT cohort_month, month, (SELECT count(*) FROM spans s WHERE s.cohort_month = c.cohort_month) AS members,
  (SELECT count(*) FROM spans s WHERE s.cohort_month = c.cohort_month AND s.last_month >= month) AS remaining
FROM (SELECT DISTINCT cohort_month FROM spans) c
JOIN (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM days) ON month >= cohort_month
"""


def instructor_balance_plan(spark: SparkSession, tables: str) -> DataFrame:
    """A proposed instructor for every archive row without one, with loads kept even."""
    return assign.balance_instructors(read_table(spark, tables, "member_archive"))
