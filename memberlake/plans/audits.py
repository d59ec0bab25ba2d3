"""Enrolment audits of served members, source records and the rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.operators import audit
from memberlake.operators.cleanse import cleanse_members
from memberlake.plans import defaults as d
from memberlake.plans.sql import CLEANSE_SELECT, age
from memberlake.schema import RAW_SCHEMA
from memberlake.tables import read_table, table_path


def _serving(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "serving_members")


def _rules(spark: SparkSession, tables: str) -> list[audit.AgeRule]:
    return audit.rules_from_table(read_table(spark, tables, "audit_rules"))


def audit_child_swim_overage(spark: SparkSession, tables: str) -> DataFrame:
    """Members in children's swimming older than 13."""
    return audit.rule_breaches(_serving(spark, tables), audit.CHILD_SWIM_OVERAGE, d.AUDIT_AS_OF)


def audit_swim_underage(spark: SparkSession, tables: str) -> DataFrame:
    """Members in adult swimming younger than 13."""
    return audit.rule_breaches(_serving(spark, tables), audit.SWIM_UNDERAGE, d.AUDIT_AS_OF)


def audit_weights_underage(spark: SparkSession, tables: str) -> DataFrame:
    """Members in weight training younger than 16."""
    return audit.rule_breaches(_serving(spark, tables), audit.WEIGHTS_UNDERAGE, d.AUDIT_AS_OF)


_AGED = f"SELECT *, {age('birth_date', d.AUDIT_AS_OF)} AS age FROM serving_members"

AUDIT_CHILD_SWIM_OVERAGE_SQL = f"""
SELECT member_id, age, modality FROM ({_AGED})
WHERE contains(modality, 'NATAÇÃO INFANTIL') AND age > 13
"""
AUDIT_SWIM_UNDERAGE_SQL = f"""
SELECT member_id, age, modality FROM ({_AGED})
WHERE contains(modality, 'NATAÇÃO') AND NOT contains(modality, 'INFANTIL') AND age < 13
"""
AUDIT_WEIGHTS_UNDERAGE_SQL = f"""
SELECT member_id, age, modality FROM ({_AGED})
WHERE contains(modality, 'MUSCULAÇÃO') AND age < 16
"""


def _breach_join(members_sql: str) -> str:
    # Every member row against every rule row, as the rule table states it.
    return f"""
SELECT r.rule, m.*
FROM ({members_sql}) m JOIN audit_rules r
  ON m.modality IS NOT NULL AND m.age IS NOT NULL
 AND contains(m.modality, r.contains)
 AND (r.excludes IS NULL OR NOT contains(m.modality, r.excludes))
 AND (r.min_age IS NULL OR m.age > r.min_age)
 AND (r.max_age IS NULL OR m.age < r.max_age)
"""


def audit_all_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Every served row against every rule in one pass."""
    return audit.breaches(_serving(spark, tables), _rules(spark, tables), d.AUDIT_AS_OF)


AUDIT_ALL_RULES_SQL = f"SELECT rule, member_id, age, modality FROM ({_breach_join(_AGED)})"


def audit_rule_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per rule, breaking rows and distinct members."""
    return audit.rule_summary(_serving(spark, tables), _rules(spark, tables), d.AUDIT_AS_OF)


AUDIT_RULE_SUMMARY_SQL = f"""
SELECT r.rule, count(b.rule) AS violations, count(DISTINCT b.member_id) AS members
FROM audit_rules r LEFT JOIN ({_breach_join(_AGED)}) b ON b.rule = r.rule
GROUP BY r.rule
"""


def audit_by_consultant(spark: SparkSession, tables: str) -> DataFrame:
    """Breaches per rule and enrolling consultant."""
    return audit.breaches_by(_serving(spark, tables), _rules(spark, tables), d.AUDIT_AS_OF, "consultant")


AUDIT_BY_CONSULTANT_SQL = f"""
SELECT rule, consultant, count(*) AS violations FROM ({_breach_join(_AGED)}) GROUP BY 1, 2
"""


def audit_multi_rule_members(spark: SparkSession, tables: str) -> DataFrame:
    """Served rows breaking two or more rules."""
    return audit.multi_rule_rows(_serving(spark, tables), _rules(spark, tables), d.AUDIT_AS_OF)


AUDIT_MULTI_RULE_MEMBERS_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS rid, * FROM ({_AGED})),
b AS ({_breach_join('SELECT * FROM m')})
SELECT any_value(member_id) AS member_id, any_value(age) AS age, any_value(modality) AS modality,
       CAST(count(*) AS INT) AS rules_broken, list_sort(list(rule)) AS rule_names
FROM b GROUP BY rid HAVING count(*) >= 2
"""


def audit_source_members(spark: SparkSession, tables: str) -> DataFrame:
    """Cleanse the raw source and audit every record in one job."""
    raw = spark.read.schema(RAW_SCHEMA).parquet(table_path(tables, "member_source"))
    return audit.breaches(cleanse_members(raw), _rules(spark, tables), d.AUDIT_AS_OF)


AUDIT_SOURCE_MEMBERS_SQL = f"""
SELECT rule, member_id, age, modality FROM ({_breach_join(
    f"SELECT *, {age('birth_date', d.AUDIT_AS_OF)} AS age FROM (SELECT {CLEANSE_SELECT} FROM member_source)"
)})
"""
