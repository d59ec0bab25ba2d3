"""Enrolment audits: member rows checked against age rules for their activities.

A rule says: a row breaks it when its modality contains ``contains``, does not
contain ``excludes`` (if set), and its age is above ``min_age`` and below ``max_age``
(each only if set). Matching is case-sensitive on exact code points over the whole
bundle text; a null modality or a null age breaks nothing.

Rules are a small parameter table. ``rules_from_table`` reads it once and every rule becomes one column expression, so a whole audit is
a single scan of the members: no join, no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlake.functions.dates import age_years


@dataclass(frozen=True)
class AgeRule:
    name: str
    contains: str
    excludes: str | None = None
    min_age: int | None = None
    max_age: int | None = None

    def breaks(self, modality: Column, age: Column) -> Column:
        """Boolean column: does a row with this modality and age break the rule (never null)."""
        cond = modality.contains(F.lit(self.contains))
        if self.excludes is not None:
            cond = cond & ~modality.contains(F.lit(self.excludes))
        if self.min_age is not None:
            cond = cond & (age > F.lit(self.min_age))
        if self.max_age is not None:
            cond = cond & (age < F.lit(self.max_age))
        cond = cond & age.isNotNull()
        return F.coalesce(cond, F.lit(False))


# The dashboard's three enrolment rules.
CHILD_SWIM_OVERAGE = AgeRule("child_swim_overage", "NATAÇÃO INFANTIL", min_age=13)
SWIM_UNDERAGE = AgeRule("swim_underage", "NATAÇÃO", excludes="INFANTIL", max_age=13)
WEIGHTS_UNDERAGE = AgeRule("weights_underage", "MUSCULAÇÃO", max_age=16)
DEFAULT_RULES = (CHILD_SWIM_OVERAGE, SWIM_UNDERAGE, WEIGHTS_UNDERAGE)


def rules_from_table(rules: DataFrame) -> list[AgeRule]:
    """Read a rule table ``(rule, contains, excludes, min_age, max_age)`` into ``AgeRule``s.

    The table is configuration, not data: it does not grow with the members.
    """
    rows = rules.select("rule", "contains", "excludes", "min_age", "max_age").collect()
    return [
        AgeRule(
            r["rule"],
            r["contains"],
            r["excludes"],
            None if r["min_age"] is None else int(r["min_age"]),
            None if r["max_age"] is None else int(r["max_age"]),
        )
        for r in sorted(rows, key=lambda r: r["rule"])
    ]


def breaches(
    members: DataFrame,
    rules: Sequence[AgeRule],
    as_of: dt.date | str,
    keep: Sequence[str] = ("member_id", "age", "modality"),
) -> DataFrame:
    """One row per broken (rule, member row): ``rule`` plus the ``keep`` columns.

    Each row is tested against every rule in one pass; the names of the broken rules
    are exploded, so a row breaking two rules yields two rows.
    """
    aged = members.withColumn("age", age_years("birth_date", as_of))
    broken = broken_rule_names(F.col("modality"), F.col("age"), rules)
    return aged.select(F.explode(broken).alias("rule"), *keep)


def broken_rule_names(modality: Column, age: Column, rules: Sequence[AgeRule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.breaks(modality, age), F.lit(r.name)) for r in rules]))


def rule_breaches(members: DataFrame, rule: AgeRule, as_of: dt.date | str) -> DataFrame:
    """Rows breaking one rule: ``member_id, age, modality`` (youngest first is the intended display)."""
    aged = members.withColumn("age", age_years("birth_date", as_of))
    return aged.where(rule.breaks(F.col("modality"), F.col("age"))).select("member_id", "age", "modality")


def rule_summary(members: DataFrame, rules: Sequence[AgeRule], as_of: dt.date | str) -> DataFrame:
    """Per rule, breaking rows and distinct non-null members; rules nobody breaks show zeros.

    The rule list is a literal inline table on the left of a join with the aggregate,
    so no rule is lost and nothing large is broadcast.
    """
    spark = members.sparkSession
    counts = breaches(members, rules, as_of).groupBy("rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("member_id").alias("members")
    )
    names = spark.createDataFrame([(r.name,) for r in rules], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )


def breaches_by(members: DataFrame, rules: Sequence[AgeRule], as_of: dt.date | str, key: str) -> DataFrame:
    """Breaking rows per rule and value of ``key``; null is its own group."""
    rows = breaches(members, rules, as_of, keep=(key,))
    return rows.groupBy("rule", key).agg(F.count(F.lit(1)).alias("violations"))


def multi_rule_rows(
    members: DataFrame, rules: Sequence[AgeRule], as_of: dt.date | str, min_rules: int = 2
) -> DataFrame:
    """Rows breaking at least ``min_rules`` rules, with the count and sorted names."""
    aged = members.withColumn("age", age_years("birth_date", as_of))
    names = F.array_sort(broken_rule_names(F.col("modality"), F.col("age"), rules))
    return (
        aged.select("member_id", "age", "modality", names.alias("rule_names"))
        .withColumn("rules_broken", F.size("rule_names"))
        .where(F.col("rules_broken") >= min_rules)
        .select("member_id", "age", "modality", "rules_broken", "rule_names")
    )
