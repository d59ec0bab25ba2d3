"""Edge cases of cleansing, recodes, rankings, audits and loads, on rows built here (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from memberlake.operators import audit, load, reports
from memberlake.operators.cleanse import cleanse_members
from memberlake.schema import RAW_SCHEMA
from memberlake.tables import scratch_path

AS_OF = dt.date(2021, 7, 1)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_status_without_time_keeps_the_date(spark):
    row = cleanse_members(_raw(spark, [(1, "1/1/2000", "F", "A", "X", "3/4/2021", "NATAÇÃO", "-")])).first()
    assert row["last_visit_date"] == dt.date(2021, 4, 3)
    assert row["last_visit_time"] is None


def test_recodes_match_whole_values_only(spark):
    rows = [
        (1, None, None, None, "ANA-MARIA", None, "NATAÇÃO, FUNCIONAL", None),
        (2, None, None, None, "-", None, "-", "-"),
        (3, None, None, None, " -", None, "FUNCIONAL + MUSCULAÇÃO, NATAÇÃO", None),
    ]
    got = {r["member_id"]: r for r in cleanse_members(_raw(spark, rows)).collect()}
    assert got[1]["instructor"] == "ANA-MARIA" and got[1]["modality"] == "NATAÇÃO, FUNCIONAL"
    assert got[2]["instructor"] == "SEM PROFESSOR" and got[2]["modality"] == "PLANO COMPLETO"
    assert got[2]["referral"] == "-"
    assert got[3]["instructor"] == " -"
    assert got[3]["modality"] == "FUNCIONAL + MUSCULAÇÃO + NATAÇÃO"


def test_any_bundle_length_and_one_comma_form(spark):
    rows = [
        (1, None, None, None, None, "1/1/2021 10:00", "A + B + C + D", None),
        (2, None, None, None, None, "1/1/2021 10:00", "NATAÇÃO, FUNCIONAL", None),
        (3, None, None, None, None, "1/1/2021 10:00", " A+ A ", None),
    ]
    counts = {r["modality"]: r["total"] for r in reports.modality_counts(cleanse_members(_raw(spark, rows))).collect()}
    assert counts == {"A": 3, "B": 1, "C": 1, "D": 1, "NATAÇÃO, FUNCIONAL": 1}


def test_a_real_instructor_can_outrank_the_placeholder(spark):
    rows = [(i, None, None, None, "CAIO" if i < 4 else "-", None, None, None) for i in range(6)]
    members = cleanse_members(_raw(spark, rows))
    assert reports.top_instructor(members).first()["instructor"] == "CAIO"
    assert reports.instructor_second_place(members).first()["instructor"] == "SEM PROFESSOR"


def test_child_pool_in_a_bundle_disables_the_adult_pool_rule(spark):
    rows = [
        (1, "1/1/2012", None, None, None, None, "NATAÇÃO + NATAÇÃO INFANTIL", None),
        (2, "2/7/2021", None, None, None, None, "NATAÇÃO", None),
    ]
    members = cleanse_members(_raw(spark, rows))
    got = {(r["member_id"], r["age"]) for r in audit.rule_breaches(members, audit.SWIM_UNDERAGE, AS_OF).collect()}
    assert got == {(2, -1)}


def test_empty_batch_appends_nothing(spark):
    path = scratch_path(spark, "warehouse")
    assert load.incremental_load(spark, _raw(spark, []), path).count() == 0
    assert load.incremental_load(spark, _raw(spark, [(1, "", "F", None, None, "", None, None)]), path).count() == 1


def test_null_status_comes_first_in_a_backfill(spark):
    rows = [
        (1, None, None, None, None, "1/1/2020 10:00", None, None),
        (2, None, None, None, None, None, None, None),
    ]
    archive = cleanse_members(_raw(spark, rows)).withColumn("index", F.col("member_id"))
    serving = scratch_path(spark, "serving")
    assert [r["member_id"] for r in load.backfill_next_batch(spark, archive, serving, 1).collect()] == [2]


def test_year_zero_and_trailing_line_breaks_are_invalid(spark):
    from memberlake.functions.dates import parse_day_first_date, parse_hour_minute

    rows = spark.createDataFrame([("1/1/0000", "10:30\n"), ("1/1/2000\n", "10:30")], "d string, t string")
    got = rows.select(parse_day_first_date("d").isNull(), parse_hour_minute("t").isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (True, False)]


def test_profile_of_an_empty_table_has_a_row_for_each_column(spark):
    from memberlake.operators.quality import column_value_profile

    rows = column_value_profile(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert sorted((r["column_name"], r["rows"], r["max_length"]) for r in rows) == [("a", 0, None), ("b", 0, None)]
