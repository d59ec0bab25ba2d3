"""The command-line jobs run end to end on Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from memberlake.__main__ import run
from memberlake.operators.cleanse import BadDateText
from memberlake.schema import RAW_SCHEMA
from memberlake.tables import read_table, scratch_path, table_path


def test_daily_load_twice_then_backfill_and_reseed(spark, odd_dir):
    source = scratch_path(spark, "source")
    read_table(spark, odd_dir, "member_source").write.parquet(source)
    warehouse = scratch_path(spark, "warehouse")
    quarantine = scratch_path(spark, "quarantine")
    first = run(spark, ["load", "--source-parquet", source, "--warehouse", warehouse, "--quarantine", quarantine])
    held = spark.read.parquet(quarantine).count()
    total = spark.read.schema(RAW_SCHEMA).parquet(source).count()
    assert first + held == total
    nulls = spark.read.parquet(source).where("member_id IS NULL").count()
    second = run(spark, ["load", "--source-parquet", source, "--warehouse", warehouse, "--quarantine", quarantine])
    assert second <= nulls

    with pytest.raises(BadDateText):
        run(spark, ["load", "--source-parquet", source, "--warehouse", scratch_path(spark, "strict")])

    archive = table_path(odd_dir, "member_archive")
    serving = scratch_path(spark, "serving")
    assert run(spark, ["reseed", "--archive", archive, "--serving", serving, "--rows", "10"]) == 10
    assert run(spark, ["backfill", "--archive", archive, "--serving", serving, "--rows", "7"]) == 7
    assert spark.read.parquet(serving).count() == 17


def test_options_need_key_value():
    with pytest.raises(SystemExit):
        run(None, ["load", "--jdbc-url", "jdbc:x", "--warehouse", "w", "--jdbc-option", "novalue"])


def test_reports_of_two_periods(spark, odd_dir):
    serving = table_path(odd_dir, "serving_members")
    members = [r for r in spark.read.parquet(serving).collect() if r["last_visit_date"]]
    days = sorted(r["last_visit_date"] for r in members)
    middle = days[len(days) // 2]
    for start, end in ((days[0], middle), (middle + dt.timedelta(days=1), days[-1])):
        seen = [r for r in members if start <= r["last_visit_date"] <= end]
        period = ["--serving", serving, "--from", str(start), "--to", str(end)]
        output = scratch_path(spark, "report")
        rows = run(spark, ["report", "consultants", *period, "--output", output])
        got = {r["consultant"]: r["total"] for r in spark.read.parquet(output).collect()}
        assert got == Counter(r["consultant"] for r in seen if r["consultant"] is not None) and rows == len(got)
        output = scratch_path(spark, "report")
        run(spark, ["report", "absent", *period, "--rows", "5", "--output", output])
        absent = [r["last_visit_date"] for r in spark.read.parquet(output).orderBy("position").collect()]
        assert absent == sorted(r["last_visit_date"] for r in seen)[:5]


def test_unknown_column_is_refused():
    with pytest.raises(SystemExit):
        run(None, ["load", "--jdbc-url", "jdbc:x", "--warehouse", "w", "--column", "Idade=age"])
