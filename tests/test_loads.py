"""Load jobs: incremental append, quarantine, backfill, reseed, replay and upsert.

Each test writes its target tables into fresh folders below the session's
checkpoint folder and compares the outcome with a step-by-step Python replay of
the rule the job implements.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from memberlake.operators import load
from memberlake.operators.cleanse import BadDateText
from memberlake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA
from memberlake.tables import read_table, scratch_path


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Made-up member records for the tests, typed the way the front desk types them.
CLEAN_RAW = [
    (1, "5/3/1985", "F", "ANA", "-", "10/01/2023 9:05", "MUSCULAÇÃO + NATAÇÃO", "-"),
    (2, "05/03/1990", "M", "BETO ", "JOÃO", "1/2/2023 18:30", "-", "INSTAGRAM"),
    (2, "05/03/1990", "M", "BETO ", "JOÃO", "1/2/2023 18:30", "-", "INSTAGRAM"),
    (None, "", "F", None, None, None, "FUNCIONAL + MUSCULAÇÃO, NATAÇÃO", None),
    (3, None, None, "ANA", "-", "2/2/2023", "NATAÇÃO INFANTIL", "AMIGO"),
    (4, "1/1/2000", "M", "ANA", "-", "3/3/2023 07:00", "MUSCULAÇÃO", "-"),
]


def _warehouse_with(spark, member_ids):
    path = scratch_path(spark, "warehouse")
    rows = [(m, None, None, None, None, None, None, None, None) for m in member_ids]
    spark.createDataFrame(rows, CLEAN_SCHEMA).write.parquet(path)
    return path


def test_each_task_holds_only_its_share_of_the_known_members(spark):
    known = spark.read.parquet(_warehouse_with(spark, [2, 4, None]))
    new = load.new_rows(_raw(spark, CLEAN_RAW), known)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    few = load.new_rows(_raw(spark, CLEAN_RAW), known, few=True)
    assert sorted(map(str, new.collect())) == sorted(map(str, few.collect()))
    assert sorted(r["member_id"] or 0 for r in new.collect()) == [0, 1, 3]


def test_incremental_load_appends_new_members_once(spark):
    path = _warehouse_with(spark, [4, None])
    appended = load.incremental_load(spark, _raw(spark, CLEAN_RAW), path)
    ids = sorted((r["member_id"] for r in appended.collect()), key=lambda v: (v is not None, v))
    assert ids == [None, 1, 2, 2, 3]
    first = {r["member_id"]: r for r in appended.collect() if r["member_id"] == 1}[1]
    assert first["birth_date"] == dt.date(1985, 3, 5)
    assert first["last_visit_date"] == dt.date(2023, 1, 10)
    assert first["last_visit_time"] == dt.datetime(1900, 1, 1, 9, 5)
    assert first["instructor"] == "SEM PROFESSOR"
    nulls = [r for r in appended.collect() if r["member_id"] is None][0]
    assert nulls["modality"] == "FUNCIONAL + MUSCULAÇÃO + NATAÇÃO"
    assert nulls["birth_date"] is None
    assert spark.read.parquet(path).count() == 2 + 5

    again = load.incremental_load(spark, _raw(spark, CLEAN_RAW), path)
    assert [r["member_id"] for r in again.collect()] == [None]
    assert spark.read.parquet(path).count() == 2 + 5 + 1


def test_incremental_load_creates_missing_warehouse(spark):
    path = scratch_path(spark, "absent")
    appended = load.incremental_load(spark, _raw(spark, CLEAN_RAW[:1]), path)
    assert appended.count() == 1
    assert spark.read.parquet(path).columns == CLEAN_COLUMNS


@pytest.mark.parametrize(
    "bad",
    [
        (9, "31/02/1980", "F", "ANA", "-", "1/1/2023 10:00", "-", "-"),
        (9, "1/1/1980", "F", "ANA", "-", "30/2/2023 10:00", "-", "-"),
        (9, "1/1/1980", "F", "ANA", "-", "1/1/2023 25:00", "-", "-"),
        (9, "1980-01-01", "F", "ANA", "-", "1/1/2023 10:00", "-", "-"),
        (9, "02/06/45", "F", "ANA", "-", "1/1/2023 10:00", "-", "-"),
        (9, " 1/1/1980", "F", "ANA", "-", "1/1/2023 10:00", "-", "-"),
    ],
)
def test_incremental_load_fails_before_writing_on_bad_dates(spark, bad):
    path = _warehouse_with(spark, [4])
    with pytest.raises(BadDateText):
        load.incremental_load(spark, _raw(spark, CLEAN_RAW + [bad]), path)
    assert spark.read.parquet(path).count() == 1


def test_quarantine_splits_extracted_rows(spark):
    bad = (9, "31/02/1980", "F", "ANA", "-", "1/1/2023 10:00", "-", "-")
    path = _warehouse_with(spark, [4])
    quarantine = scratch_path(spark, "quarantine")
    good = load.incremental_load_with_quarantine(spark, _raw(spark, CLEAN_RAW + [bad, bad]), path, quarantine)
    assert good.count() == 5
    held = spark.read.parquet(quarantine).collect()
    assert [tuple(r) for r in held] == [bad, bad]
    again = load.incremental_load_with_quarantine(spark, _raw(spark, CLEAN_RAW + [bad]), path, quarantine)
    assert [r["member_id"] for r in again.collect()] == [None]
    assert spark.read.parquet(quarantine).count() == 3


def _sort_key(r):
    d = r["last_visit_date"]
    m = r["member_id"]
    return (d is not None, d or dt.date.min, m is not None, m or 0, r["index"])


def _replay_backfills(archive_rows, served, n):
    """Step-by-step backfill until no candidate is left, null codes left out: (index, batch) per appended row."""
    served = set(served)
    out = []
    step = 0
    while True:
        cands = [r for r in archive_rows if r["member_id"] is not None and r["member_id"] not in served]
        if not cands:
            return out
        step += 1
        for r in sorted(cands, key=_sort_key)[:n]:
            out.append((r["index"], step))
            served.add(r["member_id"])


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("n", [100, 7])
def test_backfill_until_complete_matches_stepwise_replay(spark, tiny_dir, odd_dir, which, n):
    tables = tiny_dir if which == "sf0.001" else odd_dir
    archive = read_table(spark, tables, "member_archive")
    serving_rows = read_table(spark, tables, "serving_members")
    path = scratch_path(spark, "serving")
    serving_rows.write.parquet(path)
    served = {r["member_id"] for r in serving_rows.select("member_id").collect() if r["member_id"] is not None}
    expected = sorted(_replay_backfills(archive.collect(), served, n))
    got = load.backfill_until_complete(spark, archive, path, n)
    assert got.columns == ["member_id", "index", "batch"]
    assert sorted((r["index"], r["batch"]) for r in got.collect()) == expected
    assert spark.read.parquet(path).count() == serving_rows.count() + len(expected)


@pytest.mark.parametrize("which,pool", [("sf0.001", None), ("odd", None), ("odd", 300)])
def test_replay_arrivals_matches_stepwise_replay(spark, tiny_dir, odd_dir, which, pool):
    tables = tiny_dir if which == "sf0.001" else odd_dir
    archive = read_table(spark, tables, "member_archive")
    rows = archive.collect()
    reseed = sorted(rows, key=lambda r: (r["member_id"] is not None, r["member_id"] or 0, r["index"]))[:100]
    served = {r["member_id"] for r in reseed if r["member_id"] is not None}
    expected = [(r["index"], 0) for r in reseed]
    by_index = {r["index"]: r for r in rows}
    for step in range(1, 13):
        cands = [r for r in rows if r["member_id"] is None or r["member_id"] not in served]
        for r in sorted(cands, key=_sort_key)[:100]:
            expected.append((r["index"], step))
            if r["member_id"] is not None:
                served.add(r["member_id"])
    expected_rows = sorted(
        (tuple(str(by_index[i][c]) for c in CLEAN_COLUMNS) + (s,) for i, s in expected)
    )
    path = scratch_path(spark, "serving")
    got = load.replay_arrivals(spark, archive, path, 12, 100, pool)
    assert got.columns == CLEAN_COLUMNS + ["step"]
    got_rows = sorted(tuple(str(r[c]) for c in CLEAN_COLUMNS) + (r["step"],) for r in got.collect())
    assert got_rows == expected_rows
    assert spark.read.parquet(path).count() == len(expected_rows)


def test_upsert_latest_keeps_most_recent_visit(spark, odd_dir):
    source_raw = read_table(spark, odd_dir, "member_source")
    warehouse = read_table(spark, odd_dir, "warehouse_members").select(*CLEAN_COLUMNS)
    path = scratch_path(spark, "warehouse")
    warehouse.write.parquet(path)
    from memberlake.operators.cleanse import cleanse_members

    cands = cleanse_members(source_raw).unionByName(warehouse).collect()
    merged = load.upsert_latest(spark, source_raw, path).collect()
    keyed = [r for r in merged if r["member_id"] is not None]
    assert len(keyed) == len({r["member_id"] for r in keyed})
    assert {r["member_id"] for r in keyed} == {r["member_id"] for r in cands if r["member_id"] is not None}
    latest: dict = {}
    for r in cands:
        if r["member_id"] is None:
            continue
        d = r["last_visit_date"]
        if r["member_id"] not in latest or (d is not None and (latest[r["member_id"]] is None or d > latest[r["member_id"]])):
            latest[r["member_id"]] = d
    assert all(r["last_visit_date"] == latest[r["member_id"]] for r in keyed)
    cand_set = {tuple(r) for r in cands}
    assert all(tuple(r) in cand_set for r in merged)
    assert sum(r["member_id"] is None for r in merged) == sum(r["member_id"] is None for r in cands)
    assert spark.read.parquet(path).count() == len(merged)


def test_upsert_prefers_source_on_equal_dates(spark):
    path = scratch_path(spark, "warehouse")
    wh = [(1, None, "F", "OLD", None, None, None, dt.date(2023, 1, 10), dt.datetime(1900, 1, 1, 23, 0))]
    spark.createDataFrame(wh, CLEAN_SCHEMA).write.parquet(path)
    src = [
        (1, None, "F", "NEW EARLY", None, "10/1/2023 8:00", None, None),
        (1, None, "F", "NEW LATE", None, "10/1/2023 9:00", None, None),
    ]
    merged = load.upsert_latest(spark, _raw(spark, src), path).collect()
    assert [r["consultant"] for r in merged] == ["NEW LATE"]


def test_failed_merge_keeps_the_warehouse(spark, monkeypatch):
    path = scratch_path(spark, "warehouse")
    held = [(i, None, None, None, None, None, None, None, None) for i in (1, 2)]
    spark.createDataFrame(held, CLEAN_SCHEMA).write.parquet(path)
    source = _raw(spark, [(3, None, "F", "ANA", None, "10/1/2023 8:00", None, None)])
    moved, move = [], load.storage.move

    def fails_second(spark, old, new):
        moved.append(new)
        if len(moved) == 2:
            raise OSError("storage went away")
        move(spark, old, new)

    monkeypatch.setattr(load.storage, "move", fails_second)
    with pytest.raises(OSError):
        load.upsert_latest(spark, source, path)
    monkeypatch.undo()
    load.upsert_latest(spark, source, path)
    assert sorted(r["member_id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_backfill_schedule_of_close_repeats(spark):
    """Members whose rows lie close together, so that batch ends decide what is skipped."""
    rows = [((i * 7) % 40, None, None, None, None, None, None, dt.date(2023, 1, 1) + dt.timedelta(i // 3), None, i) for i in range(160)]
    archive = spark.createDataFrame(rows, T.StructType([*CLEAN_SCHEMA.fields, T.StructField("index", T.LongType())]))
    expected = sorted(_replay_backfills(archive.collect(), set(), 6))
    got = load.backfill_schedule(archive, archive.limit(0), 6).collect()
    assert sorted((r["index"], r["batch"]) for r in got) == expected


@pytest.mark.parametrize("n", [2, 5, 12])
def test_backfill_schedule_over_many_segments(spark, monkeypatch, n):
    monkeypatch.setattr(load, "SEGMENT", 10)
    rng = random.Random(n)
    # Made-up members, some of them with many rows on the same few days.
    members = [rng.choice([1, 2, 3, rng.randrange(4, 150)]) for _ in range(400)]
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=rng.choice([m % 40, rng.randrange(40)])) for m in members]
    rows = [(i, m, *[None] * 6, day, None) for i, (m, day) in enumerate(zip(members, days, strict=True))]
    archive = spark.createDataFrame(rows, T.StructType([T.StructField("index", T.LongType()), *CLEAN_SCHEMA.fields]))
    got = load.backfill_schedule(archive, archive.limit(0), n).collect()
    assert sorted((r["index"], r["batch"]) for r in got) == sorted(_replay_backfills(archive.collect(), set(), n))
