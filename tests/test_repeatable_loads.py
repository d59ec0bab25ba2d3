"""Loads that are corrected, repeated after failures, or run one after the other on one warehouse."""

from __future__ import annotations

from collections import Counter

import pytest
from test_stream_ingest import FILES, R, write_drops

from conftest import norm
from memberlake.operators import load
from memberlake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from memberlake.streaming import cycle
from memberlake.tables import read_table, scratch_path


def _rows(df, columns=CLEAN_COLUMNS) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.select(*columns).collect())


def _copy(spark, folder, name):
    path = scratch_path(spark, name)
    read_table(spark, folder, name).select(*CLEAN_COLUMNS).repartition(3).write.parquet(path)
    return path


# Made-up members: what each one typed, and the corrections for them.
TYPED = [
    (1, "31/02/1990", "F", "ANA", "-", "2/1/2024 10:00", "NATAÇÃO", "-"),
    (2, "1/1/1990", "F", "ANA", "-", "30/2/2024 10:00", "NATAÇÃO", "-"),
    (3, "1/1/1990", "F", "ANA", "-", "2/1/2024 25:00", "NATAÇÃO", "-"),
    (4, "bad", "F", "ANA", "-", "bad", "NATAÇÃO", "-"),
    (5, "bad", "F", "ANA", "-", "2/1/2024 10:00", "NATAÇÃO", "-"),
    (6, "", "F", "ANA", "-", None, "NATAÇÃO", "-"),
    (None, "bad", "F", "ANA", "-", "2/1/2024 10:00", "NATAÇÃO", "-"),
    (None, "1/1/1990", "F", "ANA", "-", "2/1/2024 10:00", "NATAÇÃO", "-"),
    (1, "31/02/1990", "F", "ANA", "-", "2/1/2024 10:00", "NATAÇÃO", "-"),
]
CORRECTIONS = [
    (9, 1, "birth_date", "28/2/1990"), (2, 1, "birth_date", "31/4/1990"), (3, 2, "last_status", "1/3/2024 9:30"),
    (4, 3, "last_status", None), (5, 4, "birth_date", "1/5/1990"), (7, 5, "birth_date", "1/5/1990"), (8, 5, "birth_date", "31/4/1990"),
    (10, 6, "birth_date", "1/1/2000"), (11, None, "birth_date", "1/1/2000"), (12, 2, "birth_date", "1/1/2000"),
]


def test_corrections_reach_invalid_fields_only(spark):
    raw = spark.createDataFrame(TYPED, RAW_SCHEMA)
    fixes = spark.createDataFrame(CORRECTIONS, "correction_id long, member_id long, field string, corrected_text string")
    warehouse, aside = scratch_path(spark, "warehouse"), scratch_path(spark, "aside")
    loaded = load.load_corrected(spark, raw, fixes, warehouse, aside)
    dates = Counter((r["member_id"], norm(r["birth_date"]), norm(r["last_visit_date"])) for r in loaded.collect())
    assert dates == {
        (1, "1990-02-28", "2024-01-02"): 2, (2, "1990-01-01", "2024-03-01"): 1, (3, "1990-01-01", "<null>"): 1,
        (6, "<null>", "<null>"): 1, (None, "1990-01-01", "2024-01-02"): 1,
    }
    # Set aside as typed, not as corrected.
    assert _rows(spark.read.parquet(aside), RAW_COLUMNS) == Counter(tuple(norm(v) for v in TYPED[i]) for i in (3, 4, 6))


def test_corrected_load_of_the_tables(spark, odd_dir):
    source, fixes = (read_table(spark, odd_dir, n) for n in ("member_source", "date_corrections"))
    warehouse, aside = _copy(spark, odd_dir, "warehouse_members"), scratch_path(spark, "aside")
    extracted = load.extract_new(source, spark.read.parquet(warehouse)).count()
    before = _rows(spark.read.parquet(warehouse))
    loaded = load.load_corrected(spark, source, fixes, warehouse, aside)
    assert loaded.count() + spark.read.parquet(aside).count() == extracted
    assert _rows(spark.read.parquet(warehouse)) == before + _rows(loaded)
    again = load.load_corrected(spark, source, fixes, warehouse, aside)
    assert again.count() == loaded.where("member_id IS NULL").count() == again.where("member_id IS NULL").count()


class Broken(RuntimeError):
    pass


@pytest.mark.parametrize("files", [1, 2, 3, 4])
def test_backfill_lands_once_wherever_it_broke_off(spark, odd_dir, files):
    archive, serving, plan = read_table(spark, odd_dir, "member_archive"), _copy(spark, odd_dir, "serving_members"), scratch_path(spark, "plan")
    before = _rows(spark.read.parquet(serving))
    undisturbed = _copy(spark, odd_dir, "serving_members")
    expected = _rows(load.backfill_next_batch(spark, archive, undisturbed, 100))
    landed = []

    def breaks(path):
        landed.append(path)
        if len(landed) == files:
            raise Broken

    with pytest.raises(Broken):
        load.backfill_once(spark, archive, serving, plan, 100, landed=breaks)
    for _ in range(2):  # one run too many does no harm
        after = load.backfill_once(spark, archive, serving, plan, 100)
        assert _rows(after.where("appended")) == expected and _rows(after.where("NOT appended")) == before
    later = load.backfill_once(spark, archive, serving, scratch_path(spark, "plan"), 100)
    assert later.where("appended").count() == 100 and _rows(later.where("NOT appended")) == before + expected


def test_cycle_loads_no_member_twice(spark, tmp_path):
    root, warehouse = str(tmp_path), scratch_path(spark, "warehouse")
    spark.createDataFrame([(1, *[None] * 8)], CLEAN_SCHEMA).write.parquet(warehouse)
    write_drops(root, FILES[:2])
    # Members 101 to 103 come with the drops; 104 is only in the source, as is 105, whose date is bad.
    typed = [R["new1"], R["late"], R["known"], (104, *R["new1"][1:]), (105, *R["new1_bad"][1:]), R["null_code"]]
    source = spark.createDataFrame([tuple(r) for r in typed], RAW_SCHEMA)
    places = [scratch_path(spark, n) for n in ("aside", "target", "checkpoint")]
    day = lambda: Counter((r["member_id"], r["origin"]) for r in cycle.daily_cycle(spark, root, source, warehouse, *places).collect())
    first = {(1, "earlier"): 1, (101, "drop"): 2, (102, "drop"): 1, (103, "drop"): 1, (None, "drop"): 1, (104, "source"): 1, (None, "source"): 1}
    assert day() == first
    # The next day brings two more files; only rows without a code are new.
    write_drops(root, FILES[2:])
    assert day() == {(m, "earlier"): sum(n for (k, _), n in first.items() if k == m) for m, _ in first} | {(None, "drop"): 1, (None, "source"): 1}
