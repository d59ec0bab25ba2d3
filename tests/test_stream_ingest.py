"""The file-drop stream ingest: batch-size independence, restarts and the sequential rule.

Drop files are built here as small CSV files with made-up member records, including
null codes, repeated rows, re-sent rows, invalid date text and a file that lands late.
"""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from memberlake.schema import CLEAN_SCHEMA, RAW_COLUMNS
from memberlake.sources import storage
from memberlake.streaming import ingest
from memberlake.tables import scratch_path

BASE_US = 1_704_067_200_000_000  # 2024-01-01T00:00:00Z in microseconds

# Made-up drop files: (relative path, arrival offset in hours, rows).
R = {
    "new1": (101, "1/2/1990", "F", "ANA", "-", "2/1/2024 10:00", "MUSCULAÇÃO", "-"),
    "new1_bad": (102, "31/02/1990", "M", "ANA", "-", "2/1/2024 10:00", "NATAÇÃO", "-"),
    "new2_fixed": (102, "28/02/1990", "M", "ANA", "-", "3/1/2024 11:00", "NATAÇÃO", "-"),
    "known": (1, "1/1/1980", "F", "BETO", "JOÃO", "2/1/2024 9:00", "-", "AMIGO"),
    "null_code": (None, "", "F", None, None, None, "FUNCIONAL + MUSCULAÇÃO, NATAÇÃO", None),
    "late": (103, "5/5/2015", "F", "CARLA S.", "-", "1/6/2023 8:15", "NATAÇÃO INFANTIL", "-"),
    "resend": (101, "1/2/1990", "F", "ANA", "-", "2/1/2024 10:00", "MUSCULAÇÃO", "-"),
    "bad_time": (104, "1/1/2001", "M", "ANA ", "-", "4/1/2024 25:00", "MUSCULAÇÃO", "-"),
}
FILES = [
    ("inbox/2024-01-02/members_a.csv", 24, [R["new1"], R["new1_bad"], R["known"], R["null_code"], R["new1"]]),
    ("inbox/2024-01-03/members_b.csv", 48, [R["new2_fixed"], R["resend"], R["late"]]),
    ("inbox/2024-01-04/members_c.csv", 72, [R["bad_time"], R["null_code"], R["known"]]),
    # Named for the 3rd but lands after the 4th.
    ("inbox/2024-01-03/members_d.csv", 96, [R["late"], R["new1_bad"]]),
]
# Outcome per file, applying files in order of arrival.
EXPECTED_COUNTS = {
    "inbox/2024-01-02/members_a.csv": (5, 3, 1, 1),
    "inbox/2024-01-03/members_b.csv": (3, 2, 0, 1),
    "inbox/2024-01-04/members_c.csv": (3, 1, 1, 1),
    "inbox/2024-01-03/members_d.csv": (2, 0, 0, 2),
}


def write_drops(root: str, files) -> None:
    for name, hours, rows in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
            w.writerow(RAW_COLUMNS)
            w.writerows(rows)
        ns = (BASE_US + hours * 3_600_000_000) * 1000
        os.utime(path, ns=(ns, ns))


@pytest.fixture()
def warehouse(spark):
    path = scratch_path(spark, "warehouse")
    rows = [(1, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, CLEAN_SCHEMA).write.parquet(path)
    return path


def _counts(spark, target):
    return {
        r["drop_file"]: (r["rows"], r["appended_rows"], r["quarantined_rows"], r["known_rows"])
        for r in ingest.drop_file_counts(spark, target).collect()
    }


def _appended(spark, target):
    return sorted((str(r["member_id"]), r["drop_file"], str(r["last_visit_date"])) for r in ingest.appended_rows(spark, target).collect())


@pytest.mark.parametrize("per_trigger", [None, 1, 2])
def test_outcomes_do_not_depend_on_batch_size(spark, warehouse, per_trigger):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_drops(root, FILES)
    target = scratch_path(spark, "target")
    ingest.ingest_drops(spark, root, warehouse, target, scratch_path(spark, "ckpt"), per_trigger)
    assert _counts(spark, target) == EXPECTED_COUNTS
    assert _appended(spark, target) == sorted(
        [
            ("101", "inbox/2024-01-02/members_a.csv", "2024-01-02"),
            ("101", "inbox/2024-01-02/members_a.csv", "2024-01-02"),
            ("None", "inbox/2024-01-02/members_a.csv", "None"),
            ("102", "inbox/2024-01-03/members_b.csv", "2024-01-03"),
            ("103", "inbox/2024-01-03/members_b.csv", "2023-06-01"),
            ("None", "inbox/2024-01-04/members_c.csv", "None"),
        ]
    )
    quarantined = ingest.quarantined_rows(spark, target).collect()
    assert sorted(r["member_id"] for r in quarantined) == [102, 104]


def test_restart_picks_up_only_new_files(spark, warehouse):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = scratch_path(spark, "target")
    checkpoint = scratch_path(spark, "ckpt")
    write_drops(root, FILES[:2])
    ingest.ingest_drops(spark, root, warehouse, target, checkpoint, 1)
    first = _counts(spark, target)
    assert set(first) == {FILES[0][0], FILES[1][0]}
    ingest.ingest_drops(spark, root, warehouse, target, checkpoint, 1)
    assert _counts(spark, target) == first
    write_drops(root, FILES[2:])
    ingest.ingest_drops(spark, root, warehouse, target, checkpoint, 1)
    assert _counts(spark, target) == EXPECTED_COUNTS


def test_text_survives_the_csv_round_trip(spark, warehouse):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up free-text note with a comma, a quote, a line break and outer spaces.
    note = ' LIGOU, DISSE "VOLTO"\nEM MARÇO '
    row = (200, "1/1/1999", "F", "", "-", "1/1/2024 10:00", "MUSCULAÇÃO", note)
    write_drops(root, [("inbox/2024-01-05/members_e.csv", 10, [row])])
    target = scratch_path(spark, "target")
    ingest.ingest_drops(spark, root, warehouse, target, scratch_path(spark, "ckpt"))
    got = ingest.appended_rows(spark, target).collect()[0]
    assert got["referral"] == note
    assert got["consultant"] == ""
    assert got["modality"] == "MUSCULAÇÃO"


def test_old_files_are_ingested_and_members_reach_the_warehouse(spark, warehouse, tmp_path):
    """A file dated long before the newest one still counts, and a repeated batch adds nothing."""
    root, target, checkpoint = str(tmp_path / "drops"), scratch_path(spark, "target"), scratch_path(spark, "progress")
    write_drops(root, FILES[1:2])
    ingest.ingest_drops(spark, root, warehouse, target, checkpoint)
    old = ("inbox/2023-12-01/members_old.csv", -720, [(201, "1/2/1990", "F", "ANA", "-", "2/1/2023 10:00", "-", "-")])
    write_drops(root, [old])
    ingest.ingest_drops(spark, root, warehouse, target, checkpoint)
    loaded = sorted(r["member_id"] for r in spark.read.parquet(warehouse).select("member_id").collect())
    assert loaded == [1, 101, 102, 103, 201]
    ingest.DropIngest(warehouse, target)(spark.createDataFrame([], ingest.CLASSIFIED_SCHEMA), 1)
    assert spark.read.parquet(warehouse).count() == len(loaded)


def test_file_names_are_cut_without_a_search(spark):
    # A pattern anchored at the end is tried from every character of the path, for every row.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_drops(root, FILES)
    plan = ingest.drop_stream(spark, root)._jdf.queryExecution().analyzed().toString()
    assert "substring_index" in plan and "regexp" not in plan


def test_dates_of_a_batch_are_checked_once(spark, warehouse, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_drops(root, FILES)
    seen, classify = [], ingest.classify_increment

    def watched(rows, known):
        seen.append(ingest.VALID in rows.columns and rows.storageLevel.useMemory)
        return classify(rows, known)

    monkeypatch.setattr(ingest, "classify_increment", watched)
    target = scratch_path(spark, "target")
    ingest.ingest_drops(spark, root, warehouse, target, scratch_path(spark, "checkpoint"))
    assert seen and all(seen)
    assert _counts(spark, target) == EXPECTED_COUNTS


def test_many_files_are_moved_with_one_file_system(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_drops(root, FILES)
    looked_up, look_up = [], storage._at
    monkeypatch.setattr(storage, "_at", lambda session, path: looked_up.append(path) or look_up(session, path))
    storage.move_dated(spark, [(f"{root}/{name}", f"{root}/moved/{name}", 1_000 * hours) for name, hours, _ in FILES])
    assert len(looked_up) == 1
    assert [os.path.getmtime(f"{root}/moved/{name}") for name, _, _ in FILES] == [hours for _, hours, _ in FILES]
    assert not any(os.path.exists(f"{root}/{name}") for name, _, _ in FILES)
