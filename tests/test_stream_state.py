"""Ranking leaders and member versions kept by the stream, against the rules applied row by row.

The drop files hold made-up member records of few members and few values, so that ties, repeated
rows, missing values, older visits and invalid dates all occur.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from test_stream_ingest import BASE_US, write_drops

from memberlake.schema import CLEAN_SCHEMA
from memberlake.streaming import leaders, versions
from memberlake.tables import scratch_path

DAYS = [None, "1/1/2024", "2/1/2024", "3/1/2024", "4/1/2024"]


def _record(rng: random.Random, codes: list) -> tuple:
    day, time = rng.choice(DAYS), rng.choice(["", " 9:05", " 10:30"])
    return (
        rng.choice(codes), rng.choice(["31/02/1990"] + ["5/6/1990"] * 9), rng.choice([None, "F"]), rng.choice(["ANA", "BETO", "ÉDER", None]),
        rng.choice(["-", "JOÃO", "LIA", None]), day and day + time, rng.choice(["-", "NATAÇÃO", "YOGA + NATAÇÃO", "YOGA+YOGA", None]), None,
    )


def _files(seed: int, codes: list, rows: int) -> list:
    rng = random.Random(seed)
    files = [(f"inbox/2024-02-{i:02d}/m{i % 3}.csv", 5 * (i // 2), [_record(rng, codes) for _ in range(rows)]) for i in range(1, 13)]
    return files + [("inbox/2024-03-01/known.csv", 200, [(1, "5/6/1990", "F", "ZOE", "-", "1/1/2020", "-", None)])]


def _date(text):
    return text and dt.datetime.strptime(text, "%d/%m/%Y").date()


def _cleansed(row: tuple) -> tuple | None:
    """Visit, then the other values; nothing for a row with an invalid date."""
    code, birth, sex, consultant, instructor, status, modality, referral = row
    if birth == "31/02/1990":
        return None
    day, _, time = (status or "").partition(" ")
    clock = dt.datetime.strptime("1900-01-01 " + time, "%Y-%m-%d %H:%M") if time else None
    instructor = "SEM PROFESSOR" if instructor == "-" else instructor
    return (_date(day) if day else None, clock, _date(birth), sex, consultant, instructor, "PLANO COMPLETO" if modality == "-" else modality, referral)


def _start(spark) -> tuple[str, list[tuple]]:
    """A warehouse with a repeated member and one row without a code."""
    rows = [
        (1, dt.date(1980, 1, 1), "F", "BETO", "LIA", "YOGA", None, dt.date(2024, 1, 2), None),
        (1, dt.date(1980, 1, 1), "M", "BETO", "LIA", "YOGA", None, dt.date(2024, 1, 2), None),
        (None, None, None, "ANA", "SEM PROFESSOR", None, None, None, None),
    ]
    path = scratch_path(spark, "warehouse")
    spark.createDataFrame(rows, CLEAN_SCHEMA).write.parquet(path)
    return path, rows


def _in_order(files: list) -> list:
    return sorted(files, key=lambda f: (f[1], f[0]))


def _run(spark, tmp_path, files, job, per_trigger, runs):
    """Apply the files in one run or several, and return the rows of the last."""
    warehouse, _ = _start(spark)
    target, progress, root = scratch_path(spark, "target"), scratch_path(spark, "progress"), str(tmp_path / "drops")
    files = _in_order(files)
    for i in range(runs):
        write_drops(root, files[i * len(files) // runs : (i + 1) * len(files) // runs])
        found = job(spark, root, warehouse, target, progress, per_trigger)
    return found.collect()


def _best(counts: Counter) -> list[tuple]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0])) + [(None, None)] * 2


@pytest.mark.parametrize(("seed", "per_trigger", "runs"), [(1, None, 1), (2, 5, 1), (3, 4, 2)])
def test_leaders_follow_every_file(spark, tmp_path, seed, per_trigger, runs):
    files = _files(seed, [None, *range(1, 60)], 6)
    found = _run(spark, tmp_path, files, leaders.follow_leaders, per_trigger, runs)
    _, held = _start(spark)
    rows = [(r[7], r[8], *r[1:7]) for r in held]
    known, expected = {1}, {}
    for name, _, records in _in_order(files):
        new = [(r[0], _cleansed(r)) for r in records if r[0] not in known and _cleansed(r)]
        rows += [clean for _, clean in new]
        known |= {code for code, _ in new if code is not None}
        consultants = Counter(r[4] for r in rows if r[4] is not None)
        instructors = Counter(r[5] for r in rows if r[5] not in (None, "SEM PROFESSOR"))
        activities = Counter(part.strip() for r in rows if r[6] is not None for part in r[6].split("+"))
        first, second = _best(activities)[:2]
        expected[name] = (len(rows), *_best(consultants)[0], *_best(instructors)[0], *first, *second)
    assert {r["drop_file"]: tuple(r)[2:] for r in found} == expected and len(found) == len(files)


def test_leaders_of_nothing(spark, tmp_path):
    root, target = str(tmp_path / "drops"), scratch_path(spark, "target")
    write_drops(root, [("inbox/2024-02-01/bad.csv", 1, [(1, "31/02/1990", *[None] * 6)])])
    (row,) = leaders.follow_leaders(spark, root, scratch_path(spark, "none"), target, scratch_path(spark, "progress")).collect()
    assert row["members"] == 0 and row["top_consultant"] is None and row["second_modality_total"] is None


def _key(record: tuple) -> tuple:
    """Missing values come before all others."""
    return tuple((value is not None, value) if value is not None else (False,) for value in record)


@pytest.mark.parametrize(("seed", "per_trigger", "runs"), [(4, None, 1), (5, 5, 1), (6, 4, 2)])
def test_versions_follow_every_file(spark, tmp_path, seed, per_trigger, runs):
    files = _files(seed, [None, 1, 2, 3, 4], 7)
    found = _run(spark, tmp_path, files, versions.replicate_versions, per_trigger, runs)
    _, held = _start(spark)
    history = {1: [(None, max(((r[7], r[8], *r[1:7]) for r in held if r[0] == 1), key=_key))]}
    for _, hours, records in _in_order(files):
        for code in {r[0] for r in records} - {None}:
            clean = [_cleansed(r) for r in records if r[0] == code and _cleansed(r)]
            if not clean:
                continue
            record, known = max(clean, key=_key), history.setdefault(code, [])
            if not known or (_key(record[:2]) >= _key(known[-1][1][:2]) and record != known[-1][1]):
                known.append((dt.datetime.fromtimestamp(BASE_US / 1e6 + hours * 3600), record))
    expected = {}
    for code, known in history.items():
        ends = [begin for begin, _ in known[1:]] + [None]
        for i, ((begin, record), end) in enumerate(zip(known, ends), 1):
            expected[code, i] = (*record[2:], *record[:2], begin, end)
    assert {(r["member_id"], r["version"]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 8


def test_state_of_a_past_day(spark):
    rows = [(7, 1, "ANA", None, dt.datetime(2024, 1, 2)), (7, 2, "BETO", dt.datetime(2024, 1, 2), None), (8, 1, "LIA", dt.datetime(2024, 1, 3), None)]
    table = spark.createDataFrame(rows, "member_id long, version long, consultant string, valid_from timestamp, valid_to timestamp")
    for name in CLEAN_SCHEMA.fieldNames():
        if name not in table.columns:
            table = table.selectExpr("*", f"NULL AS {name}")

    def at(day: int) -> list:
        found = versions.members_at(table, dt.datetime(2024, 1, day)).collect()
        return sorted((r["member_id"], r["consultant"]) for r in found)

    assert at(1) == [(7, "ANA")] and at(2) == [(7, "BETO")] and at(3) == [(7, "BETO"), (8, "LIA")]
