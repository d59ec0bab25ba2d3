"""Master records, visit histories, period answers and the instructor plan against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import heapq
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_for, duck_rows, norm, spark_rows
from memberlake.operators import assign, histories, periods
from memberlake.plans import members, serving
from memberlake.schema import CLEAN_SCHEMA, NO_INSTRUCTOR
from memberlake.tables import read_table

CASES = {
    "member_visit_history": (members.member_visit_history, members.MEMBER_VISIT_HISTORY_SQL),
    "dashboard_period_answers": (serving.dashboard_period_answers, serving.DASHBOARD_PERIOD_ANSWERS_SQL),
    "retention_by_cohort": (members.retention_by_cohort, members.RETENTION_BY_COHORT_SQL),
    "member_master_record": (members.member_master_record, members.MEMBER_MASTER_RECORD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tiny_dir, odd_dir, name, folder):
    tables = {"sf0.001": tiny_dir, "odd": odd_dir}[folder]
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck_for(tables), sql)


def test_order_and_repeats_do_not_matter(spark, odd_dir):
    names = ["member_source", "member_drops", "warehouse_members", "member_archive"]
    once = [read_table(spark, odd_dir, n) for n in names]
    twice = [t.union(t).orderBy(F.rand(3)) for t in once]
    for job in (histories.master_record, histories.visit_history, histories.retention_by_cohort):
        assert spark_rows(job(once[:2], once[2:])) == spark_rows(job(twice[:2], twice[2:]))


def test_answers_for_given_dates(spark, odd_dir):
    table = read_table(spark, odd_dir, "serving_members")
    start, end = dt.date(2021, 3, 10), dt.date(2022, 8, 5)
    (found,) = periods.answers_between(table, start, end).collect()
    con = duck_for(odd_dir)
    con.execute(
        "CREATE OR REPLACE VIEW serving_members AS SELECT * REPLACE (last_visit_date AS last_visit_date) "
        f"FROM '{odd_dir}/serving_members.parquet' WHERE last_visit_date BETWEEN DATE '{start}' AND DATE '{end}'"
    )
    # The longest span of what lies in the period is the period.
    _, rows = duck_rows(con, f"SELECT * FROM ({serving.DASHBOARD_PERIOD_ANSWERS_SQL}) ORDER BY last_month - first_month DESC LIMIT 1")
    assert (found["start_date"], found["end_date"]) == (start, end)
    assert tuple(norm(v) for v in found[2:]) == rows[0][2:]
    assert periods.answers_between(table, dt.date(1900, 1, 1), dt.date(1900, 2, 1)).count() == 0
    assert periods.period_answers(spark.createDataFrame([], CLEAN_SCHEMA)).count() == 0


def _row_by_row(rows: list[tuple]) -> dict[int, str]:
    """Each row without an instructor to the one with the fewest rows so far."""
    loads: dict[str, int] = {}
    for _, _, name in rows:
        if name not in (None, NO_INSTRUCTOR):
            loads[name] = loads.get(name, 0) + 1
    heap = [(n, name) for name, n in loads.items()]
    heapq.heapify(heap)
    found = {}
    for index, _, name in sorted(rows, key=lambda r: r[0]):
        if name == NO_INSTRUCTOR and heap:
            load, best = heap[0]
            found[index] = best
            heapq.heapreplace(heap, (load + 1, best))
    return found


@pytest.mark.parametrize(("start", "free"), [([5, 5, 9, 1, 30], 40), ([3], 7), ([2, 8], 3), ([1, 1, 1], 0), ([], 5)])
def test_plan_equals_the_row_by_row_rule(spark, start, free):
    rng = random.Random(len(start) + free)
    names = [name for i, n in enumerate(start) for name in [f"I{9 - i}"] * n] + [NO_INSTRUCTOR] * free + [None] * 4
    rng.shuffle(names)
    rows = [(7 * i, rng.choice([None, i]), name) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows, "index long, member_id long, instructor string")
    found = assign.balance_instructors(table).collect()
    assert {r["index"]: r["instructor"] for r in found} == _row_by_row(rows)
    assert {r["index"]: r["member_id"] for r in found} == {i: m for i, m, n in rows if n == NO_INSTRUCTOR and start}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plan_for_the_archive(spark, tiny_dir, odd_dir, folder):
    tables = {"sf0.001": tiny_dir, "odd": odd_dir}[folder]
    rows = [tuple(r) for r in read_table(spark, tables, "member_archive").select("index", "member_id", "instructor").collect()]
    found = members.instructor_balance_plan(spark, tables).collect()
    assert {r["index"]: r["instructor"] for r in found} == _row_by_row(rows) and len(found) == len(_row_by_row(rows))
