"""The month-partitioned archive: period reads skip other months and keep every row of the period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from memberlake.plans.files import PARTITIONED_ARCHIVE_SCHEMA
from memberlake.schema import ARCHIVE_COLUMNS
from memberlake.sources.files import read_months, write_partitioned_by_month
from memberlake.tables import read_table, scratch_path


def test_period_read_prunes_months(spark, odd_dir):
    archive = read_table(spark, odd_dir, "member_archive").select(*ARCHIVE_COLUMNS)
    path = scratch_path(spark, "by-month")
    write_partitioned_by_month(archive, path)
    start, end = dt.date(2022, 3, 15), dt.date(2022, 6, 10)
    got = read_months(spark, path, PARTITIONED_ARCHIVE_SCHEMA, start, end)
    want = archive.where(F.col("last_visit_date").between(start, end))
    assert got.drop("visit_month").exceptAll(want).count() == 0
    assert want.exceptAll(got.drop("visit_month")).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_month" in plan
    assert "2022-03-01" in plan.split("PartitionFilters:")[1].split("]")[0]
