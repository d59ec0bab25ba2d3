"""Appends that count once, however often they are tried.

The rows to add are written to a plan folder first. Once that is complete, they never change: a job
that is run again after a failure finds them there. Their files are then moved into the table one by
one, under names of their own. A file that is gone from the plan has landed, so a retry only moves
what is left, and repeated rows or rows without a key need no comparison.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlake.sources import storage
from memberlake.sources.files import read_parquet_or_empty


def planned_batch(spark: SparkSession, plan_path: str) -> str | None:
    """Path of the batch that a plan folder holds, if its rows are complete."""
    found = storage.matching(spark, f"{plan_path.rstrip('/')}/batch-*")
    return found[0] if found else None


def append_once(
    spark: SparkSession, rows: Callable[[], DataFrame], table_path: str, plan_path: str, landed: Callable[[str], None] | None = None
) -> str:
    """Append the rows that ``rows`` gives to a Parquet table, once for each plan folder.

    ``rows`` is only asked if the plan folder holds no complete batch yet. ``landed`` is told the
    path of each file in the table. Returns the batch's name, with which these files begin.
    """
    batch = planned_batch(spark, plan_path)
    if batch is None:
        run = uuid.uuid4().hex
        rows().write.parquet(f"{plan_path.rstrip('/')}/unfinished-{run}")
        batch = f"{plan_path.rstrip('/')}/batch-{run}"
        storage.move(spark, f"{plan_path.rstrip('/')}/unfinished-{run}", batch)
    name = batch.rpartition("/")[2]
    for path in storage.matching(spark, f"{batch}/part-*"):
        target = f"{table_path.rstrip('/')}/{name}-{path.rpartition('/')[2]}"
        storage.move(spark, path, target)
        if landed:
            landed(target)
    return name


def read_with_batch(spark: SparkSession, table_path: str, schema: T.StructType, batch: str, name: str = "appended") -> DataFrame:
    """A table's rows with a column ``name`` that tells whether ``append_once`` added them as ``batch``."""
    rows = read_parquet_or_empty(spark, table_path, schema)
    if not storage.exists(spark, table_path):
        return rows.withColumn(name, F.lit(False))
    return rows.select("*", F.col("_metadata.file_name").startswith(f"{batch}-").alias(name))
