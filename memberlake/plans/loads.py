"""Serving-table jobs that only need a place to write: reseed and the replayed arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.operators import load
from memberlake.tables import read_table, scratch_path


def reseed_snapshot(spark: SparkSession, tables: str, serving_path: str | None = None) -> DataFrame:
    """Replace a serving table with the first 100 archive rows by member code."""
    archive = read_table(spark, tables, "member_archive")
    return load.reseed_snapshot(spark, archive, serving_path or scratch_path(spark, "serving"), 100)


RESEED_SNAPSHOT_SQL = """
SELECT member_id, birth_date, sex, consultant, instructor, modality, referral, last_visit_date, last_visit_time
FROM member_archive ORDER BY member_id NULLS FIRST, index LIMIT 100
"""


def replay_arrivals(spark: SparkSession, tables: str, serving_path: str | None = None) -> DataFrame:
    """Reseed a serving table, then twelve 100-row backfills, tagging each row with its step."""
    archive = read_table(spark, tables, "member_archive")
    return load.replay_arrivals(spark, archive, serving_path or scratch_path(spark, "serving"), 12, 100)
