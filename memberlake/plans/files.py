"""Jobs that stage or lay out tables in files below the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from memberlake.schema import ARCHIVE_COLUMNS, CLEAN_SCHEMA
from memberlake.sources.files import csv_roundtrip, read_partitioned, write_partitioned_by_month
from memberlake.plans.source import read_source
from memberlake.tables import read_table, scratch_path

PARTITIONED_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("index", T.LongType(), True)]
    + list(CLEAN_SCHEMA.fields)
    + [T.StructField("visit_month", T.DateType(), True)]
)


def staged_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the raw source as a headed CSV folder and read it back with the raw schema."""
    return csv_roundtrip(spark, read_source(spark, tables), scratch_path(spark, "staged-csv"))


STAGED_CSV_ROUNDTRIP_SQL = """
SELECT member_id, nullif(birth_date, '') AS birth_date, nullif(sex, '') AS sex,
       nullif(consultant, '') AS consultant, nullif(instructor, '') AS instructor,
       nullif(last_status, '') AS last_status, nullif(modality, '') AS modality,
       nullif(referral, '') AS referral
FROM member_source
"""


def archive_partitioned_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Write the archive partitioned by visit month and read the written table back."""
    archive = read_table(spark, tables, "member_archive").select(*ARCHIVE_COLUMNS)
    path = scratch_path(spark, "archive-by-month")
    write_partitioned_by_month(archive, path)
    return read_partitioned(spark, path, PARTITIONED_ARCHIVE_SCHEMA)


ARCHIVE_PARTITIONED_BY_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month FROM member_archive
"""
