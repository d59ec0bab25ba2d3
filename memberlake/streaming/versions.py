"""Dated versions of each member's record, replicated from the drop files.

The first version is what the warehouse holds, or a member's first drop row. Each later file adds a
version if it brings another record whose visit is not older. Versions are only ever added: a version
ends where the next begins, so that is worked out on reading, and stored files never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlake.functions.dates import has_bad_date_text
from memberlake.operators.cleanse import cleanse_columns
from memberlake.operators.load import read_warehouse
from memberlake.operators.quality import distinct_keys
from memberlake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS
from memberlake.sources import storage
from memberlake.sources.files import read_parquet_or_empty
from memberlake.streaming.ingest import BATCH, process_drops

KEY = "member_id"

# A record's columns in the order that decides between several: the latest visit, then the greatest values.
VISIT = ["last_visit_date", "last_visit_time"]
RECORD = VISIT + [c for c in CLEAN_COLUMNS if c not in (KEY, *VISIT)]

# The batch number of the versions taken from the warehouse.
START = -1

_TYPES = {f.name: f.dataType.simpleString() for f in CLEAN_SCHEMA.fields}
STORED_SCHEMA = ", ".join([
    f"{KEY} long", "version long", *[f"{c} {_TYPES[c]}" for c in CLEAN_COLUMNS[1:]], "valid_from timestamp", f"{BATCH} long",
])


def _latest() -> Column:
    return F.max(F.struct(*RECORD)).alias("record")


class MemberVersions:
    """The per-micro-batch function: new versions in ``target/versions``, rows with invalid dates in ``target/quarantine``.

    Both have one folder for each micro-batch, which a retried batch replaces. The warehouse is
    only read, once, before the first batch.
    """

    def __init__(self, warehouse_path: str, target: str):
        self.warehouse_path = warehouse_path
        self.target = target.rstrip("/")

    def _write(self, versions: DataFrame, batch_id: int) -> None:
        rows = versions.select(KEY, "version", *[F.col(f"record.{c}").alias(c) for c in CLEAN_COLUMNS[1:]], "valid_from")
        rows.write.mode("overwrite").parquet(f"{self.target}/versions/{BATCH}={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not storage.exists(spark, f"{self.target}/versions/{BATCH}={START}/_SUCCESS"):
            held = read_warehouse(spark, self.warehouse_path).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(_latest())
            self._write(held.select(KEY, F.lit(1).cast("long").alias("version"), "record", F.lit(None).cast("timestamp").alias("valid_from")), START)
        rows = batch.withColumn("_bad", has_bad_date_text()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = rows.where("_bad").select(*RAW_COLUMNS, "drop_file", "arrived_at")
            bad.write.mode("overwrite").parquet(f"{self.target}/quarantine/{BATCH}={batch_id}")
            good = rows.where(~F.col("_bad") & F.col(KEY).isNotNull()).select(*cleanse_columns(), "drop_file", "arrived_at")
            stored = read_parquet_or_empty(spark, f"{self.target}/versions", STORED_SCHEMA).where(F.col(BATCH) < batch_id)
            self._write(next_versions(good, stored), batch_id)
        finally:
            rows.unpersist()


def next_versions(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions that drop rows add to the stored ones: ``member_id, version, record, valid_from``.

    Each file is first reduced to one record for each member, on every partition before the shuffle,
    so a member has no more records here than there are files. A record with an older visit than one
    before it changes nothing; of the others, each that differs from its predecessor is a version.
    """
    arrived = rows.groupBy(KEY, "arrived_at", "drop_file").agg(_latest())
    known = stored.join(distinct_keys(rows, KEY), KEY, "left_semi").groupBy(KEY).agg(
        F.max(F.struct("version", F.struct(*RECORD).alias("record"))).alias("current")
    )
    current = known.select(
        KEY, F.lit(None).cast("timestamp").alias("arrived_at"), F.lit("").alias("drop_file"), "current.record", "current.version"
    )
    steps = current.unionByName(arrived.withColumn("version", F.lit(None).cast("long")))
    order = Window.partitionBy(KEY).orderBy(F.col("arrived_at").asc_nulls_first(), "drop_file")
    visit = F.struct(*[F.col(f"record.{c}") for c in VISIT])
    steps = steps.withColumn("latest", F.max(visit).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    kept = steps.where(visit == F.col("latest")).withColumn("previous", F.lag("record").over(order))
    changed = kept.where(F.col("version").isNotNull() | F.col("previous").isNull() | ~F.col("record").eqNullSafe(F.col("previous")))
    base = F.coalesce(F.max("version").over(Window.partitionBy(KEY)) - 1, F.lit(0))
    numbered = changed.withColumn("number", base + F.row_number().over(order)).where("version IS NULL")
    return numbered.select(KEY, F.col("number").alias("version"), "record", F.col("arrived_at").alias("valid_from"))


def read_versions(spark: SparkSession, target: str) -> DataFrame:
    """All versions, each with the time it was valid from (null: from the start) and to (null: current)."""
    stored = read_parquet_or_empty(spark, f"{target.rstrip('/')}/versions", STORED_SCHEMA)
    later = F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("version"))
    return stored.select(KEY, "version", *CLEAN_COLUMNS[1:], "valid_from", later.alias("valid_to"))


def members_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """Every member's record as it was known at a moment."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(*CLEAN_COLUMNS)


def replicate_versions(
    spark: SparkSession, drop_root: str, warehouse_path: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the drop files available now to the stored versions and return them all."""
    process_drops(spark, drop_root, MemberVersions(warehouse_path, target), checkpoint, max_files_per_trigger, max_bytes_per_trigger)
    return read_versions(spark, target)
