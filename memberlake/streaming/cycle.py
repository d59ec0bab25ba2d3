"""One day's work on the warehouse: the drop files first, then the operational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.operators.load import incremental_load_with_quarantine, read_warehouse
from memberlake.schema import CLEAN_SCHEMA
from memberlake.sources import storage
from memberlake.streaming.ingest import ingest_drops

EARLIER, DROP, SOURCE = "earlier", "drop", "source"


def _files(spark: SparkSession, table_path: str) -> set[str]:
    return {path.rpartition("/")[2] for path in storage.matching(spark, f"{table_path.rstrip('/')}/*.parquet")}


def daily_cycle(
    spark: SparkSession, drop_root: str, source_raw: DataFrame, warehouse_path: str, quarantine_path: str, target: str,
    checkpoint: str, **limits: int,
) -> DataFrame:
    """Ingest new drop files, then load the members that the source has and the warehouse still lacks.

    The source load sees the warehouse as the ingest left it, so no member is loaded by both. Rows
    with invalid dates are set aside by each: in ``target`` by the ingest, in ``quarantine_path`` by
    the source load. ``checkpoint`` remembers the drop files, so a repeated cycle reads new ones only.
    ``limits`` are those of ``ingest_drops``.

    Returns the warehouse with a column ``origin``: ``earlier`` for rows there at the start of this
    cycle, else ``drop`` or ``source``. Each load adds files of its own, and these tell the origin.
    """
    read_warehouse(spark, warehouse_path)  # undoes a replacement that broke off
    at_start = _files(spark, warehouse_path)
    ingest_drops(spark, drop_root, warehouse_path, target, checkpoint, **limits)
    after_drops = _files(spark, warehouse_path)
    incremental_load_with_quarantine(spark, source_raw, warehouse_path, quarantine_path)
    origins = [(name, EARLIER if name in at_start else DROP if name in after_drops else SOURCE) for name in _files(spark, warehouse_path)]
    files = spark.createDataFrame(origins, "_file string, origin string")
    rows = spark.read.schema(CLEAN_SCHEMA).parquet(warehouse_path).select("*", F.col("_metadata.file_name").alias("_file"))
    return rows.join(files, "_file").drop("_file")
