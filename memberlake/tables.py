"""Reading the member tables and locating shared scratch storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from memberlake.sources import storage

def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` by name."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Jobs that cut lineage or stage tables write below this folder, so it must be
    storage that every executor can reach (``spark.checkpoint.dir``).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the checkpoint root for tables written by one job."""
    return f"{checkpoint_root(spark)}/memberlake/{label}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and read it back.

    This cuts the lineage: the result no longer depends on the tables it came from
    (which a load may be about to change) and is computed exactly once. A lost
    executor re-reads the written files instead of recomputing the plan. The table is
    deleted when the application ends, so results to keep are written elsewhere.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    storage.delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
