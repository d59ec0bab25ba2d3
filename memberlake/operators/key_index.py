"""The warehouse's member codes kept in buckets, so that a daily extract does not shuffle them.

An index is a folder with one numbered generation for each time it was built from the start. A
generation holds the codes, in files bucketed by member code, and the names of the warehouse files
they came from. ``refresh`` reads only files that are not covered yet. When a covered file is gone,
because the warehouse was replaced, it starts the next generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.operators.load import extract_new, read_warehouse
from memberlake.operators.quality import distinct_keys
from memberlake.schema import CLEAN_SCHEMA
from memberlake.sources import storage

KEY = "member_id"


def _generations(spark: SparkSession, index_path: str) -> list[str]:
    """Generations with a complete list of covered files, oldest first."""
    found = storage.matching(spark, f"{index_path.rstrip('/')}/generation-*/covered/*/_SUCCESS")
    return sorted({path.rpartition("/covered/")[0] for path in found})


def _covered(spark: SparkSession, generation: str) -> set[str]:
    return {r["file"] for r in spark.read.schema("file string").parquet(f"{generation}/covered/*").collect()}


def _codes(spark: SparkSession, generation: str) -> str:
    """Enter the generation's codes in the session's catalog as a bucketed table; returns its name."""
    name = f"member_codes_{uuid.uuid4().hex}"
    place = f"{generation}/codes".replace("\\", "\\\\").replace("'", "\\'")
    buckets = int(generation.rpartition("-")[2])
    spark.sql(
        f"CREATE TABLE {name} ({KEY} BIGINT) USING parquet "
        f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name


def refresh(spark: SparkSession, warehouse_path: str, index_path: str, buckets: int | None = None) -> int:
    """Add the codes of warehouse files that the index does not cover; returns how many files were read.

    Codes are written before the list of files. If a run breaks off in between, the next one adds
    the same codes again, which changes no extract.

    Without ``buckets``, a new index gets as many as the session has shuffle partitions. Spark shuffles
    codes in fewer buckets than that again.
    """
    warehouse = read_warehouse(spark, warehouse_path)
    files = set(warehouse.inputFiles())
    generations = _generations(spark, index_path)
    generation = generations[-1] if generations else None
    covered = _covered(spark, generation) if generation else set()
    if buckets is None:
        buckets = int(generation.rpartition("-")[2] if generation else spark.conf.get("spark.sql.shuffle.partitions"))
    if generation is None or covered - files or not generation.endswith(f"-{buckets}"):
        generation = f"{index_path.rstrip('/')}/generation-{len(generations):06d}-{buckets}"
        covered = set()
    new = sorted(files - covered)
    if new or not covered:
        rows = spark.read.schema(CLEAN_SCHEMA).parquet(*new) if new else warehouse
        name = _codes(spark, generation)
        distinct_keys(rows, KEY).repartition(buckets, KEY).write.insertInto(name)
        spark.sql(f"DROP TABLE {name}")
        listed = spark.createDataFrame([(file,) for file in new], "file string")
        listed.coalesce(1).write.parquet(f"{generation}/covered/{uuid.uuid4().hex}")
    return len(new)


def read_codes(spark: SparkSession, index_path: str) -> DataFrame:
    """The indexed member codes, which Spark knows to lie in buckets."""
    generations = _generations(spark, index_path)
    if not generations:
        raise FileNotFoundError(f"no member codes are indexed in {index_path}")
    name = _codes(spark, generations[-1])
    codes = spark.table(name).select(F.col(KEY))
    # The files stay; the data frame has found them already.
    spark.sql(f"DROP TABLE {name}")
    return codes


def extract_new_indexed(spark: SparkSession, source_raw: DataFrame, index_path: str) -> DataFrame:
    """``extract_new`` against the indexed codes: only the source's rows are shuffled."""
    return extract_new(source_raw, read_codes(spark, index_path))
