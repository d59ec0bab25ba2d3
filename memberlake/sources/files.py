"""File tables: Parquet targets that may not exist yet, staged CSV, partitioned archives."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlake.schema import RAW_SCHEMA


def _is_missing_path(err: AnalysisException) -> bool:
    cls = err.getCondition() or ""
    return cls == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table, or an empty one with ``schema`` when the path does not exist.

    Only a missing path counts as empty; any other failure propagates, since treating
    an unreadable warehouse as empty would reload every member.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed, comma-separated UTF-8 folder, replacing earlier content.

    Values with commas, quotes or line breaks are quoted; outer spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a headed CSV folder with a declared schema (multi-line quoted values allowed)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Stage ``df`` as CSV at ``path`` and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(spark, path, schema)


def write_partitioned_by_month(
    df: DataFrame, path: str, date_column: str = "last_visit_date", partition: str = "visit_month"
) -> None:
    """Write ``df`` partitioned by the first day of the month of ``date_column``, replacing content.

    The rebalance hint lets adaptive execution split a hot month over several tasks
    and merge thin months, so no month lands in one oversized task or many tiny files.
    Rows with a null date go to the null partition.
    """
    staged = df.withColumn(partition, F.trunc(F.col(date_column), "month"))
    staged.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


def read_months(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    start,
    end,
    date_column: str = "last_visit_date",
    partition: str = "visit_month",
) -> DataFrame:
    """Rows of a month-partitioned table whose ``date_column`` lies in ``[start, end]``.

    The bound on the partition column lets Spark skip every month folder outside the
    period before opening a file; the bound on the date itself trims the edge months.
    """
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    months = F.col(partition).between(F.trunc(start_d, "month"), F.trunc(end_d, "month"))
    return read_partitioned(spark, path, schema).where(months & F.col(date_column).between(start_d, end_d))
