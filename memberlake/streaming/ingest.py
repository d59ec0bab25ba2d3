"""Structured Streaming ingest of daily member file drops.

Drop files arrive as headed CSV files under ``<drop_root>/inbox/<yyyy-MM-dd>/``.
A file stream reads them with the declared raw schema; each file's path (relative,
``inbox/<day>/<name>.csv``) becomes ``drop_file`` and its modification time
``arrived_at``. Every micro-batch runs ``foreachBatch`` with the batch rules of the
incremental load: a row is new when its member code is not yet known, new rows with
invalid date text are quarantined raw, and the other new rows are cleansed and
appended. There is no watermark, so late rows load like any other.

Within a micro-batch the files are applied in order of ``(arrived_at, drop_file)``
as if one at a time, so the result does not depend on how the source groups files
into batches. That sequential rule is evaluated set-wise: a member becomes known in
the first file (in that order) where it has a row with valid dates.

Exactly-once output: each micro-batch writes its rows, each tagged with its outcome,
in one job into a partition named by the batch id (sub-partitioned by outcome),
replacing whatever an earlier attempt of the same batch wrote. The quarantine and the
per-file counts are read from that one table. The batch's cleansed new members are then
written to a folder of their own, and its files are moved into the warehouse one by one. A
retried batch whose folder is complete only moves what is left, so every row reaches the
warehouse once, and a batch that is classified again finds the warehouse as it was. The stream
checkpoint records which files each batch owns, so a restart neither repeats nor skips a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlake.functions.dates import has_bad_date_text
from memberlake.operators.cleanse import cleanse_columns
from memberlake.functions.text import bundle_parts
from memberlake.operators.quality import distinct_keys
from memberlake.operators.ranking import count_by
from memberlake.operators.load import read_warehouse
from memberlake.schema import RAW_COLUMNS, RAW_SCHEMA
from memberlake.sources import storage
from memberlake.sources.files import read_parquet_or_empty

KEY = "member_id"
BATCH = "load_batch"

APPENDED = "appended"
QUARANTINED = "quarantined"
KNOWN = "known"

# Layout of the drop folder: inbox/<day>/<file>.csv below the drop root.
DROP_GLOB = "inbox/*/*.csv"
# Drop files quote every non-null value, so only an unquoted empty field is null.
# The CSV null marker is set to a control character that typed text never holds,
# which keeps a quoted empty field as empty text.
CSV_NULL_MARKER = "\u0001"

OUTCOME = "outcome"
# Whether a drop row holds no invalid date text.
VALID = "_valid"

# One row per drop row: the raw record, its file and arrival, the batch and the outcome.
CLASSIFIED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("drop_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField(BATCH, T.LongType()),
        T.StructField(OUTCOME, T.StringType()),
    ]
)


def drop_stream(
    spark: SparkSession,
    drop_root: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of drop rows: the eight raw columns, ``drop_file`` and ``arrived_at``.

    Files are admitted oldest modification time first, whatever their age. A micro-batch is
    bounded by a number of files or by their bytes, not by both. Quoted values may span lines;
    an unquoted empty field is null and a quoted empty field is empty text.
    """
    reader = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .option("enforceSchema", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    rows = reader.csv(f"{drop_root.rstrip('/')}/{DROP_GLOB}")
    return rows.select(
        *RAW_COLUMNS,
        F.substring_index("_metadata.file_path", "/", -3).alias("drop_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def with_date_check(drops: DataFrame) -> DataFrame:
    """Drop rows with a column ``_valid``: whether they hold no invalid date text."""
    return drops.withColumn(VALID, ~has_bad_date_text())


def classify_increment(drops: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Tag each drop row ``appended``, ``quarantined`` or ``known`` (column ``outcome``).

    Files are applied in order of ``(arrived_at, drop_file)``; ``known_keys`` holds the
    distinct non-null member codes known before the first of them. A non-null code
    not yet known becomes known in its first file with a valid-date row: its rows in
    that file are new (appended if valid, quarantined if not), its rows in earlier
    files are quarantined (they are all invalid), and its rows in later files are
    known. Null codes are always new and take no part in the joins, which would send them all
    to one task. Both steps are a partial aggregate and joins on the member code, so no
    member's rows are gathered in one place. A column ``_valid`` of ``drops`` is taken as it is;
    without one, the dates are checked here, in each branch of the plan.
    """
    if VALID not in drops.columns:
        drops = with_date_check(drops)
    new_outcome = F.when(F.col(VALID), F.lit(APPENDED)).otherwise(F.lit(QUARANTINED))
    nameless = drops.where(F.col(KEY).isNull())
    drops = drops.where(F.col(KEY).isNotNull())
    order = F.struct(F.col("arrived_at"), F.col("drop_file"))
    tagged = drops.join(known_keys.select(KEY, F.lit(True).alias("_known")), KEY, "left")
    first_valid = (
        tagged.where(F.col("_known").isNull() & F.col(VALID))
        .groupBy(KEY)
        .agg(F.min(order).alias("_first"))
    )
    with_first = tagged.join(first_valid, KEY, "left")
    outcome = (
        F.when(F.col("_known"), F.lit(KNOWN))
        .when(F.col("_first").isNull() | (order < F.col("_first")), F.lit(QUARANTINED))
        .when(order == F.col("_first"), new_outcome)
        .otherwise(F.lit(KNOWN))
    )
    keyed = with_first.withColumn(OUTCOME, outcome).drop(VALID, "_known", "_first")
    return keyed.unionByName(nameless.withColumn(OUTCOME, new_outcome).drop(VALID))


def file_counts(classified: DataFrame) -> DataFrame:
    """Per drop file: arrival, rows, and how many were appended, quarantined or known."""
    def n(kind: str):
        return F.count(F.when(F.col("outcome") == kind, F.lit(1)))

    return classified.groupBy("drop_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        n(APPENDED).alias("appended_rows"),
        n(QUARANTINED).alias("quarantined_rows"),
        n(KNOWN).alias("known_rows"),
    )


class DropIngest:
    """The per-micro-batch function of the drop stream.

    ``target/classified`` holds every drop row with its ``outcome``, partitioned by
    ``load_batch`` and ``outcome``; a batch is written by a single job.
    ``warehouse_path`` is the warehouse that new members are added to.
    """

    def __init__(self, warehouse_path: str, target: str):
        self.warehouse_path = warehouse_path
        self.target = target.rstrip("/")

    def known_keys(self, spark: SparkSession, batch_keys: DataFrame) -> DataFrame:
        """Codes of the batch that the warehouse already holds.

        The warehouse is semi-joined with the batch's distinct codes before deduplication, so
        that a large one is filtered, not shuffled, when those codes are few.
        """
        return distinct_keys(read_warehouse(spark, self.warehouse_path).select(KEY).join(batch_keys, KEY, "left_semi"), KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ready = f"{self.target}/cleansed/{BATCH}={batch_id}"
        if not storage.exists(spark, f"{ready}/_SUCCESS"):
            self.classify(batch, batch_id, ready)
        for path in storage.matching(spark, f"{ready}/part-*"):
            storage.move(spark, path, f"{self.warehouse_path}/{path.rpartition('/')[2]}")

    def classify(self, batch: DataFrame, batch_id: int, ready: str) -> None:
        """Write the batch's rows by outcome, then its new members, cleansed, to ``ready``."""
        spark = batch.sparkSession
        # The batch is read by several branches of the plan; keep one parsed copy, its dates checked.
        rows = with_date_check(batch).persist(StorageLevel.MEMORY_AND_DISK)
        path = f"{self.target}/classified/{BATCH}={batch_id}"
        try:
            known = self.known_keys(spark, distinct_keys(rows, KEY))
            (
                classify_increment(rows, known)
                .select(*RAW_COLUMNS, "drop_file", "arrived_at", OUTCOME)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy(OUTCOME)
                .parquet(path)
            )
        finally:
            rows.unpersist()
        new = classified_rows(spark, self.target).where((F.col(BATCH) == batch_id) & (F.col(OUTCOME) == APPENDED))
        new.select(*cleanse_columns()).write.mode("overwrite").parquet(ready)


def ingest_drops(
    spark: SparkSession,
    drop_root: str,
    warehouse_path: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Process every drop file available now, adding new members to the warehouse, then stop."""
    process_drops(spark, drop_root, DropIngest(warehouse_path, target), checkpoint, max_files_per_trigger, max_bytes_per_trigger)


def process_drops(
    spark: SparkSession,
    drop_root: str,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Hand every drop file available now to ``handle``, one micro-batch after the other, then stop.

    ``checkpoint`` keeps the stream's progress; running again with the same
    checkpoint resumes after the last completed batch and picks up new files only.
    """
    query = (
        drop_stream(spark, drop_root, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def classified_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every drop row the stream has processed, with ``load_batch`` and ``outcome``."""
    return read_parquet_or_empty(spark, f"{target.rstrip('/')}/classified", CLASSIFIED_SCHEMA)


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """Everything the stream appended, cleansed: the clean columns plus ``drop_file``."""
    rows = classified_rows(spark, target).where(F.col(OUTCOME) == APPENDED)
    return rows.select(*cleanse_columns(), "drop_file")


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """Everything the stream set aside: the raw columns plus ``drop_file``."""
    rows = classified_rows(spark, target).where(F.col(OUTCOME) == QUARANTINED)
    return rows.select(*RAW_COLUMNS, "drop_file")


def drop_file_counts(spark: SparkSession, target: str) -> DataFrame:
    """Per drop file: its arrival and the split of its rows under the stream ingest."""
    return file_counts(classified_rows(spark, target))


def modality_totals(rows: DataFrame) -> DataFrame:
    """Occurrences of each trimmed activity over all ``rows`` (no period; null dates count).

    Distinct bundle texts are counted first, then split, so the explode runs on a
    handful of aggregated rows.
    """
    bundles = rows.where(F.col("modality").isNotNull()).groupBy("modality").agg(F.count(F.lit(1)).alias("n"))
    return (
        bundles.select(F.explode(bundle_parts("modality")).alias("modality"), "n")
        .groupBy("modality")
        .agg(F.sum("n").alias("total"))
    )


def consultant_totals(rows: DataFrame) -> DataFrame:
    """Rows per non-null consultant value, compared exactly as stored."""
    return count_by(rows, "consultant")
