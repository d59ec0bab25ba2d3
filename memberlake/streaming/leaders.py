"""Who leads the dashboard's rankings after every drop file, from counts that the stream keeps.

The ingest adds members to the warehouse; this adds up what it appends. A micro-batch stores, for
each file and value that the file changes, the value's new total. Totals never fall, so a value's
current total is its highest one, and the next batch, or a later run, goes on from there without
reading the warehouse or old drop files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlake.functions.text import bundle_parts
from memberlake.operators.cleanse import cleanse_columns
from memberlake.operators.load import read_warehouse
from memberlake.schema import NO_INSTRUCTOR
from memberlake.sources import storage
from memberlake.sources.files import read_parquet_or_empty
from memberlake.streaming.ingest import APPENDED, BATCH, OUTCOME, DropIngest, classified_rows, process_drops

MEMBERS, CONSULTANT, INSTRUCTOR, MODALITY = RANKINGS = ("members", "consultant", "instructor", "modality")

TOTALS_SCHEMA = f"drop_file string, arrived_at timestamp, ranking string, value string, total long, {BATCH} long"
LEADERS_SCHEMA = (
    "drop_file string, arrived_at timestamp, members long, top_consultant string, top_consultant_total long, "
    "top_instructor string, top_instructor_total long, top_modality string, top_modality_total long, "
    "second_modality string, second_modality_total long"
)

# The batch number of the totals from before the first drop file.
START = -1


def _ranked_values(rows: DataFrame, *keep: str) -> DataFrame:
    """Every value that a row adds one to, with its ranking; the number of rows counts as a ranking of one value."""

    def entry(ranking: str, value: Column) -> Column:
        return F.struct(F.lit(ranking).alias("ranking"), value.alias("value"))

    instructor = F.when(F.col("instructor") != NO_INSTRUCTOR, F.col("instructor"))
    single = F.array(entry(MEMBERS, F.lit("")), entry(CONSULTANT, F.col("consultant")), entry(INSTRUCTOR, instructor))
    bundle = F.transform(F.coalesce(bundle_parts("modality"), F.array().cast("array<string>")), lambda v: entry(MODALITY, v))
    return rows.select(*keep, F.inline(F.concat(single, bundle))).where(F.col("value").isNotNull())


class RankingLeaders(DropIngest):
    """The drop ingest, with running totals in ``target/totals`` and each file's leaders in ``target/leaders``.

    Both have one folder for each micro-batch, which a retried batch replaces.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = f"{self.target}/totals/{BATCH}={START}"
        if not storage.exists(spark, f"{start}/_SUCCESS"):
            held = _ranked_values(read_warehouse(spark, self.warehouse_path)).groupBy("ranking", "value")
            none = [F.lit("").alias("drop_file"), F.lit(None).cast("timestamp").alias("arrived_at")]
            held.agg(F.count(F.lit(1)).alias("total")).select(*none, "ranking", "value", "total").write.mode("overwrite").parquet(start)
        super().__call__(batch, batch_id)
        self.add_up(spark, batch_id)

    def add_up(self, spark: SparkSession, batch_id: int) -> None:
        rows = classified_rows(spark, self.target).where(F.col(BATCH) == batch_id)
        files = rows.groupBy("drop_file").agg(F.min("arrived_at").alias("arrived_at"))
        appended = rows.where(F.col(OUTCOME) == APPENDED).select(*cleanse_columns(), "drop_file", "arrived_at")
        new = _ranked_values(appended, "drop_file", "arrived_at").groupBy("drop_file", "arrived_at", "ranking", "value")
        totals = read_parquet_or_empty(spark, f"{self.target}/totals", TOTALS_SCHEMA)
        before = totals.where(F.col(BATCH) < batch_id).groupBy("ranking", "value").agg(F.max("total").alias("before"))

        value = Window.partitionBy("ranking", "value").orderBy("arrived_at", "drop_file")
        counted = new.agg(F.count(F.lit(1)).alias("n")).join(before, ["ranking", "value"], "left")
        total = F.coalesce("before", F.lit(0)) + F.sum("n").over(value.rowsBetween(Window.unboundedPreceding, 0))
        changed = counted.select("drop_file", "arrived_at", "ranking", "value", total.alias("total"))
        changed.write.mode("overwrite").parquet(f"{self.target}/totals/{BATCH}={batch_id}")

        written = read_parquet_or_empty(spark, f"{self.target}/totals", TOTALS_SCHEMA).where(F.col(BATCH) == batch_id)
        earlier = before.select(F.lit("").alias("drop_file"), "ranking", "value", F.col("before").alias("total"))
        found = _leaders(files, earlier.unionByName(written.select("drop_file", "ranking", "value", "total")))
        found.write.mode("overwrite").parquet(f"{self.target}/leaders/{BATCH}={batch_id}")


def _leaders(files: DataFrame, totals: DataFrame) -> DataFrame:
    """First and second of each ranking after every file, given the totals that each file changed.

    Totals from before the files have an empty ``drop_file``. Totals never fall, so the best entry up
    to a file is the leader. Second is the best among entries of values that did not lead at the time
    and the leaders that were overtaken. An old entry of today's leader can't win there: whoever
    led then was better, and was overtaken since. Only two entries of each file and ranking matter.
    """
    # Smaller is better: the higher total, then the smaller text.
    entry = F.struct((-F.col("total")).alias("below"), F.col("value").alias("value"))
    best = Window.partitionBy("drop_file", "ranking").orderBy(F.col("total").desc(), F.col("value"))
    two = totals.withColumn("rank", F.row_number().over(best)).where("rank <= 2").groupBy("drop_file", "ranking").agg(
        F.min(F.when(F.col("rank") == 1, entry)).alias("first"), F.min(F.when(F.col("rank") == 2, entry)).alias("second")
    )
    start = files.sparkSession.createDataFrame([("", None)], "drop_file string, arrived_at timestamp")
    steps = files.unionByName(start).withColumn("ranking", F.explode(F.array(*map(F.lit, RANKINGS))))
    order = Window.partitionBy("ranking").orderBy(F.col("arrived_at").asc_nulls_first(), "drop_file")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    led = steps.join(two, ["drop_file", "ranking"], "left").withColumn("leader", F.min("first").over(so_far))
    led = led.withColumn("previous", F.lag("leader").over(order))
    overtaken = F.when(F.col("previous.value") != F.col("leader.value"), F.col("previous"))
    behind = F.when(F.col("first.value") != F.col("leader.value"), F.col("first")).otherwise(F.col("second"))
    led = led.withColumn("runner_up", F.min(F.least(overtaken, behind)).over(so_far)).where("drop_file <> ''")

    def of(ranking: str, place: str, name: str) -> list[Column]:
        held = F.max(F.when(F.col("ranking") == ranking, F.col(place)))
        return [held["value"].alias(name), (-held["below"]).alias(f"{name}_total")]

    members = F.max(F.when(F.col("ranking") == MEMBERS, -F.col("leader.below")))
    return led.groupBy("drop_file", "arrived_at").agg(
        F.coalesce(members, F.lit(0)).alias("members"),
        *of(CONSULTANT, "leader", "top_consultant"),
        *of(INSTRUCTOR, "leader", "top_instructor"),
        *of(MODALITY, "leader", "top_modality"),
        *of(MODALITY, "runner_up", "second_modality"),
    )


def follow_leaders(
    spark: SparkSession, drop_root: str, warehouse_path: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the drop files available now, as ``ingest_drops`` does, and return every file's leaders so far."""
    process_drops(spark, drop_root, RankingLeaders(warehouse_path, target), checkpoint, max_files_per_trigger, max_bytes_per_trigger)
    return read_parquet_or_empty(spark, f"{target.rstrip('/')}/leaders", LEADERS_SCHEMA).drop(BATCH)
