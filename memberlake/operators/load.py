"""Loads: incremental extract and append, quarantine, backfill, reseed and upsert.

The warehouse is insert-only: a member already loaded is never extracted again.
Each load reads its target afresh, computes the rows to add with an anti-join on
the member code, cuts the lineage of those rows by writing them once below the checkpoint folder (so they no
longer depend on the table they are about to change), and then writes them. A
retried load therefore skips whatever already landed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlake.functions.dates import has_bad_date_text
from memberlake.operators.cleanse import BadDateText, cleanse_members
from memberlake.operators.commit import append_once, read_with_batch
from memberlake.operators.quality import distinct_keys
from memberlake.operators.ranking import with_row_number, with_running_sum
from memberlake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from memberlake.sources import storage
from memberlake.sources.files import read_parquet_or_empty
from memberlake.tables import freeze

KEY = "member_id"

# Members whose repeated rows are settled together when a backfill's batches are worked out.
SEGMENT = 100_000

def backfill_order() -> list:
    """Backfill order: oldest visit first (undated rows first), then member code, then row number."""
    return [
        F.col("last_visit_date").asc_nulls_first(),
        F.col("member_id").asc_nulls_first(),
        F.col("index").asc(),
    ]


def reseed_order() -> list:
    """Reseed order: member code (null codes first), then row number."""
    return [F.col("member_id").asc_nulls_first(), F.col("index").asc()]


def new_rows(source: DataFrame, target: DataFrame, key: str = KEY, few: bool = False) -> DataFrame:
    """Rows of ``source`` whose key equals no non-null key of ``target``.

    Null keys match nothing and always pass; repeated new keys pass as often as they
    occur. Null-key rows bypass the join, so however many there are they are never
    shuffled into the one partition that a null key hashes to.

    The target is reduced to its distinct keys first. Each task holds only its own share of them:
    Spark would judge by the size of the compressed files and send millions of keys to every task.
    ``few`` tells that the target is small whatever the size of the source, so that its keys are
    sent to the source's rows instead.
    """
    keys = distinct_keys(target, key).hint("broadcast" if few else "shuffle_hash")
    keyed = source.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return keyed.unionByName(source.where(F.col(key).isNull()))


def extract_new(source_raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """The eight raw columns of source rows whose member is not yet in the warehouse."""
    return new_rows(source_raw.select(*RAW_COLUMNS), warehouse.select(KEY))


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse, empty if there is none yet; a replacement that broke off is undone first."""
    storage.restore_table(spark, path)
    return read_parquet_or_empty(spark, path, CLEAN_SCHEMA)


def _frozen(df: DataFrame) -> DataFrame:
    # A written table in the shared checkpoint folder of the session.
    return freeze(df, "load")


def incremental_load(spark: SparkSession, source_raw: DataFrame, warehouse_path: str) -> DataFrame:
    """Extract new members, cleanse them and append them to the warehouse; strict on dates.

    Fails with ``BadDateText`` before writing anything if an extracted row has
    non-empty, invalid birth, status-date or status-time text. A missing warehouse is
    created. Returns the appended rows.
    """
    warehouse = read_warehouse(spark, warehouse_path)
    extracted = _frozen(extract_new(source_raw, warehouse))
    none = F.lit(None).cast("string")
    bad = extracted.agg(
        F.count_if(has_bad_date_text(status=none)).alias("birth_date"),
        F.count_if(has_bad_date_text(birth=none)).alias("last_status"),
    ).first()
    if any(bad):
        raise BadDateText(f"rows with invalid date text among those extracted: {bad.asDict()}")
    cleansed = cleanse_members(extracted)
    cleansed.write.mode("append").parquet(warehouse_path)
    return cleansed


def incremental_load_with_quarantine(
    spark: SparkSession, source_raw: DataFrame, warehouse_path: str, quarantine_path: str
) -> DataFrame:
    """Append new members with valid dates; write new rows with bad date text, raw, to a quarantine.

    Every extracted row lands in exactly one of the two. Quarantined members stay
    unknown to the warehouse, so later runs extract them again until fixed. The quarantine
    is written last: if the append fails, a retry does not set the same rows aside twice.
    """
    warehouse = read_warehouse(spark, warehouse_path)
    flagged = _frozen(extract_new(source_raw, warehouse).withColumn("_bad", has_bad_date_text()))
    good = cleanse_members(flagged.where(~F.col("_bad")))
    good.write.mode("append").parquet(warehouse_path)
    flagged.where(F.col("_bad")).select(*RAW_COLUMNS).write.mode("append").parquet(quarantine_path)
    return good


def _bad_fields() -> dict[str, Column]:
    """Whether the birth date and the status hold invalid date or time text."""
    none = F.lit(None).cast("string")
    return {"birth_date": has_bad_date_text(status=none), "last_status": has_bad_date_text(birth=none)}


def _checked(raw: DataFrame) -> DataFrame:
    """Raw rows with a column ``_bad_<field>`` for each date field: whether its text is invalid."""
    return raw.withColumns({f"_bad_{field}": bad for field, bad in _bad_fields().items()})


def _corrected(checked: DataFrame, corrections: DataFrame) -> DataFrame:
    """``with_corrections`` for rows that ``_checked`` has looked at."""
    fields = list(_bad_fields())
    latest = [
        F.max(F.when(F.col("field") == field, F.struct("correction_id", "corrected_text"))).alias(f"_{field}") for field in fields
    ]
    found = corrections.where(F.col(KEY).isNotNull() & F.col("field").isin(*fields)).groupBy(F.col(KEY).alias("_member")).agg(*latest)
    typed = checked.withColumn("_typed", F.struct(*fields))
    bad = F.col("_bad_birth_date") | F.col("_bad_last_status")
    joined = typed.where(bad).join(found, F.col(KEY) == F.col("_member"), "left")
    patched = {
        field: F.when(F.col(f"_bad_{field}") & F.col(f"_{field}").isNotNull(), F.col(f"_{field}.corrected_text")).otherwise(F.col(field))
        for field in fields
    }
    columns = [c for c in typed.columns if not c.startswith("_bad_")]
    fixed = joined.withColumns(patched).select(*columns).withColumn("_bad", has_bad_date_text())
    return fixed.unionByName(typed.where(~bad).select(*columns, F.lit(False).alias("_bad")))


def with_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Raw rows with their invalid date fields replaced by the latest correction for member and field.

    ``corrections`` has columns ``correction_id, member_id, field, corrected_text``; the highest
    number counts, even if its text is missing or invalid. Valid, missing and empty fields stay, and
    so do fields of rows without a member code. A column ``_typed`` keeps the fields as they were, and
    ``_bad`` tells whether one is invalid still.

    Only rows with an invalid field are joined; the others, by far the most, are not shuffled.
    """
    return _corrected(_checked(raw), corrections)


def load_corrected(
    spark: SparkSession, source_raw: DataFrame, corrections: DataFrame, warehouse_path: str, quarantine_path: str
) -> DataFrame:
    """The strict daily load after invalid dates of new members were corrected.

    Rows that stay invalid go to the quarantine as they were typed; all others pass through
    ``incremental_load``, which finds nothing to object to. Returns the appended rows.
    """
    checked = _frozen(_checked(extract_new(source_raw, read_warehouse(spark, warehouse_path))))
    # Written once more: an anti-join with the warehouse would be done for corrected and other rows apart.
    flagged = _frozen(_corrected(checked, corrections))
    loaded = incremental_load(spark, flagged.where("NOT _bad").select(*RAW_COLUMNS), warehouse_path)
    typed = {field: F.col(f"_typed.{field}") for field in _bad_fields()}
    flagged.where("_bad").withColumns(typed).select(*RAW_COLUMNS).write.mode("append").parquet(quarantine_path)
    return loaded


def read_serving(spark: SparkSession, serving_path: str) -> DataFrame:
    return read_parquet_or_empty(spark, serving_path, CLEAN_SCHEMA)


def backfill_candidates(archive: DataFrame, serving: DataFrame, few: bool = False) -> DataFrame:
    """Archive rows whose member code is in no served row (null codes always qualify); ``few`` as in ``new_rows``."""
    return new_rows(archive, serving.select(KEY), few=few)


def backfill_next_batch(spark: SparkSession, archive: DataFrame, serving_path: str, n: int = 100) -> DataFrame:
    """Append the next ``n`` candidates, oldest last visit first, to the serving table.

    ``orderBy().limit(n)`` plans as a distributed top-n. Returns the appended rows
    (the nine clean columns).
    """
    serving = read_serving(spark, serving_path)
    batch = _frozen(backfill_candidates(archive, serving).orderBy(*backfill_order()).limit(n).select(*CLEAN_COLUMNS))
    batch.write.mode("append").parquet(serving_path)
    return batch


def backfill_once(
    spark: SparkSession, archive: DataFrame, serving_path: str, plan_path: str, n: int = 100, files: int = 4,
    landed: Callable[[str], None] | None = None,
) -> DataFrame:
    """``backfill_next_batch``, safe to repeat after a failure.

    ``plan_path`` belongs to one backfill: runs with the same path append the same batch, once. The
    batch lands in up to ``files`` files, and ``landed`` is told of each. Returns the serving table
    with a column ``appended``, true for the batch's rows.
    """

    def batch() -> DataFrame:
        candidates = backfill_candidates(archive, read_serving(spark, serving_path))
        return candidates.orderBy(*backfill_order()).limit(n).select(*CLEAN_COLUMNS).repartition(files)

    name = append_once(spark, batch, serving_path, plan_path, landed)
    return read_with_batch(spark, serving_path, CLEAN_SCHEMA, name)


def reseed_snapshot(spark: SparkSession, archive: DataFrame, serving_path: str, n: int = 100) -> DataFrame:
    """Replace the serving table, rows and schema, with the first ``n`` archive rows by member code."""
    first = _frozen(archive.orderBy(*reseed_order()).limit(n).select(*CLEAN_COLUMNS))
    first.write.mode("overwrite").parquet(serving_path)
    return first


def _backfills_on_pool(pool: DataFrame, served: DataFrame, steps: int, n: int) -> list[DataFrame]:
    """Run ``steps`` backfills of ``n`` rows against ``pool`` only; returns each step's rows.

    Each step's rows are written once, so the next step's plan reads a small table
    instead of nesting every earlier step.
    """
    batches = []
    for _ in range(steps):
        batch = _frozen(backfill_candidates(pool, served, few=True).orderBy(*backfill_order()).limit(n))
        batches.append(batch)
        served = served.unionByName(batch.select(KEY))
    return batches


def _step_sizes(batches: list[DataFrame]) -> list[int]:
    """Row count of each step, in one job (at most one small row per step reaches the driver)."""
    tagged = [b.select(F.lit(i).alias("step")) for i, b in enumerate(batches)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = {r["step"]: r["rows"] for r in union.groupBy("step").agg(F.count(F.lit(1)).alias("rows")).collect()}
    return [counts.get(i, 0) for i in range(len(batches))]


def replay_arrivals(
    spark: SparkSession,
    archive: DataFrame,
    serving_path: str,
    steps: int = 12,
    n: int = 100,
    pool_rows: int | None = None,
) -> DataFrame:
    """Reseed the serving table, then run ``steps`` backfills of ``n`` rows, as the dashboard does.

    Returns the final serving table with ``step``: 0 for reseeded rows, then the
    backfill that appended each row.

    The archive is scanned once, not once per step: the oldest ``pool_rows``
    candidates left after the reseed (default ``2 * steps * n``) are taken with a
    distributed top-n, and the steps run on that pool. Rows outside the pool come
    after every pool row, so a step that finds ``n`` eligible rows in the pool picks
    exactly what it would pick from the whole archive. If a step finds fewer and
    the pool does not hold every candidate, the pool is enlarged and the steps
    rerun before anything is appended. Each step's rows are then appended in turn.
    """
    first = reseed_snapshot(spark, archive, serving_path, n)
    candidates = backfill_candidates(archive, first.select(KEY), few=True)
    size = pool_rows or 2 * steps * n
    while True:
        pool = _frozen(candidates.orderBy(*backfill_order()).limit(size))
        whole = pool.count() < size
        batches = _backfills_on_pool(pool, first.select(KEY), steps, n)
        if whole or all(c == n for c in _step_sizes(batches)):
            break
        size *= 4
    parts = [first.withColumn("step", F.lit(0).cast("bigint"))]
    for step, batch in enumerate(batches, start=1):
        rows = batch.select(*CLEAN_COLUMNS)
        rows.write.mode("append").parquet(serving_path)
        parts.append(rows.withColumn("step", F.lit(step).cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_schedule(archive: DataFrame, serving: DataFrame, n: int = 100) -> DataFrame:
    """The batch in which repeated ``n``-row backfills would append each archive row.

    Repeating the backfill until no candidate remains takes one step per ``n`` rows,
    so it is computed in closed form instead of step by step. Rank the pending rows
    (non-null codes not yet served) in backfill order. A member is served in the
    batch of its first pending row; its later rows are appended only when they fall
    in that same batch, and are skipped otherwise, and a skipped row takes no slot.

    First rows are always appended. A later row with ``n`` first rows or more since its
    member's own is therefore always skipped, and so is a member's ``n``-th later row. Only
    the others depend on where a batch ends. Every batch starts with a first row, so the first
    rows are cut into segments: each works out, for all ``n`` places at which a batch can
    start in it, where the first batch of the next segment would start. Chaining these answers
    gives the true starts, and then each segment settles its own later rows.

    Returns every archive column plus ``batch`` (1-based) for the appended rows.
    """
    pending = backfill_candidates(archive.where(F.col(KEY).isNotNull()), serving)
    ranked = with_row_number(pending, backfill_order(), "_r", "bigint")
    first = ranked.groupBy(KEY).agg(F.min("_r").alias("_f"))
    tagged = ranked.join(first, KEY).withColumn("_one", (F.col("_r") == F.col("_f")).cast("int"))
    counted = _frozen(with_running_sum(tagged, [F.col("_r").asc()], "_one", "_g"))
    own = counted.where(F.col("_one") == 1).select(F.col(KEY).alias("_key"), F.col("_g").alias("_gf"))
    nearest = Window.partitionBy(KEY).orderBy("_r")
    later = counted.where(F.col("_one") == 0).select(KEY, "_r", "_g", F.row_number().over(nearest).alias("_n")).where(F.col("_n") < n)
    close = later.join(own, F.col(KEY) == F.col("_key")).where(F.col("_g") - F.col("_gf") + 1 < n).select("_r", "_g", "_gf")
    taken = _same_batch(_frozen(close), counted.where(F.col("_one") == 1).count(), n)
    kept = counted.join(taken, F.col("_r") == F.col("_taken"), "left").where(
        (F.col("_one") == 1) | F.col("_taken").isNotNull()
    )
    placed = with_running_sum(kept.withColumn("_slot", F.lit(1)), [F.col("_r").asc()], "_slot", "_s")
    batch = (F.floor((F.col("_s") - 1) / n) + 1).cast("bigint")
    return placed.withColumn("batch", batch).drop("_r", "_f", "_one", "_g", "_taken", "_slot", "_s")


def _batch(firsts: list[int], own: list[int], start: int, n: int) -> list[int]:
    """Positions of the later rows in the batch that begins with first row number ``start``.

    For each later row in order, ``firsts`` has the number of first rows up to it, and ``own`` that
    of its member's first row.
    """
    found, i = [], bisect_left(firsts, start)
    while i < len(firsts) and firsts[i] - start + 1 + len(found) < n:
        if own[i] >= start:
            found.append(i)
        i += 1
    return found


def _same_batch(close: DataFrame, firsts: int, n: int) -> DataFrame:
    """Ranks (``_taken``) of the later rows that fall in the batch of their member's first row."""
    size = max(SEGMENT, n)
    # A batch that starts in a segment can hold members whose first rows are in the next one.
    own = F.floor((F.col("_gf") - 1) / size)
    near = (F.col("_gf") - 1) % size < n
    segments = F.when(near & (own > 0), F.array(own - 1, own)).otherwise(F.array(own))
    parts = close.select(F.explode(segments).alias("segment"), "_r", "_g", "_gf").groupBy("segment")

    def rows_of(table: pa.Table) -> tuple[int, list[int], list[int], list[int]]:
        table = table.sort_by("_r")
        return table["segment"][0].as_py(), *(table[c].to_pylist() for c in ("_r", "_g", "_gf"))

    def exits(table: pa.Table) -> pa.Table:
        segment, _, before, mine = rows_of(table)
        end, leaves = (segment + 1) * size, {}
        for start in range(end, segment * size, -1):
            following = start + n - len(_batch(before, mine, start, n))
            leaves[start] = leaves[following] if following <= end else following - end - 1
        return pa.table({"segment": [segment], "exits": [[leaves[segment * size + 1 + i] for i in range(n)]]})

    known = {row["segment"]: row["exits"] for row in parts.applyInArrow(exits, "segment long, exits array<long>").collect()}
    entries, place = {}, 0
    for segment in range(-(-firsts // size)):
        entries[segment] = place
        place = known[segment][place] if segment in known else (place - size) % n

    def settle(table: pa.Table) -> pa.Table:
        segment, ranks, before, mine = rows_of(table)
        start, taken = segment * size + 1 + entries[segment], []
        while start <= (segment + 1) * size:
            found = _batch(before, mine, start, n)
            taken += [ranks[i] for i in found]
            start += n - len(found)
        return pa.table({"_taken": pa.array(taken, pa.int64())})

    return _frozen(parts.applyInArrow(settle, "_taken long"))


def backfill_until_complete(spark: SparkSession, archive: DataFrame, serving_path: str, n: int = 100) -> DataFrame:
    """Backfill the serving table until every archive member is served.

    Null-code rows would be candidates forever, so they are left out. The appended
    rows are written in one append job; returns ``member_id, index, batch``.
    """
    serving = read_serving(spark, serving_path)
    schedule = _frozen(backfill_schedule(archive, serving, n))
    schedule.select(*CLEAN_COLUMNS).write.mode("append").parquet(serving_path)
    return schedule.select(KEY, "index", "batch")


def latest_per_member(source_raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Warehouse merged with cleansed source rows, keeping each member's most recent visit.

    Per non-null member code the winner is the latest ``last_visit_date`` (nulls
    lowest); on a tie a source row beats a warehouse row, then the latest
    ``last_visit_time``. ``max(struct(...))`` is a partial aggregate, so a member code
    with very many rows is reduced on every partition before the shuffle.
    Null-code rows of both inputs are kept unchanged.
    """
    src = cleanse_members(source_raw).withColumn("_src", F.lit(1))
    wh = warehouse.select(*CLEAN_COLUMNS).withColumn("_src", F.lit(0))
    cands = wh.unionByName(src)
    others = [c for c in CLEAN_COLUMNS if c not in (KEY, "last_visit_date", "last_visit_time")]
    best = (
        cands.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max(
                F.struct(
                    F.col("last_visit_date").alias("last_visit_date"),
                    F.col("_src").alias("_src"),
                    F.col("last_visit_time").alias("last_visit_time"),
                    *[F.col(c).alias(c) for c in others],
                )
            ).alias("_b")
        )
        .select(KEY, *[F.col(f"_b.{c}").alias(c) for c in CLEAN_COLUMNS if c != KEY])
        .select(*CLEAN_COLUMNS)
    )
    nulls = cands.where(F.col(KEY).isNull()).select(*CLEAN_COLUMNS)
    return best.unionByName(nulls)


def upsert_latest(spark: SparkSession, source_raw: DataFrame, warehouse_path: str) -> DataFrame:
    """Merge cleansed source rows into the warehouse (``latest_per_member``), replacing its content."""
    warehouse = read_warehouse(spark, warehouse_path)
    merged = _frozen(latest_per_member(source_raw, warehouse))
    storage.replace_table(spark, merged, warehouse_path)
    return merged


__all__ = [
    "BadDateText",
    "new_rows",
    "extract_new",
    "incremental_load",
    "incremental_load_with_quarantine",
    "with_corrections",
    "load_corrected",
    "backfill_once",
    "backfill_candidates",
    "backfill_next_batch",
    "reseed_snapshot",
    "replay_arrivals",
    "backfill_schedule",
    "backfill_until_complete",
    "latest_per_member",
    "upsert_latest",
    "RAW_SCHEMA",
]
