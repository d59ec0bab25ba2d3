"""Cleansing, extraction and data-quality jobs over the raw source and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.operators import key_index, quality, spelling
from memberlake.operators.cleanse import cleanse_members, date_violations
from memberlake.operators.load import extract_new
from memberlake.plans.sql import CLEANSE_SELECT, bad, dmy_date, hm_time, status_date, status_time
from memberlake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from memberlake.sources.files import read_parquet_or_empty
from memberlake.tables import read_table, scratch_path, table_path


def read_source(spark: SparkSession, tables: str) -> DataFrame:
    """The raw operational member table, read with the declared raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables, "member_source"))


def read_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse table; a missing one reads as empty."""
    return read_parquet_or_empty(spark, table_path(tables, "warehouse_members"), CLEAN_SCHEMA)


def etl_cleanse(spark: SparkSession, tables: str) -> DataFrame:
    """Raw source rows cleansed into the warehouse schema."""
    return cleanse_members(read_source(spark, tables))


ETL_CLEANSE_SQL = f"SELECT {CLEANSE_SELECT} FROM member_source"


def etl_extract_new(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows of members whose code is not yet in the warehouse."""
    return extract_new(read_source(spark, tables), read_warehouse(spark, tables))


ETL_EXTRACT_NEW_SQL = """
SELECT s.* FROM member_source s
WHERE NOT EXISTS (SELECT 1 FROM warehouse_members w WHERE w.member_id = s.member_id)
"""


def warehouse_key_index(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows of new members, found with an index of the warehouse's codes instead of a shuffle of them."""
    index = scratch_path(spark, "key-index")
    key_index.refresh(spark, table_path(tables, "warehouse_members"), index)
    return key_index.extract_new_indexed(spark, read_source(spark, tables), index)


WAREHOUSE_KEY_INDEX_SQL = ETL_EXTRACT_NEW_SQL


def misspelt_value_recodes(spark: SparkSession, tables: str) -> DataFrame:
    """Suggested recodes: typed values one typing error away from a more common value of their column."""
    return spelling.misspelt_values(read_source(spark, tables), ["consultant", "instructor", "modality", "referral"])


def cleanse_date_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw date or time text that strict day-first parsing rejects."""
    return date_violations(read_source(spark, tables))


CLEANSE_DATE_VIOLATIONS_SQL = f"""
SELECT member_id, 'birth_date' AS field, birth_date AS raw_text FROM member_source
WHERE {bad('birth_date', dmy_date('birth_date'))}
UNION ALL
SELECT member_id, 'status_date', {status_date('last_status')} FROM member_source
WHERE {bad(status_date('last_status'), dmy_date(status_date('last_status')))}
UNION ALL
SELECT member_id, 'status_time', {status_time('last_status')} FROM member_source
WHERE {bad(status_time('last_status'), hm_time(status_time('last_status')))}
"""


def source_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Member codes on more than one raw row, with their distinct records."""
    return quality.duplicate_keys(read_source(spark, tables), RAW_COLUMNS)


SOURCE_DUPLICATE_KEYS_SQL = f"""
SELECT member_id, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT {', '.join(RAW_COLUMNS)}, count(*) AS n FROM member_source WHERE member_id IS NOT NULL
  GROUP BY ALL) GROUP BY member_id HAVING sum(n) >= 2
"""


def source_key_quality(spark: SparkSession, tables: str) -> DataFrame:
    """One-row summary of null codes, repeated codes and repeated rows."""
    return quality.key_quality(read_source(spark, tables))


SOURCE_KEY_QUALITY_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE member_id IS NULL) AS null_key_rows,
       count(DISTINCT member_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT member_id FROM member_source WHERE member_id IS NOT NULL
                              GROUP BY member_id HAVING count(*) >= 2)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM member_source))
         AS repeated_rows
FROM member_source
"""


def column_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw text column: nulls, empty text, placeholders, padding, distinct values, length."""
    return quality.column_value_profile(read_source(spark, tables))


COLUMN_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = '') AS empty, count(*) FILTER (WHERE {c} = '-') AS placeholder,
       count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS padded,
       count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INT) AS max_length
FROM member_source"""
    for c in RAW_COLUMNS[1:]
)


def modality_token_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Raw activity tokens with trimmed and normal forms."""
    return quality.token_inventory(read_source(spark, tables))


def consultant_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Consultant names typed in more than one way."""
    return quality.name_variants(read_source(spark, tables))


def warehouse_stale_members(spark: SparkSession, tables: str) -> DataFrame:
    """Known members whose source shows a later visit than the warehouse holds."""
    return quality.stale_members(read_source(spark, tables), read_warehouse(spark, tables))


WAREHOUSE_STALE_MEMBERS_SQL = f"""
WITH s AS (SELECT member_id, max({dmy_date(status_date('last_status'))}) AS source_visit
           FROM member_source WHERE member_id IS NOT NULL GROUP BY member_id),
w AS (SELECT member_id, max(last_visit_date) AS warehouse_visit
      FROM warehouse_members WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT w.member_id, warehouse_visit, source_visit,
       CAST(datediff('day', warehouse_visit, source_visit) AS INT) AS days_behind
FROM w JOIN s USING (member_id) WHERE source_visit > warehouse_visit
"""


def source_warehouse_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """One-row reconciliation of member codes between source and warehouse."""
    return quality.key_reconciliation(read_source(spark, tables), read_warehouse(spark, tables))


SOURCE_WAREHOUSE_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT member_id FROM member_source WHERE member_id IS NOT NULL),
w AS (SELECT DISTINCT member_id FROM warehouse_members WHERE member_id IS NOT NULL)
SELECT (SELECT count(*) FROM s) AS source_keys, (SELECT count(*) FROM w) AS warehouse_keys,
       (SELECT count(*) FROM s JOIN w USING (member_id)) AS both,
       (SELECT count(*) FROM s WHERE member_id NOT IN (SELECT member_id FROM w)) AS source_only,
       (SELECT count(*) FROM w WHERE member_id NOT IN (SELECT member_id FROM s)) AS warehouse_only,
       (SELECT count(*) FROM member_source WHERE member_id IS NULL) AS source_null_rows,
       (SELECT count(*) FROM warehouse_members WHERE member_id IS NULL) AS warehouse_null_rows
"""


def warehouse_orphan_members(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse rows whose member is no longer in the source."""
    return quality.orphan_rows(read_warehouse(spark, tables), read_source(spark, tables)).select(*CLEAN_COLUMNS)


WAREHOUSE_ORPHAN_MEMBERS_SQL = """
SELECT * FROM warehouse_members w WHERE member_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM member_source s WHERE s.member_id = w.member_id)
"""


def warehouse_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Member codes loaded into the warehouse more than once."""
    return quality.duplicate_keys(read_warehouse(spark, tables), CLEAN_COLUMNS)


WAREHOUSE_DUPLICATE_KEYS_SQL = f"""
SELECT member_id, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT {', '.join(CLEAN_COLUMNS)}, count(*) AS n FROM warehouse_members WHERE member_id IS NOT NULL
  GROUP BY ALL) GROUP BY member_id HAVING sum(n) >= 2
"""


def archive_serving_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """One-row reconciliation of the archive against the serving table."""
    return quality.archive_serving_reconciliation(
        read_table(spark, tables, "member_archive"), read_table(spark, tables, "serving_members")
    )


ARCHIVE_SERVING_RECONCILIATION_SQL = """
WITH a AS (SELECT DISTINCT member_id FROM member_archive WHERE member_id IS NOT NULL),
s AS (SELECT DISTINCT member_id FROM serving_members WHERE member_id IS NOT NULL)
SELECT (SELECT count(*) FROM member_archive) AS archive_rows,
       (SELECT count(*) FROM serving_members) AS serving_rows,
       (SELECT count(*) FROM member_archive m WHERE member_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM s WHERE s.member_id = m.member_id)) AS pending_rows,
       (SELECT count(*) FROM a JOIN s USING (member_id)) AS served_keys,
       (SELECT count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.member_id = s.member_id))
         AS serving_only_keys
"""
