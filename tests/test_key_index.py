"""The index of warehouse codes: equal extracts, no shuffle of the codes, and growth file by file."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck_for, spark_rows

from memberlake.operators import key_index, load
from memberlake.plans import source
from memberlake.schema import CLEAN_SCHEMA, RAW_SCHEMA
from memberlake.tables import scratch_path


def _clean(spark, codes):
    return spark.createDataFrame([(code, *[None] * 8) for code in codes], CLEAN_SCHEMA)


def _raw(spark, codes):
    return spark.createDataFrame([(code, *[None] * 7) for code in codes], RAW_SCHEMA)


def _new(spark, raw, index):
    return sorted(str(r["member_id"]) for r in key_index.extract_new_indexed(spark, raw, index).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_equals_sql(spark, small_dir, odd_dir, folder):
    tables = {"sf0.01": small_dir, "odd": odd_dir}[folder]
    assert_same(source.warehouse_key_index(spark, tables), duck_for(tables), source.WAREHOUSE_KEY_INDEX_SQL)


def test_only_the_source_is_shuffled(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = source.warehouse_key_index(spark, small_dir)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        physical = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in physical and "Join" in plan
    assert physical.count("Exchange hashpartitioning(member_id") == 1


def test_a_refresh_reads_new_files_only(spark):
    warehouse, index = scratch_path(spark, "warehouse"), scratch_path(spark, "index")
    raw = _raw(spark, [1, 2, 3, 3, 4, None])
    assert key_index.refresh(spark, warehouse, index, 16) == 0
    assert _new(spark, raw, index) == ["1", "2", "3", "3", "4", "None"]
    _clean(spark, [1, 1, None]).coalesce(1).write.parquet(warehouse)
    assert key_index.refresh(spark, warehouse, index, 16) == 1
    assert _new(spark, raw, index) == ["2", "3", "3", "4", "None"]
    _clean(spark, [3]).coalesce(1).write.mode("append").parquet(warehouse)
    assert key_index.refresh(spark, warehouse, index, 16) == 1
    assert key_index.refresh(spark, warehouse, index, 16) == 0
    assert _new(spark, raw, index) == ["2", "4", "None"]


def test_a_replaced_warehouse_is_indexed_anew(spark):
    warehouse, index = scratch_path(spark, "warehouse"), scratch_path(spark, "it's an index")
    _clean(spark, [1, 2]).write.parquet(warehouse)
    key_index.refresh(spark, warehouse, index, 16)
    load.reseed_snapshot(spark, spark.createDataFrame([(0, 4, *[None] * 8)], "index long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)), warehouse)
    key_index.refresh(spark, warehouse, index, 16)
    assert _new(spark, _raw(spark, [1, 2, 4]), index) == ["1", "2"]


def test_reading_without_an_index(spark):
    with pytest.raises(FileNotFoundError):
        key_index.read_codes(spark, scratch_path(spark, "none"))


def test_columns_are_those_of_the_plain_extract(spark, odd_dir):
    assert source.warehouse_key_index(spark, odd_dir).columns == spark_rows(source.etl_extract_new(spark, odd_dir))[0]
