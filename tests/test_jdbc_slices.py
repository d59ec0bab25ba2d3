"""The parallel-slice predicates of the database reader cover every row exactly once.

The predicates are plain SQL, so they are applied here as Spark filters to the
whole raw member table instead of a database.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlake.schema import SOURCE_NAMES
from memberlake.sources.jdbc import new_members_query, quoted, range_predicates
from memberlake.tables import read_table


@pytest.mark.parametrize("slices", [1, 3, 8, 50])
def test_slices_partition_the_table(spark, odd_dir, small_dir, slices):
    for tables in (odd_dir, small_dir):
        src = read_table(spark, tables, "member_source")
        bounds = src.agg(F.min("member_id"), F.max("member_id")).first()
        preds = range_predicates("member_id", bounds[0], bounds[1], slices)
        assert len(preds) == slices + 1
        tagged = src.withColumn("hits", sum(F.expr(p).cast("int") for p in preds))
        assert tagged.where("hits <> 1").count() == 0
        union = None
        for p in preds:
            part = src.where(p)
            union = part if union is None else union.unionAll(part)
        assert union.exceptAll(src).count() == 0 and src.exceptAll(union).count() == 0


def test_narrow_bounds_keep_outliers():
    preds = range_predicates("k", 10, 12, 8)
    assert preds[0].startswith("k < ") and preds[-2].startswith("k >= ") and preds[-1] == "k IS NULL"


def test_bad_arguments():
    with pytest.raises(ValueError):
        range_predicates("k", 5, 1, 2)
    with pytest.raises(ValueError):
        range_predicates("k", 1, 5, 0)


def test_new_members_query_runs_as_the_extract(spark, small_dir):
    read_table(spark, small_dir, "member_source").createOrReplaceTempView("src_view")
    read_table(spark, small_dir, "warehouse_members").createOrReplaceTempView("wh_view")
    got = spark.sql(new_members_query("src_view", "wh_view"))
    from memberlake.plans.source import etl_extract_new

    want = etl_extract_new(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_extract_runs_on_tables_with_their_original_column_names(spark, small_dir):
    from memberlake.plans.source import etl_extract_new

    original = {ours: name for name, ours in SOURCE_NAMES.items()}
    source = read_table(spark, small_dir, "member_source").withColumnsRenamed(original)
    source.createOrReplaceTempView("original_source")
    warehouse = read_table(spark, small_dir, "warehouse_members").withColumnRenamed("member_id", "Código de cliente")
    warehouse.createOrReplaceTempView("original_warehouse")
    got = spark.sql(new_members_query("original_source", "original_warehouse", "Código de cliente", SOURCE_NAMES))
    want = etl_extract_new(spark, small_dir)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    slices = range_predicates(quoted("Código"), 1_010_000, 1_030_000, 4)
    assert sum(source.where(p).count() for p in slices) == source.count()


def test_names_get_the_quotes_of_their_database():
    assert quoted("Último Status", "jdbc:mysql://host/db") == "`Último Status`"
    assert quoted('a"b', "jdbc:postgresql://host/db") == '"a""b"'
