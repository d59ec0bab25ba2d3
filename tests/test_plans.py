"""Plan shape: cleansing and audits need no shuffle, scans read only the columns they use,
filters reach the Parquet scan, nothing runs in Python, and results do not depend on the
number of shuffle partitions."""

from __future__ import annotations

import pytest

from memberlake.plans import archive, audits, serving, source


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleanse_is_one_stage_without_shuffle(spark, small_dir):
    plan = plan_text(source.etl_cleanse(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1


def test_audit_page_is_one_scan_without_shuffle(spark, small_dir):
    plan = plan_text(audits.audit_all_rules(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<member_id:bigint,birth_date:date,modality:string>" in plan


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(serving.longest_absent_member(spark, small_dir))
    assert "PushedFilters: [IsNotNull(last_visit_date), GreaterThanOrEqual(last_visit_date" in plan


@pytest.mark.parametrize(
    "job",
    [
        source.consultant_name_variants,
        source.modality_token_inventory,
        serving.modality_ranking,
        archive.modality_cooccurrence,
        audits.audit_source_members,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "job",
    [serving.consultant_ranking, serving.instructor_ranking, archive.top_consultant_by_month, source.source_key_quality],
)
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(map(str, r)) for r in job(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
