"""Every report with a DuckDB statement returns exactly what DuckDB returns for it.

Each case runs over the whole sf0.01 tables and over the small ``odd`` copy, which
holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same, duck_for
from memberlake.plans import archive, audits, drops, files, loads, serving, source

CASES = {
    "members_enriched": (serving.members_enriched, serving.MEMBERS_ENRICHED_SQL),
    "visit_date_domain": (serving.visit_date_domain, serving.VISIT_DATE_DOMAIN_SQL),
    "period_bounds": (serving.period_bounds, serving.PERIOD_BOUNDS_SQL),
    "longest_absent_member": (serving.longest_absent_member, serving.LONGEST_ABSENT_MEMBER_SQL),
    "longest_absent_members_top": (serving.longest_absent_members_top, serving.LONGEST_ABSENT_MEMBERS_TOP_SQL),
    "consultant_ranking": (serving.consultant_ranking, serving.CONSULTANT_RANKING_SQL),
    "top_consultant": (serving.top_consultant, serving.TOP_CONSULTANT_SQL),
    "instructor_ranking": (serving.instructor_ranking, serving.INSTRUCTOR_RANKING_SQL),
    "top_instructor": (serving.top_instructor, serving.TOP_INSTRUCTOR_SQL),
    "instructor_second_place": (serving.instructor_second_place, serving.INSTRUCTOR_SECOND_PLACE_SQL),
    "modality_ranking": (serving.modality_ranking, serving.MODALITY_RANKING_SQL),
    "top_modalities": (serving.top_modalities, serving.TOP_MODALITIES_SQL),
    "referral_breakdown": (serving.referral_breakdown, serving.REFERRAL_BREAKDOWN_SQL),
    "age_distribution": (serving.age_distribution, serving.AGE_DISTRIBUTION_SQL),
    "lapsed_members": (serving.lapsed_members, serving.LAPSED_MEMBERS_SQL),
    "modality_age_profile": (serving.modality_age_profile, serving.MODALITY_AGE_PROFILE_SQL),
    "visit_hour_profile": (serving.visit_hour_profile, serving.VISIT_HOUR_PROFILE_SQL),
    "referral_by_month": (archive.referral_by_month, archive.REFERRAL_BY_MONTH_SQL),
    "consultant_ranking_by_month": (archive.consultant_ranking_by_month, archive.CONSULTANT_RANKING_BY_MONTH_SQL),
    "top_consultant_by_month": (archive.top_consultant_by_month, archive.TOP_CONSULTANT_BY_MONTH_SQL),
    "modality_ranking_by_month": (archive.modality_ranking_by_month, archive.MODALITY_RANKING_BY_MONTH_SQL),
    "instructor_modality_load": (archive.instructor_modality_load, archive.INSTRUCTOR_MODALITY_LOAD_SQL),
    "modality_cooccurrence": (archive.modality_cooccurrence, archive.MODALITY_COOCCURRENCE_SQL),
    "consultant_lapse_rate": (archive.consultant_lapse_rate, archive.CONSULTANT_LAPSE_RATE_SQL),
    "audit_child_swim_overage": (audits.audit_child_swim_overage, audits.AUDIT_CHILD_SWIM_OVERAGE_SQL),
    "audit_swim_underage": (audits.audit_swim_underage, audits.AUDIT_SWIM_UNDERAGE_SQL),
    "audit_weights_underage": (audits.audit_weights_underage, audits.AUDIT_WEIGHTS_UNDERAGE_SQL),
    "audit_all_rules": (audits.audit_all_rules, audits.AUDIT_ALL_RULES_SQL),
    "audit_rule_summary": (audits.audit_rule_summary, audits.AUDIT_RULE_SUMMARY_SQL),
    "audit_by_consultant": (audits.audit_by_consultant, audits.AUDIT_BY_CONSULTANT_SQL),
    "audit_multi_rule_members": (audits.audit_multi_rule_members, audits.AUDIT_MULTI_RULE_MEMBERS_SQL),
    "audit_source_members": (audits.audit_source_members, audits.AUDIT_SOURCE_MEMBERS_SQL),
    "etl_cleanse": (source.etl_cleanse, source.ETL_CLEANSE_SQL),
    "etl_extract_new": (source.etl_extract_new, source.ETL_EXTRACT_NEW_SQL),
    "cleanse_date_violations": (source.cleanse_date_violations, source.CLEANSE_DATE_VIOLATIONS_SQL),
    "source_duplicate_keys": (source.source_duplicate_keys, source.SOURCE_DUPLICATE_KEYS_SQL),
    "source_key_quality": (source.source_key_quality, source.SOURCE_KEY_QUALITY_SQL),
    "column_value_profile": (source.column_value_profile, source.COLUMN_VALUE_PROFILE_SQL),
    "warehouse_stale_members": (source.warehouse_stale_members, source.WAREHOUSE_STALE_MEMBERS_SQL),
    "source_warehouse_reconciliation": (
        source.source_warehouse_reconciliation,
        source.SOURCE_WAREHOUSE_RECONCILIATION_SQL,
    ),
    "warehouse_orphan_members": (source.warehouse_orphan_members, source.WAREHOUSE_ORPHAN_MEMBERS_SQL),
    "warehouse_duplicate_keys": (source.warehouse_duplicate_keys, source.WAREHOUSE_DUPLICATE_KEYS_SQL),
    "archive_serving_reconciliation": (
        source.archive_serving_reconciliation,
        source.ARCHIVE_SERVING_RECONCILIATION_SQL,
    ),
    "stream_distinct_drop_rows": (drops.stream_distinct_drop_rows, drops.STREAM_DISTINCT_DROP_ROWS_SQL),
    "drop_lateness_profile": (drops.drop_lateness_profile, drops.DROP_LATENESS_PROFILE_SQL),
    "staged_csv_roundtrip": (files.staged_csv_roundtrip, files.STAGED_CSV_ROUNDTRIP_SQL),
    "archive_partitioned_by_month": (files.archive_partitioned_by_month, files.ARCHIVE_PARTITIONED_BY_MONTH_SQL),
    "reseed_snapshot": (loads.reseed_snapshot, loads.RESEED_SNAPSHOT_SQL),
}


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_sf001(spark, small_dir, duck_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck_odd, sql)
