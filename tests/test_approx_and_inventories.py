"""Queries without one exact answer, checked against brute-force computations.

Approximate aggregates must stay inside their stated error against exact counts
and ranks; the inventories are recomputed row by row in pandas with Python's own
Unicode normaliser.
"""

from __future__ import annotations

import unicodedata

import pytest

from conftest import duck_for
from memberlake.plans import archive, defaults as d, source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.01" else odd_dir


def _within(estimate: float, exact: float, rel: float) -> bool:
    return abs(estimate - exact) <= rel * exact


def test_approx_distinct_by_consultant_within_five_percent(spark, tables):
    con = duck_for(tables)
    exact = dict(con.execute(archive.APPROX_DISTINCT_MEMBERS_BY_CONSULTANT_SQL).fetchall())
    got = {r["consultant"]: r["estimated_members"] for r in archive.approx_distinct_members_by_consultant(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k], 0.05) for k in exact)


def test_approx_distinct_by_drop_month_within_five_percent(spark, tables):
    con = duck_for(tables)
    exact = dict(con.execute(archive.APPROX_DISTINCT_MEMBERS_BY_DROP_MONTH_SQL).fetchall())
    got = {r["arrival_month"]: r["estimated_members"] for r in archive.approx_distinct_members_by_drop_month(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k], 0.05) for k in exact)


def _rank_ok(sorted_values: list, value, q: float) -> bool:
    """True when some position of ``value`` in the sorted list lies within 0.01 n of q n."""
    n = len(sorted_values)
    lo = next(i for i, v in enumerate(sorted_values) if v == value) + 1 if value in sorted_values else None
    if lo is None:
        return False
    hi = max(i for i, v in enumerate(sorted_values) if v == value) + 1
    target, slack = q * n, 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_approx_age_quartiles_rank_error(spark, tables):
    con = duck_for(tables)
    rows = con.execute(archive.AGE_ROWS_BY_MODALITY_SQL).fetchall()
    ages: dict[str, list] = {}
    for modality, a in rows:
        if a is not None:
            ages.setdefault(modality, []).append(a)
    got = archive.approx_age_quantiles_by_modality(spark, tables).collect()
    assert {r["modality"] for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r["modality"]])
        assert r["n"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, r[col], q), (r["modality"], col)


def test_approx_absence_median_rank_error(spark, tables):
    con = duck_for(tables)
    rows = con.execute(
        f"SELECT consultant, datediff('day', last_visit_date, DATE '{d.AUDIT_AS_OF}') FROM member_archive "
        "WHERE consultant IS NOT NULL AND last_visit_date IS NOT NULL"
    ).fetchall()
    days: dict[str, list] = {}
    for c, v in rows:
        days.setdefault(c, []).append(v)
    got = archive.approx_absence_median_by_consultant(spark, tables).collect()
    assert {r["consultant"] for r in got} == set(days)
    for r in got:
        values = sorted(days[r["consultant"]])
        assert r["n"] == len(values)
        assert _rank_ok(values, r["median_days_absent"], 0.5)


def _normal(v: str) -> str:
    return unicodedata.normalize("NFC", v.strip(" ")).upper()


def test_consultant_name_variants_brute_force(spark, tables):
    con = duck_for(tables)
    counts = dict(
        con.execute(
            "SELECT consultant, count(*) FROM member_source WHERE consultant IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    groups: dict[str, list] = {}
    for value in counts:
        groups.setdefault(_normal(value), []).append(value)
    expected = sorted(
        (form, v, counts[v]) for form, values in groups.items() if len(values) > 1 for v in values
    )
    got = source.consultant_name_variants(spark, tables)
    assert got.columns == ["normal_form", "variant", "rows"]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_modality_token_inventory_brute_force(spark, tables):
    con = duck_for(tables)
    values = con.execute("SELECT modality FROM member_source WHERE modality IS NOT NULL").fetchall()
    tokens: dict[str, int] = {}
    for (value,) in values:
        for part in value.split("+"):
            tokens[part] = tokens.get(part, 0) + 1
    expected = sorted((t, t.strip(" "), _normal(t), n) for t, n in tokens.items())
    got = source.modality_token_inventory(spark, tables)
    assert got.columns == ["token", "trimmed", "normal_form", "rows"]
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert sum(r[3] for r in expected) == sum(len(v.split("+")) for (v,) in values)



def test_normal_form_matches_python_nfc_and_full_upper_case(spark):
    from memberlake.functions.text import normal_form, unicode_nfc

    # Composed and decomposed spellings (combining cedilla, tilde and ring; Hangul jamo),
    # a sharp s that upper-cases to two letters, and a ligature that NFC keeps.
    values = [
        "NATA\u00c7\u00c3O",
        "natac\u0327a\u0303o",
        "  muscula\u00e7\u00e3o ",
        "stra\u00dfe",
        "\ufb01t",
        "\u1100\u1161",
        "A\u030a",
        "",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(unicode_nfc("v").alias("nfc"), normal_form("v").alias("nf")).collect()
    assert [r["nfc"] for r in got] == [None if v is None else unicodedata.normalize("NFC", v) for v in values]
    assert [r["nf"] for r in got] == [None if v is None else _normal(v) for v in values]
