"""Twelve hand-made members with hand-worked answers for every dashboard report.

The rows are invented for the test. They cover ties, nulls, the ``-`` placeholder,
the comma bundle form, a padded activity and both sides of every age threshold,
with ages taken on 2021-07-01.
"""

from __future__ import annotations

import datetime as dt

import pytest

from memberlake.operators import audit, load, reports
from memberlake.operators.cleanse import cleanse_members
from memberlake.schema import CLEAN_SCHEMA, RAW_SCHEMA
from memberlake.tables import scratch_path

AS_OF = dt.date(2021, 7, 1)

# member_id, birth_date, sex, consultant, instructor, last_status, modality, referral
RAW = [
    (1, "15/03/1985", "F", "ANA", "-", "10/01/2021 07:30", "MUSCULAÇÃO", "INDICAÇÃO"),
    (2, "01/07/2007", "M", "ANA", "CAIO", "05/01/2021 18:05", "NATAÇÃO INFANTIL", "-"),
    (3, "30/06/2008", "F", "BIA", "CAIO", "05/01/2021 06:00", "NATAÇÃO INFANTIL", "INTERNET"),
    (4, "30/06/2008", "M", "BIA", "-", "02/02/2021 09:15", "NATAÇÃO", "INDICAÇÃO"),
    (5, "01/07/2008", "F", "ANA", "DUDA", "28/02/2021 23:59", "NATAÇÃO", "-"),
    (6, "02/07/2005", "M", "BIA", "-", "01/03/2021 00:00", "FUNCIONAL + MUSCULAÇÃO, NATAÇÃO", "FACHADA"),
    (7, "01/07/2005", "F", "-", "CAIO", "15/03/2021 12:00", "MUSCULAÇÃO + NATAÇÃO", "INTERNET"),
    (8, "29/02/2012", "M", "ANA", "-", "1/4/2021 7:05", "MUSCULAÇÃO + NATAÇÃO", "INDICAÇÃO"),
    (9, "20/11/1970", "F", None, "-", "20/04/2021 19:45", "-", None),
    (10, None, "M", "BIA", None, "30/05/2021 08:00", "MUSCULAÇÃO", "-"),
    (11, "09/09/1999", "F", "ANA", "DUDA", "30/06/2021 10:10", None, "INDICAÇÃO"),
    (12, "10/10/2014", "M", "LEO", "EDU", "30/06/2021 16:20", "FUNCIONAL + NATAÇÃO INFANTIL", "INTERNET"),
]
AGES = {1: 36, 2: 14, 3: 13, 4: 13, 5: 12, 6: 15, 7: 16, 8: 9, 9: 50, 10: None, 11: 21, 12: 6}


@pytest.fixture(scope="module")
def members(spark):
    return cleanse_members(spark.createDataFrame(RAW, RAW_SCHEMA))


def ranked(df, key, total="total"):
    return [(r[key], r[total]) for r in df.orderBy("position").collect()]


def test_ages(members):
    got = {r["member_id"]: r["age"] for r in reports.with_age(members, AS_OF).collect()}
    assert got == AGES


def test_visit_dates(members):
    assert reports.visit_date_domain(members).count() == 10
    bounds = reports.period_bounds(members).first()
    assert (bounds[0], bounds[1]) == (dt.date(2021, 1, 5), dt.date(2021, 6, 30))


def test_longest_absent(members):
    assert [(r[0], r[1]) for r in reports.longest_absent(members).collect()] == [(2, dt.date(2021, 1, 5))]
    since = reports.longest_absent(members, dt.date(2021, 2, 2)).collect()
    assert [(r[0], r[1]) for r in since] == [(4, dt.date(2021, 2, 2))]


def test_consultants(members):
    assert ranked(reports.consultant_ranking(members), "consultant") == [("ANA", 5), ("BIA", 4), ("-", 1), ("LEO", 1)]
    period = reports.consultant_ranking(members, dt.date(2021, 2, 2), dt.date(2021, 3, 1))
    assert ranked(period, "consultant") == [("BIA", 2), ("ANA", 1)]


def test_instructors(members):
    assert ranked(reports.instructor_ranking(members), "instructor") == [
        ("SEM PROFESSOR", 5),
        ("CAIO", 3),
        ("DUDA", 2),
        ("EDU", 1),
    ]
    assert reports.top_instructor(members).first()["instructor"] == "CAIO"
    assert reports.instructor_second_place(members).first()["instructor"] == "CAIO"


def test_activities(members):
    assert ranked(reports.modality_ranking(members), "modality") == [
        ("MUSCULAÇÃO", 5),
        ("NATAÇÃO", 5),
        ("NATAÇÃO INFANTIL", 3),
        ("FUNCIONAL", 2),
        ("PLANO COMPLETO", 1),
    ]


def test_referrals(members):
    assert ranked(reports.referral_breakdown(members), "referral") == [
        ("INDICAÇÃO", 4),
        ("INTERNET", 3),
        ("NÃO INFORMADO", 3),
        ("FACHADA", 1),
    ]


@pytest.mark.parametrize(
    "rule,expected",
    [
        (audit.CHILD_SWIM_OVERAGE, [(2, 14)]),
        (audit.SWIM_UNDERAGE, [(8, 9), (5, 12)]),
        (audit.WEIGHTS_UNDERAGE, [(8, 9), (6, 15)]),
    ],
)
def test_audits(members, rule, expected):
    rows = audit.rule_breaches(members, rule, AS_OF).orderBy("age", "member_id").collect()
    assert [(r["member_id"], r["age"]) for r in rows] == expected


def test_extract_and_backfill(spark, members):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    known = members.where("member_id <= 9")
    assert sorted(r["member_id"] for r in load.extract_new(raw, known).collect()) == [10, 11, 12]

    serving = scratch_path(spark, "serving")
    members.where("member_id = 2").write.parquet(serving)
    archive = members.withColumn("index", members["member_id"])
    batch = load.backfill_next_batch(spark, archive, serving, 2)
    assert [r["member_id"] for r in batch.orderBy("last_visit_date").collect()] == [3, 1]
    assert spark.read.schema(CLEAN_SCHEMA).parquet(serving).count() == 3
