"""Strict day-first date and hour:minute parsing against Python's own calendar rules.

Hypothesis generates batches of date and time text, both valid and invalid; each
batch is parsed by Spark in one job and compared with a plain-Python rule.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from memberlake.functions.dates import age_years, parse_day_first_date, parse_hour_minute


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def expected_time(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}", text):
        return None
    h, m = (int(x) for x in text.split(":"))
    return dt.datetime(1900, 1, 1, h, m) if h < 24 and m < 60 else None


def _pad(n: int, padded: bool) -> str:
    return f"{n:02d}" if padded else str(n)


dates = st.builds(
    lambda d, m, y, pd_, pm, sep: f"{_pad(d, pd_)}{sep}{_pad(m, pm)}{sep}{y}",
    st.integers(0, 32),
    st.integers(0, 13),
    st.sampled_from([1900, 1985, 2000, 2023, 2024, 45, 2100]),
    st.booleans(),
    st.booleans(),
    st.sampled_from(["/", "/", "/", "-"]),
)
odd_dates = st.sampled_from(["", "-", " 1/1/1990", "1/1/1990 ", "1990-01-01", "31/02/1980", "29/2/2024", "29/2/2023"])
times = st.builds(
    lambda h, m, ph, pm: f"{_pad(h, ph)}:{_pad(m, pm)}",
    st.integers(0, 26),
    st.integers(0, 61),
    st.booleans(),
    st.booleans(),
)
odd_times = st.sampled_from(["", "10", "10:", ":30", "1:2:3", " 9:05", "9:05 ", "25:00", "23:59"])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(dates, odd_dates, st.none()), min_size=1, max_size=300))
def test_day_first_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_date("t")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(times, odd_times, st.none()), min_size=1, max_size=300))
def test_hour_minute(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_hour_minute("t")).collect()]
    assert got == [expected_time(t) for t in texts]


def test_age_uses_the_mean_year(spark):
    rows = [(dt.date(2008, 7, 1),), (dt.date(2000, 1, 1),), (None,), (dt.date(2030, 1, 1),)]
    df = spark.createDataFrame(rows, "b date")
    got = [r[0] for r in df.select(age_years("b", dt.date(2021, 7, 1))).collect()]
    assert got == [12, 21, None, -9]
    assert got[0] == (dt.date(2021, 7, 1) - dt.date(2008, 7, 1)).days // 365.2425


def test_lenient_dates_accept_day_first_and_iso_text(spark):
    from memberlake.functions.dates import lenient_date

    cases = {
        "5/3/1985": dt.date(1985, 3, 5),
        "05/03/1985 10:00": dt.date(1985, 3, 5),
        " 05/03/1985": dt.date(1985, 3, 5),
        "1985-03-05": dt.date(1985, 3, 5),
        "1985-3-5T10:00:59": dt.date(1985, 3, 5),
        "1985-03-05 10:00:00.25": dt.date(1985, 3, 5),
        "31/02/1985": None,
        "1985-02-31": None,
        "05/03/85": None,
        "": None,
        "-": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    assert got == list(cases.values())


def test_reporting_age_reads_text_or_typed_birth_dates(spark):
    from memberlake.operators.reports import with_age

    as_text = spark.createDataFrame([("1/7/2008",), ("2008-07-01 08:00",)], "birth_date string")
    typed = spark.createDataFrame([(dt.date(2008, 7, 1),)], "birth_date date")
    assert [r["age"] for r in with_age(as_text, dt.date(2021, 7, 1)).collect()] == [12, 12]
    assert [r["age"] for r in with_age(typed, dt.date(2021, 7, 1)).collect()] == [12]
