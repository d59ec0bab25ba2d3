"""Strict day-first date and hour:minute parsing, and whole-year ages.

The front desk types dates as ``d/M/yyyy`` (day and month with one or two digits,
a four-digit year) and visits as ``d/M/yyyy H:m``. Anything else is invalid text:
it parses to null, and the strict loaders refuse to load it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlake.schema import MEAN_YEAR_DAYS

DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
HOUR_MINUTE_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str) -> Column:
    """``d/M/yyyy`` text to DATE; null for null, empty or invalid text.

    The shape check rejects extra characters, two-digit years and the year 0, and
    ``try_to_date`` rejects impossible calendar dates such as 31/02.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_hour_minute(c: Column | str) -> Column:
    """``H:m`` text to a TIMESTAMP_NTZ on 1900-01-01; null unless hour 0-23 and minute 0-59."""
    c = _col(c)
    hour = F.substring_index(c, ":", 1).try_cast("int")
    minute = F.substring_index(c, ":", -1).try_cast("int")
    valid = c.rlike(HOUR_MINUTE_PATTERN) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(
        valid,
        F.make_timestamp_ntz(F.lit(1900), F.lit(1), F.lit(1), hour, minute, F.lit(0)),
    )


# Text accepted when a date column arrives as text of unstated format: day first
# (``d/M/yyyy``) or ISO (``yyyy-M-d``), each optionally followed by a time of day.
LENIENT_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$"
LENIENT_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$"


def lenient_date(c: Column | str) -> Column:
    """Date of text in day-first or ISO form, with or without a time; null otherwise.

    Day first is tried first, so ``05/03/1985`` is 5 March. Outer spaces are ignored,
    and impossible calendar dates give null.
    """
    text = F.trim(_col(c))
    day = F.get(F.split(text, "[ T]", 2), 0)
    return F.when(text.rlike(LENIENT_DAY_FIRST), F.try_to_date(day, "d/M/yyyy")).when(
        text.rlike(LENIENT_ISO), F.try_to_date(day, "yyyy-M-d")
    )


def coerced_date(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a DATE: typed dates and timestamps are cut to the day,
    text goes through ``lenient_date``."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.StringType):
        return lenient_date(name)
    return F.to_date(F.col(name))


def status_date_text(status: Column | str) -> Column:
    """The part of a status before its first space (the whole text if it has none)."""
    return F.get(F.split(_col(status), " ", 2), 0)


def status_time_text(status: Column | str) -> Column:
    """The part of a status after its first space; null when there is no space."""
    return F.get(F.split(_col(status), " ", 2), 1)


def _bad(text: Column, parsed: Column) -> Column:
    # Non-empty text that does not parse; null and empty text are never bad.
    return F.coalesce((text != F.lit("")) & parsed.isNull(), F.lit(False))


def bad_date_fields(birth: Column | str = "birth_date", status: Column | str = "last_status") -> Column:
    """Array of structs ``(field, raw_text)`` for each date or time text that fails strict parsing."""
    birth, status = _col(birth), _col(status)
    date_part, time_part = status_date_text(status), status_time_text(status)
    checks = [
        ("birth_date", birth, parse_day_first_date(birth)),
        ("status_date", date_part, parse_day_first_date(date_part)),
        ("status_time", time_part, parse_hour_minute(time_part)),
    ]
    return F.array_compact(
        F.array(
            *[
                F.when(_bad(text, parsed), F.struct(F.lit(name).alias("field"), text.alias("raw_text")))
                for name, text, parsed in checks
            ]
        )
    )


def has_bad_date_text(birth: Column | str = "birth_date", status: Column | str = "last_status") -> Column:
    """True when any of the birth date, status date or status time text is non-empty and invalid."""
    birth, status = _col(birth), _col(status)
    date_part, time_part = status_date_text(status), status_time_text(status)
    return (
        _bad(birth, parse_day_first_date(birth))
        | _bad(date_part, parse_day_first_date(date_part))
        | _bad(time_part, parse_hour_minute(time_part))
    )


def as_date(value: dt.date | str | Column) -> Column:
    """A DATE column from a python date, ISO text or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_years(birth: Column | str, as_of: dt.date | str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of`` by the mean Gregorian year; null birth gives null.

    ``floor(days / 365.2425)``: someone born 2008-07-01 is still 12 on 2021-07-01,
    and a birth after ``as_of`` gives a negative age.
    """
    days = F.datediff(as_date(as_of), _col(birth))
    return F.floor(days / F.lit(MEAN_YEAR_DAYS)).cast("bigint")
