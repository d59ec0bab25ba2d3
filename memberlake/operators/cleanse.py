"""Cleansing raw member records into the warehouse schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.functions.dates import (
    bad_date_fields,
    has_bad_date_text,
    parse_day_first_date,
    parse_hour_minute,
    status_date_text,
    status_time_text,
)
from memberlake.functions.text import recode
from memberlake.schema import CLEAN_COLUMNS, INSTRUCTOR_RECODES, MODALITY_RECODES


class BadDateText(ValueError):
    """Raised by strict loads when extracted rows carry invalid date or time text."""


def cleanse_columns(
    instructor_recodes: Mapping[str, str] = INSTRUCTOR_RECODES,
    modality_recodes: Mapping[str, str] = MODALITY_RECODES,
) -> list:
    """The nine clean columns as expressions over the eight raw ones."""
    return [
        F.col("member_id").cast("bigint").alias("member_id"),
        parse_day_first_date("birth_date").alias("birth_date"),
        F.col("sex"),
        F.col("consultant"),
        recode("instructor", instructor_recodes).alias("instructor"),
        recode("modality", modality_recodes).alias("modality"),
        F.col("referral"),
        parse_day_first_date(status_date_text("last_status")).alias("last_visit_date"),
        parse_hour_minute(status_time_text("last_status")).alias("last_visit_time"),
    ]


def cleanse_members(raw: DataFrame, **recodes) -> DataFrame:
    """Raw rows to clean rows: one ``select``, no shuffle, same rows in and out.

    Invalid date text becomes null here; strict loads check ``has_bad_date_text``
    on the raw rows before writing anything.
    """
    out = raw.select(*cleanse_columns(**recodes))
    return out.select(*CLEAN_COLUMNS)


def date_violations(raw: DataFrame) -> DataFrame:
    """One row per raw row and failing date field: ``member_id, field, raw_text``."""
    return raw.select(
        "member_id", F.explode(bad_date_fields()).alias("v")
    ).select("member_id", F.col("v.field").alias("field"), F.col("v.raw_text").alias("raw_text"))
