"""Schemas, column names and the default recode tables for member data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a raw member record, as typed at the front desk.
RAW_COLUMNS = [
    "member_id",
    "birth_date",
    "sex",
    "consultant",
    "instructor",
    "last_status",
    "modality",
    "referral",
]

RAW_TEXT_COLUMNS = RAW_COLUMNS[1:]

RAW_SCHEMA = T.StructType(
    [T.StructField("member_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

# The nine columns of a cleansed member row (warehouse, serving table).
CLEAN_COLUMNS = [
    "member_id",
    "birth_date",
    "sex",
    "consultant",
    "instructor",
    "modality",
    "referral",
    "last_visit_date",
    "last_visit_time",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType(), True),
        T.StructField("birth_date", T.DateType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("consultant", T.StringType(), True),
        T.StructField("instructor", T.StringType(), True),
        T.StructField("modality", T.StringType(), True),
        T.StructField("referral", T.StringType(), True),
        T.StructField("last_visit_date", T.DateType(), True),
        T.StructField("last_visit_time", T.TimestampNTZType(), True),
    ]
)

# The archive carries its row number in front of the clean columns.
ARCHIVE_COLUMNS = ["index"] + CLEAN_COLUMNS

# Columns of a file drop besides the raw record.
DROP_COLUMNS = RAW_COLUMNS + ["drop_file", "arrived_at"]

# Column names of the operational member table mapped to ours.
SOURCE_NAMES = {
    "Código": "member_id",
    "Nascimento": "birth_date",
    "Sexo": "sex",
    "Consultor": "consultant",
    "Professor": "instructor",
    "Último Status": "last_status",
    "Modalidade": "modality",
    "Como Conheceu": "referral",
}

# The typed placeholder meaning "none" or "not stated".
PLACEHOLDER = "-"

# Whole-value recodes applied when cleansing (placeholder meanings and the one
# comma-separated bundle form that the front desk used).
NO_INSTRUCTOR = "SEM PROFESSOR"
FULL_PLAN = "PLANO COMPLETO"
NOT_STATED = "NÃO INFORMADO"
INSTRUCTOR_RECODES = {PLACEHOLDER: NO_INSTRUCTOR}
MODALITY_RECODES = {
    PLACEHOLDER: FULL_PLAN,
    "FUNCIONAL + MUSCULAÇÃO, NATAÇÃO": "FUNCIONAL + MUSCULAÇÃO + NATAÇÃO",
}
REFERRAL_RECODES = {PLACEHOLDER: NOT_STATED}

# Separator of activities inside a modality bundle.
BUNDLE_SEPARATOR = "+"

# Length of the mean Gregorian year in days, used for whole-year ages.
MEAN_YEAR_DAYS = 365.2425
