"""Column expressions for member data, built from built-in Spark functions."""

from memberlake.functions.dates import (
    age_years,
    bad_date_fields,
    coerced_date,
    has_bad_date_text,
    lenient_date,
    parse_day_first_date,
    parse_hour_minute,
    status_date_text,
    status_time_text,
)
from memberlake.functions.text import (
    bundle_parts,
    distinct_bundle_parts,
    normal_form,
    recode,
    unicode_nfc,
)

__all__ = [
    "age_years",
    "bad_date_fields",
    "coerced_date",
    "has_bad_date_text",
    "lenient_date",
    "parse_day_first_date",
    "parse_hour_minute",
    "status_date_text",
    "status_time_text",
    "bundle_parts",
    "distinct_bundle_parts",
    "normal_form",
    "recode",
    "unicode_nfc",
]
