"""Default report parameters of the jobs in this package."""

import datetime as dt

# Age and audit reference day.
AUDIT_AS_OF = dt.date(2025, 1, 1)
# Report period for rankings, both ends inclusive.
PERIOD_START = dt.date(2022, 1, 1)
PERIOD_END = dt.date(2022, 12, 31)
# Start of the longest-absence search, inclusive.
ABSENT_SINCE = dt.date(2022, 1, 1)
ABSENT_TOP_K = 100
# Lapse reference day and minimum days away.
LAPSE_AS_OF = dt.date(2024, 1, 1)
LAPSE_MIN_DAYS = 180
