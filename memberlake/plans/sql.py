"""DuckDB SQL fragments shared by the statements that restate the jobs.

They mirror the Spark column expressions: strict day-first dates, hour:minute
times on 1900-01-01, mean-year ages and trimmed bundle parts.
"""


def dmy_date(expr: str) -> str:
    """Strict ``d/M/yyyy`` text to DATE, null otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END)"
    )


def hm_time(expr: str) -> str:
    """Strict ``H:m`` text to a TIMESTAMP on 1900-01-01, null otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"AND TRY_CAST(split_part({expr}, ':', 1) AS INT) BETWEEN 0 AND 23 "
        f"AND TRY_CAST(split_part({expr}, ':', 2) AS INT) BETWEEN 0 AND 59 "
        f"THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part({expr}, ':', 1) AS INT), "
        f"TRY_CAST(split_part({expr}, ':', 2) AS INT), 0) END)"
    )


def status_date(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NOT NULL THEN split_part({expr}, ' ', 1) END)"


def status_time(expr: str) -> str:
    return f"(CASE WHEN strpos({expr}, ' ') > 0 THEN substr({expr}, strpos({expr}, ' ') + 1) END)"


def age(birth: str, as_of: str) -> str:
    return f"CAST(floor(datediff('day', {birth}, DATE '{as_of}') / 365.2425) AS BIGINT)"


def parts(expr: str) -> str:
    """Trimmed parts of a bundle, with the placeholder read as the full plan."""
    return (
        f"list_transform(string_split({expr}, '+'), "
        f"lambda x: CASE WHEN trim(x) = '-' THEN 'PLANO COMPLETO' ELSE trim(x) END)"
    )


def bad(text: str, parsed: str) -> str:
    return f"coalesce({text} <> '' AND {parsed} IS NULL, false)"


CLEANSE_SELECT = f"""
  member_id,
  {dmy_date('birth_date')} AS birth_date,
  sex, consultant,
  CASE WHEN instructor = '-' THEN 'SEM PROFESSOR' ELSE instructor END AS instructor,
  CASE WHEN modality = '-' THEN 'PLANO COMPLETO'
       WHEN modality = 'FUNCIONAL + MUSCULAÇÃO, NATAÇÃO' THEN 'FUNCIONAL + MUSCULAÇÃO + NATAÇÃO'
       ELSE modality END AS modality,
  referral,
  {dmy_date(status_date('last_status'))} AS last_visit_date,
  {hm_time(status_time('last_status'))} AS last_visit_time
"""

BAD_DATE_TEXT = (
    f"({bad('birth_date', dmy_date('birth_date'))} "
    f"OR {bad(status_date('last_status'), dmy_date(status_date('last_status')))} "
    f"OR {bad(status_time('last_status'), hm_time(status_time('last_status')))})"
)
