"""DuckDB reference SQL for the queries in `cleaning_steps`."""

from collections.abc import Callable

from jobmill.queries import shared_sql as sql
from jobmill.queries.quality_sql import (
    BLANK_PROFILE,
    DUPLICATE_AUDIT,
    SALARY_RANGE_VIOLATIONS,
)


def _build_text_rule_sql(rule: Callable[[str], str]) -> str:
    return f"""SELECT metadata_jobpostid, {rule("title")} AS title,
                      {rule("postedcompany_name")} AS postedcompany_name FROM postings_raw"""


_SALARY_COLUMNS = "metadata_jobpostid, salary_minimum, salary_maximum, average_salary"
_TIERS = f"WITH {sql.RAW_TIER_CTES} SELECT * EXCLUDE (in_tier_b, in_tier_c) FROM tiers"

BLANK_COUNT = f"""
SELECT count(*) FILTER ({sql.blank("categories")}) AS blanks, count(*) AS total_rows
FROM postings_raw
"""
DROP_BLANK_CATEGORIES = f"SELECT * FROM {sql.CATEGORIZED_POSTINGS}"
NON_NULL_COUNTS = (
    f"SELECT column_name, non_null FROM ({BLANK_PROFILE}) WHERE scope = 'categorized'"
)
DROP_UNINFORMATIVE = (
    "SELECT * EXCLUDE (occupationid, status_id, salary_type) FROM postings_raw"
)

INVERTED_SALARY_RANGE = (
    f"SELECT {_SALARY_COLUMNS} FROM ({SALARY_RANGE_VIOLATIONS}) WHERE inverted_range"
)
AVERAGE_OUTSIDE_RANGE = (
    f"SELECT {_SALARY_COLUMNS} FROM ({SALARY_RANGE_VIOLATIONS}) WHERE average_outside"
)

DUPLICATE_ROWS = f"""
SELECT coalesce(sum(repeated_rows), 0)::BIGINT AS repeated_rows FROM ({DUPLICATE_AUDIT})
"""
DUPLICATE_KEYS = f"""
SELECT count(*) - count(DISTINCT [metadata_jobpostid]) AS repeated_ids FROM {sql.CATEGORIZED_POSTINGS}
"""

REPLACE_AMPERSAND = _build_text_rule_sql(lambda col: f"replace({col}, '&', 'and')")
REMOVE_SPECIAL_CHARS = _build_text_rule_sql(
    lambda col: f"regexp_replace({col}, '[^a-zA-Z0-9.{sql.WHITESPACE_CHARS}]', '', 'g')"
)
STRIP_WHITESPACE = _build_text_rule_sql(sql.stripped)
COLLAPSE_WHITESPACE = _build_text_rule_sql(
    lambda col: f"regexp_replace({col}, '[{sql.WHITESPACE_CHARS}]+', ' ', 'g')"
)
UPPERCASE_COMPANY = f"""
SELECT metadata_jobpostid, {sql.clean_text("title")} AS title, {sql.COMPANY} AS postedcompany_name
FROM postings_raw
"""

EMPLOYMENT_ALLOWLIST = """
SELECT * FROM postings_raw WHERE employmenttypes IN ('Permanent', 'Full Time', 'Contract')
"""
EXCLUDE_TITLE_KEYWORDS = (
    f"SELECT * FROM postings_raw WHERE NOT {sql.HAS_EXCLUDED_TITLE_KEYWORD}"
)
EXCLUDE_HOURLY_TITLES = f"SELECT * FROM postings_raw WHERE NOT {sql.HAS_HOURLY_TITLE}"
SALARY_CAP = "SELECT * FROM postings_raw WHERE average_salary <= 400000"
ID_DENYLIST = (
    "SELECT * FROM postings_raw ANTI JOIN posting_denylist USING (metadata_jobpostid)"
)
EXPERIENCE_CAP = f"{_TIERS} WHERE in_tier_b"
SALARY_FLOOR = f"{_TIERS} WHERE in_tier_c"
PREVIEW_ROWS = (
    f"SELECT {_SALARY_COLUMNS} FROM ({_TIERS}) ORDER BY ALL NULLS LAST LIMIT 5"
)
