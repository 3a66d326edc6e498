"""Features and the train/test split shared by the supervised models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from jobmill.functions.dates import iso_date
from jobmill.functions.text import clean_company_name
from jobmill.schema import COMPANY_NAME, POSTING_DATE, TITLE

HOLDOUT_START_DATE = date(2024, 4, 1)


def is_held_out(start_date: date = HOLDOUT_START_DATE) -> Column:
    """Return whether a posting is dated `start_date` or later. Undated ones are not held out."""
    return (iso_date(col(POSTING_DATE)) >= lit(start_date)).eqNullSafe(True)


def token(name: str, value: Column) -> Column:
    """Build a categorical feature such as 'level=3-5 years'. Missing values form a category too."""
    return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("")))


def text_tokens() -> Column:
    """Return the distinct words of the full title plus one employer token; never null."""
    words = regexp_extract_all(lower(coalesce(TITLE, lit(""))), lit(r"\p{L}+"), 0)
    employer = token(
        "company", translate(clean_company_name(col(COMPANY_NAME)), " .", "")
    )
    return array_append(array_distinct(words), employer)


def fingerprint(value: Column | str) -> Column:
    """Hash a text or token list to a 128-bit key, as 64 bits would collide on billions of rows."""
    return struct(*[xxhash64(lit(salt), value).alias(salt) for salt in ("high", "low")])


def to_fixed_point(weight_col: str) -> Column:
    """Convert a weight to a fixed-point integer so that sums do not depend on order."""
    return (col(weight_col) * 1e6).cast("bigint")
