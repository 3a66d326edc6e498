"""Text normalization for titles and company names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

# Unicode whitespace and the four ASCII separators, for use inside a character class. Neither
# `trim` nor `\s` handles the non-breaking and full-width spaces that are common in pasted titles.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; never null."""
    return text.isNotNull() & text.rlike(f"[^{WHITE_SPACE}]")


def replace_ampersand(text: Column) -> Column:
    """Replace `&` with `and` without adding spaces, so that `R&D` becomes `RandD`."""
    return replace(text, lit("&"), lit("and"))


def remove_special_chars(text: Column) -> Column:
    """Remove everything except ASCII letters, digits, periods and whitespace."""
    return regexp_replace(text, rf"[^\p{{Alnum}}.{WHITE_SPACE}]", "")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    space = f"[{WHITE_SPACE}]"
    return regexp_replace(text, rf"^{space}+|{space}(?<!{space}{{2}}){space}*+\z", "")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"[{WHITE_SPACE}]+", " ")


def clean_text(text: Column) -> Column:
    """Normalize text to ASCII words, digits and periods separated by single spaces.

    Most values are already clean, so one cheap regex match lets them skip two replacements.
    """
    expanded = replace_ampersand(text)
    is_clean = text.rlike(r"^[\p{Alnum}.&]++(?: [\p{Alnum}.&]++)*+\z")
    cleaned = trim(collapse_whitespace(remove_special_chars(expanded)))
    return when(is_clean, expanded).otherwise(cleaned)


def clean_company_name(name: Column) -> Column:
    """Clean and uppercase a company name so that its spelling variants group together."""
    return upper(clean_text(name))


def survives_cleaning(text: Column) -> Column:
    """Check whether `clean_text` would return a non-empty string, without running it."""
    return text.rlike(r"[\p{Alnum}.&]")


def unicode_upper(text: Column) -> Column:
    """Uppercase text with full Unicode case mapping, independent of the executors' locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def any_of_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of the literal `words`. It never matches if `words` is empty."""
    return "|".join(re.escape(word) for word in words) or "(?!)"
