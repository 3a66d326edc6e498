"""Tests for text cleaning. The malformed titles are synthetic test data."""

import string
import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.functions import text
from tests.support import evaluate_column_function

WHITESPACE_CHARS = [
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
]
TEXTS_STRATEGY = st.lists(
    st.text([*"aZ09.&-_$é\u200b\ufeff🚀   ", *WHITESPACE_CHARS], max_size=12),
    min_size=40,
)


def reference_clean_text(value: str) -> str:
    allowed_chars = string.ascii_letters + string.digits + "."
    filtered_chars = [
        char
        for char in value.replace("&", "and")
        if char in allowed_chars or char.isspace()
    ]
    return " ".join("".join(filtered_chars).split())


def test_clean_text_on_typical_titles(spark):
    expected = {
        "  R&D   Engineer (C++) ": "RandD Engineer C",
        "Data Analyst": "Data Analyst",
        "Café Mgr.": "Caf Mgr.",
        "Packer $12.50/hr": "Packer 12.50hr",
        "Sales - Lead\n": "Sales Lead",
        "Tidy & Plain": "Tidy and Plain",
        "***": "",
        "": "",
        None: None,
    }
    assert evaluate_column_function(spark, text.clean_text, list(expected)) == list(
        expected.values()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_text_functions_match_python_reference(spark, values):
    cleaned = [reference_clean_text(value) for value in values]
    assert evaluate_column_function(spark, text.clean_text, values) == cleaned
    assert evaluate_column_function(spark, text.clean_text, cleaned) == cleaned
    assert evaluate_column_function(spark, text.survives_cleaning, values) == [
        bool(value) for value in cleaned
    ]
    assert evaluate_column_function(spark, text.strip_whitespace, values) == [
        value.strip() for value in values
    ]


def test_exactly_the_29_whitespace_characters_are_blank(spark):
    characters = [chr(code) for code in range(0x3100)]
    has_text_flags = evaluate_column_function(spark, text.has_text, characters)
    assert [
        char for char, has_text in zip(characters, has_text_flags) if not has_text
    ] == WHITESPACE_CHARS
    assert len(WHITESPACE_CHARS) == 29
    assert evaluate_column_function(spark, text.has_text, [None, ""]) == [False, False]


def test_long_strings_are_cleaned_without_truncation(spark):
    values = ["word " * 100_000 + "end", "a" + " " * 200_000 + "z "]
    assert evaluate_column_function(spark, text.clean_text, values) == [
        values[0],
        "a z",
    ]
    assert evaluate_column_function(spark, text.strip_whitespace, values) == [
        value.strip() for value in values
    ]


def test_unicode_upper_uses_full_case_mappings(spark):
    names = ["straße café i", None]
    assert evaluate_column_function(spark, text.unicode_upper, names) == [
        "STRASSE CAFÉ I",
        None,
    ]


def test_keyword_pattern_matches_literally_and_handles_empty_list(spark):
    def make_matcher(keywords):
        return lambda column: column.rlike(text.any_of_pattern(keywords))

    assert evaluate_column_function(
        spark, make_matcher(["c++", "a.b"]), ["c++", "ccc", "axb"]
    ) == [True, False, False]
    assert evaluate_column_function(spark, make_matcher([]), ["anything", ""]) == [
        False,
        False,
    ]
