"""Tests for numeric, date, experience grouping and label functions."""

from datetime import date

import pytest
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from jobmill.functions import labels
from jobmill.functions.dates import iso_date, iso_month
from jobmill.functions.experience import (
    LEVELS,
    experience_bin,
    experience_level,
    level_order,
)
from jobmill.functions.numbers import exceeds, parse_as, to_cents
from tests.support import NAN, evaluate_column_function, make_df


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DoubleType(),
            {" 4500.5 ": 4500.5, "+4.5E3": 4500.0, ".5": 0.5, "5.": 5.0, "-1": -1.0},
            ["5d", "5f", "4,500", "0x10", "Infinity", "NaN", "5\n", ".", ""],
        ),
        (
            IntegerType(),
            {"3": 3, "3.0": 3, " 1e2 ": 100, "-4": -4},
            ["2.5", "3000000000", "5d"],
        ),
        (BooleanType(), {"TRUE": True, "False": False}, ["yes", "1", "t", " true"]),
    ],
)
def test_parse_as_returns_null_for_invalid_strings(
    spark, data_type, readable, unreadable
):
    values = evaluate_column_function(
        spark, lambda column: parse_as(column, data_type), [*readable, *unreadable]
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_exceeds_is_false_for_null_and_nan(spark):
    pairs = [(2.0, 1.0), (1.0, 1.0), (NAN, 1.0), (1.0, NAN), (None, 1.0), (1.0, None)]
    df = make_df(spark, pairs, "a double, b double")
    results = [row[0] for row in df.select(exceeds(df.a, df.b)).collect()]
    assert results == [True, False, False, False, False, False]


def test_to_cents_rounds_half_to_even(spark):
    amounts = [0.125, 0.375, 1.015, None]
    assert evaluate_column_function(spark, to_cents, amounts, "double") == [
        0.12,
        0.38,
        1.01,
        None,
    ]


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29 ",
        "2024-02",
        "0000-01-01",
        None,
    ]
    assert evaluate_column_function(
        spark, iso_date, ["2024-02-29", *invalid_dates]
    ) == [date(2024, 2, 29), *[None] * 7]
    assert evaluate_column_function(spark, iso_month, ["2024-02-29"]) == [
        date(2024, 2, 1)
    ]


def test_experience_level_and_bin_boundaries(spark):
    expected = [
        (None, "Unknown", "40+"),
        (NAN, "Unknown", "40+"),
        (-1.0, "Unknown", "40+"),
        (0.0, "No experience", "0-5"),
        (2.0, "0-2 years", "0-5"),
        (5.0, "3-5 years", "0-5"),
        (5.5, "6-8 years", "40+"),
        (30.0, "21-30 years", "26-30"),
        (40.0, "30+ years", "36-40"),
        (41.0, "30+ years", "40+"),
    ]
    years, levels, bins = map(list, zip(*expected))
    assert evaluate_column_function(spark, experience_level, years, "double") == levels
    assert evaluate_column_function(spark, experience_bin, years, "double") == bins
    assert evaluate_column_function(spark, level_order, LEVELS) == list(range(1, 11))


def test_label_formatting(spark):
    assert evaluate_column_function(
        spark, labels.count_label, [0, 1234567], "bigint"
    ) == ["0", "1,234,567"]
    assert evaluate_column_function(
        spark, labels.share_label, [0.1, None], "double"
    ) == ["10.00%", None]
    assert evaluate_column_function(spark, labels.money_label, [4500.5], "double") == [
        "$4,500.50"
    ]
