"""Tests for exact distributed statistics, using NumPy as the reference."""

import math

import numpy as np
import pytest

from jobmill.operators.distribution import QUARTILES, describe, rank_values, count_by
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted_rows

RNG = np.random.default_rng(3)
GROUPS = {
    "one value": [5.0],
    "two values": [1.0, 2.0],
    "interpolated": [1.0, 2.0, 3.0, 10.0],
    "constant": [3000.0] * 50,
    "mostly one value": [4500.0] * 400 + RNG.uniform(1000, 9000, 600).tolist(),
    "within one band": (5000 + RNG.uniform(0, 0.01, 501)).tolist(),
    "both signs": [*RNG.normal(0, 50, 500).tolist(), 0.0, -0.0],
    None: RNG.lognormal(0, 20, 302).tolist(),
}
ROWS = [(group, value) for group, values in GROUPS.items() for value in values]
SCHEMA = "name string, value double"


@pytest.mark.parametrize("partitions", [1, 13])
def test_describe_matches_numpy_under_any_partitioning(spark, partitions):
    counts_df = count_by(
        make_df(spark, ROWS, SCHEMA).repartition(partitions), "name", "value"
    )
    expected = [
        (
            group,
            len(values),
            len(values),
            float(np.mean(values)),
            float(np.std(values, ddof=1)) if len(values) > 1 else None,
            *np.quantile(values, [0, 1, 0.25, 0.5, 0.75]).tolist(),
        )
        for group, values in GROUPS.items()
    ]
    assert_same_rows(describe(counts_df, ["name"], "value", list(QUARTILES)), expected)


def test_describe_without_keys_rolls_up_grouped_counts(spark):
    counts_df = count_by(make_df(spark, ROWS, SCHEMA), "name", "value")
    median_df = describe(counts_df, [], "value").select("median")
    assert_same_rows(median_df, [(float(np.median([value for _, value in ROWS])),)])


def test_nulls_count_as_rows_but_not_as_values(spark):
    rows = [
        ("a", None),
        ("a", 1.0),
        ("a", 3.0),
        ("b", None),
        ("c", math.inf),
        ("c", math.inf),
    ]
    stats_df = describe(
        count_by(make_df(spark, rows, SCHEMA), "name", "value"), ["name"], "value"
    )
    assert_same_rows(
        stats_df.select("name", "row_count", "value_count", "median"),
        [("a", 3, 2, 2.0), ("b", 1, 0, None), ("c", 2, 2, math.inf)],
    )


def test_ranks_are_cumulative_across_buckets(spark):
    rows = [("a", value) for value in (10.0, 10.0, 10.001, 500.0, -3.0)]
    ranked_df = rank_values(
        count_by(make_df(spark, rows, SCHEMA), "name", "value"), ["name"], "value"
    )
    assert collect_sorted_rows(ranked_df.select("last_rank", "value")) == [
        (1, -3),
        (3, 10),
        (4, 10.001),
        (5, 500),
    ]


def test_describe_does_not_buffer_group_values(spark):
    counts_df = count_by(make_df(spark, ROWS, SCHEMA), "name", "value")
    assert "ObjectHashAggregate" not in physical_plan(
        describe(counts_df, ["name"], "value")
    )
