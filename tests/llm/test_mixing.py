"""Tests for source mixing, using hand-computed targets and sampling invariants."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from jobmill.llm.mixing import assign_cyclic_weights, mix_sources, plan_mixes
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "a10", "a2", "B", "￿", "🚀", "b"]
    weights = assign_cyclic_weights(
        make_df(spark, zip(sources), "source string"), (5, 2, 1)
    )
    expected = {"B": 5, "a10": 2, "a2": 1, "b": 5, "￿": 2, "🚀": 1, None: 5}
    assert dict(weights.collect()) == expected


def test_mixes_are_nested_and_meet_budgets_within_half_a_document(spark):
    rng = random.Random(8)
    source_sizes = {"a": 1_000, "b": 9_000, None: 90_000}
    rows = []
    for source, total in source_sizes.items():
        for _ in range(total // 20):
            size = rng.randint(0, 20)
            rows += [(len(rows), source, size), (len(rows) + 1, source, 20 - size)]
    docs = make_df(spark, rows, "doc_id long, source string, tokens int")
    weights = make_df(
        spark,
        [("a", 5.0), ("b", 1.0), ("b", 1.0), (None, 3.0), ("z", 9.0)],
        WEIGHTS_SCHEMA,
    )
    budgets = [0.01, 0.1, 1.5, 3]
    mix_plan = plan_mixes(docs, weights, budgets, size=col("tokens")).collect()

    targets = {
        "a": [500, 2_000, 2_000, 2_000],
        "b": [200, 3_200, 18_000, 18_000],
        None: [300, 4_800, 130_000, 180_000],
    }
    for source, expected in targets.items():
        source_rows = [row for row in mix_plan if row.source == source]
        assert source_rows[0].source_size == source_sizes[source] and source_rows[
            0
        ].targets == pytest.approx(expected)
        sampled_sizes = [
            sum(row.size * row.copies[i] for row in source_rows)
            for i in range(len(budgets))
        ]
        assert sampled_sizes == pytest.approx(expected, abs=10)
    assert len(mix_plan) == len(rows)
    assert all(
        row.copies == sorted(row.copies) and row.copies[-1] == 2 for row in mix_plan
    )

    repartitioned_plan = plan_mixes(
        docs.repartition(5), weights, [1.5], size=col("tokens")
    ).collect()
    assert {row.doc_id: row.copies[0] for row in repartitioned_plan} == {
        row.doc_id: row.copies[2] for row in mix_plan
    }


def test_upsampling_preserves_rows_with_nulls_and_extra_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "word\n" * 50_000, "x"),
        (2, None, "x"),
    ]
    excluded_rows = [(3, "", "only empty"), (4, "a", "no weight")]
    docs = with_conflicting_columns(
        documents(spark, rows + excluded_rows, "source string"), "size", "copies"
    )
    weights = make_df(
        spark, [("x", 1.0), ("only empty", 1.0), ("no weight", None)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(docs, weights, 5)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows * 2)
    assert_conflicting_columns_preserved(mixed_df, "size", "copies")
    assert (
        mix_sources(documents(spark, [], "source string"), weights, 1).collect() == []
    )
