"""Tests for top-k inner product search, checked against brute-force scoring."""

import numpy as np
import pytest

from jobmill.llm.ball_tree import TopKSearch
from jobmill.llm.top_k import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    NAN,
    assert_same_rows,
    evaluate_column_function,
    make_df,
    collect_sorted_rows,
)


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("spread", "kind"), [(3, "int"), (10**9, "long"), (1.0, "double")]
)
def test_sharded_search_matches_brute_force_and_breaks_ties_by_smallest_id(
    spark, spread, kind
):
    rng = np.random.default_rng(1)
    sample = rng.uniform if kind == "double" else rng.integers
    points = sample(-spread, spread, (600, 4))
    points[::3] = points[0]
    vectors = dict(zip(rng.permutation(600).tolist(), points.tolist(), strict=True))
    vectors_df = make_df(
        spark, vectors.items(), f"vec_id long, embedding array<{kind}>"
    )
    size_options = {"shard_rows": 60, "block_rows": 30, "leaf_size": 4}
    result = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, **size_options
    )
    assert_same_rows(result, brute_force_top_k(vectors, list(range(0, 600, 10)), 5))


def test_bounds_prune_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(32, 8)), 128, axis=0) + rng.normal(
        0, 0.01, (4096, 8)
    )
    queries = rng.normal(size=(4, 8))
    no_exclusions = np.full(4, -1)
    baseline = TopKSearch(queries, np.full(4, -np.inf), no_exclusions, 3)
    baseline.run(points, 16)
    thresholded = TopKSearch(queries, baseline.scores[:, 0] + 1, no_exclusions, 3)
    thresholded.run(points, 16)
    assert (baseline.rows == np.argsort(-queries @ points.T)[:, :3]).all()
    assert (
        thresholded.scored < baseline.scored < 4 * 4096 / 3
        and (thresholded.rows == -1).all()
    )


def test_handles_invalid_duplicate_and_short_vectors_and_empty_input(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [-3.0], 3: [], 4: [0.0, -1.0]}
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [NAN]),
        (8, [float("-inf")]),
        (None, [9.0]),
    ]
    rows = [*valid_vectors.items(), *invalid_rows, (1, [1.0, 2.0]), (2, [7.0])]
    vectors_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = with_conflicting_columns(vectors_df, "score", "shard", "vector")
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_vectors, list(valid_vectors), 5),
    )
    self_match_df = top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, 1, skip_own_id=False
    )
    assert collect_sorted_rows(self_match_df) == [(1, 1, 1, 5.0)]
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_quantize_rounds_down(spark):
    vectors = [[0.5, -0.001, 0.999], [NAN], [1.0, None], None]
    quantized = evaluate_column_function(
        spark, lambda vector: quantize(vector, 256), vectors, "array<float>"
    )
    assert quantized == [[128, -1, 255], None, None, None]
