"""Tests that length bucketing matches a brute-force search and that batch packing is lossless."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobmill.llm.packing import PackingConfig, find_optimal_boundaries, pack_documents
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def total_padding(histogram: dict[int, int], boundaries: list[int]) -> int:
    padded_lengths = {
        length: min(boundary for boundary in boundaries if boundary >= length)
        for length in histogram
    }
    return sum(
        count * (padded_lengths[length] - length) for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*c, max_length]) for c in candidates
    )


@pytest.mark.parametrize("copies", [3, 1500])
def test_batches_fill_token_budget_and_contain_every_word_once(spark, copies):
    rng = random.Random(9)
    config = PackingConfig(max_length=20, buckets=4, batch_tokens=64, lanes=5)
    texts = [random_text(rng, rng.randint(1, 45)) for _ in range(200)]
    texts += [" a\t\tb \n" * 30, "a " * 20, "a " * 20 + "a", random_text(rng, 20_000)]
    rows = [
        *enumerate(texts),
        *[(0, texts[0])] * copies,
        (0, "same id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (-1, None), (-2, ""), (-3, " \n")]), "length"
    )
    packed = pack_documents(docs, config).collect()

    histogram = Counter(row.length for row in packed)
    assert sorted({row.padded_length for row in packed}) == find_optimal_boundaries(
        histogram, 4
    )
    assert all(
        len(row.text.split()) == row.length <= row.padded_length for row in packed
    )

    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for batch in batches.values():
        [padded_length] = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= 64
        partial_batch_buckets += [padded_length] * (len(batch) < 64 // padded_length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))

    reconstructed = defaultdict(str)
    for row in sorted(packed, key=lambda row: row.piece):
        reconstructed[row.doc_id, row.copy, row.text == "same id"] += row.text
    assert collect_sorted_rows(
        (key[0], text) for key, text in reconstructed.items()
    ) == collect_sorted_rows(rows)
    assert collect_sorted_rows(
        pack_documents(docs.repartition(7), config)
    ) == collect_sorted_rows(packed)


def test_empty_input_produces_no_batches(spark):
    assert pack_documents(documents(spark, [])).collect() == []
