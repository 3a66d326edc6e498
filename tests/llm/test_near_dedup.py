"""Tests for near-duplicate detection and union-find, checked against an all-pairs comparison."""

import random
import re

import pytest

from jobmill.llm.chosen_paths import ChosenPathConfig
from jobmill.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from jobmill.llm.union_find import union_find
from jobmill.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    expected_cluster_ids,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plans, make_df, collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def make_mixed_texts() -> list[str | None]:
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    prefix = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    variants = [
        replace_random_words(rng, base_text, rng.randint(0, 10)) for _ in range(150)
    ]
    shared_prefix_texts = [f"{prefix} {random_text(rng, 25)}" for _ in range(60)]
    chain = [random_text(rng, 120)]
    while len(chain) < 20:
        chain.append(replace_random_words(rng, chain[-1], 2))
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\tb ",
        "b a",
        "a a a",
        "a a",
    ]
    different_suffix_text = long_text[: len(long_text) // 2] + random_text(rng, 10_000)
    texts = [
        *variants,
        *shared_prefix_texts,
        shared_prefix_texts[0] + " more",
        *chain,
        *edge_cases,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        different_suffix_text,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "search",
    [
        ChosenPathConfig(),
        ChosenPathConfig(shingle_words=2, leaf_size=6, max_depth=3, block_docs=16),
    ],
)
def test_components_match_all_pairs_comparison(spark, search):
    texts = dict(enumerate(make_mixed_texts()))
    shingle_sets = {
        doc_id: shingles(text, search.shingle_words) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in expected_cluster_ids(shingle_sets).items()
    ]
    components_df = near_duplicate_components(documents(spark, texts.items()), search)
    assert collect_sorted_rows(components_df.drop("address")) == collect_sorted_rows(
        expected
    )


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    rng, rows = random.Random(4), []
    for pair_id in range(600):
        tokens = words(rng, 101)
        prefix = tokens[: 81 if pair_id < 500 else 80]
        rows += [(2 * pair_id, " ".join(tokens)), (2 * pair_id + 1, " ".join(prefix))]
    components_df = near_duplicate_components(
        documents(spark, rows), ChosenPathConfig(shingle_words=2)
    )
    assert {row.doc_id for row in components_df.collect() if not row.kept} == set(
        range(1, 1000, 2)
    )


def test_does_not_broadcast_tree_members_or_sketches(spark):
    rng = random.Random(10)
    texts = [random_text(rng, 12) for _ in range(12_000)]
    docs = documents(spark, enumerate([*texts, texts[0] + " more"]))
    with executed_plans(spark) as plans:
        components_df = near_duplicate_components(
            docs, ChosenPathConfig(shingle_words=2)
        )
    assert collect_sorted_rows(
        components_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(12_000, 0)]
    branch_plans = [plan for plan in plans if "branch#" in plan]
    assert branch_plans and not any(
        "BroadcastExchange" in plan for plan in branch_plans
    )
    assert not re.search(
        r"BroadcastExchange.*(\n.*){1,3}FileScan.*sketch#", "".join(plans)
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(recall=0.99999).trees
    )
    assert ChosenPathConfig(min_percent=100).trees == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    first, second, third = (random_text(random.Random(seed), 80) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first + " x"),
        (5, second),
        (2, second + " x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, third), (8, None), (9, None)]), "kept"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == collect_sorted_rows(
        [(5, first), (2, second + " x"), (None, third), (8, None), (9, None)]
    )
    assert_conflicting_columns_preserved(deduped_df, "kept")
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_union_find_resolves_long_chains_and_stars_to_smallest_node(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 600)]]
    edges += [(700, 700), (800, None), edges[0]]
    with ScratchDirectory(spark, "test") as scratch:
        roots = dict(
            union_find(make_df(spark, edges, "a long, b long"), scratch).collect()
        )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
