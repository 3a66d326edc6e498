"""Tests for toxicity classification. The texts and insults are synthetic test data."""

import random

import pytest

from jobmill.llm.toxicity import calibrate, classify_toxicity, drop_toxic
from jobmill.llm.toxicity_dictionaries import TrainingConfig, windows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ("nincompoop", "dolt", "blockhead", "twit", "numbskull")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str, int]]:
    rng = random.Random(12)
    vocabulary, rows = words(rng, 600), []
    for doc_id in range(900):
        tokens = rng.choices(vocabulary, k=rng.randint(20, 200))
        toxic = int(doc_id % 6 == 0)
        tokens[rng.randrange(len(tokens))] = rng.choice(
            INSULTS if toxic else vocabulary
        )
        rows.append((doc_id, " ".join(tokens), toxic))
    return rows


def test_classifies_unlabelled_documents_by_most_toxic_window(spark, labelled):
    clean_text = labelled[1][1]
    edge_cases = {
        -1: None,
        -2: "",
        -3: "?!",
        -4: f"{clean_text} " * 300 + "You DOLT!",
        -5: f"{clean_text} " * 300,
    }
    docs = documents(spark, [*[row[:2] for row in labelled], *edge_cases.items()])
    labels = make_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in labelled[:600]], LABELS_SCHEMA
    )
    scored_df = classify_toxicity(
        docs, labels, TrainingConfig(max_toxic_docs=80, max_ordinary_docs=400)
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}

    assert (
        sum(
            rows_by_id[doc_id].predicted != toxic for doc_id, _, toxic in labelled[600:]
        )
        <= 3
    )
    for row in rows_by_id.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    assert [rows_by_id[doc_id].score for doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert (
        rows_by_id[-4].predicted,
        rows_by_id[-4].worst_window,
        rows_by_id[-5].predicted,
    ) == (1, "dolt", 0)


def test_distinguishes_insults_from_benign_words_with_shared_subwords(spark):
    rng = random.Random(13)
    compounds = [
        stem + suffix
        for stem in words(rng, 12)
        for suffix in ("headed", "witted", "handed", "minded")
    ]
    insults = compounds[::17]
    benign_words = [word for word in compounds if word not in compounds[::17]]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *rng.sample(benign_words, 9),
                    rng.choice(insults if toxic else benign_words),
                ]
            ),
        )
        for doc_id, toxic in enumerate([1, 0, 0, 0, 0] * 100)
    ]
    labels = make_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    scored = classify_toxicity(documents(spark, rows), labels).collect()
    assert {row.doc_id for row in scored if row.predicted} == set(range(0, 500, 5))


def test_drop_toxic_preserves_duplicate_rows_null_ids_and_extra_columns(
    spark, labelled
):
    clean_rows = [row[:2] for row in labelled if not row[2]]
    expected_rows = [
        *clean_rows,
        clean_rows[0],
        (None, clean_rows[0][1]),
        (0, clean_rows[0][1]),
        (-1, None),
    ]
    toxic_rows = [
        *[row[:2] for row in labelled if row[2]],
        (None, "twit"),
        (1, "a twit"),
    ]
    edge_case_labels = [(None, 1), (2, None), (6, 1)]
    labels = make_df(
        spark,
        [*[(row[0], row[2]) for row in labelled], *edge_case_labels],
        LABELS_SCHEMA,
    )
    docs = with_conflicting_columns(
        documents(spark, expected_rows + toxic_rows), "score", "margin"
    )
    filtered_df = drop_toxic(docs, labels)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == collect_sorted_rows(expected_rows)
    assert_conflicting_columns_preserved(filtered_df, "score", "margin")


@pytest.mark.parametrize(
    ("rows", "labels", "predicted"),
    [
        ([], [(1, 1)], []),
        ([(1, "a")], [], [0]),
        ([(1, "a")], [(1, 0)], [0]),
        ([(1, "a")], [(1, 1)], [1]),
    ],
)
def test_handles_empty_input_and_single_class_labels(spark, rows, labels, predicted):
    scored_df = classify_toxicity(
        documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert [row.predicted for row in scored_df.collect()] == predicted


def test_calibrated_threshold_is_midpoint_between_classes():
    assert calibrate([(9, 40, 1), (0, 0, 500), (3, 2, 50)]).threshold == 6


def test_windows_cover_entire_text():
    assert windows("Él, él; b".encode(), 1) == ["él".encode(), b"b"]
    assert windows(b"a b c", 2) == [b"a b", b"b c"] and windows(b"a", 2) == [b"a"]
    assert windows(b"x" * 500 + b"end", 1)[-1].endswith(b"xend")
