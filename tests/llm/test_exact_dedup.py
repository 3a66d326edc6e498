"""Tests for exact deduplication, checked against grouping the texts in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from jobmill.llm.exact_dedup import (
    drop_exact_duplicates,
    group_equal_texts,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@given(
    st.lists(st.tuples(st.sampled_from([0, 63, 64, 1087, 1088]), st.binary(max_size=2)))
)
def test_group_equal_texts_matches_dict_grouping(text_specs):
    texts = [b"x" * prefix_length + suffix for prefix_length, suffix in text_specs]
    expected = defaultdict(list)
    for index, text in enumerate(texts):
        expected[text].append(index)
    assert sorted(group_equal_texts(texts)) == sorted(expected.values())


@pytest.mark.parametrize("limits", [{}, {"bucket_rows": 3}, {"bucket_bytes": 100}])
def test_marks_duplicate_groups_with_and_without_oversized_buckets(spark, limits):
    rng = random.Random(1)
    long_text = random_text(rng, 4000)
    variants = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n b",
        " a b",
        "a b",
        "A b",
        "a\0",
        "a",
    ]
    variants += ["é" * 32, "é" * 32 + "x", "x" + "é" * 32]
    variants += [long_text, long_text + ".", long_text.replace(" ", "\n")]
    variants += ["a" + " " * 300 + "b", "a" + "\t" * 300 + "c"]
    rows = list(enumerate([*variants, *rng.choices(variants, k=80)]))
    rows += [
        rows[0],
        rows[0],
        (None, "a b"),
        (None, "no id"),
        (None, "no id"),
        (1, "same id"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        marked = mark_exact_duplicates(documents(spark, rows), **limits).collect()

    assert collect_sorted_rows(row[:2] for row in marked) == collect_sorted_rows(rows)
    for row in marked:
        ids = [
            doc_id
            for doc_id, text in rows
            if normalize_whitespace(text) == normalize_whitespace(row.text)
        ]
        non_null_ids = [doc_id for doc_id in ids if doc_id is not None]
        assert (row.keep_id, row.group_size) == (
            min(non_null_ids, default=None),
            len(ids),
        )
        assert not row.kept or row.doc_id == row.keep_id
    assert Counter(
        normalize_whitespace(row.text) for row in marked if row.kept
    ) == Counter({normalize_whitespace(text) for _, text in rows})


def test_heavily_duplicated_text_does_not_skew_partitions(spark):
    text = when(col("id") % 3 == 0, "again " * 30).otherwise(col("id").cast("string"))
    docs = spark.range(6000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    marked = (
        mark_exact_duplicates(docs).select("group_size", spark_partition_id()).collect()
    )
    rows_per_partition = Counter(
        partition_id for group_size, partition_id in marked if group_size == 2000
    )
    assert (
        rows_per_partition.total() == 2000 and max(rows_per_partition.values()) <= 1000
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(2, "a"), (1, "a"), (1, "a")]), "kept"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_rows(
        deduped_df.select("doc_id")
    ) == [(1,)]
    assert_conflicting_columns_preserved(deduped_df, "kept")
    assert dict(mark_exact_duplicates(docs).dtypes)["kept"] == "boolean"
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
