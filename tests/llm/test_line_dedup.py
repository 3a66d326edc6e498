"""Tests for exact and fuzzy line deduplication, checked against an all-pairs comparison."""

import random
import re
from collections import Counter
from math import ceil

from jobmill.llm.line_dedup import FuzzyLineConfig, dedup_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    expected_cluster_ids,
    with_conflicting_columns,
)
from tests.support import executed_plans, collect_sorted_rows

# A large alphabet makes accidental similarity between random lines negligible.
IDEOGRAPHS = [chr(code) for code in range(0x4E00, 0x9FA0)]


def count_deduplicated_pairs(spark, pairs: list[tuple[int, str, str]]) -> Counter:
    """Count, per label, the line pairs in which deduplication removes a line."""
    rows = [
        (doc_id, f"{first}\n{second}", label)
        for doc_id, (label, first, second) in enumerate(pairs)
    ]
    result = dedup_lines(documents(spark, rows, "label int")).collect()
    return Counter(row.label for row in result if row.n_removed)


def test_keeps_one_line_per_connected_component(spark):
    rng = random.Random(6)
    base_line = random_text(rng, 50)
    long_line = random_text(rng, 8000)
    chain = [random_text(rng, 60)]
    while len(chain) < 15:
        chain.append(replace_random_words(rng, chain[-1], 2))
    pool = [replace_random_words(rng, base_line, rng.randint(0, 4)) for _ in range(120)]
    pool += [replace_random_words(rng, line, 1) for line in pool[:40]] + [
        random_text(rng, 9) for _ in range(40)
    ]
    pool += [
        *chain,
        long_line,
        replace_random_words(rng, long_line, 5),
        *["Read more", " Read more\r", "", "🚀"] * 5,
    ]
    rng.shuffle(pool)
    doc_lines = {doc_id: pool[doc_id::40] for doc_id in range(40)}

    trimmed_lines = {
        (doc_id, i): line.strip(" \t\r")
        for doc_id in doc_lines
        for i, line in enumerate(doc_lines[doc_id])
    }
    cluster_ids = expected_cluster_ids(
        {
            line_key: {line[i : i + 8] for i in range(max(len(line) - 7, 1)) if line}
            for line_key, line in trimmed_lines.items()
        }
    )
    retained_lines = {
        doc_id: [
            line
            for i, line in enumerate(doc_lines[doc_id])
            if cluster_ids[doc_id, i] == (doc_id, i)
        ]
        for doc_id in doc_lines
    }
    expected = [
        (
            doc_id,
            "\n".join(lines),
            len(doc_lines[doc_id]),
            len(doc_lines[doc_id]) - len(lines),
        )
        for doc_id, lines in retained_lines.items()
    ]
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in doc_lines.items()]
    )
    assert collect_sorted_rows(
        dedup_lines(docs, FuzzyLineConfig(tile_lines=8))
    ) == collect_sorted_rows(expected)


def test_meets_recall_target_at_similarity_threshold(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(1100):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé字🚀", k=107))
        rows.append((doc_id, f"{line}\n{line[: 87 if doc_id < 1000 else 86]}"))
    result = dedup_lines(documents(spark, rows)).collect()
    deduped_ids = [row.doc_id for row in result if row.n_removed]
    assert FuzzyLineConfig().recall > 0.99
    assert len(deduped_ids) >= 985 and max(deduped_ids) < 1000


def test_meets_recall_target_for_short_lines(spark):
    rng = random.Random(8)
    pairs = []
    dissimilar_label = 0
    lengths = [*range(12, 26), 32, 42, 47, 52, 55, 56, 57, 67]
    for length in lengths:
        min_similar_length = ceil((length - 7) * 4 / 5) + 7
        for i in range(1050):
            line = "".join(rng.sample(IDEOGRAPHS, length))
            if i < 1000:
                pairs.append((length, line, line[:min_similar_length]))
            else:
                pairs.append((dissimilar_label, line, line[: min_similar_length - 1]))
    dedup_counts = count_deduplicated_pairs(spark, pairs)
    assert {
        length: dedup_counts[length] for length in lengths if dedup_counts[length] < 985
    } == {}
    assert dedup_counts[dissimilar_label] == 0


def test_meets_recall_target_for_long_lines_with_few_distinct_shingles(spark):
    rng = random.Random(9)
    pairs = []
    periods = [4, 8, 12]
    for period in periods:
        for _ in range(1000):
            chars = "".join(rng.sample(IDEOGRAPHS, period * 5 // 4))
            line = chars[:period] * (120 // period)
            pairs.append((period, line, line + chars[period:]))
    dedup_counts = count_deduplicated_pairs(spark, pairs)
    assert {
        period: dedup_counts[period] for period in periods if dedup_counts[period] < 985
    } == {}


def test_counts_repeated_shingles_once_per_line(spark):
    rng = random.Random(10)
    pairs = []
    similar_label = 1
    dissimilar_label = 0
    for label, suffix_length in [(similar_label, 5), (dissimilar_label, 26)] * 20:
        chars = "".join(rng.sample(IDEOGRAPHS, 100 + suffix_length))
        # The line has 100 distinct shingles, but its long repeating prefix has only four.
        line = chars[:4] * 100 + chars[4:100]
        pairs.append((label, line, line + chars[100:]))
    assert count_deduplicated_pairs(spark, pairs) == {similar_label: 20}


def test_shingle_aggregation_uses_narrow_key_and_no_interpreted_hashing(spark):
    with executed_plans(spark) as plans:
        result = dedup_lines(
            documents(spark, [(1, "Back to the top\nBack to the top.")])
        )
    assert result.first().text == "Back to the top"
    (signature_plan,) = [plan for plan in plans if "partial_min(shingle" in plan]
    (grouping_keys,) = re.findall(
        r"keys=\[([^]]*)], functions=\[partial_min\(shingle", signature_plan
    )
    assert re.findall(r"(\w+)#", grouping_keys) == ["key_high", "key_low"]
    assert "transform(" not in signature_plan


def test_handles_nulls_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [
        (1, "a\n\na\nb"),
        (1, "a\n\na\nb"),
        (None, "b\nc"),
        (2, "a"),
        (3, None),
        (4, ""),
    ]
    result = dedup_lines(with_conflicting_columns(documents(spark, rows), "n_lines"))
    deduped_rows = [*[(1, "a\n\nb", 4, 1)] * 2, (None, "c", 2, 1), (2, "", 1, 1)]
    expected = collect_sorted_rows([*deduped_rows, (3, None, 0, 0), (4, "", 1, 0)])
    assert (
        collect_sorted_rows(result.select("doc_id", "text", "n_lines", "n_removed"))
        == expected
    )
    assert_conflicting_columns_preserved(result)
    assert dedup_lines(documents(spark, [])).collect() == []
