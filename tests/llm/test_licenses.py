"""Tests for license notice detection. The misspelled notices are synthetic test data."""

import random
import re

from jobmill.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def scan_notices(spark, texts: list, *options) -> list[list[tuple]]:
    scanned = sorted(
        scan_licenses(documents(spark, enumerate(texts)), *options).collect()
    )
    return [
        [
            (match.label, match.edits, match.word, row.text[match.start : match.end])
            for match in row.notices
        ]
        for row in scanned
    ]


def test_reports_notices_with_edit_distances_and_spans(spark):
    cases = {
        "Ünder é—x: UNDER  the\nMIT-License.": [
            ("mit", 0, 2, "UNDER  the\nMIT-License")
        ],
        "Released undr the MIT Licence": [("mit", 2, 1, "undr the MIT Licence")],
        "Apache License, Version 2.0": [
            ("apache-2", 0, 0, "Apache License, Version 2")
        ],
        "CC BY-NC cc_by_nc": [
            ("cc-by-nc", 0, 0, "CC BY-NC"),
            ("cc-by-nc", 0, 3, "cc_by_nc"),
        ],
        "GNU Lesser General Public License": [
            ("lgpl", 0, 0, "GNU Lesser General Public License")
        ],
        "under the MPL license, Apache License Version 1.1": [],
        "acc by nc, cc by ncé, under the bridge": [],
    }
    assert scan_notices(spark, list(cases)) == list(cases.values())


def test_seed_filter_keeps_all_matches_within_max_edit_distance(spark):
    rng = random.Random(10)
    phrase = "free to copy under the same terms"
    texts = []
    for _ in range(300):
        chars = list(phrase)
        for _ in range(rng.randint(0, 5)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", " ", "e", "x"])
        texts.append(
            f"{random_text(rng, rng.randint(0, 1))} {''.join(chars)} {random_text(rng, 1)}"
        )

    for text, matches in zip(
        texts, scan_notices(spark, texts, [LicenseNotice("own", phrase)]), strict=True
    ):
        tokens = text.split()
        spans = (
            " ".join(tokens[start:end])
            for start in range(4)
            for end in (None, -1, -2, -3)
        )
        min_distance = min(edit_distance(span, phrase) for span in spans)
        assert [edits for _, edits, *_ in matches] == [min_distance] * (
            min_distance <= 3
        ), text
        assert all(
            edit_distance(re.sub(" +", " ", match[3]), phrase) == match[1]
            for match in matches
        )


def test_handles_nulls_long_texts_duplicate_rows_extra_columns_and_empty_input(spark):
    long_text = "under the hill " * 50_000 + "All rights reserved"
    rows = [(1, None), (2, ""), (None, "cc by nc"), (3, long_text), (3, long_text)]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "notices")
    )
    actual = sorted(
        (row.n_words, [match.word for match in row.notices])
        for row in scanned_df.collect()
    )
    assert actual == [(0, []), (0, []), (3, [0]), *[(150_003, [150_000])] * 2]
    assert_conflicting_columns_preserved(scanned_df.drop("n_words", "notices"))
    assert scan_licenses(documents(spark, [])).collect() == []
