"""Tests for token counts, checked against brute-force segmentation and a reference unigram tokenizer."""

import os
import random
from collections.abc import Iterator

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from jobmill.llm.queries import VOCABULARY_FILE
from jobmill.llm.token_counts import (
    ForwardTrie,
    UnigramVocabulary,
    count_tokens,
    pre_tokenize,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKEN_SCORES = {
    "▁": -2.0,
    "a": -2.0,
    "b": -3.0,
    "ab": -5.0,
    "▁a": -1.0,
    "bab": -4.0,
    "aé": -9.0,
}


def segmentations(text: str) -> Iterator[tuple[int, float]]:
    """Yield the token count and score of every possible segmentation of the text."""
    if not text:
        yield 0, 0.0
        return
    candidates = [
        (len(piece), 1, score)
        for piece, score in TOKEN_SCORES.items()
        if text.startswith(piece)
    ]
    if text[0] not in TOKEN_SCORES:
        candidates.append((1, len(text[0].encode()), -19.0))
    for length, count, score in candidates:
        yield from (
            (count + suffix_count, score + suffix_score)
            for suffix_count, suffix_score in segmentations(text[length:])
        )


@given(st.lists(st.text("▁abé", max_size=9), max_size=20), st.sampled_from([3, 1000]))
def test_trie_selects_segmentation_by_highest_score_then_fewest_tokens(
    texts, max_nodes
):
    trie = ForwardTrie(UnigramVocabulary(TOKEN_SCORES), max_nodes)
    for text in texts:
        assert trie.insert(text) == min(
            segmentations(text), key=lambda candidate: (-candidate[1], candidate[0])
        )


def test_trie_scores_shared_prefix_once():
    trie = ForwardTrie(UnigramVocabulary(TOKEN_SCORES, byte_fallback=False), 1000)
    counts = [trie.insert(text)[0] for text in ("abab", "aba", "abaa", "abab", "🚀")]
    assert counts == [2, 2, 3, 2, 1] and trie.nodes == 6


def test_counts_match_tokenizers_library(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    min_score = min(vocabulary.scores.values())
    special_tokens = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
    ]
    reference_model = Unigram(
        [*special_tokens, *vocabulary.scores.items()], unk_id=0, byte_fallback=True
    )

    rng = random.Random(11)
    texts = [random_text(rng, 200) for _ in range(20)]
    texts += ["Hello,   wörld!\n\n\tindented  \n", "日本語 🦕 \0", " ", "x" * 20_000]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), vocabulary, max_nodes=2_000
    )
    expected = [
        len(reference_model.tokenize("▁" + text.replace(" ", "▁"))) for text in texts
    ]
    assert [row.n_tokens for row in sorted(counts_df.collect())] == expected


def test_handles_nulls_duplicate_rows_extra_columns_and_empty_input(spark):
    pre_tokens = pre_tokenize(pa.array([b"a  b\nc ", b"", b" d"])).to_pylist()
    assert pre_tokens == [[b" a", b"  b", b"\n", b"c", b" "], [], [b"  d"]]
    vocabulary = UnigramVocabulary(TOKEN_SCORES)
    docs = documents(
        spark, [(1, None), (2, ""), (None, "a"), (3, "a bab"), (3, "a bab")]
    )
    counts_df = count_tokens(with_conflicting_columns(docs, "n_tokens"), vocabulary)
    assert collect_sorted_rows(
        counts_df.select("doc_id", "n_pre_tokens", "n_tokens", "log_prob")
    ) == collect_sorted_rows(
        [(1, 0, 0, 0.0), (2, 0, 0, 0.0), (None, 1, 1, -1.0), *[(3, 2, 3, -7.0)] * 2]
    )
    assert_conflicting_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
