"""Token counts for a unigram tokenizer, computed without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of a batch of texts into a trie whose nodes store the forward (Viterbi) score
and token count of their prefix. Shared prefixes are scored only once, and a text's token count is
the sum of the counts at its pre-tokens' terminal nodes. No shuffle is required.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from jobmill.llm.documents import unwrap_doc, row_as_struct
from jobmill.llm.tasks import text_bytes

SPACE = "▁"
# As in SentencePiece, an out-of-vocabulary character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0

_COUNTS = ("n_pre_tokens", "n_tokens", "log_prob")
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with `byte_fallback`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Self:
        """Load the vocabulary from a SentencePiece model file on the driver.

        Unigram models provide their own probabilities. BPE models only rank their pieces, so
        probabilities are derived from Zipf's law and token counts only approximate those of BPE.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * normalizer)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, *, max_nodes: int = 50_000
) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and the tokens' total `log_prob` to every row.

    Each text is prefixed with a space, then split before each run of spaces and around line feeds;
    it is not otherwise normalized. Each pre-token uses its most likely segmentation, with ties
    broken by fewest tokens. Null and empty texts count as 0, and long texts and words are never
    truncated. Rows are processed independently, so duplicate rows, null ids and empty tables need
    no special handling.

    Args:
        max_nodes: Node count above which a task resets its trie. Affects memory use, not results.
    """
    # The vocabulary has a fixed size, so it is safe to broadcast.
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.scores))
    byte_fallback = vocabulary.byte_fallback

    @arrow_udf("struct<n_pre_tokens: long, n_tokens: long, log_prob: double>")
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = ForwardTrie(
            UnigramVocabulary(broadcast_scores.value, byte_fallback), max_nodes
        )
        return (_count_batch(trie, texts) for texts in batches)

    counts_df = docs.select(row_as_struct(), count_udf(text_bytes()).alias("counts"))
    return unwrap_doc(counts_df, **{name: col("counts")[name] for name in _COUNTS})


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into pre-tokens: words with their leading spaces, runs of spaces, line feeds.

    Tokens never cross a pre-token boundary.
    """
    normalized = (text.replace(SPACE.encode(), b" ") for text in texts.to_pylist())
    prefixed = [text and b" " + text for text in normalized]
    text_offsets = np.cumsum([0, *map(len, prefixed)])
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")

    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), pre_tokens)


class ForwardTrie:
    """A trie that caches the token count and score of each prefix's best segmentation.

    Nodes are integer ids, with node 0 as the empty prefix. Each edge packs a parent node and a code
    point into one integer, which keeps memory use at about 150 bytes per node.
    """

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int) -> None:
        self._max_nodes = max_nodes
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index all piece suffixes so the search for longer pieces can stop at the first miss.
        suffixes = (
            piece[i:] for piece in vocabulary.scores for i in range(1, len(piece))
        )
        self._piece_ends = dict.fromkeys(suffixes, -math.inf) | dict(vocabulary.scores)
        self._reset()

    @property
    def nodes(self) -> int:
        """The number of scored prefixes currently in the trie."""
        return len(self._edges)

    def insert(self, pre_token: str) -> tuple[int, float]:
        """Score a pre-token's new prefixes, and return the count and score of its terminal node."""
        if len(self._edges) > self._max_nodes:
            self._reset()
        edges, node, path = self._edges, 0, [0]
        for character in pre_token:
            edge = node << 21 | ord(character)
            node = edges.get(edge)
            if node is None:
                node = edges[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Run a Viterbi step for the prefix one character past `path` and return its node id."""
        scores = self._scores
        counts = self._counts
        end = len(path)
        best_score, best_count = -math.inf, 0
        if self._piece_ends.get(pre_token[end - 1], best_score) == best_score:
            num_tokens = len(pre_token[end - 1].encode()) if self._byte_fallback else 1
            best_score = scores[path[-1]] + self._unknown
            best_count = counts[path[-1]] + num_tokens
        for start in range(end - 1, -1, -1):
            piece_score = self._piece_ends.get(pre_token[start:end])
            if piece_score is None:
                break
            prev_node = path[start]
            score = scores[prev_node] + piece_score
            if score > best_score or (
                score == best_score and counts[prev_node] < best_count
            ):
                best_score = score
                best_count = counts[prev_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(counts) - 1

    def _reset(self) -> None:
        self._edges: dict[int, int] = {}
        self._scores, self._counts = [0.0], [0]


def _count_batch(trie: ForwardTrie, texts: pa.Array) -> pa.StructArray:
    offsets = range(0, len(texts), _TEXTS_PER_BATCH)
    pre_tokens = pa.chunked_array(
        [pre_tokenize(texts.slice(i, _TEXTS_PER_BATCH)) for i in offsets]
    )
    encoded = pc.list_flatten(pre_tokens).combine_chunks().dictionary_encode()
    # Sort so that pre-tokens with a shared prefix are inserted consecutively into the same trie.
    order = pc.sort_indices(encoded.dictionary)
    distinct = (
        raw.decode(errors="replace")
        for raw in encoded.dictionary.take(order).to_pylist()
    )
    terminals = np.empty(len(order), [("count", np.int64), ("score", np.float64)])
    results = (trie.insert(pre_token.replace(" ", SPACE)) for pre_token in distinct)
    terminals[order] = np.fromiter(results, terminals.dtype)

    end_offsets = np.cumsum(pc.list_value_length(pre_tokens))
    text_stats = map(
        terminals.take, np.split(encoded.indices.to_numpy(), end_offsets[:-1])
    )
    totals = [
        (len(stats), stats["count"].sum(), stats["score"].sum()) for stats in text_stats
    ]
    return pa.StructArray.from_arrays(list(zip(*totals, strict=True)), _COUNTS)
