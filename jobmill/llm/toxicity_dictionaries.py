"""Training of zstandard dictionaries on toxic and non-toxic (ordinary) text windows.

Labels apply to whole documents, but most of a toxic document is non-toxic text, so dictionaries
trained on whole documents would hardly differ. The toxic dictionary is instead trained on the
discriminative windows: those containing a fragment that is common across toxic documents and
almost absent from non-toxic ones.
"""

import math
import random
import statistics
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    xxhash64,
)

from jobmill.llm.documents import WORD_NORMALIZATION_TABLE
from jobmill.llm.tasks import map_texts
from jobmill.operators.frames import union_by_name
from jobmill.sources.scratch import ScratchDirectory

# Character n-gram lengths, counted alongside whole windows so that related word forms share counts.
FRAGMENT_CHARS = (5, 7)
WINDOW_BYTES = 96
DICTIONARY_BYTES = 65_536
# At this level and above, zstandard uses optimal parsing for small inputs, so compressed sizes
# reflect the dictionary rather than noise from greedy parsing.
LEVEL = 13
# The compressed size under the toxic dictionary is weighted double. Otherwise a long, rare word
# that resembles an insult would outscore an insult that resembles a common word.
TOXIC_BYTE_WEIGHT = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Dictionary training settings. Sample limits do not apply to scoring or calibration.

    Attributes:
        max_toxic_docs, max_ordinary_docs: Sample size per class. The labelled ids with the
            smallest hashes are selected.
        max_windows: Maximum number of distinct training windows per dictionary.
        min_precision: Minimum fraction of a fragment's occurrences that are in toxic documents.
        window_words: Number of words per window. With more than one, non-toxic neighbours dilute
            the few bytes of signal from an insult; increase it to detect toxic phrases.
    """

    max_toxic_docs: int = 2_000
    max_ordinary_docs: int = 12_000
    max_windows: int = 20_000
    min_precision: float = 0.8
    window_words: int = 1


@dataclass(frozen=True)
class CompressionDictionaries:
    """The trained toxic and non-toxic dictionaries. Either is empty if it had no training data."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def scorer(self) -> Callable[[bytes], tuple[int, str] | None]:
        """Build a function that returns a text's maximum margin and the corresponding window."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress

        @lru_cache(maxsize=400_000)
        def compute_margin(window: bytes) -> int:
            padded = _pad_window(window)
            return len(compress_non_toxic(padded)) - TOXIC_BYTE_WEIGHT * len(
                compress_toxic(padded)
            )

        def score_text(text: bytes) -> tuple[int, str] | None:
            window = max(
                windows(text, self.window_words), key=compute_margin, default=None
            )
            return window and (compute_margin(window), window.decode(errors="ignore"))

        return score_text


def windows(text: bytes, window_words: int) -> list[bytes]:
    """Return distinct lowercase word n-grams, splitting long ones into overlapping chunks."""
    ngrams = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(WORD_NORMALIZATION_TABLE)
        .split()
    )
    if window_words > 1 and ngrams:
        starts = range(max(len(ngrams) - window_words, 0) + 1)
        ngrams = [b" ".join(ngrams[start : start + window_words]) for start in starts]
    if max(map(len, ngrams), default=0) > WINDOW_BYTES:
        stride = WINDOW_BYTES // 2
        ngrams = [
            ngram[start : start + WINDOW_BYTES]
            for ngram in ngrams
            for start in range(0, max(len(ngram) - stride, 1), stride)
        ]
    return list(dict.fromkeys(ngrams))


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> CompressionDictionaries:
    """Fit both dictionaries on a bounded sample. `labels` has one boolean `toxic` per `doc_id`."""
    with ScratchDirectory(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.table(_sample_windows(docs, labels, config))
        occurrences = sample.select("row", "toxic", explode("windows").alias("window"))
        counts = scratch.table(
            occurrences.groupBy("window").agg(
                count_if("toxic").alias("in_toxic"),
                count_if(~col("toxic")).alias("in_ordinary"),
            )
        )
        by_frequency = counts.filter(col("in_ordinary") > 0).orderBy(
            desc("in_ordinary"), "window"
        )
        non_toxic = dict(
            by_frequency.limit(config.max_windows).drop("in_toxic").collect()
        )
        toxic = _select_toxic_windows(sample, occurrences, counts, config, scratch)
    non_toxic = {
        window: count for window, count in non_toxic.items() if window not in toxic
    }
    return CompressionDictionaries(
        _train_dictionary(toxic), _train_dictionary(non_toxic), config.window_words
    )


def _sample_windows(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents, deduplicate by text and label, and extract their windows."""
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    limits = {True: config.max_toxic_docs, False: config.max_ordinary_docs}
    sampled_labels = union_by_name(
        matched_labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for is_toxic, limit in limits.items()
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    windows_col = map_texts(
        lambda: partial(_window_texts, config.window_words), "array<string>"
    )
    row_id = monotonically_increasing_id().alias("row")
    return (
        texts.select("text", "toxic")
        .distinct()
        .select(row_id, "toxic", windows_col.alias("windows"))
    )


def _window_texts(window_words: int, text: bytes) -> list[str]:
    return [window.decode(errors="ignore") for window in windows(text, window_words)]


def _select_toxic_windows(
    sample: DataFrame,
    occurrences: DataFrame,
    counts: DataFrame,
    config: TrainingConfig,
    scratch: ScratchDirectory,
) -> dict[str, int]:
    """Return the toxic document count for each window that contains a selected toxic fragment."""
    padded = concat(lit(" "), "window", lit(" "))
    full_width = length(padded)
    widths = array(
        full_width, *[least(full_width, lit(width)) for width in FRAGMENT_CHARS]
    )
    fragments = (
        counts.withColumn("width", explode(array_distinct(widths)))
        .withColumn("start", explode(sequence(lit(1), full_width - col("width") + 1)))
        .withColumn("fragment", substring(padded, "start", "width"))
    )
    totals = fragments.groupBy("fragment").sum("in_toxic", "in_ordinary")
    totals = scratch.table(totals.toDF("fragment", "in_toxic", "in_ordinary"))

    total_count = col("in_toxic") + col("in_ordinary")
    meets_precision = col("in_toxic") >= config.min_precision * total_count
    candidates = totals.filter(meets_precision).select(
        "fragment", col("in_toxic").alias("weight")
    )
    matches = fragments.filter(meets_precision).join(candidates, "fragment")
    matches = matches.orderBy(desc("weight"), desc("in_toxic"), "fragment", "window")
    matches = broadcast(matches.select("fragment", "window").limit(config.max_windows))
    grouped = (
        occurrences.filter("toxic")
        .join(matches, "window")
        .groupBy("fragment", "window")
    )

    fragment_docs = defaultdict(set)
    fragment_windows = defaultdict(dict)
    for fragment, window, row_ids in grouped.agg(collect_set("row")).collect():
        fragment_docs[fragment].update(row_ids)
        fragment_windows[fragment][window] = len(row_ids)
    toxic_prior = (sample.filter("toxic").count() + 1) / (sample.count() + 2)
    # By chance alone, about one fragment appears in this many toxic documents and no others.
    chance_support = math.log(totals.count() + 1) / -math.log(toxic_prior)
    return dict(
        item
        for selected in _select_toxic_fragments(fragment_docs, chance_support)
        for item in fragment_windows[selected].items()
    )


def _select_toxic_fragments(
    fragment_docs: Mapping[str, set[int]], chance_support: float
) -> set[str]:
    """Select fragments by greedy set cover of the toxic documents, plus any with similar support.

    A rare word shared by near-duplicates of one toxic document adds no coverage and is excluded.
    """
    support = {fragment: len(row_ids) for fragment, row_ids in fragment_docs.items()}
    min_support = min(chance_support, max(support.values(), default=0))
    selected, covered = [], set()
    for fragment in sorted(support, key=lambda f: (-support[f], f)):
        if support[fragment] >= min_support and len(
            fragment_docs[fragment] - covered
        ) >= min(min_support, 2):
            selected.append(fragment)
            covered |= fragment_docs[fragment]
    if not selected:
        return set()
    support_cutoff = max(
        statistics.median(map(support.get, selected)) / 2, 1.5 * chance_support
    )
    return {
        *selected,
        *(fragment for fragment in support if support[fragment] >= support_cutoff),
    }


def _pad_window(window: bytes) -> bytes:
    """Add padding and delimiters to a window before compression.

    zstandard stores short inputs uncompressed unless the savings are large, and a match costs about
    as much as a short word. The repeated prefix forces compression, and the brackets lengthen a
    match that covers the window's start or end.
    """
    return b"\1" * 24 + b"<[({" + window + b"})]>"


def _train_dictionary(doc_counts: Mapping[str, int]) -> bytes:
    """Train a dictionary from per-window document counts, oversampling frequent windows."""
    if not doc_counts:
        return b""
    by_frequency = sorted(doc_counts, key=lambda window: (-doc_counts[window], window))
    repeats = {
        _pad_window(w.encode()): math.ceil(doc_counts[w] ** 0.5 / 3)
        for w in by_frequency
    }
    samples = [padded for padded, count in repeats.items() for _ in range(count)]
    # The trainer needs many samples and selects from each contiguous range of them in turn.
    samples *= math.ceil(2_000 / len(samples))
    random.Random(0).shuffle(samples)
    options = {"k": 256, "d": 8, "level": LEVEL, "split_point": 1.0}
    trained = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, **options
    ).as_bytes()
    # The trainer truncates some samples. Append those in full, up to the dictionary size limit.
    missing = b"".join(padded for padded in repeats if padded not in trained)
    return (trained + missing)[:DICTIONARY_BYTES]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # All entries share a prefix, so the match search has to try many candidates.
    options = {"min_match": 5, "search_log": 7, "write_dict_id": False}
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=DICTIONARY_BYTES, **options
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)
