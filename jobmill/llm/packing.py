"""Length-bucketed training batches that minimize padding for a given number of buckets.

Every sequence is padded to the upper boundary of its bucket. The boundaries are chosen by dynamic
programming over the length histogram, and each bucket is then split into batches that fill a token
budget. The histogram has at most `max_length` rows, regardless of corpus size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from jobmill.functions.binding import evaluate_once
from jobmill.llm.documents import address, word_count
from jobmill.operators.skew import splittable_join
from jobmill.sources.scratch import materialize

# Match a word with its surrounding whitespace, so concatenating the matches restores the text.
_WORD_WITH_WHITESPACE_PATTERN = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_MAX_COPIES_PER_TASK = 1_000


@dataclass(frozen=True)
class PackingConfig:
    """Settings for length bucketing and batching.

    Attributes:
        max_length: Longer documents are split into pieces of this length; the last may be shorter.
        buckets: Maximum number of distinct padded lengths.
        batch_tokens: Maximum tokens per batch, including padding.
        lanes: Number of hash partitions per bucket, each indexed by a single task.
        seed: Hash seed that determines which sequences of a bucket are batched together.
    """

    max_length: int = 2048
    buckets: int = 16
    batch_tokens: int = 65_536
    lanes: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_length <= self.batch_tokens
            or min(self.buckets, self.lanes) < 1
        ):
            raise ValueError(
                "sizes must be positive, and max_length at most batch_tokens"
            )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` boundaries that minimize padding for a length histogram."""
    lengths = sorted(histogram)
    if len(lengths) <= max_buckets:
        return lengths
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # costs[n] is the minimum total padded size of the sequences with the n smallest lengths.
    costs = np.array([0, *lengths]) * cum_counts
    backpointers = []
    for _ in range(max_buckets - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(int(starts[ends[-1]]))
    return sorted({lengths[end - 1] for end in ends if end})


def plan_batches(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    length: Column | None = None,
) -> DataFrame:
    """Return one row per sequence, with its position in its document and in its batch.

    The columns are `doc_id`, `copy`, `piece`, `start`, `length`, `bucket`, `padded_length`,
    `batch_id`, `slot` and the document's `address`. All indices are zero-based. Only the last batch
    of a bucket may be incomplete. The result does not depend on how the input is partitioned.

    Null and empty texts produce no sequences, and empty input produces no batches. Long texts are
    split, never truncated. Rows with the same id and text are all packed as copies 0, 1 and so on,
    and are assigned to batches independently. Null ids are preserved and other columns are ignored.

    Args:
        length: Document length, such as a column of token counts. Defaults to the word count.
    """
    length = word_count(col("text")) if length is None else length.cast("long")
    return _build_batch_plan(docs, config, length)[0]


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the word-based `plan_batches` result, with each sequence's `text` instead of `address`.

    Concatenating a document's pieces in order restores its text, including whitespace.
    """
    plan, max_copies = _build_batch_plan(docs, config, word_count(col("text")))
    join_keys = ["address", "piece"]
    exploded = posexplode_outer(_split_text(col("text"), config.max_length)).alias(
        "piece", "text"
    )
    pieces = (
        docs.select(address(), "text")
        .select("address", exploded)
        .dropDuplicates(join_keys)
    )
    # A splittable join shuffles the texts again, which only pays off when many copies cause skew.
    join = splittable_join if max_copies > _MAX_COPIES_PER_TASK else DataFrame.join
    return join(plan, pieces, join_keys).select(*plan.drop("address").columns, "text")


def _build_batch_plan(
    docs: DataFrame, config: PackingConfig, length: Column
) -> tuple[DataFrame, int]:
    """Return the `plan_batches` result and the maximum number of copies of any document."""
    sequences = materialize(
        _split_into_sequences(docs, length, config.max_length), "sequences"
    )
    length_stats = (
        sequences.groupBy("length").agg(F.count("*"), F.max("copy") + 1).collect()
    )
    histogram = {size: count for size, count, _ in length_stats}
    boundaries = find_optimal_boundaries(histogram, config.buckets) or [
        config.max_length
    ]

    rows_per_batch = [config.batch_tokens // boundary for boundary in boundaries]
    cum_counts = [
        sum(n for size, n in histogram.items() if size <= limit) for limit in boundaries
    ]
    batch_counts = -(-np.diff([0, *cum_counts]) // rows_per_batch)
    batch_offsets = (np.cumsum(batch_counts) - batch_counts).tolist()

    bucket = sum((col("length") > boundary).cast("int") for boundary in boundaries)
    indexed = _index_within_buckets(sequences.withColumn("bucket", bucket), config)
    row_index = col("place")
    batch_size = _lookup_by_bucket(rows_per_batch)
    plan = indexed.select(
        "address.doc_id",
        *("copy", "piece", "start", "length", "bucket"),
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (_lookup_by_bucket(batch_offsets) + floor(row_index / batch_size)).alias(
            "batch_id"
        ),
        (row_index % batch_size).alias("slot"),
        "address",
    )
    return plan, max((copies for *_, copies in length_stats), default=0)


def _add_bucket(
    costs: np.ndarray, lengths: Sequence[int], cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum padded sizes with one more bucket, and that bucket's start indices.

    Uses divide-and-conquer optimization, since the optimal start is non-decreasing in the end index.
    """
    new_costs, starts = np.zeros((2, len(costs)), np.int64)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        candidates = slice(min_start, min(max_start + 1, end))
        totals = costs[candidates] + lengths[end - 1] * (
            cum_counts[end] - cum_counts[candidates]
        )
        start = min_start + int(totals.argmin())
        new_costs[end], starts[end] = totals.min(), start
        stack += [
            (min_end, end - 1, min_start, start),
            (end + 1, max_end, start, max_start),
        ]
    return new_costs, starts


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int
) -> DataFrame:
    copy_counts = (
        docs.select(address(), length.alias("total"))
        .groupBy("address", "total")
        .count()
    )
    range_start = col("first")
    last_copy = col("count") - 1
    range_starts = explode(sequence(lit(0), last_copy, lit(_MAX_COPIES_PER_TASK)))
    copy_ranges = copy_counts.filter(col("total") > 0).withColumn("first", range_starts)
    copy_ids = sequence(
        range_start, least(range_start + _MAX_COPIES_PER_TASK - 1, last_copy)
    )
    copies = copy_ranges.repartition("address", "first").withColumn(
        "copy", explode(copy_ids)
    )
    piece_starts = sequence(lit(0), col("total") - 1, lit(max_length))
    pieces = copies.select("*", posexplode(piece_starts).alias("piece", "start"))
    piece_length = least(col("total") - col("start"), lit(max_length)).alias("length")
    return pieces.select("address", "copy", "piece", "start", piece_length)


def _index_within_buckets(sequences: DataFrame, config: PackingConfig) -> DataFrame:
    """Add `place`, a zero-based index within each bucket in hash order, using one task per lane."""
    row_hash = xxhash64(lit(config.seed), "address", "copy", "piece")
    with_lane = sequences.withColumn("lane", pmod(row_hash, lit(config.lanes)))
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    lane_counts = with_lane.groupBy("bucket", "lane").count()
    # Safe to broadcast: at most one row per bucket and lane.
    offsets = broadcast(lane_counts.select("bucket", "lane", offset.alias("before")))
    window = Window.partitionBy("bucket", "lane").orderBy(
        row_hash, "address", "copy", "piece", "length"
    )
    row_index = col("before") + row_number().over(window) - 1
    return with_lane.join(offsets, ["bucket", "lane"]).withColumn("place", row_index)


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<long>")[col("bucket")]


def _split_text(text: Column, max_length: int) -> Column:
    def build_pieces(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words), lit(1)), lit(max_length))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, max_length), "")
        )

    words = regexp_extract_all(text, lit(_WORD_WITH_WHITESPACE_PATTERN), 0)
    too_short_to_split = octet_length(text) <= 2 * max_length
    return when(too_short_to_split, array(text)).otherwise(
        evaluate_once(words, build_pieces)
    )
