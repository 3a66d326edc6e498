"""Exact deduplication using most-significant-digit (MSD) radix partitioning on text bytes.

Documents are bucketed by their leading bytes (the first radix digit). Each bucket is then split on
the next digit until it holds one document or its texts are exhausted. Equality is based on the full
byte sequence rather than a hash.

A bucket that fits in one task is shuffled once and split locally from there. An oversized bucket is
never sent to a single task. Its rows stay distributed and are split using pre-aggregated counts of
the next digit, so a single text can account for any fraction of the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from jobmill.functions.binding import evaluate_once
from jobmill.llm.documents import collapse_whitespace, unwrap_doc, row_as_struct
from jobmill.operators.frames import union_by_name
from jobmill.operators.skew import broadcast_if_small, splittable_join
from jobmill.sources.scratch import materialize

# Digits start short because most texts differ early, then grow so long duplicates need few passes.
FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16

_MAX_BYTES = 1024**3


def mark_exact_duplicates(
    docs: DataFrame, *, bucket_rows: int = 512, bucket_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Annotate each row with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are duplicates if they are identical after collapsing ASCII whitespace. Null is treated
    as empty, and texts are never truncated. Exactly one row per group is kept: the one with the
    smallest id, with null ids last and ties broken arbitrarily. Empty input returns an empty
    result.

    Args:
        bucket_rows: Row count above which a bucket is split further before being sent to a task.
        bucket_bytes: The equivalent limit on total text bytes. Neither limit affects the result.
            Raise both for billions of rows to keep the oversized bucket table broadcastable.
    """
    marked = _radix_partition(docs, bucket_rows, bucket_bytes)
    return unwrap_doc(
        marked, **{name: col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(
    docs: DataFrame, *, bucket_rows: int = 512, bucket_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` flags as kept, with their original columns."""
    return unwrap_doc(_radix_partition(docs, bucket_rows, bucket_bytes).filter("kept"))


def group_equal_texts(texts: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield the indices of each group of identical texts, using in-memory radix partitioning."""
    buckets = [(list(range(len(texts))), 0, FIRST_DIGIT_BYTES)]
    while buckets:
        indices, offset, width = buckets.pop()
        by_digit = defaultdict(list)
        for index in indices:
            by_digit[texts[index][offset : offset + width]].append(index)
        for digit, group in by_digit.items():
            if len(group) == 1 or len(digit) < width:
                yield group
            else:
                buckets.append((group, offset + width, width * DIGIT_GROWTH))


def _key_bytes() -> Column:
    return collapse_whitespace(col("doc.text")).cast("binary")


def _radix_digit(offset: int, width: int) -> Column:
    """Extract `width` bytes of the key at `offset`.

    Only a prefix of the text is normalized, unless collapsing whitespace leaves it too short.
    """
    prefix = collapse_whitespace(
        left("doc.text", lit(min(2 * (offset + width), _MAX_BYTES)))
    )

    def prefix_or_full_key(key: Column) -> Column:
        return when(length(key) >= offset + width, key).otherwise(_key_bytes())

    return substring(
        evaluate_once(prefix.cast("binary"), prefix_or_full_key), offset + 1, width
    )


def _radix_partition(docs: DataFrame, bucket_rows: int, bucket_bytes: int) -> DataFrame:
    pending = docs.select(row_as_struct(), lit(0).cast("long").alias("bucket"))
    offset, width = 0, FIRST_DIGIT_BYTES
    small_bucket_dfs, exhausted_dfs = [], []
    while True:
        df = pending.withColumns(
            {"offset": lit(offset), "digit": _radix_digit(offset, width)}
        )
        oversized = _find_oversized_buckets(df, bucket_rows, bucket_bytes)
        if oversized.isEmpty():
            small_bucket_dfs.append(df)
            break
        oversized = broadcast_if_small(oversized)
        small_bucket_dfs.append(
            splittable_join(df, oversized, ["bucket", "digit"], "left_anti")
        )
        oversized_rows = materialize(
            splittable_join(df, oversized, ["bucket", "digit"]).select(
                "doc",
                col("child").alias("bucket"),
                (length("digit") < width).alias("ended"),
                monotonically_increasing_id().alias("row"),
            ),
            "radix-crowds",
        )
        exhausted_dfs.append(_mark_exhausted_buckets(oversized_rows.filter("ended")))
        pending = oversized_rows.filter(~col("ended")).select("doc", "bucket")
        offset = offset + width
        width = min(width * DIGIT_GROWTH, _MAX_BYTES)
    return union_by_name(
        [_split_buckets_locally(union_by_name(small_bucket_dfs)), *exhausted_dfs]
    )


def _find_oversized_buckets(
    df: DataFrame, bucket_rows: int, bucket_bytes: int
) -> DataFrame:
    """Find the (bucket, digit) groups too large for one task and assign each a `child` id."""
    sizes = df.groupBy("bucket", "digit").agg(
        count("*").alias("rows"), F.sum(octet_length("doc.text")).alias("bytes")
    )
    too_large = (col("rows") > bucket_rows) | (col("bytes") > bucket_bytes)
    oversized = sizes.filter((col("rows") > 1) & too_large)
    labelled = oversized.select(
        "bucket", "digit", monotonically_increasing_id().alias("child")
    )
    return materialize(labelled, "radix-buckets")


def _mark_exhausted_buckets(df: DataFrame) -> DataFrame:
    """Mark duplicates in oversized buckets whose texts are exhausted and therefore identical."""
    groups = df.groupBy("bucket").agg(
        F.min("doc.doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        min_by("row", struct(col("doc.doc_id").isNull(), "doc.doc_id", "row")).alias(
            "first"
        ),
    )
    is_kept = col("row") == col("first")
    marked = splittable_join(df, groups, ["bucket"], "left")
    return marked.select("doc", "keep_id", "group_size", is_kept.alias("kept"))


def _split_buckets_locally(df: DataFrame) -> DataFrame:
    """Repartition by bucket and finish radix partitioning within each task."""
    keys = ("offset", "bucket", "digit")
    doc_field = df.schema["doc"]
    schema = StructType([doc_field]).add(
        "keep_id", doc_field.dataType["doc_id"].dataType
    )
    schema = schema.add("group_size", "long").add("kept", "boolean")
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.select("doc", *keys, _key_bytes().alias("key")).mapInArrow(
        _mark_partition, schema
    )


def _mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark duplicates in a partition sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if buffered is None else pa.concat_tables([buffered, table])
        key_masks = [
            pc.equal(table[name], table[name][-1])
            for name in ("offset", "bucket", "digit")
        ]
        last_bucket_start = int(np.all(key_masks, axis=0).argmax())
        buffered = table.slice(last_bucket_start)
        yield from _mark_buckets(table.slice(0, last_bucket_start))
    if buffered is not None:
        yield from _mark_buckets(buffered)


def _mark_buckets(table: pa.Table) -> list[pa.RecordBatch]:
    ids = pc.struct_field(table["doc"], "doc_id")
    id_ranks = pc.rank(ids).to_pylist()
    keep_idx, sizes = np.zeros((2, len(table)), np.int64)
    for group in group_equal_texts(table["key"].to_pylist()):
        keep_idx[group], sizes[group] = min(group, key=id_ranks.__getitem__), len(group)
    is_kept = keep_idx == np.arange(len(table))
    columns = {
        "doc": table["doc"],
        "keep_id": ids.take(keep_idx),
        "group_size": sizes,
        "kept": is_kept,
    }
    return pa.table(columns).to_batches()
