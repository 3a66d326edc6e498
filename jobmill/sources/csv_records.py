"""Parallel record extraction for multiline CSV files of any size.

Spark's CSV source reads a multiline file in one task, because a task that starts mid-file cannot
tell whether it is inside quotes. This module reads files as plain lines, in any number of splits.
The first pass aggregates each split's effect on the quote state to determine every split's initial
state. In the second pass, each task assembles its own lines into records. Only the few records
that cross a split boundary are shuffled.

A quote is an opening quote only at the start of a field; elsewhere, as in `27" monitor`, it is literal.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    lead,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from jobmill.operators.skew import MAX_BROADCAST_ROWS
from jobmill.session import checkpoint

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_PATH = "file_path"
RECORD_POSITION = "record_place"

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^",][^,]*+'
_UNTERMINATED_RECORD_PATTERN = rf'^(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"[^,]*+|{_UNQUOTED_FIELD_PATTERN})?+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'

_SPLIT_KEY = [FILE_PATH, "split"]
_FRAGMENT_SCHEMA = f"{FILE_PATH} string, split long, number long, value binary, goes_on boolean, open boolean"


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under `path` with their `file_path` and `split`, in batch or streaming mode."""
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines_df.toDF(*_SPLIT_KEY, "value")


def is_well_formed(record: Column, max_fields: int) -> Column:
    """Check that a record has at most `max_fields` fields, each properly quoted or unquoted."""
    field_pattern = f'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})?+'
    return record.rlike(
        rf"^{field_pattern}(?:,{field_pattern}){{0,{max_fields - 1}}}+\z"
    )


def extract_data_records(
    lines_df: DataFrame, column_names: Sequence[str], *, multiline: bool = True
) -> DataFrame:
    """Return each data record as `record_text`, with its `file_path` and a sortable `record_place`.

    Headers and empty records are dropped. Fails eagerly if a file's header does not match
    `column_names` (ignoring the header's case), or if a file ends inside quotes.

    Args:
        lines_df: A batch from `scan_lines`, in its original read order.
        multiline: Whether quoted fields may contain line breaks. If False, every line is a record.
    """
    value = col("value")
    # Splits are read from the start, so these IDs increase in file order, even on task retries.
    lines_df = lines_df.withColumns(
        {
            "line": monotonically_increasing_id(),
            "if_outside": lit(multiline) & value.rlike(_UNTERMINATED_RECORD_PATTERN),
            "if_inside": lit(multiline)
            & concat(lit('"'), value).rlike(_UNTERMINATED_RECORD_PATTERN),
        }
    )
    irregular_splits_df = checkpoint(_find_irregular_splits(lines_df, column_names))
    irregular_count, has_cross_split_records = irregular_splits_df.agg(
        count("*"), bool_or("starts_inside")
    ).first()

    def build_fragments(join_type: str) -> DataFrame:
        if irregular_count <= MAX_BROADCAST_ROWS:
            joined_df = lines_df.join(
                broadcast(irregular_splits_df), _SPLIT_KEY, join_type
            )
        else:
            joined_df = lines_df.join(
                irregular_splits_df, _SPLIT_KEY, join_type
            ).repartition(*_SPLIT_KEY)
            joined_df = joined_df.sortWithinPartitions(*_SPLIT_KEY, "line")
        input_cols = {
            "starts_inside": coalesce("starts_inside", lit(False)),
            "has_header": coalesce("has_header", col("split") == 0),
            "value": value.cast("binary"),
        }
        fragments_df = (
            joined_df.withColumns(input_cols)
            .drop("line")
            .mapInArrow(_join_lines, _FRAGMENT_SCHEMA)
        )
        output_cols = {
            RECORD_POSITION: struct("split", "number"),
            "value": value.cast("string"),
        }
        return fragments_df.filter(col("number") > 0).withColumns(output_cols)

    is_partial = col("goes_on") | col("open")
    records_df = (
        build_fragments("left")
        .filter(~is_partial)
        .select(FILE_PATH, RECORD_POSITION, value)
    )
    if has_cross_split_records:
        records_df = records_df.unionByName(
            _merge_fragments(build_fragments("inner").filter(is_partial))
        )
    return records_df.select(
        FILE_PATH, RECORD_POSITION, _strip_trailing_cr(value).alias("record_text")
    )


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _find_irregular_splits(
    lines_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return splits that start or end inside quotes, or contain the header but are not first in the file."""
    line_id = col("line")
    is_non_empty = ~col("value").isin("", "\r")
    # Each line preserves the quote state, toggles it, or resets it to a fixed value. Toggles are rare.
    resets_state = col("if_outside") == col("if_inside")
    toggles_state = col("if_outside") & ~col("if_inside")
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        max_by(col("if_outside").cast("int"), when(resets_state, line_id)).alias(
            "settled"
        ),
        F.max(when(resets_state, line_id).otherwise(-1)).alias("settled_at"),
        collect_list(when(toggles_state, line_id)).alias("flips"),
        min_by("value", when(is_non_empty, line_id)).alias("opening"),
    )

    file_window = Window.partitionBy(FILE_PATH).orderBy("split")
    since_reset_window = Window.partitionBy(FILE_PATH, "times_settled").orderBy("split")
    toggles_after_reset = size(
        F.filter("flips", lambda toggle_line_id: toggle_line_id > col("settled_at"))
    )
    toggle_count = F.sum(coalesce("settled", lit(0)) + toggles_after_reset).over(
        since_reset_window
    )
    is_first_non_empty = col("opening").isNotNull() & (
        count("opening").over(file_window) == 1
    )
    splits_df = (
        splits_df.withColumn("times_settled", count("settled").over(file_window))
        .withColumn("ends_inside", toggle_count % 2 == 1)
        .withColumns(
            {
                "starts_inside": lag("ends_inside", 1, False).over(file_window),
                "is_last": lead("split").over(file_window).isNull(),
                "has_header": is_first_non_empty,
            }
        )
    )

    def raise_file_error(message: str) -> Column:
        return raise_error(concat(lit(f"{message} in "), FILE_PATH))

    expected_header = ",".join(column_names).replace('"', "")
    header = lower(replace(_strip_trailing_cr(col("opening")), lit('"')))
    has_header = col("has_header")
    ends_inside = col("ends_inside")
    is_irregular = (
        when(
            has_header & (header != expected_header),
            raise_file_error(f"the header is not {expected_header}"),
        )
        .when(col("is_last") & ends_inside, raise_file_error("a quote is never closed"))
        .otherwise(
            col("starts_inside") | ends_inside | (has_header & (col("split") > 0))
        )
    )
    return splits_df.filter(is_irregular).select(
        *_SPLIT_KEY, "starts_inside", "has_header"
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits. Only a split's first and last fragments can be partial."""
    record_id = count_if(~col("goes_on")).over(
        Window.partitionBy(FILE_PATH).orderBy(RECORD_POSITION)
    )
    ordered_values = sort_array(collect_list(struct(RECORD_POSITION, "value")))["value"]
    grouped_fragments = fragments_df.withColumn("begun", record_id).groupBy(
        FILE_PATH, "begun"
    )
    agg_exprs = [
        F.min(RECORD_POSITION).alias(RECORD_POSITION),
        array_join(ordered_values, "\n").alias("value"),
    ]
    return grouped_fragments.agg(*agg_exprs).drop("begun")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's non-empty records, numbered from 1, or from 0 if the first is a header."""
    for _, split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda batch: [batch[key][0] for key in _SPLIT_KEY],
    ):
        first_batch = next(split_batches)
        record_no = 0 if first_batch["has_header"][0].as_py() else 1
        for fragments in _assemble_fragments(
            chain([first_batch], split_batches), first_batch["starts_inside"][0].as_py()
        ):
            is_empty = pc.is_in(fragments["value"], pa.array([b"", b"\r"]))
            fragments = fragments.filter(
                pc.or_(pc.invert(is_empty), fragments["goes_on"])
            )
            yield fragments.add_column(
                2, "number", pa.array(np.arange(len(fragments)) + record_no)
            )
            record_no += len(fragments)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_boundary = np.any(
            [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SPLIT_KEY],
            axis=0,
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            yield batch[start:end]


def _assemble_fragments(
    split_batches: Iterator[pa.RecordBatch], in_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Assemble one split's lines into record fragments.

    The first may continue a record from the previous split (`goes_on`), and the last may be
    unterminated (`open`).
    """
    is_continuation, pending_batches = in_quotes, []
    for batch in split_batches:
        transitions = zip(
            batch["if_outside"].to_pylist(), batch["if_inside"].to_pylist(), strict=True
        )
        _, *states = accumulate(
            transitions, lambda state, transition: transition[state], initial=in_quotes
        )
        in_quotes = states[-1]
        lines = pa.concat_batches([*pending_batches, batch])
        end_offsets = np.flatnonzero(~np.array(states)) + 1 + len(lines) - len(batch)
        if len(end_offsets):
            yield _build_fragment_batch(
                lines, end_offsets, is_continuation, is_open=False
            )
            is_continuation = False
            lines = lines[end_offsets[-1] :]
        pending_batches = [lines]
    if in_quotes:
        yield _build_fragment_batch(
            pending_batches[0], [len(pending_batches[0])], is_continuation, is_open=True
        )


def _build_fragment_batch(
    lines: pa.RecordBatch,
    end_offsets: Sequence[int],
    is_continuation: bool,
    *,
    is_open: bool,
) -> pa.RecordBatch:
    offsets = np.append(0, end_offsets).astype(np.int32)
    line_feed = pa.scalar(b"\n", lines["value"].type)
    columns = {key: lines[key].take(offsets[:-1]) for key in _SPLIT_KEY} | {
        "value": pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["value"]), line_feed
        ),
        "goes_on": (offsets[:-1] == 0) & is_continuation,
        "open": np.full(len(end_offsets), is_open),
    }
    return pa.record_batch(columns)
