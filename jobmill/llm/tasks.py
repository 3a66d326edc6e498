"""Helpers for running Python functions on executors over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_CHUNK = 512


def map_values(
    func_factory: Callable[[], Callable[[Any], Any]], column: Column, return_ddl: str
) -> Column:
    """Apply a function to each value. `func_factory` builds it once per task to allow caching."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield pa.array([func(value) for value in _iter_values(batch)], arrow_type)

    return arrow_udf(map_batches, result_type)(column)


def map_texts(
    func_factory: Callable[[], Callable[[bytes], Any]], return_ddl: str
) -> Column:
    """Apply `map_values` to the `text` column as UTF-8 bytes, treating null as empty."""
    return map_values(func_factory, text_bytes(), return_ddl)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str | Column],
    func: Callable[[list[tuple]], Iterable[tuple]],
    return_ddl: str,
) -> DataFrame:
    """Call `func` with the `value_cols` of each group's rows. The caller must bound group sizes.

    Groups are streamed in sorted order, many per batch. For millions of small groups, this is much
    cheaper than `applyInArrow`, which exchanges one Arrow stream per group.
    """
    schema = DataType.fromDDL(return_ddl)
    row_type = to_arrow_type(schema)
    num_keys = len(keys)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_iter_values, batch.columns), strict=True)
        )
        groups = groupby(rows, key=lambda row: row[:num_keys])
        results = (
            out
            for _, group in groups
            for out in func([row[num_keys:] for row in group])
        )
        while chunk := list(islice(results, 8 * _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.select(*keys, *value_cols).mapInArrow(map_batches, schema)


def _iter_values(array: pa.Array) -> Iterator[Any]:
    for start in range(0, len(array), _ROWS_PER_CHUNK):
        yield from array.slice(start, _ROWS_PER_CHUNK).to_pylist()
