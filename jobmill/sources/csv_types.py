"""Infer compact column types from the first records of each CSV file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    every,
    lit,
    posexplode,
    raise_error,
    when,
)

from jobmill.functions.numbers import BOOLEAN_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN
from jobmill.operators.frames import column
from jobmill.schema import CATEGORIES
from jobmill.sources.csv_files import FILE_NAME, filter_well_formed
from jobmill.sources.csv_records import FILE_PATH, RECORD_POSITION

SAMPLE_SIZE = 1_000

# Ordered from narrowest to widest. Parquet dictionary-encodes repetitive strings automatically.
COMPACT_TYPES = ("boolean", "int", "bigint", "float", "double", "string")

_COLUMN_KEY = [FILE_NAME, "column_name"]


def infer_types_from_sample(
    fields: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Infer each column's narrowest type from the first `sample_size` records of each file.

    A null rules out 'boolean' and 'int'. A text column whose distinct count is below half the
    sample's row count is a 'category'. The JSON category lists are always 'text'.

    Args:
        fields: String columns, plus `file_name` and the ordering column `record_no`.
    """
    # Spark applies the per-file limit within each task before shuffling for this window.
    row_number = F.row_number().over(Window.partitionBy(FILE_NAME).orderBy("record_no"))
    return _infer_column_types(
        fields.withColumn("record_no", row_number).filter(
            col("record_no") <= sample_size
        )
    )


def audit_sampled_types(fields: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Run `infer_types_from_sample` and count the incompatible values in each full file."""
    value_type = col("kind")
    type_counts = (
        _unpivot_fields(fields)
        .withColumn("kind", _infer_value_type(col("value")))
        .groupBy(*_COLUMN_KEY, "kind")
        .count()
    )
    inferred_type = col("inferred_type")
    is_compatible = (
        inferred_type.isin("category", "text")
        | value_type.isin("missing", inferred_type)
        | ((inferred_type == "float") & (value_type == "int"))
    )
    sampled_types = infer_types_from_sample(fields, sample_size)
    return (
        sampled_types.join(type_counts, _COLUMN_KEY)
        .groupBy(*sampled_types.columns)
        .agg(F.sum(when(is_compatible, 0).otherwise(col("count"))).alias("misfits"))
    )


def with_sampled_types(
    fields: DataFrame, sample_size: int = SAMPLE_SIZE, *, widen: bool = False
) -> DataFrame:
    """Cast well-formed `read_fields` records to the narrowest types that fit every file's sample.

    Numeric columns use 32-bit types where that is lossless. An incompatible value outside the
    sample is never dropped: it fails the job with an error naming the file, column and value.

    Args:
        widen: Run an extra full scan first, and widen columns that have incompatible values.
    """
    records = filter_well_formed(fields)
    column_names = records.drop(FILE_PATH, RECORD_POSITION).columns
    row_number = F.row_number().over(
        Window.partitionBy(FILE_PATH).orderBy(RECORD_POSITION)
    )
    sample = records.withColumn(RECORD_POSITION, row_number).filter(
        col(RECORD_POSITION) <= sample_size
    )
    candidate_types = {
        name: ["string"] if name == CATEGORIES else COMPACT_TYPES
        for name in column_names
    }
    candidate_types = _find_compatible_types(sample, candidate_types, is_sample=True)
    if widen:
        candidate_types = _find_compatible_types(
            records, candidate_types, is_sample=False
        )
    return records.select(
        *[_cast_or_fail(name, candidate_types[name][0]) for name in column_names]
    )


def _find_compatible_types(
    records: DataFrame, candidate_types: Mapping[str, Sequence[str]], *, is_sample: bool
) -> dict[str, list[str]]:
    """Return the candidate types that fit all values of each column.

    In a sample, nulls rule out boolean and integer types, as in `audit_sampled_types`.
    """
    cells = records.select(
        posexplode(array(*map(column, candidate_types))).alias("place", "value")
    )
    value = col("value")
    nullable_types = ("float", "double", "string") if is_sample else COMPACT_TYPES

    def all_values_fit(dtype: str) -> Column:
        is_compatible = when(value.isNull(), dtype in nullable_types).otherwise(
            _fits_type(value, dtype)
        )
        return every(is_compatible).alias(dtype)

    checks = map(all_values_fit, COMPACT_TYPES)
    # Collects one row per column, or no rows if the input is empty.
    compatibility = {
        row.place: row for row in cells.groupBy("place").agg(*checks).collect()
    }
    return {
        name: (
            [dtype for dtype in dtypes if compatibility[index][dtype]]
            if compatibility
            else ["string"]
        )
        for index, (name, dtypes) in enumerate(candidate_types.items())
    }


def _fits_type(text: Column, dtype: str) -> Column:
    """Check whether a string can be cast to `dtype` without loss."""
    if dtype == "boolean":
        return text.rlike(BOOLEAN_PATTERN)
    if dtype in ("int", "bigint"):
        return text.rlike(INTEGER_PATTERN) & text.try_cast(dtype).isNotNull()
    if dtype in ("float", "double"):
        round_tripped = text.try_cast(dtype).cast("string")
        is_lossless = round_tripped.try_cast("double") == text.try_cast("double")
        # Doubles cannot represent every integer beyond 2**53, which would corrupt long ids.
        return (
            text.rlike(NUMBER_PATTERN)
            & is_lossless
            & (F.abs(text.try_cast("double")) < 2**53)
        )
    return lit(True)


def _cast_or_fail(name: str, dtype: str) -> Column:
    text = column(name)
    error_message = concat(
        lit(f"{name} is not of type {dtype}: '"), text, lit("' in "), FILE_PATH
    )
    typed = when(text.isNull() | _fits_type(text, dtype), text.try_cast(dtype))
    return typed.otherwise(raise_error(error_message)).alias(name)


def _infer_column_types(sample: DataFrame) -> DataFrame:
    value_counts = _unpivot_fields(sample).groupBy(*_COLUMN_KEY, "value").count()

    value_type = col("kind")
    row_count = F.sum("count")
    distinct_count = count("value")
    inferred_type = (
        when(col("column_name") == CATEGORIES, "text")
        .when(every(value_type == "boolean"), "boolean")
        .when(every(value_type == "int"), "int")
        .when(every(value_type.isin("int", "float", "missing")), "float")
        .when(distinct_count * 2 < row_count, "category")
        .otherwise("text")
    )
    return (
        value_counts.withColumn("kind", _infer_value_type(col("value")))
        .groupBy(*_COLUMN_KEY)
        .agg(
            row_count.alias("sample_rows"),
            distinct_count.alias("distinct_values"),
            inferred_type.alias("inferred_type"),
        )
    )


def _unpivot_fields(fields: DataFrame) -> DataFrame:
    return fields.drop("record_no").unpivot(FILE_NAME, None, "column_name", "value")


def _infer_value_type(value: Column) -> Column:
    return (
        when(value.isNull(), "missing")
        .when(value.rlike(INTEGER_PATTERN), "int")
        .when(value.rlike(NUMBER_PATTERN), "float")
        .when(value.rlike(BOOLEAN_PATTERN), "boolean")
        .otherwise("text")
    )
