"""Data profiling for any table: shape, completeness and cardinality. Each takes a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from jobmill.functions.text import has_text
from jobmill.operators.distribution import WEIGHT, count_by
from jobmill.operators.frames import (
    column,
    normalize_for_comparison,
    explode_subsets,
    label_grid,
    union_by_name,
)

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, column and cell counts of each named table."""
    return union_by_name(
        df.agg(count("*").alias("row_count")).select(*_shape_columns(name, df))
        for name, df in tables.items()
    )


def blank_profile(
    df: DataFrame, scopes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the non-null and blank (null, NaN or whitespace-only) values in each column.

    Args:
        scopes: Named row filters. Each gets its own profile, identified by the `scope` column,
            even if no rows match. Defaults to a single scope, 'all'.
    """
    scopes = scopes or {"all": lit(True)}
    flags = {name: f"_in_scope_{i}" for i, name in enumerate(scopes)}
    completeness_counts = aggregate_completeness_counts(
        df, {flag: scopes[name] for name, flag in flags.items()}
    )
    return summarize_blanks(
        completeness_counts,
        df.columns,
        {name: col(flag) for name, flag in flags.items()},
    )


def aggregate_completeness_counts(
    df: DataFrame, group_keys: Mapping[str, Column]
) -> DataFrame:
    """Count rows by `group_keys`, with per-column non-null and non-blank counts in `columns`."""

    def build_column_stats(field: StructField) -> Column:
        non_null_count = count(normalize_for_comparison(field))
        is_string = isinstance(field.dataType, StringType)
        non_blank_count = (
            count_if(has_text(column(field.name))) if is_string else non_null_count
        )
        return _column_stats_struct(
            field, non_null=non_null_count, filled=non_blank_count
        )

    return df.groupBy(*[key.alias(name) for name, key in group_keys.items()]).agg(
        count("*").alias(WEIGHT),
        array(*map(build_column_stats, df.schema)).alias("columns"),
    )


def summarize_blanks(
    completeness_counts: DataFrame,
    column_names: list[str],
    scopes: Mapping[str, Column],
) -> DataFrame:
    """Build the `blank_profile` of `column_names` from the completeness counts in each scope."""
    scoped = explode_subsets(completeness_counts, "scope", scopes).select(
        "scope", WEIGHT, inline("columns")
    )
    scope_column_grid = label_grid(
        completeness_counts.sparkSession, scope=scopes, column_name=column_names
    )
    return (
        union_by_name([scoped, scope_column_grid])
        .fillna(0)
        .groupBy("scope", "column_name")
        .agg(
            F.sum(WEIGHT).alias("total_rows"),
            F.sum("non_null").alias("non_null"),
            F.sum(col(WEIGHT) - col("filled")).alias("blanks"),
        )
        .withColumn("has_blank", col("blanks") > 0)
    )


def profile_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count and classify it as empty, constant or varied."""
    distinct_count = col("distinct_values")
    kind = (
        when(distinct_count == 0, "empty")
        .when(distinct_count == 1, "constant")
        .otherwise("varied")
    )
    return _count_distinct_values(df).select(
        "column_name", distinct_count, kind.alias("kind")
    )


def profile_approx_distinct_counts(
    df: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Approximate `profile_distinct_counts`, shuffling one small HLL sketch per column and task."""

    def build_column_stats(field: StructField) -> Column:
        value = normalize_for_comparison(field)
        # Hash first so the sketch accepts any data type and does not skip empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)
        estimate = hll_sketch_estimate(sketch)
        return _column_stats_struct(
            field, non_null=count(value), approx_distinct=estimate
        )

    totals = df.agg(array(*map(build_column_stats, df.schema)).alias("columns"))
    return totals.select(inline("columns"))


def build_validation_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the shape and per-column distinct counts of each named table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        table_name, *size_columns = _shape_columns(name, df)
        return _count_distinct_values(df).select(
            table_name, "column_name", *size_columns, "distinct_values"
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Count rows and distinct values per column.

    Columns are unpivoted into narrow rows, and duplicates are aggregated before the shuffle.
    """
    # Use one value column per data type to avoid casting values to strings.
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_columns = {f"value_{i}": dtype for i, dtype in enumerate(data_types)}

    def build_value_struct(field: StructField) -> Column:
        values = {dtype: lit(None) for dtype in data_types} | {
            field.dataType: normalize_for_comparison(field)
        }
        return _column_stats_struct(
            field,
            **{
                name: values[dtype].cast(dtype) for name, dtype in value_columns.items()
            },
        )

    unpivoted = df.select(inline(array(*map(build_value_struct, df.schema))))
    column_grid = label_grid(df.sparkSession, column_name=df.columns, **{WEIGHT: [0]})
    return (
        union_by_name([count_by(unpivoted, "column_name", *value_columns), column_grid])
        .groupBy("column_name")
        .agg(
            F.sum(WEIGHT).alias("row_count"),
            sum(map(count, value_columns)).alias("distinct_values"),
        )
    )


def _column_stats_struct(field: StructField, **measures: Column) -> Column:
    aliased = [measure.alias(name) for name, measure in measures.items()]
    return struct(lit(field.name).alias("column_name"), *aliased)


def _shape_columns(table_name: str, df: DataFrame) -> list[Column]:
    column_count = len(df.columns)
    return [
        lit(table_name).alias("table_name"),
        col("row_count"),
        lit(column_count).alias("column_count"),
        (col("row_count") * column_count).alias("cell_count"),
    ]
