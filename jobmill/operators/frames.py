"""General-purpose DataFrame and column utilities."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, try_divide, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from jobmill.functions.numbers import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any periods or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_for_comparison(field: StructField) -> Column:
    """Return the field's column, normalizing NaN to null and -0.0 to 0.0 (by adding zero)."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return nan_to_null(column(field.name)) + 0.0
    return column(field.name)


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` missing from the DataFrame. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() not in present]


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether the DataFrame has all the named columns."""
    return not missing_columns(df, names)


def require_columns(
    df: DataFrame, names: Iterable[str], input_name: str = "the input"
) -> DataFrame:
    """Return the DataFrame, raising `MissingColumnsError` if any named column is missing."""
    if missing := missing_columns(df, names):
        raise MissingColumnsError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )
    return df


def select_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that are missing."""
    return df.select(*[name for name in names if has_columns(df, name)])


def cast_if_present(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, skipping any that are missing."""
    casts = {
        name: column(name).cast(dtype)
        for name, dtype in types.items()
        if has_columns(df, name)
    }
    return df.withColumns(casts)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_table(spark: SparkSession, **columns: Iterable[Any]) -> DataFrame:
    """Create a small table of constants, embedded in the query plan to avoid Python workers."""
    return spark.createDataFrame(
        pa.table({name: list(data) for name, data in columns.items()})
    )


def label_grid(spark: SparkSession, **labels: Iterable[Any]) -> DataFrame:
    """Build the Cartesian product of fixed labels, for reports that include empty groups."""
    columns = zip(*product(*labels.values()), strict=True)
    return literal_table(spark, **dict(zip(labels, columns, strict=True)))


def explode_subsets(
    df: DataFrame, name: str, subsets: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching subset condition, with the subset label in column `name`.

    Equivalent to a union of filtered copies, but scans the DataFrame only once.
    """
    labels = array(*[when(condition, label) for label, condition in subsets.items()])
    return df.withColumn(name, explode(labels)).filter(col(name).isNotNull())


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return `count_col` as a fraction of its total, overall or per `partition_cols` group.

    The window spans entire groups, so use this only on aggregated report rows, never on postings.
    """
    return try_divide(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )
