"""Parquet table I/O, including the two lookup tables with built-in defaults."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from jobmill.operators.frames import (
    literal_table,
    lowercase_column_names,
    require_columns,
)
from jobmill.rules import DEFAULT_DENIED_IDS
from jobmill.schema import JOB_ID
from jobmill.session import run_concurrently
from jobmill.sources.storage import (
    input_file_sizes,
    require_path,
    require_safe_to_overwrite,
)
from jobmill.taxonomy import DEFAULT_INDUSTRIES

# By default Spark does not split a file that is smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_BYTES_PER_TASK = 256 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with lowercased column names. Raises `FileNotFoundError` if missing."""
    return lowercase_column_names(spark.read.parquet(require_path(spark, path)))


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from `folder`."""
    return read_table(spark, table_path(folder, name))


def spread(table: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits to use the available cores.

    Useful before expensive per-row work such as parsing. A table with enough files or row groups
    is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    file_sizes = input_file_sizes(table, max_files=parallelism // 2)
    if not file_sizes:
        return table
    num_splits = len(file_sizes)
    target_partitions = min(parallelism, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    if max(file_sizes) > _MIN_SPLIT_BYTES:
        # Only splits that contain a row group are non-empty. Counting them reads no columns.
        num_splits = table.select(spark_partition_id()).distinct().count()
    return (
        table.repartition(target_partitions)
        if target_partitions > 2 * num_splits
        else table
    )


def cluster_by_range(frame: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort rows so each file covers one key range, enabling data skipping.

    The source partition id is appended to the range key as a salt, so a skewed key (including
    null) can span as many files as needed.
    """
    return frame.repartitionByRange(*keys, spark_partition_id()).sortWithinPartitions(
        *keys
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a table and return a DataFrame backed by the written files."""
    spark = frame.sparkSession
    writer = frame.write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(require_safe_to_overwrite(spark, path))
    return spark.read.schema(frame.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the named tables to `folder` concurrently."""
    writes = [
        partial(write_table, tables[name], table_path(folder, name)) for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def read_denylist(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the job ids to drop during cleaning, or use the defaults if `path` is None."""
    if path is None:
        return literal_table(spark, **{JOB_ID: DEFAULT_DENIED_IDS})
    return require_columns(read_table(spark, path), [JOB_ID], "the denylist")


def read_industry_map(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the category-to-industry mapping, or use the default if `path` is None."""
    if path is None:
        return literal_table(
            spark,
            category_name=DEFAULT_INDUSTRIES.keys(),
            industry=DEFAULT_INDUSTRIES.values(),
        )
    mapping = read_table(spark, path)
    return require_columns(mapping, ["category_name", "industry"], "the industry map")
