"""Archived exports: tables with one row per CSV record (`file_name`, `record_no`, `record_text`).

Record 0 of each file is its header.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from jobmill.sources.csv_files import FILE_NAME, split_fields, filter_well_formed
from jobmill.sources.storage import require_safe_to_overwrite

# Records per part file, giving sizes from a few megabytes up to about one input split.
MIN_PART_SIZE = 10_000
MAX_PART_SIZE = 400_000


def unpack_archive(
    archive_df: DataFrame, output_dir: str, part_size: int | None = None
) -> str:
    """Write the archived files as CSV under `output_dir/file_name=.../part=.../`.

    A file can only be written by a single task, so large files are split into consecutive parts
    that each repeat the header.

    Args:
        part_size: Records per part. The default aims to give each core multiple parts.

    Returns:
        The output directory, which can be passed to `read_fields`.
    """
    spark = archive_df.sparkSession
    if part_size is None:
        target_size = archive_df.count() // (2 * spark.sparkContext.defaultParallelism)
        part_size = min(max(target_size, MIN_PART_SIZE), MAX_PART_SIZE)
    record_no = col("record_no")
    records_df = archive_df.select(FILE_NAME, "record_no", "record_text")
    with_part_df = records_df.withColumn("part", floor(record_no / part_size))
    headers_df = records_df.filter(record_no == 0).dropDuplicates([FILE_NAME])
    part_headers_df = headers_df.join(
        with_part_df.select(FILE_NAME, "part").distinct(), FILE_NAME
    )
    (
        with_part_df.filter(record_no > 0)
        .unionByName(part_headers_df)
        .repartition(FILE_NAME, "part")
        .sortWithinPartitions(FILE_NAME, "part", "record_no")
        .drop("record_no")
        .write.mode("overwrite")
        .partitionBy(FILE_NAME, "part")
        .text(require_safe_to_overwrite(spark, output_dir))
    )
    return output_dir


def parse_archive_fields(archive_df: DataFrame) -> DataFrame:
    """Parse well-formed data records into string columns, keeping `file_name` and `record_no`."""
    records_df = archive_df.filter(col("record_no") > 0).select(
        FILE_NAME, "record_no", "record_text"
    )
    return filter_well_formed(split_fields(records_df, "record_text"))
