"""Jobs that ingest CSV exports into a typed table and export a table as CSV."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.frames import require_columns
from jobmill.plans.result import JobResult
from jobmill.schema import EXPORT_COLUMNS
from jobmill.sources import csv_files
from jobmill.sources.csv_types import with_sampled_types
from jobmill.sources.storage import first_data_file, require_path
from jobmill.sources.tables import read_table, spread, write_tables


def run_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    required: Sequence[str] = EXPORT_COLUMNS,
    multiline: bool = True,
    sampled_types: bool = False,
) -> JobResult:
    """Ingest the CSV files at `source`, overwriting two tables in `output`.

    Typed records go to `postings.parquet` and malformed records to `quarantine.parquet`. Both are
    written directly from the source files, and only the postings write parses the fields. The job
    fails before writing anything if the input is missing or a header is invalid.

    Args:
        sampled_types: Infer compact types from a sample instead of using the declared schema.
    """
    raw_df = csv_files.read_fields(spark, source, required, multiline=multiline)
    cast_columns = (
        partial(with_sampled_types, widen=True)
        if sampled_types
        else csv_files.typed_postings
    )
    tables = {
        "postings": cast_columns(raw_df),
        "quarantine": csv_files.filter_malformed(raw_df),
    }
    written = write_tables(spark, tables, output)
    quarantine_counts = written["quarantine"].groupBy(csv_files.FILE_NAME).count()
    return JobResult(written["postings"], {"quarantined_records": quarantine_counts})


def run_export(spark: SparkSession, source: str, output: str) -> JobResult:
    """Overwrite `output/postings_csv` with the table at `source`, and read the CSV files back."""
    postings = read_table(spark, source)
    csv_dir = f"{output}/postings_csv"
    csv_files.write_csv(spread(postings), csv_dir)
    return JobResult(csv_files.read_written_csv(spark, csv_dir, postings.schema))


def open_postings(
    spark: SparkSession, source: str, output: str, required: Sequence[str]
) -> DataFrame:
    """Read Parquet or CSV postings from `source`. CSV input is first ingested into `output`."""
    first_file = first_data_file(spark, require_path(spark, source))
    if first_file is None:
        raise FileNotFoundError(f"no data files in {source}")
    if first_file.endswith(".parquet") or source.rstrip("/").endswith(".parquet"):
        return require_columns(read_table(spark, source), required, source)
    return run_ingest(spark, source, f"{output}/ingested", required=required).table
