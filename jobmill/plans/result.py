"""Result type and report writer for batch jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jobmill.sources.tables import write_tables


@dataclass(frozen=True)
class JobResult:
    """A job's outputs, read back from the files it wrote.

    Attributes:
        table: The main output.
        reports: Small summary tables for the run, keyed by name.
    """

    table: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write a job's reports to the `reports` directory under `output`."""
    return write_tables(spark, reports, f"{output}/reports")
