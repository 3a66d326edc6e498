"""Queries for the intermediate tables of the pipeline from CSV exports to the sector report."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from jobmill.functions import categories
from jobmill.operators import market, normalize, profiling
from jobmill.schema import CATEGORIES, EXPORT_COLUMNS, JOB_ID, STATUS
from jobmill.session import unique_work_dir
from jobmill.sources import csv_files, csv_types
from jobmill.sources.bucketed import (
    find_skewed_keys,
    join_bucketed,
    write_bucketed_table,
)
from jobmill.sources.csv_archive import unpack_archive
from jobmill.sources.star import dashboard_links, read_star, write_star
from jobmill.sources.tables import load, spread


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed export records as uncast strings, with their source file name."""
    records = csv_files.filter_well_formed(
        csv_files.read_fields(spark, _unpack_exports(spark, data_dir))
    )
    return records.select(*EXPORT_COLUMNS, csv_files.source_file_name())


def csv_scan_in_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed postings directly from the exports' input splits without materializing them."""
    return csv_files.typed_postings(
        csv_files.read_fields(spark, _unpack_exports(spark, data_dir))
    )


def csv_scan_sampled_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export records using compact inferred types, widened where values do not fit."""
    records = csv_files.read_fields(spark, _unpack_exports(spark, data_dir))
    return csv_types.with_sampled_types(records, widen=True)


def parse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's categories string and the parsed result as JSON."""
    parsed = to_json(categories.parse_categories(col(CATEGORIES))).alias("parsed")
    return spread(load(spark, data_dir, "postings_raw")).select(
        JOB_ID, CATEGORIES, parsed
    )


def job_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table of distinct job-category links from the raw postings."""
    return normalize.build_distinct_links(spread(load(spark, data_dir, "postings_raw")))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and cell counts of each stored table."""
    return profiling.compute_table_shapes(read_star(spark, data_dir).tables())


def star_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored tables to a new, clustered database and return the copies' shapes."""
    star_copy = write_star(
        read_star(spark, data_dir), unique_work_dir(spark, "database-copy")
    )
    return profiling.compute_table_shapes(star_copy.tables())


def keyed_layout(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Add the job status to each job-category link, using a bucketed join to avoid a shuffle."""
    star = read_star(spark, data_dir)
    output_dir = unique_work_dir(spark, "bucketed")
    skewed_keys = find_skewed_keys(
        [star.jobs.select(JOB_ID), star.links.select("job_id")], buckets
    )

    def write_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
        table_name = f"jobmill_{label}_{uuid.uuid4().hex}"
        bucketed_df = write_bucketed_table(
            df, key, table_name, f"{output_dir}/{label}", buckets
        )
        # Safe to drop: the DataFrame retains the bucket spec, and an external table's files remain.
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    jobs = write_bucketed(star.jobs, JOB_ID, "jobs")
    links = write_bucketed(star.links, "job_id", "links")
    return join_bucketed(links, jobs, "job_id", JOB_ID, skewed_keys).select(
        *star.links.columns, STATUS
    )


def rename_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored job-category links with columns renamed for the dashboard."""
    return dashboard_links(read_star(spark, data_dir))


def links_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the stored links to categories to add the category name and sector."""
    return market.join_links_to_sectors(read_star(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three stored tables into a wide table with one row per job-category link."""
    return market.join_star_tables(read_star(spark, data_dir))


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of job-category links per sector, in descending order."""
    return market.sector_counts(read_star(spark, data_dir))


def sector_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each sector's link counts into one column per status."""
    return market.pivot_sector_status_counts(read_star(spark, data_dir))


def format_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the sector report for display with thousands separators and percentages."""
    return market.label_sector_report(
        market.build_sector_status_report(read_star(spark, data_dir))
    )


def _unpack_exports(spark: SparkSession, data_dir: str) -> str:
    return unpack_archive(
        load(spark, data_dir, "posting_csv"), unique_work_dir(spark, "exports")
    )
