"""Queries for CSV ingestion and export, and for loading postings into the job database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import drift, integrity, normalize, profiling
from jobmill.plans.dashboard import LOAD_CHECK_SQL, run_sql
from jobmill.plans.ingest import run_export, run_ingest
from jobmill.plans.normalize import run_normalize
from jobmill.schema import COMPANY_NAME, JOB_ID, SALARY, STATUS, TITLE
from jobmill.session import run_concurrently, unique_work_dir
from jobmill.sources import csv_types
from jobmill.sources.csv_archive import parse_archive_fields, unpack_archive
from jobmill.sources.star import read_star, write_jobs, write_links, write_star
from jobmill.sources.tables import load, spread, table_path


def ingest_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived exports to files and ingest them as typed postings."""
    output_dir = unique_work_dir(spark, "ingest")
    exports_dir = unpack_archive(
        load(spark, data_dir, "posting_csv"), f"{output_dir}/exports"
    )
    return run_ingest(spark, exports_dir, output_dir).table


def export_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw postings as spreadsheet-friendly CSV and read them back."""
    source_path = table_path(data_dir, "postings_raw")
    return run_export(spark, source_path, unique_work_dir(spark, "export")).table


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each export's first records and report values that do not fit."""
    return csv_types.audit_sampled_types(
        parse_archive_fields(load(spark, data_dir, "posting_csv"))
    )


def explode_posting_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw posting into one row per category, in list order."""
    return normalize.explode_categories(spread(load(spark, data_dir, "postings_raw")))


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the categories in the raw postings, with usage counts and names per ID."""
    return normalize.summarize_category_usage(load(spark, data_dir, "postings_raw"))


def category_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category values that parse to an empty or partial list, by reason."""
    return normalize.count_parse_outcomes(load(spark, data_dir, "postings_raw"))


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new job database from the raw postings and return its job-category links."""
    source_path = table_path(data_dir, "postings_raw")
    return run_normalize(spark, source_path, unique_work_dir(spark, "database")).table


def sql_over_star(
    spark: SparkSession, data_dir: str, statement: str = LOAD_CHECK_SQL
) -> DataFrame:
    """Run SQL against the job database; by default, report links per category and table sizes."""
    return run_sql(spark, data_dir, statement)


def star_lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored state of every feed posting in table copies clustered by key."""
    output_dir = unique_work_dir(spark, "keyed")
    jobs, links = run_concurrently(
        spark,
        partial(write_jobs, load(spark, data_dir, "jobs"), output_dir),
        partial(write_links, load(spark, data_dir, "job_categories"), output_dir),
    )
    result_df = integrity.look_up_jobs(
        jobs, links, load(spark, data_dir, "posting_feed")
    )
    return result_df.select(
        JOB_ID, TITLE, STATUS, SALARY, "category_id", "list_position"
    )


def star_lookup_by_category(
    spark: SparkSession, data_dir: str, category_ids: list[int] | None = None
) -> DataFrame:
    """Look up stored postings by category in a clustered copy; defaults to the Digital sector."""
    output_dir = unique_work_dir(spark, "keyed")
    star_copy = write_star(read_star(spark, data_dir), output_dir)
    if category_ids is None:
        digital_categories = (
            star_copy.categories.filter("sector = 'Digital'")
            .select("category_id")
            .distinct()
        )
        category_ids = [row.category_id for row in digital_categories.collect()]
    result_df = integrity.look_up_jobs_by_category(
        read_star(spark, output_dir, by_category=True), category_ids
    )
    link_columns = ("category_id", "job_id", "list_position", "job_found")
    return result_df.select(*link_columns, TITLE, COMPANY_NAME, STATUS, SALARY)


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between raw and stored postings in industry, level, salary, type and status."""
    raw_postings, industry_map = (
        load(spark, data_dir, name) for name in ("postings_raw", "industry_map")
    )
    return drift.drift_report(
        spread(raw_postings), read_star(spark, data_dir), industry_map
    )


def star_validation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored table's shape and distinct values per column."""
    return profiling.build_validation_profile(read_star(spark, data_dir).tables())


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows and null or duplicate keys in the job database."""
    return integrity.find_integrity_violations(read_star(spark, data_dir))


def category_industry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's industry, link count and whether the industry is mapped or a default."""
    tables = (
        load(spark, data_dir, name)
        for name in ("job_categories", "categories", "industry_map")
    )
    return integrity.compute_industry_coverage(*tables)
