"""Batch and streaming queries over the change feed. Streams stop once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.changes import batch_by_arrival
from jobmill.operators.skew import splittable_join
from jobmill.operators.status_history import build_status_periods
from jobmill.operators.time_to_close import build_survival_table
from jobmill.plans.updates import run_database_update, run_job_upsert, run_link_merge
from jobmill.schema import COMPANY_NAME, JOB_ID, SALARY, STATUS, TITLE
from jobmill.session import unique_work_dir
from jobmill.sources.csv_archive import unpack_archive
from jobmill.sources.star import read_star
from jobmill.sources.tables import load, table_path
from jobmill.streaming.daily import start_daily_salaries, start_quality_monitor
from jobmill.streaming.loader import start_normalizing
from jobmill.streaming.runtime import read_feed
from jobmill.streaming.screening import start_cleaning, start_salary_alerts
from jobmill.streaming.sector_counts import start_sector_status


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored jobs, recording each row's source `change_id`, if any."""
    jobs = load(spark, data_dir, "jobs")
    feed = load(spark, data_dir, "posting_feed")
    return run_job_upsert(jobs, feed, unique_work_dir(spark, "job-upsert")).table.drop(
        "changed_at"
    )


def merge_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links, replacing each changed posting's links from its latest version."""
    tables = (
        load(spark, data_dir, name)
        for name in ("job_categories", "categories", "posting_feed")
    )
    return run_link_merge(*tables, unique_work_dir(spark, "link-merge")).table


def refresh_star_from_feed(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge the feed into the star schema in batches and return its three tables joined."""
    star = read_star(spark, data_dir)
    output_dir = unique_work_dir(spark, "refreshed")
    for batch in batch_by_arrival(load(spark, data_dir, "posting_feed"), batches):
        run_database_update(star, batch, output_dir)
    star = read_star(spark, output_dir)
    links = star.links.join(star.categories, "category_id", "left")
    joined_df = splittable_join(
        star.jobs, links.withColumnRenamed("job_id", JOB_ID), [JOB_ID], "left"
    )
    link_columns = ("category_id", "list_position", "category_name", "sector")
    return joined_df.select(JOB_ID, "change_id", TITLE, STATUS, SALARY, *link_columns)


def posting_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by days open for each industry's open and re-opened postings."""
    feed, industry_map = (
        load(spark, data_dir, name) for name in ("posting_feed", "industry_map")
    )
    return build_survival_table(feed, industry_map)


def posting_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each posting's status history (SCD Type 2), with one row per status period."""
    return build_status_periods(load(spark, data_dir, "posting_feed"))


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each incoming posting version and label it with its tier or rejection reason."""
    denylist = load(spark, data_dir, "posting_denylist")
    job = start_cleaning(
        _load_feed(spark, data_dir), denylist, unique_work_dir(spark, "stream-cleaning")
    )
    return job.result().select(
        "change_id", JOB_ID, TITLE, COMPANY_NAME, "tier", "reason"
    )


def stream_normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of CSV exports into a job database and return its job-category links."""
    output_dir = unique_work_dir(spark, "stream-database")
    exports_dir = unpack_archive(
        load(spark, data_dir, "posting_csv"), f"{output_dir}/exports"
    )
    return start_normalizing(spark, exports_dir, f"{output_dir}/database").result()


def stream_sector_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of the feed's postings by sector and status."""
    industry_map = load(spark, data_dir, "industry_map")
    output_dir = unique_work_dir(spark, "live-sectors")
    return start_sector_status(
        _load_feed(spark, data_dir), industry_map, output_dir
    ).result()


def stream_daily_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate version counts and mean salary by day and level, updating as late data arrives."""
    output_dir = unique_work_dir(spark, "daily-salaries")
    return start_daily_salaries(_load_feed(spark, data_dir), output_dir).result()


def stream_salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming versions whose salary is outside the bounds computed from the stored jobs."""
    jobs = load(spark, data_dir, "jobs")
    output_dir = unique_work_dir(spark, "salary-alerts")
    return start_salary_alerts(_load_feed(spark, data_dir), jobs, output_dir).result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics by arrival date."""
    output_dir = unique_work_dir(spark, "quality-monitor")
    return start_quality_monitor(_load_feed(spark, data_dir), output_dir).result()


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "posting_feed"))
