"""Dashboard queries that aggregate postings by sector, status, required experience and date."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import cooccurrence, market, trends
from jobmill.plans.chains import run_sector_chain
from jobmill.plans.dashboard import run_dashboard
from jobmill.queries._inputs import load_jobs_with_level
from jobmill.session import unique_work_dir
from jobmill.sources.csv_archive import unpack_archive
from jobmill.sources.star import read_star
from jobmill.sources.tables import load, table_path


def sector_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return total, open, closed and re-opened postings per sector."""
    return run_dashboard(spark, data_dir, unique_work_dir(spark, "dashboard")).table


def csv_to_sector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector report from the archived exports, via tier A and a new job database."""
    output_dir = unique_work_dir(spark, "sector-chain")
    return run_sector_chain(
        spark,
        unpack_archive(load(spark, data_dir, "posting_csv"), f"{output_dir}/exports"),
        output_dir,
        denylist_path=table_path(data_dir, "posting_denylist"),
        industry_map_path=table_path(data_dir, "industry_map"),
    ).table


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of stored postings per status."""
    return market.status_counts(load(spark, data_dir, "jobs"))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's key metrics and their display labels."""
    jobs = load(spark, data_dir, "jobs")
    categories = load(spark, data_dir, "categories")
    return market.headline_metrics(jobs, categories)


def sector_category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories in each sector."""
    return market.list_categories_by_sector(load(spark, data_dir, "categories"))


def sector_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job-category links and distinct postings by sector and status."""
    return market.count_by_sector_and_status(read_star(spark, data_dir))


def experience_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by required years of experience, labeled with the five-year bin."""
    return market.count_by_experience_years(load(spark, data_dir, "jobs"))


def experience_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per five-year bin of required experience, in display order."""
    return market.experience_histogram(load(spark, data_dir, "jobs"))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for category pairs."""
    return cooccurrence.category_cooccurrence(load(spark, data_dir, "job_categories"))


def monthly_postings_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by month and experience level."""
    return trends.count_monthly_postings_by_level(load_jobs_with_level(spark, data_dir))


def daily_live_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, expiring and live postings per day."""
    return trends.daily_live_postings(load(spark, data_dir, "postings_raw"))
