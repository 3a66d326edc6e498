"""Queries for employer profiles, posting volumes and company name variants."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import employers, name_clusters, trends
from jobmill.sources.star import read_star
from jobmill.sources.tables import load


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's posting count, distinct titles, median salary and date range."""
    return employers.employer_profiles(load(spark, data_dir, "postings_raw"))


def top_employers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's top ten employers by posting count, with their sector share."""
    return employers.top_employers_by_sector(read_star(spark, data_dir))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find employers that account for at least 0.5% of all postings."""
    return employers.approx_frequent_employers(load(spark, data_dir, "postings_raw"))


def approx_sector_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers in each sector, per month and overall."""
    return employers.approx_sector_employers(read_star(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names that differ by punctuation or typos and assign a canonical name."""
    return name_clusters.cluster_company_names(load(spark, data_dir, "postings_raw"))


def readvertised_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that an employer reposts under new IDs."""
    return trends.readvertised_runs(load(spark, data_dir, "postings_raw"))
