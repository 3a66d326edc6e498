"""Shared input DataFrames that several queries load from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import enrich, industry_reports, outliers
from jobmill.sources.star import read_star
from jobmill.sources.tables import load


def load_jobs_with_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the jobs table and add the experience level."""
    return enrich.with_level(load(spark, data_dir, "jobs"))


def load_enriched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the jobs table and add the experience level and industry."""
    return enrich.enrich_jobs(
        read_star(spark, data_dir), load(spark, data_dir, "industry_map")
    )


def kept_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched jobs and remove outliers."""
    industry_map = load(spark, data_dir, "industry_map")
    return outliers.enrich_and_filter(read_star(spark, data_dir), industry_map)


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored jobs by filtering stage, level and salary."""
    return outliers.count_jobs_by_stage(load_jobs_with_level(spark, data_dir))


def load_industry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored jobs by industry, level and salary after outlier removal."""
    return industry_reports.count_industry_salaries(load_enriched_jobs(spark, data_dir))
