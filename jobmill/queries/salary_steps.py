"""Queries for the salary job's intermediate tables and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmill.functions.experience import level_order
from jobmill.operators import enrich, industry_reports, outliers, salary_reports
from jobmill.queries._inputs import (
    load_industry_counts,
    kept_jobs,
    load_jobs_with_level,
    load_stage_counts,
)
from jobmill.schema import INDUSTRY, JOB_ID, EXPERIENCE_LEVEL, SALARY, YEARS_EXPERIENCE
from jobmill.sources.csv_archive import parse_archive_fields
from jobmill.sources.star import read_star
from jobmill.sources.tables import load


def drop_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored jobs, dropping columns that the analysis does not use."""
    return enrich.drop_unanalyzed_columns(load(spark, data_dir, "jobs"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse years of experience and salary from archived exports; invalid values become null."""
    fields = parse_archive_fields(load(spark, data_dir, "posting_csv"))
    return enrich.coerce_measures(fields.select(JOB_ID, YEARS_EXPERIENCE, SALARY))


def links_with_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored job-category link to its category's industry."""
    industry_map = load(spark, data_dir, "industry_map")
    return enrich.links_with_industry(read_star(spark, data_dir), industry_map)


def primary_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry of the first known category for each linked job ID."""
    industry_map = load(spark, data_dir, "industry_map")
    return enrich.primary_industries(read_star(spark, data_dir), industry_map)


def plausible_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored jobs whose monthly salary is within the plausible range."""
    return outliers.filter_plausible_salaries(load(spark, data_dir, "jobs"))


def grouped_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs with a plausible salary within the IQR fences of their experience level."""
    return outliers.remove_outliers(load_jobs_with_level(spark, data_dir))


def union_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the jobs from all three filtering stages, labeled by `stage`."""
    jobs = load_jobs_with_level(spark, data_dir).select(
        JOB_ID, EXPERIENCE_LEVEL, SALARY
    )
    return outliers.explode_by_stage(jobs, outliers.fit_fences(jobs))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return years of experience and salary for the stored jobs where neither is missing."""
    jobs = load(spark, data_dir, "jobs").select(JOB_ID, YEARS_EXPERIENCE, SALARY)
    return salary_reports.filter_complete_cases(jobs)


def stage_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salary per stage and experience level, ordered by seniority."""
    means = salary_reports.compute_stage_means(load_stage_counts(spark, data_dir))
    return means.orderBy(level_order(col(EXPERIENCE_LEVEL)), "stage")


def retention_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of jobs retained after filtering per level, ordered by seniority."""
    return _get_metric_by_level(spark, data_dir, "retention_pct")


def salary_range_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary range (max - min) after filtering per level, ordered by seniority."""
    return _get_metric_by_level(spark, data_dir, "salary_range")


def industry_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics per industry after outlier removal, with no minimum job count."""
    return industry_reports.compute_industry_salary_stats(
        load_industry_counts(spark, data_dir)
    )


def minimum_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the industries that meet the minimum job count."""
    return industry_reports.rank_industries(load_industry_counts(spark, data_dir))


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid industries."""
    return industry_reports.get_highest_paid_industries(
        minimum_support(spark, data_dir)
    )


def bottom_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-paid industries."""
    return industry_reports.get_lowest_paid_industries(minimum_support(spark, data_dir))


def most_frequent_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight industries with the most jobs after outlier removal."""
    return industry_reports.get_largest_industries(
        load_industry_counts(spark, data_dir)
    )


def rows_in_top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs in the eight largest industries after outlier removal."""
    jobs = kept_jobs(spark, data_dir).select(INDUSTRY, JOB_ID, EXPERIENCE_LEVEL, SALARY)
    return industry_reports.filter_to_largest_industries(
        jobs, load_industry_counts(spark, data_dir)
    )


def _get_metric_by_level(spark: SparkSession, data_dir: str, figure: str) -> DataFrame:
    filter_effects = salary_reports.level_filter_effects(
        load_stage_counts(spark, data_dir)
    )
    return (
        filter_effects.select(EXPERIENCE_LEVEL, figure)
        .dropna()
        .orderBy(level_order(col(EXPERIENCE_LEVEL)))
    )
