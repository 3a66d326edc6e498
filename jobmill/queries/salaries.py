"""Salary queries by filtering stage, experience level, industry and title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmill.functions.experience import level_order
from jobmill.operators import industry_reports, outliers, salary_reports, trends
from jobmill.operators.enrich import with_level
from jobmill.operators.repeated_trim import trim_until_stable
from jobmill.plans.chains import run_salary_chain
from jobmill.plans.salary import run_salary_analysis
from jobmill.queries._inputs import (
    load_enriched_jobs,
    load_industry_counts,
    kept_jobs,
    load_jobs_with_level,
    load_stage_counts,
)
from jobmill.schema import INDUSTRY, JOB_ID, EXPERIENCE_LEVEL, SALARY, YEARS_EXPERIENCE
from jobmill.session import unique_work_dir
from jobmill.sources.tables import load, table_path


def salary_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full salary analysis job and return the modeling extract."""
    output_dir = unique_work_dir(spark, "salaries")
    industry_map_path = table_path(data_dir, "industry_map")
    return run_salary_analysis(
        spark, data_dir, output_dir, industry_map_path=industry_map_path
    ).table


def postings_to_industry_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw postings to tier B, load a new star schema and rank industries by salary."""
    return run_salary_chain(
        spark,
        table_path(data_dir, "postings_raw"),
        unique_work_dir(spark, "salary-chain"),
        tier="B",
        denylist_path=table_path(data_dir, "posting_denylist"),
        industry_map_path=table_path(data_dir, "industry_map"),
    ).table


def enrich_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored job with its experience level and primary industry."""
    level_order_col = level_order(col(EXPERIENCE_LEVEL)).alias("level_order")
    return load_enriched_jobs(spark, data_dir).select(
        JOB_ID, YEARS_EXPERIENCE, SALARY, EXPERIENCE_LEVEL, level_order_col, INDUSTRY
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs removed by the salary filters, with the bounds they violated."""
    return outliers.get_removed_jobs(load_jobs_with_level(spark, data_dir))


def approx_salary_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each level's quartiles and IQR fences in bounded memory and count retained jobs."""
    return outliers.compute_approx_fences(load_jobs_with_level(spark, data_dir))


def repeated_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the IQR filter until it removes no more rows and report what remains per level."""
    return trim_until_stable(load_jobs_with_level(spark, data_dir))


def salary_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize salaries at each filtering stage."""
    return salary_reports.salary_overview(load_stage_counts(spark, data_dir))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary count, mean, median and standard deviation per stage and experience level."""
    return salary_reports.salary_by_experience(load_stage_counts(spark, data_dir))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics per stage and experience level."""
    return salary_reports.salary_box_stats(load_stage_counts(spark, data_dir))


def level_filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how filtering affects row count, mean salary and salary range per experience level."""
    return salary_reports.level_filter_effects(load_stage_counts(spark, data_dir))


def experience_salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of required experience and salary after outlier removal."""
    filtered_jobs = outliers.remove_outliers(load_jobs_with_level(spark, data_dir))
    return salary_reports.compute_experience_salary_correlation(filtered_jobs)


def job_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's salary percentile within its experience level."""
    return salary_reports.job_salary_percentiles(load_jobs_with_level(spark, data_dir))


def title_salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary quartiles per normalized title and experience level from the raw postings."""
    return salary_reports.compute_title_salary_benchmarks(
        with_level(load(spark, data_dir, "postings_raw"))
    )


def industry_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by mean salary and flag the highest- and lowest-paid."""
    ranking = industry_reports.rank_industries(load_industry_counts(spark, data_dir))
    return industry_reports.flag_top_and_bottom_industries(ranking)


def industry_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the highest- and lowest-paid industries and how many meet the posting thresholds."""
    ranking = industry_reports.rank_industries(load_industry_counts(spark, data_dir))
    return industry_reports.industry_insights(ranking)


def industry_experience_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean salary by experience level for the eight industries with the most postings."""
    return industry_reports.pivot_industry_salaries_by_level(
        load_industry_counts(spark, data_dir)
    )


def industry_level_salary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by industry and experience level, with subtotals and a grand total."""
    return industry_reports.compute_industry_level_totals(
        load_industry_counts(spark, data_dir)
    )


def industry_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each industry's monthly median salary month over month and year over year."""
    return trends.industry_salary_trend(load_enriched_jobs(spark, data_dir))


def salary_per_year_of_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of salary on required years of experience for each industry."""
    return industry_reports.fit_salary_regressions(kept_jobs(spark, data_dir))
