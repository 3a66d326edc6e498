"""Data quality queries that profile and clean the raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmill.functions.numbers import nan_to_null
from jobmill.operators import audits, cleaning, cleaning_reports, profiling
from jobmill.plans import review
from jobmill.plans.cleaning import build_blank_report, run_cleaning
from jobmill.schema import EMPLOYMENT_TYPE, JOB_ID, SALARY, TITLE
from jobmill.session import unique_work_dir
from jobmill.sources.tables import load, table_path


def clean_postings_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and return tier A postings with flags for tiers B and C."""
    return run_cleaning(
        spark,
        table_path(data_dir, "postings_raw"),
        unique_work_dir(spark, "cleaning"),
        denylist_path=table_path(data_dir, "posting_denylist"),
    ).table


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and blank values per column, for all postings and for categorized postings."""
    return build_blank_report(load(spark, data_dir, "postings_raw"))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column to identify empty and constant columns."""
    return profiling.profile_distinct_counts(load(spark, data_dir, "postings_raw"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts per column, a cheaper alternative to exact counts."""
    return profiling.profile_approx_distinct_counts(
        load(spark, data_dir, "postings_raw")
    )


def salary_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose minimum salary exceeds the maximum or whose average is out of range."""
    postings = load(spark, data_dir, "postings_raw")
    return review.run_salary_range_audit(
        postings, unique_work_dir(spark, "salary-ranges")
    ).table


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate posting IDs, distinguishing exact duplicates from conflicting versions."""
    postings = load(spark, data_dir, "postings_raw")
    return review.run_duplicate_audit(
        postings, unique_work_dir(spark, "duplicates")
    ).table


def company_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct raw company names in order, with their uppercase and normalized forms."""
    postings = load(spark, data_dir, "postings_raw")
    return audits.company_spellings(cleaning.drop_blank_categories(postings))


def employment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of categorized postings per employment type."""
    postings = load(spark, data_dir, "postings_raw")
    return cleaning_reports.employment_mix(cleaning.drop_blank_categories(postings))


def describe_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the three salary columns before and after outlier removal."""
    output_dir = unique_work_dir(spark, "salary-description")
    return review.run_salary_description(
        *_load_postings_and_denylist(spark, data_dir), output_dir
    ).table


def rejected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting rejected during cleaning, with the first rule it failed."""
    output_dir = unique_work_dir(spark, "rejects")
    rejects = review.run_rejects(
        *_load_postings_and_denylist(spark, data_dir), output_dir
    ).table
    salary = nan_to_null(col(SALARY)).alias(SALARY)
    return rejects.select(JOB_ID, TITLE, EMPLOYMENT_TYPE, salary, "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings removed by each cleaning rule, from raw input through tier C."""
    return cleaning_reports.cleaning_funnel(
        *_load_postings_and_denylist(spark, data_dir)
    )


def title_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the title words matched by each exclusion keyword, including false positives."""
    return cleaning_reports.title_exclusion_audit(load(spark, data_dir, "postings_raw"))


def tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three tiers by posting count, employer count and salary per employment type."""
    cleaned = cleaning.clean_postings(*_load_postings_and_denylist(spark, data_dir))
    return cleaning_reports.tier_comparison(cleaned)


def _load_postings_and_denylist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "postings_raw"), load(
        spark, data_dir, "posting_denylist"
    )
