"""Queries that run each cleaning check and rule separately to show its effect on raw postings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmill.functions import text
from jobmill.operators import audits, cleaning, cleaning_reports, profiling
from jobmill.plans.cleaning import find_duplicate_postings
from jobmill.schema import CATEGORIES, COMPANY_NAME, JOB_ID, SALARY_COLUMNS, TITLE
from jobmill.sources.tables import load


def blank_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank category values and total rows."""
    categories_df = _load_raw_postings(spark, data_dir).select(CATEGORIES)
    return profiling.blank_profile(categories_df).select("blanks", "total_rows")


def drop_blank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop postings with blank categories."""
    return cleaning.drop_blank_categories(_load_raw_postings(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each column of the categorized postings."""
    profile = profiling.blank_profile(drop_blank_categories(spark, data_dir))
    return profile.select("column_name", "non_null")


def drop_uninformative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the empty and constant columns from the postings."""
    return cleaning.drop_unused_columns(_load_raw_postings(spark, data_dir))


def inverted_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorized postings whose minimum salary exceeds their maximum."""
    return _find_salary_violations(spark, data_dir, "inverted_range")


def average_outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorized postings whose average salary is outside their salary range."""
    return _find_salary_violations(spark, data_dir, "average_outside")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates among categorized postings, excluding first occurrences."""
    return audits.duplicate_totals(
        find_duplicate_postings(_load_raw_postings(spark, data_dir))
    ).select("repeated_rows")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categorized postings with a duplicate ID, excluding first occurrences."""
    ids = drop_blank_categories(spark, data_dir).select(JOB_ID)
    return audits.duplicate_totals(audits.find_duplicate_ids(ids)).select(
        "repeated_ids"
    )


def replace_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace `&` with `and` in titles and company names."""
    return _apply_text_rule(spark, data_dir, text.replace_ampersand)


def remove_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only letters, digits, periods and whitespace in titles and company names."""
    return _apply_text_rule(spark, data_dir, text.remove_special_chars)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from titles and company names."""
    return _apply_text_rule(spark, data_dir, text.strip_whitespace)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace to a single space in titles and company names."""
    return _apply_text_rule(spark, data_dir, text.collapse_whitespace)


def uppercase_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all text rules to titles and company names, uppercasing the company name last."""
    return cleaning.clean_text_columns(_load_raw_postings(spark, data_dir)).select(
        JOB_ID, TITLE, COMPANY_NAME
    )


def employment_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only permanent, full-time and contract postings."""
    return cleaning.filter_by_rules(
        _load_raw_postings(spark, data_dir), "employment_type"
    )


def exclude_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop postings whose cleaned title contains a casual-work keyword."""
    return cleaning.filter_by_rules(
        _load_raw_postings(spark, data_dir), "title_keyword"
    )


def exclude_hourly_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop postings whose cleaned title contains an hourly rate."""
    return cleaning.filter_by_rules(_load_raw_postings(spark, data_dir), "hourly_title")


def salary_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep postings whose average salary is at or below the tier A cap."""
    return cleaning.filter_by_rules(_load_raw_postings(spark, data_dir), "salary_cap")


def id_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop postings whose ID is on the denylist."""
    return cleaning.drop_denied(
        _load_raw_postings(spark, data_dir), load(spark, data_dir, "posting_denylist")
    )


def experience_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier B: cleaned postings with plausible required years of experience."""
    return _build_tier(spark, data_dir, "B")


def salary_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier C: tier B postings that pay at least the salary floor."""
    return _build_tier(spark, data_dir, "C")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salaries of the first five tier A postings, ordered by ID."""
    return cleaning_reports.salary_preview(_build_tier(spark, data_dir, "A"))


def _load_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "postings_raw")


def _build_tier(spark: SparkSession, data_dir: str, tier: str) -> DataFrame:
    denylist = load(spark, data_dir, "posting_denylist")
    return cleaning.select_tier(
        cleaning.clean_postings(_load_raw_postings(spark, data_dir), denylist), tier
    )


def _find_salary_violations(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    violations = audits.salary_range_violations(drop_blank_categories(spark, data_dir))
    return violations.filter(kind).select(JOB_ID, *SALARY_COLUMNS)


def _apply_text_rule(
    spark: SparkSession, data_dir: str, rule: Callable[[Column], Column]
) -> DataFrame:
    cleaned_columns = [rule(col(name)).alias(name) for name in (TITLE, COMPANY_NAME)]
    return _load_raw_postings(spark, data_dir).select(JOB_ID, *cleaned_columns)
