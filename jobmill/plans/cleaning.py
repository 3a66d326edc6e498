"""Cleaning job: profile, clean and filter raw postings, and write three nested tiers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobmill.functions.text import has_text
from jobmill.operators import audits, cleaning, cleaning_reports, profiling
from jobmill.operators.cleaning import SCREENING_COLUMN
from jobmill.operators.distribution import weighted_count
from jobmill.plans.ingest import open_postings
from jobmill.plans.result import JobResult, write_reports
from jobmill.rules import CLEANING_RULES, CleaningRules
from jobmill.schema import CATEGORIES, EMPLOYMENT_TYPE
from jobmill.session import checkpoint, run_concurrently
from jobmill.sources.csv_files import write_csv
from jobmill.sources.tables import load, read_denylist, spread, table_path, write_table

SCREENED_TABLE = "screened"
CHECKED_CANDIDATES_TABLE = "checked_suspects"


def run_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    denylist_path: str | None = None,
    rules: CleaningRules = CLEANING_RULES,
    profile: bool = True,
) -> JobResult:
    """Clean the postings table or CSV export at `source`, overwriting existing output.

    Args:
        profile: Whether to also write the data quality reports. Profiling removes no rows but
            requires three additional scans of the postings.
    """
    postings = open_postings(spark, source, output, cleaning.required_columns(rules))
    denylist = read_denylist(spark, denylist_path)

    def write_quality_reports() -> dict[str, DataFrame]:
        return (
            write_reports(spark, build_quality_reports(postings, rules), output)
            if profile
            else {}
        )

    cleaning_task = partial(
        write_tiers, postings, denylist, output, rules, describe=profile
    )
    result, reports = run_concurrently(spark, cleaning_task, write_quality_reports)
    return JobResult(result.table, {**reports, **result.reports})


def write_tiers(
    postings: DataFrame,
    denylist: DataFrame,
    output: str,
    rules: CleaningRules = CLEANING_RULES,
    tiers: Sequence[str] = cleaning.TIERS,
    *,
    describe: bool = False,
) -> JobResult:
    """Screen the postings in a single pass and write each tier as CSV.

    Only the small set of candidate denylist matches is reread and joined to the denylist. The
    result table is tier A with its flag columns.

    Args:
        describe: Whether to write salary statistics before and after outlier removal.
    """
    spark = postings.sparkSession
    screened = cleaning.prescreen(spread(postings), denylist, rules)
    screened = write_table(
        screened, table_path(output, SCREENED_TABLE), [SCREENING_COLUMN]
    )
    candidates = screened.filter(col(SCREENING_COLUMN) == "suspect")
    write_table(
        cleaning.resolve_denylist_candidates(candidates, denylist),
        table_path(output, CHECKED_CANDIDATES_TABLE),
    )
    eligible = _read_eligible(spark, output)
    cleaned = _filter_tier_a(eligible)

    def write_salary_report() -> dict[str, DataFrame]:
        if not describe:
            return {}
        flagged = eligible.withColumn("kept", col(SCREENING_COLUMN) == "clear")
        salary_stats = cleaning_reports.describe_eligible(flagged)
        return write_reports(spark, {"salaries": salary_stats}, output)

    export_tasks = [
        partial(write_csv, cleaning.select_tier(cleaned, tier), tier_path(output, tier))
        for tier in tiers
    ]
    return JobResult(
        cleaned, run_concurrently(spark, write_salary_report, *export_tasks)[0]
    )


def read_cleaned(spark: SparkSession, output: str) -> DataFrame:
    """Read tier A with its flag columns from the cleaning job's Parquet tables in `output`."""
    return _filter_tier_a(_read_eligible(spark, output))


def tier_path(output: str, tier: str) -> str:
    """Return the directory for a tier's CSV files."""
    return f"{output}/tier_{tier.lower()}"


def build_blank_report(postings: DataFrame) -> DataFrame:
    """Profile blank values per column, before and after dropping postings without categories."""
    scopes = {"raw": lit(True), "categorized": has_text(col(CATEGORIES))}
    return profiling.blank_profile(postings, scopes)


def find_duplicate_postings(
    postings: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Find duplicate ids among categorized postings, ignoring unused columns in the comparison."""
    categorized = cleaning.drop_blank_categories(postings)
    return audits.find_duplicate_ids(categorized.drop(*rules.unused_columns))


def build_quality_reports(
    postings: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> dict[str, DataFrame]:
    """Build the data quality reports that justify the cleaning rules.

    The blank value, salary range and employment type reports share a single aggregation.
    """
    range_checks = audits.salary_range_checks()
    group_exprs = {
        "categorized": has_text(col(CATEGORIES)),
        EMPLOYMENT_TYPE: col(EMPLOYMENT_TYPE),
    }
    counts = checkpoint(
        profiling.aggregate_completeness_counts(postings, group_exprs | range_checks)
    )
    scopes = {"raw": lit(True), "categorized": col("categorized")}
    categorized = counts.filter("categorized")
    violations = categorized.agg(
        *[weighted_count(col(check)) for check in range_checks]
    )
    return {
        "blanks": profiling.summarize_blanks(counts, postings.columns, scopes),
        "distinct_values": profiling.profile_distinct_counts(postings),
        "salary_ranges": violations.toDF("inverted_ranges", "averages_outside").fillna(
            0
        ),
        "duplicates": audits.duplicate_totals(find_duplicate_postings(postings, rules)),
        "employment_mix": cleaning_reports.rank_employment_types(categorized),
    }


def _read_eligible(spark: SparkSession, output: str) -> DataFrame:
    checked = load(spark, output, CHECKED_CANDIDATES_TABLE)
    screened = spark.read.schema(checked.schema).parquet(
        table_path(output, SCREENED_TABLE)
    )
    return screened.filter(col(SCREENING_COLUMN) != "suspect").unionByName(checked)


def _filter_tier_a(eligible: DataFrame) -> DataFrame:
    return eligible.filter(col(SCREENING_COLUMN) == "clear").drop(SCREENING_COLUMN)
