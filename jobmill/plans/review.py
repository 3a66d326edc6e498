"""Audit jobs that write flagged postings and summary reports for manual review."""

from pyspark.sql import DataFrame

from jobmill.operators import audits, cleaning, cleaning_reports
from jobmill.plans.cleaning import find_duplicate_postings
from jobmill.plans.result import JobResult, write_reports
from jobmill.rules import CLEANING_RULES, CleaningRules
from jobmill.sources.tables import table_path, write_table


def run_salary_range_audit(postings: DataFrame, output: str) -> JobResult:
    """Write categorized postings with salary range violations, and totals by violation type."""
    violations = audits.salary_range_violations(
        cleaning.drop_blank_categories(postings)
    )
    violations = write_table(violations, table_path(output, "salary_range_violations"))
    totals = {"salary_ranges": audits.violation_totals(violations)}
    return JobResult(violations, write_reports(postings.sparkSession, totals, output))


def run_duplicate_audit(
    postings: DataFrame, output: str, rules: CleaningRules = CLEANING_RULES
) -> JobResult:
    """Write the duplicate ids, and total counts of duplicate rows and ids."""
    duplicates = write_table(
        find_duplicate_postings(postings, rules), table_path(output, "duplicates")
    )
    totals = {"duplicates": audits.duplicate_totals(duplicates)}
    return JobResult(duplicates, write_reports(postings.sparkSession, totals, output))


def run_salary_description(
    postings: DataFrame,
    denylist: DataFrame,
    output: str,
    rules: CleaningRules = CLEANING_RULES,
) -> JobResult:
    """Write salary statistics before and after outlier removal, and a five-row tier A preview."""
    tier_a = cleaning.clean_postings(postings, denylist, rules)
    reports = {
        "salaries": cleaning_reports.describe_salaries(postings, denylist, rules),
        "salary_preview": cleaning_reports.salary_preview(tier_a),
    }
    written = write_reports(postings.sparkSession, reports, output)
    return JobResult(written["salaries"], written)


def run_rejects(
    postings: DataFrame,
    denylist: DataFrame,
    output: str,
    rules: CleaningRules = CLEANING_RULES,
) -> JobResult:
    """Write the postings rejected by cleaning, with all columns, partitioned by reason."""
    rejects = cleaning.rejected(postings, denylist, rules)
    rejects = write_table(
        rejects, table_path(output, "rejected"), partition_by=["reason"]
    )
    return JobResult(rejects, {"rejects_by_reason": rejects.groupBy("reason").count()})
