"""Salary analysis job: enrich jobs, remove outliers, and write reports and the modeling extract."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import enrich, industry_reports, outliers, salary_reports
from jobmill.operators.frames import cast_if_present, has_columns, select_if_present
from jobmill.operators.normalize import StarSchema
from jobmill.operators.profiling import compute_table_shapes
from jobmill.plans.result import JobResult, write_reports
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import (
    COMPANY_NAME,
    INDUSTRY,
    JOB_ID,
    EXPERIENCE_LEVEL,
    SALARY,
    STATUS,
    TITLE,
    YEARS_EXPERIENCE,
)
from jobmill.session import checkpoint, run_concurrently
from jobmill.sources.csv_files import write_csv
from jobmill.sources.star import read_star
from jobmill.sources.tables import read_industry_map, table_path, write_table

logger = logging.getLogger(__name__)

FILTERED_JOBS_TABLE = "kept_jobs"
EXTRACT_FOLDER = "modeling_extract"
EXTRACT_COLUMNS = (
    JOB_ID,
    TITLE,
    COMPANY_NAME,
    YEARS_EXPERIENCE,
    EXPERIENCE_LEVEL,
    SALARY,
    "industry_category",
    STATUS,
)


def run_salary_analysis(
    spark: SparkSession,
    database: str,
    output: str,
    *,
    industry_map_path: str | None = None,
    rules: SalaryRules = SALARY_RULES,
) -> JobResult:
    """Analyze salaries in the star schema at `database`, overwriting existing output.

    The result table is the modeling extract. Jobs and links are joined only once: the stage reports
    do not need the join, and all other outputs read the materialized `kept_jobs` table. A report is
    skipped if the jobs table lacks its required columns.
    """
    star = read_star(spark, database)
    industry_map = read_industry_map(spark, industry_map_path)
    if not has_columns(star.jobs, SALARY):
        logger.warning(
            "the jobs have no %s, so nothing is filtered or reported on", SALARY
        )
        return _write_extract_and_reports(
            write_filtered_jobs(star, industry_map, output, rules), output, rules
        )

    counts = outliers.count_jobs_by_salary(
        enrich.with_level(star.jobs), EXPERIENCE_LEVEL
    )
    fences = checkpoint(outliers.compute_level_fences(counts, rules))

    def write_stage_reports() -> dict[str, DataFrame]:
        stage_counts = outliers.explode_by_stage(counts, fences, rules)
        return write_reports(spark, build_stage_reports(stage_counts, rules), output)

    def analyze_filtered_jobs() -> JobResult:
        filtered_jobs = write_filtered_jobs(star, industry_map, output, rules, fences)
        return _write_extract_and_reports(filtered_jobs, output, rules)

    reports, result = run_concurrently(
        spark, write_stage_reports, analyze_filtered_jobs
    )
    return JobResult(result.table, {**reports, **result.reports})


def write_filtered_jobs(
    star: StarSchema,
    industry_map: DataFrame,
    output: str,
    rules: SalaryRules = SALARY_RULES,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Write the enriched, IQR-filtered jobs at full precision."""
    filtered_jobs = outliers.enrich_and_filter(star, industry_map, rules, fences)
    return write_table(
        enrich.drop_unanalyzed_columns(filtered_jobs),
        table_path(output, FILTERED_JOBS_TABLE),
    )


def modeling_extract(kept: DataFrame) -> DataFrame:
    """Select the modeling columns, downcasting numeric columns to 32-bit floats."""
    renamed = kept.withColumnRenamed(INDUSTRY, "industry_category")
    downcast = cast_if_present(renamed, {YEARS_EXPERIENCE: "float", SALARY: "float"})
    return select_if_present(downcast, EXTRACT_COLUMNS)


def write_extract(kept: DataFrame, output: str) -> DataFrame:
    """Write the modeling extract as CSV without a byte order mark, and return it."""
    extract = modeling_extract(kept)
    write_csv(extract, f"{output}/{EXTRACT_FOLDER}", byte_order_mark=False)
    return extract


def build_stage_reports(
    stage_counts: DataFrame, rules: SalaryRules = SALARY_RULES
) -> dict[str, DataFrame]:
    """Build the summaries and chart data that compare the three filtering stages."""
    return {
        "salary_overview": salary_reports.salary_overview(stage_counts),
        "salary_by_experience": salary_reports.salary_by_experience(stage_counts),
        "salary_box_stats": salary_reports.salary_box_stats(stage_counts, rules),
        "level_filter_effects": salary_reports.level_filter_effects(stage_counts),
    }


def build_filtered_job_reports(
    kept: DataFrame, rules: SalaryRules = SALARY_RULES
) -> dict[str, DataFrame]:
    """Build the extract size report and the reports that use only IQR-filtered jobs."""
    reports = {
        "extract_size": compute_table_shapes({EXTRACT_FOLDER: modeling_extract(kept)})
    }
    if has_columns(kept, SALARY):
        counts = checkpoint(
            outliers.count_jobs_by_salary(kept, INDUSTRY, EXPERIENCE_LEVEL)
        )
        ranking = checkpoint(industry_reports.rank_industries(counts, rules))
        reports["industry_ranking"] = industry_reports.flag_top_and_bottom_industries(
            ranking
        )
        reports["industry_insights"] = industry_reports.industry_insights(
            ranking, rules
        )
        reports["industry_by_level"] = (
            industry_reports.pivot_industry_salaries_by_level(counts)
        )
    if has_columns(kept, SALARY, YEARS_EXPERIENCE):
        reports["correlation"] = salary_reports.compute_experience_salary_correlation(
            kept
        )
    return reports


def _write_extract_and_reports(
    kept: DataFrame, output: str, rules: SalaryRules
) -> JobResult:
    spark = kept.sparkSession

    def write_filtered_job_reports() -> dict[str, DataFrame]:
        return write_reports(spark, build_filtered_job_reports(kept, rules), output)

    return JobResult(
        *run_concurrently(
            spark, partial(write_extract, kept, output), write_filtered_job_reports
        )
    )
