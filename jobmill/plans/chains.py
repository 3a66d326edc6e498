"""End-to-end pipelines from raw postings to reports. Reruns resume after completed stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import cleaning, industry_reports, market, outliers
from jobmill.operators.frames import require_columns
from jobmill.operators.normalize import StarSchema
from jobmill.operators.profiling import compute_table_shapes
from jobmill.plans import salary
from jobmill.plans.cleaning import read_cleaned, write_tiers
from jobmill.plans.ingest import run_ingest
from jobmill.plans.normalize import build_star
from jobmill.plans.result import JobResult
from jobmill.plans.stages import StageRunner
from jobmill.rules import CLEANING_RULES, SALARY_RULES, CleaningRules, SalaryRules
from jobmill.schema import INDUSTRY
from jobmill.sources.star import read_star
from jobmill.sources.tables import (
    load,
    read_denylist,
    read_industry_map,
    read_table,
    write_tables,
)


def run_sector_chain(
    spark: SparkSession,
    source: str,
    output: str,
    tier: str = "A",
    *,
    denylist_path: str | None = None,
    industry_map_path: str | None = None,
    cleaning_rules: CleaningRules = CLEANING_RULES,
) -> JobResult:
    """Ingest CSV exports, write all tiers, normalize `tier`, and write its sector report."""
    cleaning.validate_tier(tier)
    runner = StageRunner(spark, output)
    ingest_dir = runner.run(
        "ingested", partial(run_ingest, spark, source), inputs=(source,)
    )
    postings = load(spark, ingest_dir, "postings")
    cleaned = _run_cleaning_stage(
        runner, postings, cleaning.TIERS, denylist_path, cleaning_rules
    )
    star = _run_normalize_stage(runner, cleaned, tier)

    def write_sector_report(stage_dir: str) -> None:
        star_with_sectors = market.with_sectors(
            star, read_industry_map(spark, industry_map_path)
        )
        write_tables(
            spark,
            {"sector_status": market.build_sector_status_report(star_with_sectors)},
            stage_dir,
        )

    reports_dir = runner.run(
        "reports", write_sector_report, inputs=(industry_map_path,)
    )
    sectors = market.sort_sectors_by_size(load(spark, reports_dir, "sector_status"))
    return JobResult(sectors, {"sector_status": sectors})


def run_salary_chain(
    spark: SparkSession,
    source: str,
    output: str,
    tier: str = "B",
    *,
    denylist_path: str | None = None,
    industry_map_path: str | None = None,
    cleaning_rules: CleaningRules = CLEANING_RULES,
    salary_rules: SalaryRules = SALARY_RULES,
) -> JobResult:
    """Clean a postings table, normalize `tier`, write the extract, and rank industries by salary.

    The `stage_rows` report contains the row count after each step.
    """
    cleaning.validate_tier(tier)
    runner = StageRunner(spark, output)
    postings = require_columns(
        read_table(spark, source), cleaning.required_columns(cleaning_rules)
    )
    cleaned = _run_cleaning_stage(
        runner, postings, (tier,), denylist_path, cleaning_rules, source
    )
    star = _run_normalize_stage(runner, cleaned, tier)

    def write_analysis(stage_dir: str) -> None:
        industry_map = read_industry_map(spark, industry_map_path)
        filtered_jobs = salary.write_filtered_jobs(
            star, industry_map, stage_dir, salary_rules
        )
        salary.write_extract(filtered_jobs, stage_dir)

    analysis_dir = runner.run(
        "analysis", write_analysis, inputs=(industry_map_path,), settings=salary_rules
    )

    def write_salary_reports(stage_dir: str) -> None:
        filtered_jobs = load(spark, analysis_dir, salary.FILTERED_JOBS_TABLE)
        step_tables = {
            "raw": postings,
            f"tier_{tier.lower()}": cleaning.select_tier(cleaned, tier),
            **star.tables(),
            "plausible": outliers.filter_plausible_salaries(star.jobs, salary_rules),
            "iqr": filtered_jobs,
        }
        counts = outliers.count_jobs_by_salary(filtered_jobs, INDUSTRY)
        ranking = industry_reports.rank_industries(counts, salary_rules)
        write_tables(
            spark,
            {"stage_rows": compute_table_shapes(step_tables), "industries": ranking},
            stage_dir,
        )

    reports_dir = runner.run("reports", write_salary_reports)
    reports = {
        name: load(spark, reports_dir, name) for name in ("stage_rows", "industries")
    }
    return JobResult(reports["industries"], reports)


def _run_cleaning_stage(
    runner: StageRunner,
    postings: DataFrame,
    tiers: tuple[str, ...],
    denylist_path: str | None,
    rules: CleaningRules,
    source: str | None = None,
) -> DataFrame:
    def write_stage(stage_dir: str) -> None:
        write_tiers(
            postings,
            read_denylist(runner.spark, denylist_path),
            stage_dir,
            rules,
            tiers,
        )

    tiers_dir = runner.run(
        "tiers", write_stage, inputs=(source, denylist_path), settings=(rules, tiers)
    )
    return read_cleaned(runner.spark, tiers_dir)


def _run_normalize_stage(
    runner: StageRunner, cleaned: DataFrame, tier: str
) -> StarSchema:
    write_stage = partial(build_star, cleaning.select_tier(cleaned, tier))
    return read_star(runner.spark, runner.run("database", write_stage, settings=tier))
