"""Two-stage salary outlier removal: a fixed plausible range, then IQR fences per experience level.

Job and frequency tables need `experience_level` and `average_salary`. Fences are computed from a
frequency table and joined back, so the jobs themselves are never shuffled by level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    when,
)

from jobmill.functions.numbers import nan_to_null
from jobmill.operators.distribution import describe, count_by
from jobmill.operators.enrich import enrich_jobs, with_level
from jobmill.operators.frames import has_columns, explode_subsets
from jobmill.operators.normalize import StarSchema
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import JOB_ID, EXPERIENCE_LEVEL, SALARY
from jobmill.session import checkpoint

STAGES = ("original", "plausible", "iqr")

_FENCE_COLUMNS = ("lower_fence", "upper_fence")


def is_plausible(rules: SalaryRules = SALARY_RULES) -> Column:
    """Check whether the salary is within the plausible range, inclusive. False for NaN."""
    return col(SALARY).between(rules.min_plausible, rules.max_plausible)


def filter_plausible_salaries(
    jobs: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Apply the 'plausible' stage filter. A table without a salary column is returned unchanged."""
    return jobs.filter(is_plausible(rules)) if has_columns(jobs, SALARY) else jobs


def count_jobs_by_salary(jobs: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Return checkpointed job counts per `group_keys` and salary. Missing salaries are null."""
    return checkpoint(
        count_by(
            jobs, *group_keys, nan_to_null(col(SALARY).cast("double")).alias(SALARY)
        )
    )


def compute_iqr_fences(
    q1: Column, q3: Column, rules: SalaryRules
) -> tuple[Column, Column]:
    """Compute the lower and upper outlier fences from the first and third quartiles."""
    margin = (q3 - q1) * rules.fence_factor
    return q1 - margin, q3 + margin


def compute_level_fences(
    counts: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Compute fences from `count_jobs_by_salary` for each level with enough plausible salaries."""
    quartiles = describe(
        filter_plausible_salaries(counts, rules),
        [EXPERIENCE_LEVEL],
        SALARY,
        ["q1", "q3"],
    )
    lower, upper = compute_iqr_fences(col("q1"), col("q3"), rules)
    return quartiles.filter(col("value_count") >= rules.min_level_rows).select(
        EXPERIENCE_LEVEL,
        greatest(lower, lit(rules.min_plausible)).alias("lower_fence"),
        upper.alias("upper_fence"),
    )


def fit_fences(jobs: DataFrame, rules: SalaryRules = SALARY_RULES) -> DataFrame:
    """Aggregate jobs by level and salary, then apply `compute_level_fences`."""
    return compute_level_fences(
        count_jobs_by_salary(filter_plausible_salaries(jobs, rules), EXPERIENCE_LEVEL),
        rules,
    )


def with_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Add `lower_fence` and `upper_fence` columns, which are null for levels without fences."""
    # Safe to broadcast: at most one row for each of the ten levels.
    return df.join(broadcast(fences), EXPERIENCE_LEVEL, "left").select(
        *df.columns, *_FENCE_COLUMNS
    )


def remove_outliers(
    jobs: DataFrame, rules: SalaryRules = SALARY_RULES, fences: DataFrame | None = None
) -> DataFrame:
    """Filter jobs to the 'iqr' stage. Fences are skipped if the salary or level column is missing.

    Args:
        fences: Precomputed fences. Pass them if `jobs` is expensive to recompute.
    """
    plausible_jobs = filter_plausible_salaries(jobs, rules)
    if not has_columns(jobs, SALARY, EXPERIENCE_LEVEL):
        return plausible_jobs
    fences = fit_fences(jobs, rules) if fences is None else fences
    return (
        with_fences(plausible_jobs, fences)
        .filter(_within_fences())
        .drop(*_FENCE_COLUMNS)
    )


def enrich_and_filter(
    star: StarSchema,
    industry_map: DataFrame,
    rules: SalaryRules = SALARY_RULES,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Add levels and industries, then remove outliers. Fence fitting skips the industry join."""
    if fences is None and has_columns(star.jobs, SALARY):
        fences = fit_fences(with_level(star.jobs), rules)
    return remove_outliers(enrich_jobs(star, industry_map), rules, fences)


def explode_by_stage(
    df: DataFrame, fences: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Explode each job or frequency table row into one row per `stage` whose filter it passes."""
    in_range = is_plausible(rules)
    stage_filters = dict(
        zip(STAGES, [lit(True), in_range, in_range & _within_fences()], strict=True)
    )
    return explode_subsets(with_fences(df, fences), "stage", stage_filters).drop(
        *_FENCE_COLUMNS
    )


def count_jobs_by_stage(
    jobs: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Count jobs per stage, level and salary in a single scan."""
    counts = count_jobs_by_salary(jobs, EXPERIENCE_LEVEL)
    return explode_by_stage(counts, compute_level_fences(counts, rules), rules)


def get_removed_jobs(jobs: DataFrame, rules: SalaryRules = SALARY_RULES) -> DataFrame:
    """Return the jobs excluded from the 'iqr' stage, with the reason and the violated bounds."""
    salary = nan_to_null(col(SALARY))
    in_range = is_plausible(rules)
    lower, upper = map(col, _FENCE_COLUMNS)
    reason = (
        when(salary.isNull(), "missing")
        .when(~in_range, "implausible")
        .when(salary < lower, "below_fence")
        .when(salary > upper, "above_fence")
    )
    classified = with_fences(jobs, fit_fences(jobs, rules)).select(
        JOB_ID,
        EXPERIENCE_LEVEL,
        salary.alias(SALARY),
        reason.alias("reason"),
        when(in_range, lower).otherwise(rules.min_plausible).alias("lower_bound"),
        when(in_range, upper).otherwise(rules.max_plausible).alias("upper_bound"),
    )
    return classified.filter(col("reason").isNotNull())


def compute_approx_fences(
    jobs: DataFrame, rules: SalaryRules = SALARY_RULES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate each level's quartiles and fences with a fixed-size sketch.

    The count of jobs within the estimated fences is exact.

    Args:
        accuracy: A quartile's rank error is at most the level's row count divided by this value.
    """
    salaries = filter_plausible_salaries(jobs, rules).select(EXPERIENCE_LEVEL, SALARY)
    quartiles = percentile_approx(SALARY, [0.25, 0.75], accuracy)
    lower, upper = compute_iqr_fences(col("q1"), col("q3"), rules)
    has_enough_rows = col("postings") >= rules.min_level_rows
    estimates = (
        salaries.groupBy(EXPERIENCE_LEVEL)
        .agg(
            count("*").alias("postings"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumn(
            "lower_fence",
            when(has_enough_rows, greatest(lower, lit(rules.min_plausible))),
        )
        .withColumn("upper_fence", when(has_enough_rows, upper))
    )
    # Safe to broadcast: at most one row for each of the ten levels.
    return (
        salaries.join(broadcast(estimates), EXPERIENCE_LEVEL)
        .groupBy(*estimates.columns)
        .agg(count_if(_within_fences()).alias("kept"))
        .withColumnsRenamed(
            {"lower_fence": "lower_bound", "upper_fence": "upper_bound"}
        )
    )


def _within_fences() -> Column:
    lower, upper = map(col, _FENCE_COLUMNS)
    return lower.isNull() | col(SALARY).between(lower, upper)
