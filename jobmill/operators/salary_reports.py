"""Salary statistics by filtering stage and experience level.

All stage reports take the output of `outliers.count_jobs_by_stage`, so they share a single scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from jobmill.functions.experience import LEVELS, level_order
from jobmill.functions.labels import count_label, money_label
from jobmill.functions.numbers import to_cents
from jobmill.functions.text import clean_text, survives_cleaning
from jobmill.operators.distribution import (
    QUARTILES,
    WEIGHT,
    describe,
    quantile,
    rank_values,
    count_by,
    weighted_count,
    weighted_mean,
)
from jobmill.operators.frames import label_grid, union_by_name
from jobmill.operators.outliers import (
    STAGES,
    compute_iqr_fences,
    filter_plausible_salaries,
    count_jobs_by_salary,
)
from jobmill.operators.skew import broadcast_if_small, splittable_join
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import JOB_ID, EXPERIENCE_LEVEL, SALARY, TITLE, YEARS_EXPERIENCE
from jobmill.session import checkpoint


def salary_stat_columns(*statistics: str, in_cents: bool = False) -> list[Column]:
    """Alias `describe` columns to their report names, such as `mean_salary`."""
    columns = {
        name: to_cents(col(name)) if in_cents else col(name) for name in statistics
    }
    return [column.alias(f"{name}_salary") for name, column in columns.items()]


def salary_overview(stage_counts: DataFrame) -> DataFrame:
    """Return the job count and mean, median, min and max salary per stage, including empty ones."""
    stage_grid = label_grid(stage_counts.sparkSession, stage=STAGES, **{WEIGHT: [0]})
    return describe(
        union_by_name([stage_counts, stage_grid]), ["stage"], SALARY
    ).select(
        "stage",
        col("row_count").alias("postings"),
        *salary_stat_columns("mean", "median", "min", "max"),
    )


def label_overview(overview: DataFrame) -> DataFrame:
    """Format `salary_overview` output: mean and median to the cent, min and max to the dollar."""
    decimals = {"mean_salary": 2, "median_salary": 2, "min_salary": 0, "max_salary": 0}
    labels = {name: money_label(col(name), scale) for name, scale in decimals.items()}
    return overview.withColumns({"postings": count_label(col("postings")), **labels})


def salary_by_experience(stage_counts: DataFrame) -> DataFrame:
    """Return salary count, mean, median and stddev per stage and level, including empty groups."""
    stage_level_grid = label_grid(
        stage_counts.sparkSession,
        stage=STAGES,
        **{EXPERIENCE_LEVEL: LEVELS, WEIGHT: [0]},
    )
    return describe(
        union_by_name([stage_counts, stage_level_grid]),
        ["stage", EXPERIENCE_LEVEL],
        SALARY,
    ).select(
        "stage",
        EXPERIENCE_LEVEL,
        level_order(col(EXPERIENCE_LEVEL)).alias("level_order"),
        col("value_count").alias("salary_count"),
        *salary_stat_columns("mean", "median", "std", in_cents=True),
    )


def salary_box_stats(
    stage_counts: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Compute box plot statistics for each stage and level that has salaries.

    A whisker ends at the most extreme salary within the group's own fence, never inside the box.
    """
    keys = ["stage", EXPERIENCE_LEVEL]
    salary = col(SALARY)
    q1 = col("q1")
    q3 = col("q3")
    non_null_salaries = stage_counts.filter(salary.isNotNull())
    quartiles = describe(non_null_salaries, keys, SALARY, list(QUARTILES)).select(
        *keys,
        col("value_count").alias("salary_count"),
        F.sum("value_count").over(Window.partitionBy("stage")).alias("stage_count"),
        q1,
        *salary_stat_columns("median"),
        q3,
    )
    lower, upper = compute_iqr_fences(q1, q3, rules)
    # Safe to broadcast: at most 30 rows (3 stages x 10 levels).
    return (
        non_null_salaries.join(broadcast(quartiles), keys)
        .groupBy(*quartiles.columns)
        .agg(
            least(F.min(when(salary >= lower, salary)), q1).alias("whisker_low"),
            greatest(F.max(when(salary <= upper, salary)), q3).alias("whisker_high"),
            weighted_count(salary < lower).alias("low_outliers"),
            weighted_count(salary > upper).alias("high_outliers"),
        )
    )


def compute_stage_means(stage_counts: DataFrame) -> DataFrame:
    """Compute the unrounded mean salary for each stage and level that has salaries."""
    non_null_salaries = stage_counts.filter(col(SALARY).isNotNull())
    return non_null_salaries.groupBy("stage", EXPERIENCE_LEVEL).agg(
        weighted_mean(col(SALARY)).alias("mean_salary")
    )


def level_filter_effects(stage_counts: DataFrame) -> DataFrame:
    """Return each level's row retention, mean salary per stage and salary range after filtering."""
    in_stage = {stage: col("stage") == stage for stage in STAGES}
    salary_by_stage = {stage: when(in_stage[stage], col(SALARY)) for stage in STAGES}
    original_count = weighted_count(in_stage["original"])
    retained_count = weighted_count(in_stage["iqr"])
    return stage_counts.groupBy(EXPERIENCE_LEVEL).agg(
        original_count.alias("original_rows"),
        retained_count.alias("iqr_rows"),
        (retained_count / original_count * 100).alias("retention_pct"),
        *[
            weighted_mean(salary_by_stage[stage]).alias(f"{stage}_mean")
            for stage in STAGES
        ],
        (F.max(salary_by_stage["iqr"]) - F.min(salary_by_stage["iqr"])).alias(
            "salary_range"
        ),
    )


def filter_complete_cases(jobs: DataFrame) -> DataFrame:
    """Drop jobs that are missing years of experience or salary."""
    return jobs.dropna(subset=[YEARS_EXPERIENCE, SALARY])


def compute_experience_salary_correlation(jobs: DataFrame) -> DataFrame:
    """Compute the 2x2 Pearson correlation matrix of years and salary; null for constant columns."""
    years_vary, salary_varies = (
        F.min(name) < F.max(name) for name in (YEARS_EXPERIENCE, SALARY)
    )
    # The built-in `corr` raises an error for a constant column.
    stddev_product = stddev_pop(YEARS_EXPERIENCE) * stddev_pop(SALARY)
    correlation = when(
        years_vary & salary_varies,
        try_divide(covar_pop(YEARS_EXPERIENCE, SALARY), stddev_product),
    )

    def build_row(measure: str, years_corr: Column, salary_corr: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            years_corr.alias("with_years"),
            salary_corr.alias("with_salary"),
            count("*").alias("pair_count"),
        )

    matrix = array(
        build_row(YEARS_EXPERIENCE, when(years_vary, 1.0), correlation),
        build_row(SALARY, correlation, when(salary_varies, 1.0)),
    )
    return (
        filter_complete_cases(jobs).agg(matrix.alias("matrix")).select(inline("matrix"))
    )


def job_salary_percentiles(
    jobs: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Compute each plausible job's salary percentile and ratio to the median within its level."""
    plausible_jobs = filter_plausible_salaries(jobs, rules).select(
        JOB_ID, EXPERIENCE_LEVEL, SALARY
    )
    ranked = checkpoint(
        rank_values(
            count_by(plausible_jobs, EXPERIENCE_LEVEL, SALARY),
            [EXPERIENCE_LEVEL],
            SALARY,
        )
    )
    medians = ranked.groupBy(EXPERIENCE_LEVEL).agg(
        quantile(SALARY, 0.5).alias("median")
    )
    # Safe to broadcast: at most one median for each of the ten levels.
    percentiles = ranked.join(broadcast(medians), EXPERIENCE_LEVEL).select(
        EXPERIENCE_LEVEL,
        SALARY,
        (col("last_rank") / col("group_size")).alias("salary_percentile"),
        (col(SALARY) / col("median")).alias("ratio_to_median"),
    )
    return splittable_join(
        plausible_jobs, broadcast_if_small(percentiles), [EXPERIENCE_LEVEL, SALARY]
    )


def compute_title_salary_benchmarks(
    postings: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Compute salary quartiles for each cleaned, lowercase title and level with enough postings."""
    valid_postings = filter_plausible_salaries(postings, rules).filter(
        survives_cleaning(col(TITLE))
    )
    counts = count_jobs_by_salary(
        valid_postings,
        F.lower(clean_text(col(TITLE))).alias("job_title"),
        EXPERIENCE_LEVEL,
    )
    return (
        describe(counts, ["job_title", EXPERIENCE_LEVEL], SALARY, list(QUARTILES))
        .withColumnRenamed("value_count", "postings")
        .filter(col("postings") >= rules.min_group_rows)
        .select(
            "job_title",
            EXPERIENCE_LEVEL,
            "postings",
            "q1",
            *salary_stat_columns("median"),
            "q3",
        )
    )
