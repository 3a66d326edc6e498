"""Salary reports by industry, after outlier removal.

Most reports take the output of `count_industry_salaries`, so jobs and links are joined only once.
Unpartitioned windows process only one row per industry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    max_by,
    min_by,
    row_number,
    try_divide,
    var_pop,
    when,
)

from jobmill.functions.experience import LEVELS
from jobmill.operators.distribution import WEIGHT, describe, weighted_mean
from jobmill.operators.outliers import (
    filter_plausible_salaries,
    compute_level_fences,
    remove_outliers,
    count_jobs_by_salary,
)
from jobmill.operators.salary_reports import salary_stat_columns
from jobmill.rules import CLEANING_RULES, SALARY_RULES, SalaryRules
from jobmill.schema import INDUSTRY, EXPERIENCE_LEVEL, SALARY, YEARS_EXPERIENCE

# Pivot column names, in the same order as `LEVELS`.
LEVEL_COLUMNS = (
    "no_experience",
    "years_0_2",
    "years_3_5",
    "years_6_8",
    "years_9_10",
    "years_11_15",
    "years_16_20",
    "years_21_30",
    "years_30_plus",
    "unknown_level",
)


def count_industry_salaries(
    enriched_jobs: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Count IQR-filtered jobs per industry, level and salary in one pass over the enriched jobs."""
    counts = count_jobs_by_salary(
        filter_plausible_salaries(enriched_jobs, rules), INDUSTRY, EXPERIENCE_LEVEL
    )
    return remove_outliers(counts, rules, compute_level_fences(counts, rules))


def compute_industry_salary_stats(counts: DataFrame) -> DataFrame:
    """Compute each industry's job count and salary statistics, rounded to the cent."""
    return describe(counts, [INDUSTRY], SALARY).select(
        INDUSTRY,
        col("row_count").alias("postings"),
        *salary_stat_columns("mean", "median", "min", "max", "std", in_cents=True),
    )


def rank_industries(counts: DataFrame, rules: SalaryRules = SALARY_RULES) -> DataFrame:
    """Rank industries that meet the minimum job count by mean salary; `pay_rank` 1 is highest."""
    eligible = compute_industry_salary_stats(counts).filter(
        col("postings") >= rules.min_group_rows
    )
    rank_window = Window.orderBy(desc("mean_salary"), INDUSTRY)
    return eligible.withColumn("pay_rank", row_number().over(rank_window))


def flag_top_and_bottom_industries(ranking: DataFrame) -> DataFrame:
    """Flag the top 10, top 15 and bottom 10 rows of `rank_industries`."""
    rank = col("pay_rank")
    max_rank = F.max(rank).over(Window.partitionBy())
    return ranking.withColumns(
        {
            "in_top_10": rank <= 10,
            "in_top_15": rank <= 15,
            "in_bottom_10": rank > max_rank - 10,
        }
    )


def get_highest_paid_industries(ranking: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows of `rank_industries`."""
    return ranking.orderBy("pay_rank").limit(limit)


def get_lowest_paid_industries(ranking: DataFrame, limit: int = 10) -> DataFrame:
    """Return the bottom `limit` rows of `rank_industries`, ordered from highest to lowest pay."""
    return ranking.orderBy(desc("pay_rank")).limit(limit).orderBy("pay_rank")


def industry_insights(
    ranking: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Return one row with the top and bottom industries, and counts of ranked and large ones."""
    return ranking.agg(
        min_by(INDUSTRY, "pay_rank").alias("highest_industry"),
        F.max("mean_salary").alias("highest_mean"),
        max_by(INDUSTRY, "pay_rank").alias("lowest_industry"),
        F.min("mean_salary").alias("lowest_mean"),
        count("*").alias("industries"),
        count_if(col("postings") > rules.large_industry_rows).alias("large_industries"),
    )


def get_largest_industries(counts: DataFrame, limit: int = 8) -> DataFrame:
    """Return the industries with the most jobs, with no minimum job count."""
    posting_counts = counts.groupBy(INDUSTRY).agg(F.sum(WEIGHT).alias("postings"))
    return _top_n_by_postings(posting_counts, limit)


def filter_to_largest_industries(
    jobs: DataFrame, counts: DataFrame, limit: int = 8
) -> DataFrame:
    """Filter jobs to the industries that `get_largest_industries` selects from `counts`."""
    # Safe to broadcast: at most `limit` rows.
    return jobs.join(
        broadcast(get_largest_industries(counts, limit)), INDUSTRY, "left_semi"
    )


def pivot_industry_salaries_by_level(counts: DataFrame, limit: int = 8) -> DataFrame:
    """Pivot mean salary by level for the largest industries. Levels without salaries are null."""
    means = [
        weighted_mean(when(col(EXPERIENCE_LEVEL) == level, col(SALARY))).alias(name)
        for level, name in zip(LEVELS, LEVEL_COLUMNS, strict=True)
    ]
    return _top_n_by_postings(
        counts.groupBy(INDUSTRY).agg(F.sum(WEIGHT).alias("postings"), *means), limit
    )


def compute_industry_level_totals(counts: DataFrame) -> DataFrame:
    """Compute job count, mean and median salary per industry and level. Null keys mark rollups."""
    grouping_sets = [[INDUSTRY, EXPERIENCE_LEVEL], [INDUSTRY], [EXPERIENCE_LEVEL], []]
    totals = counts.groupingSets(
        [[*keys, SALARY] for keys in grouping_sets], INDUSTRY, EXPERIENCE_LEVEL, SALARY
    ).agg(F.sum(WEIGHT).alias(WEIGHT))
    return describe(totals, [INDUSTRY, EXPERIENCE_LEVEL], SALARY).select(
        INDUSTRY,
        EXPERIENCE_LEVEL,
        col("row_count").alias("postings"),
        *salary_stat_columns("mean", "median"),
    )


def fit_salary_regressions(
    jobs: DataFrame,
    rules: SalaryRules = SALARY_RULES,
    max_years: int = CLEANING_RULES.max_years,
) -> DataFrame:
    """Fit a least-squares regression of salary on years of experience for each industry.

    Expects IQR-filtered job rows, not a frequency table.
    """
    years_vary, salary_varies = (
        F.min(name) < F.max(name) for name in (YEARS_EXPERIENCE, SALARY)
    )
    slope = try_divide(covar_pop(SALARY, YEARS_EXPERIENCE), var_pop(YEARS_EXPERIENCE))
    r_squared = try_divide(slope * covar_pop(SALARY, YEARS_EXPERIENCE), var_pop(SALARY))
    return (
        jobs.filter(col(YEARS_EXPERIENCE).between(0, max_years))
        .groupBy(INDUSTRY)
        .agg(
            count("*").alias("postings"),
            (avg(SALARY) - slope * avg(YEARS_EXPERIENCE)).alias("intercept"),
            when(years_vary, slope).alias("slope"),
            when(salary_varies, r_squared).alias("r_squared"),
        )
        .filter((col("postings") >= rules.min_group_rows) & col("slope").isNotNull())
    )


def _top_n_by_postings(industries: DataFrame, limit: int) -> DataFrame:
    return industries.orderBy(desc("postings"), INDUSTRY).limit(limit)
