"""Iterative IQR outlier removal, repeated until convergence."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, element_at, lit

from jobmill.functions.experience import LEVELS, level_order
from jobmill.operators.distribution import (
    WEIGHT,
    quantile,
    rank_values,
    weighted_count,
    weighted_mean,
)
from jobmill.operators.outliers import (
    compute_iqr_fences,
    filter_plausible_salaries,
    count_jobs_by_salary,
)
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import EXPERIENCE_LEVEL, SALARY
from jobmill.session import checkpoint


@dataclass
class _TrimState:
    """Counts of low and high outliers removed from a level, and the number of passes taken."""

    low: int = 0
    high: int = 0
    passes: int = 0


def trim_until_stable(jobs: DataFrame, rules: SalaryRules = SALARY_RULES) -> DataFrame:
    """Refit fences and trim plausible salaries until no outliers remain, then summarize by level.

    Jobs are scanned and salaries ranked only once. A level's remaining rows always form a
    contiguous rank range, so each pass needs no sort and collects just two counts per level.
    """
    counts = count_jobs_by_salary(
        filter_plausible_salaries(jobs, rules), EXPERIENCE_LEVEL
    )
    ranked = rank_values(counts, [EXPERIENCE_LEVEL], SALARY).withColumnRenamed(
        "group_size", "start_rows"
    )
    ranked = checkpoint(
        ranked.withColumn("level_order", level_order(col(EXPERIENCE_LEVEL)))
    )

    salary = col(SALARY)
    lower, upper = compute_iqr_fences(
        quantile(SALARY, 0.25), quantile(SALARY, 0.75), rules
    )
    fence_aggs = [lower.alias("lower"), upper.alias("upper")]
    outlier_aggs = [
        weighted_count(salary < col("lower")),
        weighted_count(salary > col("upper")),
    ]
    has_enough_rows = col("group_size") >= rules.min_level_rows

    trim_states = {level: _TrimState() for level in LEVELS}
    while True:
        remaining = _filter_untrimmed_rows(ranked, trim_states)
        # Safe to broadcast and collect: both aggregates have at most ten rows, one per level.
        fences = broadcast(
            remaining.filter(has_enough_rows).groupBy(EXPERIENCE_LEVEL).agg(*fence_aggs)
        )
        outlier_counts = (
            remaining.join(fences, EXPERIENCE_LEVEL)
            .groupBy(EXPERIENCE_LEVEL)
            .agg(*outlier_aggs)
            .collect()
        )
        outlier_counts = [
            (level, low, high) for level, low, high in outlier_counts if low or high
        ]
        if not outlier_counts:
            break
        for level, low, high in outlier_counts:
            previous = trim_states[level]
            trim_states[level] = _TrimState(
                previous.low + low, previous.high + high, previous.passes + 1
            )

    passes = _look_up_by_level([state.passes for state in trim_states.values()])
    return remaining.groupBy(EXPERIENCE_LEVEL, "start_rows").agg(
        F.sum(WEIGHT).alias("final_rows"),
        F.max(passes).cast("int").alias("rounds"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        weighted_mean(salary).alias("mean_salary"),
    )


def _filter_untrimmed_rows(
    ranked: DataFrame, trim_states: dict[str, _TrimState]
) -> DataFrame:
    """Drop trimmed rows and adjust the ranks and group sizes of the remaining rows."""
    low_trimmed = _look_up_by_level([state.low for state in trim_states.values()])
    total_trimmed = _look_up_by_level(
        [state.low + state.high for state in trim_states.values()]
    )
    rank = col("last_rank") - low_trimmed
    size = col("start_rows") - total_trimmed
    return ranked.filter(rank.between(1, size)).withColumns(
        {"last_rank": rank, "group_size": size}
    )


def _look_up_by_level(values: list[int]) -> Column:
    return element_at(lit(values), col("level_order"))
