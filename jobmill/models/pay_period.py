"""Infer whether pay is hourly, monthly or yearly, since the source labels all pay as monthly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from jobmill.functions.numbers import nan_to_null, to_cents
from jobmill.operators.enrich import with_level
from jobmill.operators.outliers import is_plausible
from jobmill.operators.skew import broadcast_if_small, splittable_join
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import (
    EXPERIENCE_LEVEL,
    POSITION_LEVEL,
    SALARY,
    SALARY_MAX,
    SALARY_MIN,
)
from jobmill.session import checkpoint

# Periods per month, most likely period first. A full-time year has 52 weeks of 40 hours.
PERIODS_PER_MONTH = {"monthly": 1.0, "yearly": 1 / 12, "hourly": 52 * 40 / 12}

# Weight of the prior, in rows. A peer group with more salaries than this outweighs the prior.
_PRIOR_ROWS = 10

_PEER_GROUP_COLUMNS = [EXPERIENCE_LEVEL, POSITION_LEVEL]


def infer_pay_period(
    postings: DataFrame, tolerance: float = 4.0, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Infer each posting's `pay_period` and convert its pay to monthly amounts.

    The periods differ enough in scale that at most one or two make a salary consistent with its
    peer group. The most likely matching period is used. If none matches, a salary in the plausible
    monthly range is treated as monthly. Other values, such as placeholders and typos, are
    'unknown', and an absent salary is 'missing'. Monthly pay is null in both cases.

    Args:
        tolerance: A period matches if the monthly amount is within this factor of expected pay.

    Returns:
        The postings with `expected_monthly`, `pay_period`, `monthly_minimum`, `monthly_maximum`
        and `monthly_salary`. A missing average falls back to the midpoint of the salary range.
    """
    with_levels = with_level(postings)
    peer_pay = broadcast_if_small(checkpoint(estimate_peer_pay(with_levels, rules)))
    joined = splittable_join(
        with_levels, peer_pay, _PEER_GROUP_COLUMNS, nulls_match=True
    )

    min_pay = nan_to_null(col(SALARY_MIN))
    max_pay = nan_to_null(col(SALARY_MAX))
    stated_pay = coalesce(
        nan_to_null(col(SALARY)), (min_pay + max_pay) / 2, min_pay, max_pay
    )
    pay_ratio = stated_pay / col("expected_monthly")
    period = when(stated_pay.isNull(), "missing")
    for name, per_month in PERIODS_PER_MONTH.items():
        period = period.when(
            (pay_ratio * per_month).between(1 / tolerance, tolerance), name
        )
    period = period.when(
        stated_pay.between(rules.min_plausible, rules.max_plausible), "monthly"
    )

    conversion_factor = coalesce(
        *[
            when(col("pay_period") == name, rate)
            for name, rate in PERIODS_PER_MONTH.items()
        ]
    )
    amounts = {
        "monthly_minimum": min_pay,
        "monthly_maximum": max_pay,
        "monthly_salary": stated_pay,
    }
    return joined.withColumn("pay_period", period.otherwise("unknown")).withColumns(
        {name: to_cents(amount * conversion_factor) for name, amount in amounts.items()}
    )


def estimate_peer_pay(
    postings: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Estimate the geometric mean of plausible pay per experience level and position level.

    Uses hierarchical shrinkage: each group toward its experience level, each level toward the
    global mean, and the global mean toward the geometric midpoint of the plausible range. Every
    group in the input therefore gets an `expected_monthly`.
    """
    log_pay = when(is_plausible(rules), log(SALARY))
    group_stats = postings.groupBy(*_PEER_GROUP_COLUMNS).agg(
        F.count(log_pay).alias("rows"), zeroifnull(F.sum(log_pay)).alias("log_sum")
    )

    def shrink_mean(total: Column, count: Column, prior: Column) -> Column:
        return (total + prior * _PRIOR_ROWS) / (count + _PRIOR_ROWS)

    total = F.sum("log_sum")
    count = F.sum("rows")
    global_window = Window.partitionBy()
    midpoint = log(lit(rules.min_plausible * rules.max_plausible)) / 2
    global_mean = shrink_mean(
        F.sum(total).over(global_window), F.sum(count).over(global_window), midpoint
    )
    level_means = group_stats.groupBy(EXPERIENCE_LEVEL).agg(
        shrink_mean(total, count, global_mean).alias("level_estimate")
    )
    estimate = shrink_mean(col("log_sum"), col("rows"), col("level_estimate"))
    # Safe to broadcast: at most one row for each of the ten levels.
    joined = group_stats.join(broadcast(level_means), EXPERIENCE_LEVEL)
    return joined.select(
        *_PEER_GROUP_COLUMNS, to_cents(exp(estimate)).alias("expected_monthly")
    )


def pay_period_summary(
    converted: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Return the posting count, recovered salary count and mean monthly pay per inferred period."""
    is_usable = col("monthly_salary").between(rules.min_plausible, rules.max_plausible)
    return converted.groupBy("pay_period").agg(
        F.count("*").alias("postings"),
        count_if(is_usable & ~is_plausible(rules).eqNullSafe(True)).alias(
            "rescued_postings"
        ),
        avg("monthly_salary").alias("mean_monthly_salary"),
    )
