"""Streaming validation and salary outlier alerts for incoming posting versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    lower,
    when,
)

from jobmill.functions.numbers import nan_to_null
from jobmill.operators import cleaning, outliers
from jobmill.operators.enrich import with_level
from jobmill.rules import CLEANING_RULES, SALARY_RULES, CleaningRules, SalaryRules
from jobmill.schema import JOB_ID, EXPERIENCE_LEVEL, SALARY
from jobmill.streaming.runtime import (
    RunningJob,
    append_to_table,
    deduplicate_feed,
    get_or_create_snapshot,
)


def start_cleaning(
    feed: DataFrame,
    denylist: DataFrame,
    output: str,
    *,
    rules: CleaningRules = CLEANING_RULES,
    interval: str | None = None,
) -> RunningJob:
    """Deduplicate and clean versions, routing each to the strictest tier it meets or to quarantine.

    The `versions` table is partitioned by `destination`: tier_a, tier_b, tier_c and quarantine.
    Using a single table makes a batch's accepted and rejected versions visible atomically.
    """
    tiered_df = cleaning.assign_tiers(deduplicate_feed(feed), denylist, rules)
    destination = coalesce(concat(lit("tier_"), lower("tier")), lit("quarantine"))
    routed_df = tiered_df.withColumn("destination", destination)
    return append_to_table(routed_df, output, "versions", interval, "destination")


def start_salary_alerts(
    feed: DataFrame,
    jobs: DataFrame,
    output: str,
    *,
    rules: SalaryRules = SALARY_RULES,
    interval: str | None = None,
) -> RunningJob:
    """Write one alert per version whose salary is implausible or outside its level's fences.

    The outlier fences are fitted on `jobs` on the first run and are never updated from the feed.
    """
    fences = get_or_create_snapshot(
        feed.sparkSession,
        output,
        "fences",
        lambda: outliers.fit_fences(with_level(jobs), rules),
    )
    salary = nan_to_null(col(SALARY))
    lower_bound = greatest("lower_fence", lit(rules.min_plausible))
    upper_bound = least("upper_fence", lit(rules.max_plausible))
    flagged_df = outliers.with_fences(with_level(feed), fences).select(
        "change_id",
        JOB_ID,
        EXPERIENCE_LEVEL,
        SALARY,
        lower_bound.alias("lower_bound"),
        upper_bound.alias("upper_bound"),
        when(salary < lower_bound, "low")
        .when(salary > upper_bound, "high")
        .alias("direction"),
    )
    # Filter before deduplicating so that state is only kept for alerts.
    alerts = deduplicate_feed(flagged_df.filter(col("direction").isNotNull()))
    return append_to_table(alerts, output, "alerts", interval)
