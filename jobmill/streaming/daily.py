"""Daily aggregates that are updated in place, with no cutoff for late-arriving versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from jobmill.functions.experience import LEVELS
from jobmill.functions.text import has_text
from jobmill.operators.audits import salary_range_checks
from jobmill.operators.enrich import with_level
from jobmill.operators.frames import union_by_name
from jobmill.operators.outliers import is_plausible
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import CATEGORIES, JOB_ID, EXPERIENCE_LEVEL, SALARY
from jobmill.streaming.runtime import (
    RunningJob,
    deduplicate_feed,
    overwrite_day_partitions,
)


def start_daily_salaries(
    feed: DataFrame,
    output: str,
    *,
    rules: SalaryRules = SALARY_RULES,
    interval: str | None = None
) -> RunningJob:
    """Maintain version counts and mean plausible salary per change date and experience level."""
    versions = deduplicate_feed(
        with_level(feed).select(
            "change_id",
            col("changed_at").cast("date").alias("change_day"),
            EXPERIENCE_LEVEL,
            when(is_plausible(rules), col(SALARY)).alias(SALARY),
        )
    )

    def aggregate_level(level: str) -> Column:
        in_level = col(EXPERIENCE_LEVEL) == level
        salary = when(in_level, col(SALARY))
        return struct(
            lit(level).alias(EXPERIENCE_LEVEL),
            count_if(in_level).alias("versions"),
            count(salary).alias("plausible_versions"),
            avg(salary).alias("mean_salary"),
        )

    # Keep one state row per day, so a late version at any level re-emits the entire day.
    daily_stats = versions.groupBy("change_day").agg(
        array(*map(aggregate_level, LEVELS)).alias("levels")
    )
    level_stats = daily_stats.select("change_day", inline("levels")).filter(
        col("versions") > 0
    )
    return overwrite_day_partitions(
        level_stats, output, "daily_salaries", interval, "change_day"
    )


def start_quality_monitor(
    feed: DataFrame,
    output: str,
    *,
    late_after_hours: int = 24,
    interval: str | None = None
) -> RunningJob:
    """Maintain counts of deliveries and of versions failing each quality check per arrival date."""
    deadline = col("changed_at") + make_dt_interval(hours=lit(late_after_hours))
    range_checks = salary_range_checks()
    checks = {
        "versions": lit(True),
        "null_ids": col(JOB_ID).isNull(),
        "blank_categories": ~has_text(col(CATEGORIES)),
        "inverted_ranges": range_checks["inverted_range"],
        "averages_outside": range_checks["average_outside"],
        "late_versions": col("received_at") > deadline,
    }
    received_day = col("received_at").cast("date").alias("received_day")
    deliveries = feed.select(received_day, lit(True).alias("deliveries"))
    flags = [check.alias(name) for name, check in checks.items()]
    versions = deduplicate_feed(feed.select("change_id", received_day, *flags))
    counts = [count_if(name).alias(name) for name in ("deliveries", *checks)]
    daily_counts = (
        union_by_name([deliveries, versions]).groupBy("received_day").agg(*counts)
    )
    return overwrite_day_partitions(
        daily_counts, output, "daily_quality", interval, "received_day"
    )
