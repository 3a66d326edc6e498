"""Kaplan-Meier survival analysis of how long postings stay open.

A period is right-censored if it is still open at the end of the feed or transitions to a status
other than Closed. Its duration is then only a lower bound on the time to close.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, extract, lit, product

from jobmill.operators.enrich import with_listed_industry
from jobmill.operators.status_history import build_status_periods
from jobmill.schema import INDUSTRY, JOB_ID, STATUS
from jobmill.session import checkpoint

OPEN_STATUSES = ("Open", "Re-open")


def build_survival_table(feed: DataFrame, industry_map: DataFrame) -> DataFrame:
    """Build a survival table by industry, open status and duration in whole days.

    `at_risk` counts the periods that lasted at least that duration, and `still_open_share`
    estimates the share that last longer. Each period is assigned the first industry listed in its
    first version.
    """
    group_cols = [INDUSTRY, STATUS]
    duration_col = "days_open"
    by_duration = _get_open_periods(feed, industry_map).groupBy(
        *group_cols, duration_col
    )
    closed = col("closed_periods")
    censored = col("censored_periods")
    counts = by_duration.agg(
        count_if("closed").alias("closed_periods"),
        count_if(~col("closed")).alias("censored_periods"),
    )
    # Window partitions stay small: the input is aggregated to one row per duration.
    at_risk = F.sum(closed + censored).over(
        Window.partitionBy(group_cols).orderBy(desc(duration_col))
    )
    survival = product(1 - closed / col("at_risk")).over(
        Window.partitionBy(group_cols).orderBy(duration_col)
    )
    risk_table = counts.select(
        *group_cols, duration_col, at_risk.alias("at_risk"), closed, censored
    )
    return risk_table.withColumn("still_open_share", survival)


def _get_open_periods(feed: DataFrame, industry_map: DataFrame) -> DataFrame:
    periods = checkpoint(
        build_status_periods(with_listed_industry(feed, industry_map), [INDUSTRY])
    )
    close_events = periods.filter(col(STATUS) == "Closed").select(
        JOB_ID, (col("period_no") - 1).alias("period_no"), lit(True).alias("closed")
    )
    period_end = coalesce("valid_to", feed.agg(F.max("changed_at")).scalar())
    return (
        periods.filter(col(STATUS).isin(*OPEN_STATUSES))
        .join(close_events, [JOB_ID, "period_no"], "left")
        .withColumn("days_open", extract(lit("DAY"), period_end - col("valid_from")))
        .fillna(False, ["closed"])
    )
