"""Status history (SCD Type 2) that collapses posting versions into periods of unchanged status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    hour,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    unix_date,
    when,
)

from jobmill.schema import JOB_ID, STATUS

_HOURLY_PARTITION_KEYS = [JOB_ID, "hour"]


def build_status_periods(
    change_feed: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per posting and status period, with its validity range and version count.

    Versions with the same `changed_at` are deduplicated, keeping the highest `change_id`. No window
    spans all of a posting's versions: status changes are counted within each hour, and the window
    across hours sees only one summary row per hour.

    Args:
        extra_columns: Additional feed columns to include, taken from each period's first version.
    """
    versions = _count_changes_within_hours(change_feed, extra_columns)
    numbered = versions.join(
        _compute_hourly_period_offsets(versions), _HOURLY_PARTITION_KEYS
    ).select(
        JOB_ID,
        (col("first_period") + col("changes")).cast("int").alias("period_no"),
        STATUS,
        "changed_at",
        *extra_columns,
    )

    # Copy each version into the previous period, where the earliest copy determines `valid_to`.
    is_own_period = col("periods_back") == 0
    changed_at = col("changed_at")
    return (
        numbered.withColumn("periods_back", explode(lit([0, 1])))
        .withColumn("period_no", col("period_no") - col("periods_back"))
        .filter(col("period_no") > 0)
        .groupBy(JOB_ID, "period_no")
        .agg(
            F.max(when(is_own_period, col(STATUS))).alias(STATUS),
            F.min(changed_at).alias("valid_from"),
            F.min(when(~is_own_period, changed_at)).alias("valid_to"),
            count_if(is_own_period).alias("versions"),
            *[min_by(name, changed_at).alias(name) for name in extra_columns],
        )
    )


def _count_changes_within_hours(
    change_feed: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate versions and add a running count of status `changes` per posting and hour."""
    changed_at = col("changed_at")
    status = col(STATUS)
    hour_window = Window.partitionBy(*_HOURLY_PARTITION_KEYS).orderBy(changed_at)
    status_changed = (row_number().over(hour_window) > 1) & ~status.eqNullSafe(
        lag(status).over(hour_window)
    )
    return (
        change_feed.filter(col(JOB_ID).isNotNull())
        .groupBy(JOB_ID, changed_at)
        .agg(
            *[
                max_by(name, "change_id").alias(name)
                for name in (STATUS, *extra_columns)
            ]
        )
        .withColumn("hour", unix_date(changed_at.cast("date")) * 24 + hour(changed_at))
        # The later join on hour implies this filter. Applying it here lets both sides share a scan.
        .filter(col("hour").isNotNull())
        .withColumn("differs", status_changed)
        .withColumn("changes", count_if("differs").over(hour_window))
    )


def _compute_hourly_period_offsets(versions: DataFrame) -> DataFrame:
    """Compute the period number of each posting's first version in each hour."""
    hourly_summary = versions.groupBy(*_HOURLY_PARTITION_KEYS).agg(
        min_by(STATUS, "changed_at").alias("opening"),
        max_by(STATUS, "changed_at").alias("closing"),
        F.max("changes").alias("inner_changes"),
    )
    job_window = Window.partitionBy(JOB_ID).orderBy("hour")
    status_unchanged = col("opening").eqNullSafe(lag("closing").over(job_window))
    starts_period = (row_number().over(job_window) == 1) | ~status_unchanged
    changes_in_hour = col("inner_changes")
    return hourly_summary.withColumn(
        "new_periods", starts_period.cast("int") + changes_in_hour
    ).select(
        *_HOURLY_PARTITION_KEYS,
        (F.sum("new_periods").over(job_window) - changes_in_hour).alias("first_period"),
    )
