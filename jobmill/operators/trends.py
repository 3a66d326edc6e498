"""Posting and salary trends. Values that are not valid yyyy-MM-dd dates are treated as null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    lead,
    least,
    posexplode,
    sequence,
    sort_array,
    upper,
    when,
)

from jobmill.functions.dates import iso_date, iso_month, month_number
from jobmill.functions.text import clean_text, survives_cleaning
from jobmill.operators.distribution import describe, count_by, weighted_count
from jobmill.operators.employers import with_company
from jobmill.operators.frames import share_of_total
from jobmill.operators.outliers import filter_plausible_salaries, count_jobs_by_salary
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import (
    EXPIRY_DATE,
    INDUSTRY,
    JOB_ID,
    EXPERIENCE_LEVEL,
    POSTING_DATE,
    SALARY,
    TITLE,
)


def posting_month() -> Column:
    """Return the latest posting date truncated to the month, aliased as `posting_month`."""
    return iso_month(col(POSTING_DATE)).alias("posting_month")


def count_monthly_postings_by_level(jobs: DataFrame) -> DataFrame:
    """Count postings by month and experience level, with each level's share of the month.

    Postings with a null month form their own group.
    """
    counts = jobs.groupBy(posting_month(), EXPERIENCE_LEVEL).agg(
        count("*").alias("postings")
    )
    return counts.withColumn(
        "share_of_month", share_of_total("postings", "posting_month")
    )


def industry_salary_trend(
    enriched: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Compute the median of plausible salaries by industry and month.

    Includes the month-over-month and year-over-year ratios of the median.
    """
    month = col("posting_month")
    median = col("median")
    counts = count_jobs_by_salary(
        filter_plausible_salaries(enriched, rules), INDUSTRY, posting_month()
    )
    month_window = Window.partitionBy(INDUSTRY).orderBy("month_number")

    def compute_growth_ratio(lag_months: int) -> Column:
        return median / F.max(median).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    return (
        describe(counts.filter(month.isNotNull()), [INDUSTRY, "posting_month"], SALARY)
        .withColumn("month_number", month_number(month))
        .select(
            INDUSTRY,
            month,
            col("row_count").alias("postings"),
            median.alias("median_salary"),
            compute_growth_ratio(1).alias("month_ratio"),
            compute_growth_ratio(12).alias("year_ratio"),
        )
    )


def daily_live_postings(postings: DataFrame) -> DataFrame:
    """Count started, expired and live postings per day, from the first to the last start date.

    An id is live from its earliest posting date to its latest expiry date. The live count is a
    running sum of starts and expiries, which avoids exploding each posting into daily rows. The
    windows process at most one row per calendar day.
    """
    start_date = iso_date(col(POSTING_DATE))
    expiry_date = iso_date(col(EXPIRY_DATE))
    event = col("event")
    started = col("started")
    expired = col("expired")
    daily_events = (
        postings.filter(col(JOB_ID).isNotNull() & (start_date <= expiry_date))
        .groupBy(JOB_ID)
        .agg(F.min(start_date).alias("start"), F.max(expiry_date).alias("expiry"))
        .unpivot([], ["start", "expiry"], "event", "day")
        .groupBy("day")
        .agg(
            count_if(event == "start").alias("started"),
            count_if(event == "expiry").alias("expired"),
        )
    )

    day = col("day")
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_start = F.max(when(started > 0, day)).over(unbounded_window)
    intervals = daily_events.withColumns(
        {
            "carried_over": F.sum(started - expired).over(day_window),
            "quiet_until": least(date_sub(lead(day).over(day_window), 1), last_start),
        }
    ).filter(day <= col("quiet_until"))

    is_event_day = col("calendar_day") == day
    expired_on_day = when(is_event_day, expired).otherwise(0)
    return intervals.withColumn(
        "calendar_day", explode(sequence(day, "quiet_until"))
    ).select(
        "calendar_day",
        when(is_event_day, started).otherwise(0).alias("started"),
        expired_on_day.alias("expired"),
        (col("carried_over") + expired_on_day).alias("live"),
    )


def readvertised_runs(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find runs of postings with the same company and title that span at least two distinct ids.

    To keep window partitions small, postings are pre-aggregated by posting date and the previous
    posting date of the same id. Those two dates determine whether an id is new to its run.
    """
    vacancy_keys = ["company", "job_title"]
    day = col("day")
    previous_day = col("seen_before")
    posting_days = (
        with_company(postings)
        .filter(col(JOB_ID).isNotNull() & survives_cleaning(col(TITLE)))
        .groupBy("company", upper(clean_text(col(TITLE))).alias("job_title"), JOB_ID)
        .agg(sort_array(collect_set(iso_date(col(POSTING_DATE)))).alias("days"))
        .select(*vacancy_keys, "days", posexplode("days").alias("place", "day"))
        .withColumn("seen_before", get("days", col("place") - 1))
    )

    vacancy_window = Window.partitionBy(*vacancy_keys).orderBy(day)
    within_max_gap = datediff(day, lag(day).over(vacancy_window)) <= max_gap_days
    is_new_to_run = previous_day.isNull() | (previous_day < col("first_posted"))
    return (
        count_by(posting_days, *vacancy_keys, day, previous_day)
        .withColumn("run_start", when(within_max_gap, None).otherwise(day))
        .withColumn("first_posted", F.max("run_start").over(vacancy_window))
        .groupBy(*vacancy_keys, "first_posted")
        .agg(
            F.max(day).alias("last_posted"),
            weighted_count(is_new_to_run).alias("postings"),
        )
        .filter(col("postings") > 1)
    )
