"""Employer profiles, rankings and distinct counts, based on cleaned company names."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    xxhash64,
)

from jobmill.functions.dates import iso_date, iso_month
from jobmill.functions.text import clean_company_name, survives_cleaning
from jobmill.operators.distribution import describe, count_by
from jobmill.operators.market import join_links_to_sectors
from jobmill.operators.normalize import StarSchema
from jobmill.operators.outliers import filter_plausible_salaries
from jobmill.operators.profiling import SKETCH_PRECISION
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import COMPANY_NAME, JOB_ID, ON_BEHALF, POSTING_DATE, SALARY, TITLE


def with_company(postings: DataFrame) -> DataFrame:
    """Add the cleaned `company`, and drop the postings for which it is null or empty."""
    name = col(COMPANY_NAME)
    return postings.filter(survives_cleaning(name)).withColumn(
        "company", clean_company_name(name)
    )


def employer_profiles(
    postings: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Summarize each company's postings, distinct titles, median plausible salary and date range."""
    company_postings = with_company(postings)
    posting_date = iso_date(col(POSTING_DATE))
    # Distinct counts first shuffle by company and value, which limits skew from a dominant agency.
    activity = company_postings.groupBy("company").agg(
        count("*").alias("postings"),
        count_distinct(JOB_ID).alias("distinct_ids"),
        count_distinct(TITLE).alias("distinct_titles"),
        (count_if(ON_BEHALF) / count("*")).alias("on_behalf_share"),
        F.min(posting_date).alias("first_posted"),
        F.max(posting_date).alias("last_posted"),
    )
    salary_stats = describe(
        count_by(filter_plausible_salaries(company_postings, rules), "company", SALARY),
        ["company"],
        SALARY,
    )
    return activity.join(salary_stats, "company", "left").select(
        "company",
        "postings",
        "distinct_ids",
        "distinct_titles",
        col("median").alias("median_salary"),
        "on_behalf_share",
        "first_posted",
        "last_posted",
    )


def top_employers_by_sector(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return each sector's top companies by distinct job ids, with their share of the sector."""
    job_companies = with_company(star.jobs).select(JOB_ID, "company").distinct()
    posting_counts = (
        job_companies.join(_job_sectors(star).distinct(), JOB_ID)
        .groupBy("sector", "company")
        .agg(count("*").alias("postings"))
    )
    sector_totals = posting_counts.groupBy("sector").agg(
        F.sum("postings").alias("sector_postings")
    )
    # Spark applies the rank limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("sector").orderBy(desc("postings"), "company")
    return (
        posting_counts.withColumn("employer_rank", row_number().over(rank_window))
        .filter(col("employer_rank") <= limit)
        .join(sector_totals, "sector")
        .withColumn("sector_share", col("postings") / col("sector_postings"))
        .drop("sector_postings")
    )


def approx_frequent_employers(
    postings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find companies with at least `min_share` of the postings, using one fixed-size sketch.

    The count error is less than `min_share / 10` of all postings, so no company at or above
    `min_share` is missed, and none below `0.8 * min_share` is reported.
    """
    if not 0.000_1 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    tolerance = min_share / 10
    threshold = min_share - tolerance
    # The frequent-items sketch has an error bound of 3.5 / num_counters of the total.
    top_k = math.ceil(1 / (threshold - tolerance))
    num_counters = math.ceil(3.5 / tolerance)
    sketch = call_function(
        "approx_top_k", col("company"), lit(top_k), lit(num_counters)
    )
    return (
        with_company(postings)
        .agg(sketch.alias("leaders"), count("*").alias("total_postings"))
        .select(inline("leaders").alias("company", "approx_postings"), "total_postings")
        .filter(col("approx_postings") >= col("total_postings") * threshold)
    )


def approx_sector_employers(
    star: StarSchema, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate distinct companies per sector and month. A null month marks the all-months rollup."""
    jobs_with_month = with_company(star.jobs).select(
        JOB_ID,
        iso_month(col(POSTING_DATE)).alias("posting_month"),
        xxhash64("company").alias("company_hash"),
    )
    monthly_sketches = (
        jobs_with_month.filter(col("posting_month").isNotNull())
        .join(_job_sectors(star), JOB_ID)
        .groupBy("sector", "posting_month")
        .agg(hll_sketch_agg("company_hash", precision).alias("sketch"))
    )
    keys = ["sector", "posting_month"]
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return monthly_sketches.groupingSets([keys, ["sector"]], *keys).agg(
        estimate.alias("approx_companies")
    )


def _job_sectors(star: StarSchema) -> DataFrame:
    sector_links = join_links_to_sectors(star).filter(col("sector").isNotNull())
    return sector_links.select(col("job_id").alias(JOB_ID), "sector")
