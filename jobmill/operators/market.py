"""Job market aggregations for the dashboard: postings by status, sector and required experience.

Sector metrics count job-category links, so a job that lists two categories is counted twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    sort_array,
    try_divide,
)

from jobmill.functions.experience import experience_bin
from jobmill.functions.labels import count_label, share_label, format_with_detail
from jobmill.operators.enrich import coerce_measures, map_industries
from jobmill.operators.frames import share_of_total
from jobmill.operators.normalize import StarSchema
from jobmill.operators.skew import broadcast_if_small
from jobmill.schema import JOB_ID, STATUS, YEARS_EXPERIENCE

# Column prefix -> status value, for the statuses reported in their own columns.
STATUSES = {"open": "Open", "closed": "Closed", "reopen": "Re-open"}


def with_sectors(star: StarSchema, industry_map: DataFrame) -> StarSchema:
    """Add a `sector` column from the industry mapping to categories stored without one."""
    categories = map_industries(star.categories, industry_map, "sector")
    categories = categories.select(*star.categories.columns, "sector")
    return StarSchema(star.jobs, star.links, broadcast_if_small(categories))


def join_links_to_sectors(star: StarSchema) -> DataFrame:
    """Return one row per link and category name, with its sector. Drop unknown categories."""
    return star.links.join(star.categories, "category_id")


def join_star_tables(star: StarSchema) -> DataFrame:
    """Join `join_links_to_sectors` to every matching job row, dropping links without a job."""
    return (
        join_links_to_sectors(star)
        .withColumnRenamed("job_id", JOB_ID)
        .join(star.jobs, JOB_ID)
    )


def status_counts(jobs: DataFrame) -> DataFrame:
    """Return the posting count and share for each raw status value, including null."""
    counts = jobs.groupBy(STATUS).agg(F.count("*").alias("postings"))
    return counts.withColumn("share", col("postings") / jobs.agg(F.count("*")).scalar())


def headline_metrics(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Return a single row of key metrics and their formatted dashboard labels."""
    total = col("total_postings")
    metrics = jobs.agg(
        F.count("*").alias("total_postings"), *_status_count_columns()
    ).select(
        total,
        categories.agg(count_distinct("sector")).scalar().alias("sector_count"),
        categories.agg(F.count("*")).scalar().alias("category_count"),
        *_count_and_share_columns(total),
    )
    status_labels = {
        f"{prefix}_label": format_with_detail(
            count_label(col(f"{prefix}_postings")), share_label(col(f"{prefix}_share"))
        )
        for prefix in STATUSES
    }
    return metrics.withColumns(
        {
            "total_label": count_label(total),
            "sectors_label": format_with_detail(
                col("sector_count"), col("category_count")
            ),
            **status_labels,
        }
    )


def list_categories_by_sector(categories: DataFrame) -> DataFrame:
    """Return each sector's category names as a sorted, comma-separated string."""
    category_list = array_join(sort_array(collect_list("category_name")), ", ")
    return (
        categories.filter(col("sector").isNotNull())
        .groupBy("sector")
        .agg(category_list.alias("category_list"), F.count("*").alias("category_count"))
    )


def sector_counts(star: StarSchema) -> DataFrame:
    """Return each sector's link count and share of all links, largest first."""
    counts = (
        join_links_to_sectors(star)
        .groupBy("sector")
        .agg(F.count("*").alias("postings"))
    )
    return sort_sectors_by_size(
        counts.withColumn("share_of_total", share_of_total("postings"))
    )


def count_by_sector_and_status(star: StarSchema) -> DataFrame:
    """Count the rows and distinct postings of `join_star_tables` per sector and status.

    Both sides are pre-aggregated by job id, so heavily duplicated ids do not explode the join.
    """
    job_counts = star.jobs.groupBy(col(JOB_ID).alias("job_id"), STATUS).agg(
        F.count("*").alias("job_rows")
    )
    link_counts = join_links_to_sectors(star).groupBy("job_id", "sector").count()
    return (
        link_counts.join(job_counts, "job_id")
        .groupBy("sector", STATUS)
        .agg(
            F.sum(col("count") * col("job_rows")).alias("links"),
            F.count("*").alias("distinct_postings"),
        )
    )


def pivot_sector_status_counts(star: StarSchema) -> DataFrame:
    """Pivot the link counts of `count_by_sector_and_status` by status. Missing counts are null."""
    counts_by_sector = count_by_sector_and_status(star).groupBy("sector")
    pivoted = counts_by_sector.pivot(STATUS, list(STATUSES.values())).sum("links")
    return pivoted.toDF("sector", *[f"{prefix}_postings" for prefix in STATUSES])


def build_sector_status_report(star: StarSchema) -> DataFrame:
    """Compute `sector_counts`, `pivot_sector_status_counts` and status shares in one pass.

    A sector's total includes orphan links (no matching job), so its shares may sum to less than 1.
    A sector with only orphan links is omitted, but still counts towards the grand total.
    """
    job_status_counts = star.jobs.groupBy(col(JOB_ID).alias("job_id")).agg(
        *_status_count_columns()
    )
    count_columns = [f"{prefix}_postings" for prefix in STATUSES]
    sectors = (
        join_links_to_sectors(star)
        .join(job_status_counts, "job_id", "left")
        .groupBy("sector")
        .agg(
            F.count("*").alias("postings"),
            F.count(count_columns[0]).alias("links_with_job"),
            *[nullif(F.sum(name), lit(0)).alias(name) for name in count_columns],
        )
        .withColumn("share_of_total", share_of_total("postings"))
        .filter(col("links_with_job") > 0)
    )
    status_metrics = _count_and_share_columns(col("postings"))
    return sectors.select("sector", "share_of_total", "postings", *status_metrics)


def sort_sectors_by_size(sectors: DataFrame) -> DataFrame:
    """Sort sectors for display: by descending posting count, then by name."""
    return sectors.orderBy(desc("postings"), asc_nulls_last("sector"))


def label_sector_report(report: DataFrame) -> DataFrame:
    """Format `build_sector_status_report` output with thousands separators and percentages."""
    labels = {
        name: share_label(col(name)) if "share" in name else count_label(col(name))
        for name in report.columns
        if name != "sector"
    }
    return report.withColumns(labels)


def count_by_experience_years(jobs: DataFrame) -> DataFrame:
    """Count postings by exact years of required experience, and add the experience bin."""
    counts = (
        coerce_measures(jobs)
        .groupBy(YEARS_EXPERIENCE)
        .agg(F.count("*").alias("postings"))
    )
    return counts.select(
        YEARS_EXPERIENCE,
        experience_bin(col(YEARS_EXPERIENCE)).alias("exp_bin"),
        "postings",
    )


def experience_histogram(jobs: DataFrame) -> DataFrame:
    """Count postings per five-year bin. `bin_sequence` orders the nine bins by minimum years."""
    bins = count_by_experience_years(jobs).groupBy("exp_bin")
    bin_counts = bins.agg(
        F.sum("postings").alias("postings"), F.min(YEARS_EXPERIENCE).alias("min_years")
    )
    row_number = F.row_number().over(Window.orderBy(asc_nulls_last("min_years")))
    return bin_counts.withColumn("bin_sequence", row_number - 1)


def _status_count_columns() -> list[Column]:
    return [
        count_if(col(STATUS) == status).alias(f"{prefix}_postings")
        for prefix, status in STATUSES.items()
    ]


def _count_and_share_columns(total: Column) -> list[Column]:
    columns = []
    for prefix in STATUSES:
        count = col(f"{prefix}_postings")
        columns += [count, try_divide(count, total).alias(f"{prefix}_share")]
    return columns
