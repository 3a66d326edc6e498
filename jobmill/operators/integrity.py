"""Referential integrity checks and lookups across the job database tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from jobmill.operators.frames import explode_subsets, union_by_name
from jobmill.operators.membership import filter_bloom_candidates
from jobmill.operators.normalize import StarSchema
from jobmill.operators.skew import splittable_join
from jobmill.schema import INDUSTRY, JOB_ID
from jobmill.taxonomy import UNMAPPED_INDUSTRY


def find_integrity_violations(star: StarSchema) -> DataFrame:
    """Find orphaned rows and null or duplicate keys, with the affected row count for each."""
    parent_count = col("owner_rows")
    link_count = col("link_rows")
    is_null_id = col("job_id").isNull()
    job_violations = explode_subsets(
        _count_rows_per_key(
            star.jobs.select(col(JOB_ID).alias("job_id")), star.links, "job_id"
        ),
        "finding",
        {
            "null_job_id": is_null_id & (parent_count > 0),
            "repeated_job_id": ~is_null_id & (parent_count > 1),
            "job_without_link": ~is_null_id & (link_count == 0),
            "link_without_job": (is_null_id | (parent_count == 0)) & (link_count > 0),
        },
    )
    category_violations = explode_subsets(
        _count_rows_per_key(star.categories, star.links, "category_id"),
        "finding",
        {
            "link_without_category": parent_count == 0,
            "several_names": parent_count > 1,
            "unused_category": link_count == 0,
        },
    )
    row_count = when(col("finding").startswith("link_without"), link_count).otherwise(
        parent_count
    )
    violations = union_by_name([job_violations, category_violations])
    return violations.select(
        "finding", "job_id", "category_id", row_count.alias("row_count")
    )


def compute_industry_coverage(
    links: DataFrame, categories: DataFrame, industry_map: DataFrame
) -> DataFrame:
    """Report each category's link count and industry mapping status: mapped, default or orphan."""
    link_counts = links.groupBy("category_id").agg(count("*").alias("links"))
    has_category = col("category_name").isNotNull()
    industry = col(INDUSTRY)
    mapping_status = (
        when(~has_category, "orphan")
        .when(industry.isNull(), "default")
        .otherwise("mapped")
    )
    return (
        categories.join(industry_map, "category_name", "left")
        .join(link_counts, "category_id", "full")
        .select(
            "category_id",
            "category_name",
            when(has_category, coalesce(industry, lit(UNMAPPED_INDUSTRY))).alias(
                INDUSTRY
            ),
            mapping_status.alias("mapping"),
            coalesce("links", lit(0)).alias("links"),
        )
    )


def look_up_jobs(
    jobs: DataFrame, links: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    """Return the job rows matching `requested_ids`, once per link, or once if they have none."""
    distinct_ids = requested_ids.select(JOB_ID).distinct()
    linked_ids = distinct_ids.join(
        links.withColumnRenamed("job_id", JOB_ID), JOB_ID, "left"
    )
    return splittable_join(jobs.filter(col(JOB_ID).isNotNull()), linked_ids, [JOB_ID])


def look_up_jobs_by_id(star: StarSchema, job_ids: list[str]) -> DataFrame:
    """Look up a short list of ids like `look_up_jobs`, using predicate pushdown on both scans."""
    id_filter = col(JOB_ID).isin(job_ids)
    links = star.links.withColumnRenamed("job_id", JOB_ID).filter(id_filter)
    return star.jobs.filter(id_filter).join(links, JOB_ID, "left")


def look_up_jobs_by_category(star: StarSchema, category_ids: list[int]) -> DataFrame:
    """Left join the given categories' links to their jobs, flagging matches in `job_found`.

    Open the database with `by_category` so the scan skips the links of all other categories.
    """
    links = star.links.filter(col("category_id").isin(category_ids))
    jobs = star.jobs.withColumnRenamed(JOB_ID, "job_id").withColumn(
        "job_found", lit(True)
    )
    joined = splittable_join(
        links, filter_bloom_candidates(jobs, links, ["job_id"]), ["job_id"], "left"
    )
    return joined.fillna(False, ["job_found"])


def _count_rows_per_key(parent_df: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Count rows per key in both tables, using one aggregation instead of a full outer join."""
    is_link = col("is_link")
    tagged_dfs = [
        parent_df.select(key, lit(False).alias("is_link")),
        links.select(key, lit(True).alias("is_link")),
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy(key)
        .agg(
            count_if(~is_link).alias("owner_rows"), count_if(is_link).alias("link_rows")
        )
    )
