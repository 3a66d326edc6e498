"""Normalization job: build the job database from raw or cleaned postings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from jobmill.operators.frames import column
from jobmill.operators.normalize import StarSchema, explode_categories, normalize
from jobmill.operators.profiling import build_validation_profile
from jobmill.operators.skew import splittable_join
from jobmill.plans.ingest import open_postings
from jobmill.plans.result import JobResult, write_reports
from jobmill.schema import CATEGORIES, JOB_ID
from jobmill.session import run_concurrently
from jobmill.sources.scratch import ScratchDirectory
from jobmill.sources.star import write_categories, write_jobs, write_links
from jobmill.sources.tables import spread


def run_normalize(
    spark: SparkSession, source: str, output: str, *, id_column: str = JOB_ID
) -> JobResult:
    """Create or replace the star schema tables in `output` from a postings table or CSV.

    The result table lists the written links with their category names and matching job row counts.
    The `validation` report contains the shape and distinct counts of each table.

    Args:
        id_column: The posting id column. It is cast to string and stored as `metadata_jobpostid`.
    """
    postings = open_postings(spark, source, output, [id_column, CATEGORIES])
    star = build_star(
        postings.withColumn(JOB_ID, column(id_column).cast("string")), output
    )
    reports = write_reports(
        spark, {"validation": build_validation_profile(star.tables())}, output
    )
    return JobResult(_resolve_links(star), reports)


def build_star(postings: DataFrame, output: str) -> StarSchema:
    """Write the star schema tables. Categories are parsed once, into a narrow staging table."""
    spark = postings.sparkSession

    def write_category_tables() -> list[DataFrame]:
        with ScratchDirectory(spark, "items") as scratch:
            star = normalize(
                postings, scratch.table(explode_categories(spread(postings)))
            )
            write_links_table = partial(write_links, star.links, output)
            return run_concurrently(
                spark,
                write_links_table,
                partial(write_categories, star.categories, output),
            )

    write_jobs_table = partial(write_jobs, postings.drop(CATEGORIES), output)
    jobs, (links, categories) = run_concurrently(
        spark, write_jobs_table, write_category_tables
    )
    return StarSchema(jobs, links, categories)


def _resolve_links(star: StarSchema) -> DataFrame:
    job_counts = star.jobs.groupBy(col(JOB_ID).alias("job_id")).agg(
        count("*").alias("job_rows")
    )
    return (
        splittable_join(star.links, job_counts, ["job_id"], nulls_match=True)
        .join(star.categories, "category_id")
        .select("job_id", "category_id", "category_name", "list_position", "job_rows")
    )
