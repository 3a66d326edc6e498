"""Read and write the job star schema, and register its SQL views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmill.operators.changes import (
    apply_position_updates,
    get_latest_versions,
    replace_changed_rows,
)
from jobmill.operators.frames import require_columns
from jobmill.operators.normalize import StarSchema
from jobmill.schema import JOB_ID
from jobmill.session import run_concurrently
from jobmill.sources.storage import exists
from jobmill.sources.tables import cluster_by_range, load, table_path, write_table
from jobmill.sources.versioned import VersionedTables

LINKS_BY_CATEGORY = "job_categories_by_category"
MOVED_LINKS = "moved_links"
CHANGED_IDS = "changed_ids"

CLUSTER_KEYS = {
    "jobs": (JOB_ID,),
    "job_categories": ("job_id", "category_id"),
    LINKS_BY_CATEGORY: ("category_id",),
}


def read_star(
    spark: SparkSession, folder: str, *, by_category: bool = False
) -> StarSchema:
    """Read the star schema written by a full load, an incremental update or a stream.

    Raises if a table or any of its key columns is missing.

    Args:
        by_category: Read the copy of the links that is clustered by category, if it exists.
    """
    store = VersionedTables(spark, folder)
    use_category_copy = by_category and (
        store.has(LINKS_BY_CATEGORY)
        or exists(spark, table_path(folder, LINKS_BY_CATEGORY))
    )
    links_table = LINKS_BY_CATEGORY if use_category_copy else "job_categories"
    if store.versions:
        return StarSchema(
            read_current_snapshot(store, "jobs"),
            read_current_snapshot(store, links_table),
            store.read("categories"),
        )

    def load_and_validate(name: str, *key_columns: str) -> DataFrame:
        return require_columns(load(spark, folder, name), key_columns, f"table {name}")

    return StarSchema(
        jobs=load_and_validate("jobs", JOB_ID),
        links=load_and_validate(links_table, "job_id", "category_id"),
        categories=load_and_validate("categories", "category_id", "category_name"),
    )


def changes_table_name(table: str) -> str:
    """Return the name of the table that stores incremental changes to `table`."""
    return f"changed_{table}"


def read_current_snapshot(store: VersionedTables, table: str) -> DataFrame:
    """Read a versioned jobs or links table, merging in changes from later batches."""
    base_df = store.read(table)
    if table != "jobs" and store.has(MOVED_LINKS):
        return apply_position_updates(base_df, store.read(MOVED_LINKS))
    if not store.has(CHANGED_IDS) or store.read(CHANGED_IDS).isEmpty():
        return base_df
    change_log = store.read(CHANGED_IDS)
    latest_changes = store.read(changes_table_name(table)).join(
        get_latest_versions(change_log), "change_id", "left_semi"
    )
    return replace_changed_rows(base_df, change_log, latest_changes)


def write_jobs(jobs: DataFrame, folder: str) -> DataFrame:
    """Create or replace the jobs table, clustered by job id."""
    return write_table(cluster_by_range(jobs, JOB_ID), table_path(folder, "jobs"))


def write_links(links: DataFrame, folder: str) -> DataFrame:
    """Create or replace the links, clustered by job id, and a copy clustered by category id."""
    links_by_job = cluster_by_range(links, "job_id", "category_id")
    written_links = write_table(links_by_job, table_path(folder, "job_categories"))
    write_table(
        cluster_by_range(written_links, "category_id"),
        table_path(folder, LINKS_BY_CATEGORY),
    )
    return written_links


def write_categories(categories: DataFrame, folder: str) -> DataFrame:
    """Create or replace the categories table."""
    sorted_categories = categories.sortWithinPartitions("category_id", "category_name")
    return write_table(sorted_categories, table_path(folder, "categories"))


def write_star(star: StarSchema, folder: str) -> StarSchema:
    """Create or replace the three tables and return a star schema backed by the written files."""
    writes = [
        partial(write_jobs, star.jobs, folder),
        partial(write_links, star.links, folder),
        partial(write_categories, star.categories, folder),
    ]
    return StarSchema(*run_concurrently(star.jobs.sparkSession, *writes))


def dashboard_links(star: StarSchema) -> DataFrame:
    """Return the links with the column names the dashboard expects."""
    return star.links.select("job_id", "category_id").toDF(JOB_ID, "cat_id")


def register_views(star: StarSchema) -> None:
    """Register the tables as temp views under both their own names and the dashboard's.

    The dashboard queries Jobs, Categories(Cat_ID, Cat_Name, Sector) and
    JobCategories(metadata_jobPostId, Cat_ID). SQL identifiers are case-insensitive, so a single
    categories view exposes both sets of columns.
    """
    dashboard_aliases = {"cat_id": col("category_id"), "cat_name": col("category_name")}
    star.jobs.createOrReplaceTempView("jobs")
    star.categories.withColumns(dashboard_aliases).createOrReplaceTempView("categories")
    star.links.createOrReplaceTempView("job_categories")
    dashboard_links(star).createOrReplaceTempView("jobcategories")
