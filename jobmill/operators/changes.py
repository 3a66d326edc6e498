"""Upsert new and updated postings into stored tables.

Versions are ordered by `changed_at` and then `change_id`, never by arrival time. Each merge records
the version it applied, so late, out-of-order and duplicate batches are safe to process.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from jobmill.operators.frames import has_columns, select_if_present, union_by_name
from jobmill.operators.normalize import build_distinct_links
from jobmill.operators.skew import splittable_join
from jobmill.schema import JOB_ID

VERSION_COLUMNS = ("changed_at", "change_id")

_LINK_KEY = ["job_id", "category_id"]


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each id. Map-side partial aggregation handles hot keys."""
    payload = struct(*[name for name in feed.columns if name != JOB_ID])
    return (
        feed.filter(col(JOB_ID).isNotNull())
        .groupBy(JOB_ID)
        .agg(max_by(payload, struct(*VERSION_COLUMNS)).alias("_latest"))
        .select(JOB_ID, "_latest.*")
    )


def get_newer_versions(feed: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the feed's latest version of each id, unless `applied` has an equal or newer one."""
    applied_versions = applied.select(
        col(JOB_ID).alias("_id"), struct(*VERSION_COLUMNS).alias("_stamp")
    )
    is_stale = (col(JOB_ID) == col("_id")) & (struct(*VERSION_COLUMNS) <= col("_stamp"))
    return get_latest_versions(feed).join(applied_versions, is_stale, "left_anti")


def batch_by_arrival(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog by arrival time into roughly equal batches, to be committed sequentially."""
    received_at = col("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        feed.agg(
            percentile_approx(received_at, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    bound_checks = (
        received_at > lit(bound).cast("timestamp_ntz") for bound in upper_bounds[:-1]
    )
    batch_index = sum(
        (when(is_later, 1).otherwise(0) for is_later in bound_checks), lit(0)
    )
    return [feed.filter(batch_index == i) for i in range(max(len(upper_bounds), 1))]


def get_versions_without_id(feed: DataFrame) -> DataFrame:
    """Return the distinct versions that cannot be merged because their job id is null."""
    return feed.filter(col(JOB_ID).isNull()).distinct()


def filter_to_key_range(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter stored rows to the batch's key range, enabling data skipping on clustered files."""
    key_col = col(key)
    min_key, max_key, has_null = batch.agg(
        F.min(key), F.max(key), bool_or(key_col.isNull())
    ).first()
    return stored.filter(
        key_col.between(min_key, max_key) | (key_col.isNull() & lit(bool(has_null)))
    )


def job_rows(jobs: DataFrame, versions: DataFrame) -> DataFrame:
    """Project the versions onto the `jobs` schema, followed by `changed_at` and `change_id`."""
    return select_if_present(
        versions, [*jobs.drop(*VERSION_COLUMNS).columns, *VERSION_COLUMNS]
    )


def link_rows(versions: DataFrame) -> DataFrame:
    """Build job-category links with their `change_id`. Expects one version per id."""
    change_ids = versions.select(col(JOB_ID).alias("job_id"), "change_id")
    return build_distinct_links(versions).join(change_ids, "job_id")


def replace_changed_rows(
    stored: DataFrame, changed_ids: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace all stored jobs or links for the changed ids with `job_rows` or `link_rows`, if any.

    Jobs never updated by a feed have a null `change_id`. A link's `origin` is 'stored' for an
    original row and 'feed' for a row from the change feed.
    """
    join_key = JOB_ID
    if not has_columns(stored, JOB_ID):
        join_key = "job_id"
        new_rows = new_rows.drop("change_id").withColumn("origin", lit("feed"))
        if not has_columns(stored, "origin"):
            stored = stored.withColumn("origin", lit("stored"))
    unchanged = splittable_join(
        stored, changed_ids.select(JOB_ID).toDF(join_key), [join_key], "left_anti"
    )
    return union_by_name([unchanged, new_rows])


def find_new_categories(categories: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct (id, name) pairs from `explode_categories` not yet in `categories`."""
    join_keys = ["category_id", "category_name"]
    return items.select(join_keys).distinct().join(categories, join_keys, "left_anti")


def with_stored_position(links: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `stored_position` to a batch of links. It is null for new links."""
    # Filter the stored links first so that a small batch can be joined without shuffling them.
    in_range = filter_to_key_range(stored, links, "job_id")
    matched = splittable_join(in_range, links, _LINK_KEY, "left_semi", nulls_match=True)
    matched = matched.withColumnRenamed("list_position", "stored_position")
    return splittable_join(links, matched, _LINK_KEY, "left", nulls_match=True)


def apply_position_updates(links: DataFrame, updates: DataFrame) -> DataFrame:
    """Set each link's `list_position` to the minimum of its current value and any in `updates`."""
    min_positions = updates.groupBy(*_LINK_KEY).agg(
        F.min("list_position").alias("moved_to")
    )
    joined = splittable_join(links, min_positions, _LINK_KEY, "left", nulls_match=True)
    return joined.select(
        *_LINK_KEY, least("list_position", "moved_to").alias("list_position")
    )
