"""Incremental table updates from change feed batches.

The input tables are never modified. The first batch writes merged copies of them to `output`. Later
batches only append delta rows, which override older rows at read time (merge-on-read), so the cost
of an update is roughly proportional to the batch size. A table is compacted once the changed ids
exceed a threshold share of its rows. All parts are clustered by key. Use `read_star` to read the
result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmill.operators import changes
from jobmill.operators.frames import union_by_name
from jobmill.operators.normalize import StarSchema, explode_categories
from jobmill.operators.profiling import compute_table_shapes
from jobmill.plans.result import JobResult
from jobmill.schema import CATEGORIES, JOB_ID
from jobmill.sources.scratch import ScratchDirectory
from jobmill.sources.star import (
    CHANGED_IDS,
    CLUSTER_KEYS,
    LINKS_BY_CATEGORY,
    changes_table_name,
    read_current_snapshot,
)
from jobmill.sources.versioned import Tables, VersionedTables

# Compact the tables once the ratio of delta versions to base rows exceeds this threshold.
REWRITE_SHARE = 0.25

_CLUSTER_BY = {
    **CLUSTER_KEYS,
    **{changes_table_name(name): keys for name, keys in CLUSTER_KEYS.items()},
    **dict.fromkeys(("applied", CHANGED_IDS), (JOB_ID,)),
}


def run_database_update(
    star: StarSchema, feed: DataFrame, output: str, rewrite_share: float = REWRITE_SHARE
) -> JobResult:
    """Merge a batch into the star schema in one commit, and quarantine versions without an id.

    New (id, name) category pairs are collected from every version, not just the latest, so the
    categories do not depend on batch boundaries.
    """
    store = VersionedTables(feed.sparkSession, output)
    base_tables = {
        "jobs": star.jobs,
        "job_categories": star.links,
        LINKS_BY_CATEGORY: star.links,
    }
    valid_versions = feed.filter(col(JOB_ID).isNotNull())
    with ScratchDirectory(store.spark, "update") as scratch:
        updates = scratch.table(_get_versions_to_apply(store, feed))
        to_replace = _merge_categories(store, star.categories, valid_versions)
        to_append = _build_quarantine_table(store, feed)
        return _commit_batch(
            store, base_tables, updates, to_replace, to_append, rewrite_share
        )


def run_job_upsert(
    jobs: DataFrame, feed: DataFrame, output: str, rewrite_share: float = REWRITE_SHARE
) -> JobResult:
    """Upsert a batch into the `jobs` table, and append versions without an id to `quarantine`."""
    store = VersionedTables(feed.sparkSession, output)
    with ScratchDirectory(store.spark, "update") as scratch:
        updates = scratch.table(_get_versions_to_apply(store, feed.drop(CATEGORIES)))
        return _commit_batch(
            store,
            {"jobs": jobs},
            updates,
            {},
            _build_quarantine_table(store, feed),
            rewrite_share,
        )


def run_link_merge(
    links: DataFrame,
    categories: DataFrame,
    feed: DataFrame,
    output: str,
    rewrite_share: float = REWRITE_SHARE,
) -> JobResult:
    """Merge a batch into `job_categories`, and add any new categories from its latest versions."""
    store = VersionedTables(feed.sparkSession, output)
    with ScratchDirectory(store.spark, "update") as scratch:
        updates = scratch.table(
            _get_versions_to_apply(
                store, feed.select(JOB_ID, *changes.VERSION_COLUMNS, CATEGORIES)
            )
        )
        to_replace = _merge_categories(store, categories, updates)
        return _commit_batch(
            store, {"job_categories": links}, updates, to_replace, {}, rewrite_share
        )


def _get_versions_to_apply(store: VersionedTables, feed: DataFrame) -> DataFrame:
    if not store.versions:
        return changes.get_latest_versions(feed)
    return changes.get_newer_versions(
        feed, changes.filter_to_key_range(store.read("applied"), feed, JOB_ID)
    )


def _merge_categories(
    store: VersionedTables, base_categories: DataFrame, versions: DataFrame
) -> Tables:
    existing = store.read("categories") if store.versions else base_categories
    return {
        "categories": union_by_name(
            [
                existing,
                changes.find_new_categories(existing, explode_categories(versions)),
            ]
        )
    }


def _build_quarantine_table(store: VersionedTables, feed: DataFrame) -> Tables:
    invalid_versions = changes.get_versions_without_id(feed)
    if store.versions:
        quarantined = changes.filter_to_key_range(
            store.read("quarantine"), invalid_versions, "change_id"
        )
        invalid_versions = invalid_versions.join(quarantined, "change_id", "left_anti")
    return {"quarantine": invalid_versions}


def _commit_batch(
    store: VersionedTables,
    base_tables: Tables,
    updates: DataFrame,
    to_replace: Tables,
    to_append: Tables,
    rewrite_share: float,
) -> JobResult:
    """Apply `updates` to `base_tables` and commit. The first table's new snapshot is the result."""
    main_table_name = next(iter(base_tables))
    version_keys = updates.select(JOB_ID, *changes.VERSION_COLUMNS)
    new_rows = {
        name: (
            changes.job_rows(table, updates)
            if name == "jobs"
            else changes.link_rows(updates)
        )
        for name, table in base_tables.items()
    }
    deltas = {CHANGED_IDS: version_keys} | {
        changes_table_name(name): rows for name, rows in new_rows.items()
    }
    # Track applied versions separately, since a version with no categories produces no link rows.
    to_replace = dict(to_replace)
    to_append = {**to_append, "applied": version_keys}

    delta_count = (
        store.read(CHANGED_IDS).count() + updates.count() if store.versions else None
    )
    if (
        delta_count is not None
        and delta_count <= rewrite_share * store.read(main_table_name).count()
    ):
        to_append |= deltas
    else:
        to_replace |= {name: rows.limit(0) for name, rows in deltas.items()}
        for name, rows in new_rows.items():
            snapshot = (
                read_current_snapshot(store, name)
                if store.versions
                else base_tables[name]
            )
            to_replace[name] = changes.replace_changed_rows(
                snapshot, version_keys, rows
            )
    written = store.commit(to_replace, to_append, _CLUSTER_BY)
    return JobResult(
        read_current_snapshot(store, main_table_name),
        {"rows_written": compute_table_shapes(written)},
    )
