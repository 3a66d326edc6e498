"""Running posting counts per sector and status, based on each posting's latest version."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count_distinct, explode

from jobmill.functions.categories import parse_categories
from jobmill.operators.changes import (
    VERSION_COLUMNS,
    get_latest_versions,
    filter_to_key_range,
)
from jobmill.operators.enrich import map_industries
from jobmill.operators.frames import union_by_name
from jobmill.schema import CATEGORIES, JOB_ID, STATUS
from jobmill.session import checkpoint
from jobmill.sources.versioned import VersionedTables
from jobmill.streaming.runtime import RunningJob, commit_batches, get_or_create_snapshot

COUNT_SCHEMA = f"sector string, {STATUS} string, postings bigint"

# Number of batches between log compactions, which drop superseded versions.
COMPACT_EVERY = 1_000


def start_sector_status(
    feed: DataFrame,
    industry_map: DataFrame,
    output: str,
    *,
    interval: str | None = None,
) -> RunningJob:
    """Write updated `counts` after each batch, retracting superseded versions.

    The industry map is snapshotted on the first run, so a version is always retracted from the
    same sectors it was counted in.
    """
    spark = feed.sparkSession
    industry_snapshot = get_or_create_snapshot(
        spark, output, "industry_map", lambda: industry_map
    )

    def read_counts() -> DataFrame:
        store = VersionedTables(spark, output)
        return (
            store.read("counts")
            if store.versions
            else spark.createDataFrame([], COUNT_SCHEMA)
        )

    versions = feed.select(JOB_ID, *VERSION_COLUMNS, STATUS, CATEGORIES)
    commit = partial(apply_batch, industry_map=industry_snapshot)
    return RunningJob(commit_batches(versions, output, interval, commit), read_counts)


def apply_batch(
    store: VersionedTables, batch: DataFrame, industry_map: DataFrame
) -> None:
    """Atomically commit the updated counts and the batch's entries in the `versions` log.

    Only the batch's job ids are recounted. The log is clustered by id, so only their key range is
    read. Batches append to the log, which is periodically compacted to the latest version per id.
    """
    category_names = array_distinct(parse_categories(col(CATEGORIES))["category_name"])
    incoming = checkpoint(
        get_latest_versions(batch).withColumn(CATEGORIES, category_names)
    )
    overwrites = {}
    appends = {"versions": incoming}
    partial_counts = [_sector_counts(incoming, industry_map)]
    if store.versions:
        version_log = store.read("versions")
        existing = checkpoint(
            filter_to_key_range(version_log, incoming, JOB_ID).join(
                incoming, JOB_ID, "left_semi"
            )
        )
        partial_counts = [
            store.read("counts"),
            _sector_counts(get_latest_versions(existing), industry_map, sign=-1),
            _sector_counts(
                get_latest_versions(union_by_name([existing, incoming])), industry_map
            ),
        ]
        if len(store.versions) % COMPACT_EVERY == 0:
            overwrites = {
                "versions": checkpoint(
                    get_latest_versions(union_by_name([version_log, incoming]))
                )
            }
            appends = {}
    counts = (
        union_by_name(partial_counts)
        .groupBy("sector", STATUS)
        .agg(F.sum("postings").alias("postings"))
    )
    store.commit(
        overwrites | {"counts": counts.filter("postings > 0")},
        appends,
        {"versions": [JOB_ID]},
    )


def _sector_counts(
    versions: DataFrame, industry_map: DataFrame, sign: int = 1
) -> DataFrame:
    exploded_categories = versions.select(
        JOB_ID, STATUS, explode(CATEGORIES).alias("category_name")
    )
    return (
        map_industries(exploded_categories, industry_map, "sector")
        .groupBy("sector", STATUS)
        .agg((count_distinct(JOB_ID) * sign).alias("postings"))
    )
