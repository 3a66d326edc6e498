"""Incrementally load CSV exports into the job database as they land in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmill.operators.changes import find_new_categories, with_stored_position
from jobmill.operators.normalize import explode_categories, normalize
from jobmill.schema import EXPORT_COLUMNS, LINK_SCHEMA
from jobmill.sources.csv_files import parse_lines, filter_malformed, typed_postings
from jobmill.sources.csv_records import scan_lines
from jobmill.sources.scratch import ScratchDirectory
from jobmill.sources.star import CLUSTER_KEYS, LINKS_BY_CATEGORY, MOVED_LINKS, read_star
from jobmill.sources.storage import require_path
from jobmill.sources.versioned import VersionedTables
from jobmill.streaming.runtime import RunningJob, commit_batches, create_stream_reader


def start_normalizing(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> RunningJob:
    """Load each CSV file under `folder` exactly once into a database readable by `read_star`.

    The returned job reads the links table as its main output.
    """
    lines = scan_lines(
        create_stream_reader(spark, files_per_batch), require_path(spark, folder)
    )

    def read_links() -> DataFrame:
        if not VersionedTables(spark, output).versions:
            return spark.createDataFrame([], LINK_SCHEMA)
        return read_star(spark, output).links

    return RunningJob(commit_batches(lines, output, interval, load_batch), read_links)


def load_batch(store: VersionedTables, lines: DataFrame) -> None:
    """Commit a batch's jobs and quarantined records, along with any new categories and links.

    Existing files are never modified. If a duplicate posting lists an existing link at an earlier
    position, the update goes to the small `moved_links` table, which `read_star` merges on read.
    """
    with ScratchDirectory(store.spark, "batch") as scratch:
        fields = scratch.table(parse_lines(lines, EXPORT_COLUMNS))
        postings = typed_postings(fields)
        exploded_categories = scratch.table(explode_categories(postings))
        star = normalize(postings, exploded_categories)
        tables = star.tables() | {"quarantine": filter_malformed(fields)}
        if store.versions:
            links = scratch.table(
                with_stored_position(star.links, store.read("job_categories"))
            )
            position = col("list_position")
            stored_position = col("stored_position")
            tables["job_categories"] = links.filter(stored_position.isNull()).drop(
                stored_position
            )
            tables[MOVED_LINKS] = links.filter(position < stored_position).drop(
                stored_position
            )
            tables["categories"] = find_new_categories(
                store.read("categories"), exploded_categories
            )
        tables[LINKS_BY_CATEGORY] = tables["job_categories"]
        store.commit(add=tables, cluster_by=CLUSTER_KEYS)
