"""Shared streaming utilities: the change feed source, restartable queries and idempotent sinks.

No job sets a watermark, because a version may arrive or be redelivered at any time and must still
be counted exactly once. As a result, state grows with the number of versions, so it is kept on
disk in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from jobmill.schema import FEED_SCHEMA
from jobmill.session import setting
from jobmill.sources.storage import exists, is_file, require_path
from jobmill.sources.versioned import VersionedTables

LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Process a backlog in batches of this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 16 * 1024**3

_CHECKPOINT_DIR = "_progress"


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started streaming job.

    Attributes:
        query: The streaming query, used to monitor or stop the job.
        read: Returns the current contents of the job's main output table.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits batches by file count if given, otherwise by bytes."""
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from a directory of incoming Parquet files or a single file."""
    if is_file(spark, require_path(spark, path)):
        # The file source only accepts directories and globs, so express the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        create_stream_reader(spark, files_per_batch).schema(FEED_SCHEMA).parquet(path)
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `change_id`. State stores one key per version, not full rows.

    Streaming deduplication has no map-side combine. Each task therefore deduplicates within its
    Arrow batches before the shuffle, so that a heavily redelivered version does not overload the
    task that owns its key.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["change_id"].unique(), batch["change_id"])
            )

    return feed.mapInArrow(deduplicate_within_batches, feed.schema).dropDuplicates(
        ["change_id"]
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under `output`.

    Args:
        interval: Trigger interval, such as '1 minute'. If None, the query processes all
            available input and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A streaming query copies the session config when it starts.
    with ExitStack() as stack:
        for key, default in LARGE_STATE_SETTINGS.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, default)))
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/{_CHECKPOINT_DIR}"
        )


def append_to_table(
    stream_df: DataFrame,
    output: str,
    name: str,
    interval: str | None,
    *partition_by: str,
) -> RunningJob:
    """Append to the Parquet table `name`. The sink's metadata log ensures exactly-once output."""
    path = f"{output}/{name}"
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return RunningJob(
        start(stream_df.sparkSession, writer, output, interval),
        _make_table_reader(stream_df, path),
    )


def overwrite_day_partitions(
    stream_df: DataFrame, output: str, name: str, interval: str | None, day_column: str
) -> RunningJob:
    """Update the table `name` by overwriting the `day_column` partitions that each batch changes.

    `stream_df` must emit all rows for a changed day, which makes batch replays idempotent.
    """
    path = f"{output}/{name}"

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        writer = batch.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(day_column).parquet(path)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return RunningJob(
        start(stream_df.sparkSession, writer, output, interval),
        _make_table_reader(stream_df, path),
    )


def commit_batches(
    stream_df: DataFrame,
    output: str,
    interval: str | None,
    commit: Callable[[VersionedTables, DataFrame], None],
) -> StreamingQuery:
    """Call `commit` to store each batch as the version matching its batch id, skipping replays."""
    spark = stream_df.sparkSession
    mismatch_message = f"the tables in {output} do not match its progress log"
    if VersionedTables(spark, output).versions and not exists(
        spark, f"{output}/{_CHECKPOINT_DIR}"
    ):
        raise ValueError(mismatch_message)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = VersionedTables(batch.sparkSession, output)
        next_version = len(store.versions)
        if batch_id == next_version:
            commit(store, batch)
        elif batch_id != next_version - 1:
            raise ValueError(mismatch_message)

    return start(
        spark, stream_df.writeStream.foreachBatch(write_batch), output, interval
    )


def get_or_create_snapshot(
    spark: SparkSession, output: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a lookup table that is computed on the job's first run and reused across restarts."""
    store = VersionedTables(spark, f"{output}/lookups/{name}")
    if not store.versions:
        store.commit({"table": compute()})
    return store.read("table")


def _make_table_reader(stream_df: DataFrame, path: str) -> Callable[[], DataFrame]:
    spark = stream_df.sparkSession

    def read() -> DataFrame:
        if not exists(spark, path):
            return spark.createDataFrame([], stream_df.schema)
        return (
            spark.read.schema(stream_df.schema).parquet(path).select(*stream_df.columns)
        )

    return read
