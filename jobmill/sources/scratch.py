"""Intermediate tables on shared storage that truncate lineage and survive executor loss.

Unlike a checkpoint, a table is compressed, supports column pruning, and gives Spark accurate size
statistics for broadcast join decisions.
"""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from jobmill.session import setting, unique_work_dir
from jobmill.sources.storage import resolve_hadoop_path

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize `frame` as a new table that is retained for later reads."""
    return _write(frame, unique_work_dir(frame.sparkSession, label))


class ScratchDirectory:
    """A temporary directory for one run's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = unique_work_dir(spark, label)
        self._numbers = count()

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` and return a DataFrame backed by the written files."""
        return _write(frame, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)


def _write(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    # This job's shuffle files are never reused, so clean them up without waiting for GC.
    with setting(spark, _RELEASE_SHUFFLES, "true"):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
