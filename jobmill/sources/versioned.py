"""Versioned tables with immutable files, where each update commits a new numbered version."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from jobmill.session import run_concurrently
from jobmill.sources.storage import last_child_name, read_marker, write_marker
from jobmill.sources.tables import cluster_by_range, write_table

Tables = Mapping[str, DataFrame]


class VersionedTables:
    """A single-writer table store, with each table stored as parts in `<table>/version=<n>/`.

    A version is committed only once its marker in `_commits/` exists. The marker is written last
    and lists the parts of every table, so commits are atomic across tables and an interrupted run
    is safe to retry. Parts that are no longer referenced are retained.

    Appended parts use size-tiered compaction: two parts that cover the same number of appends are
    merged. After n appends a table has at most log2(n) + 2 parts, and no row has been written more
    than log2(n) + 1 times. The base part from the last overwrite is never compacted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        last_version = int(last_child_name(spark, f"{folder}/_commits") or -1)
        # The last marker may be incomplete if a run was killed while writing it.
        for version in count(last_version, -1):
            self._parts = (
                read_marker(spark, self._marker(version)) if version >= 0 else {}
            )
            if self._parts is not None:
                break
        self.versions = range(version + 1)

    def commit(
        self,
        replace: Tables | None = None,
        add: Tables | None = None,
        cluster_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Commit the next version and return its new parts. Unlisted tables are unchanged.

        Args:
            replace: Tables to overwrite, with their new contents.
            add: Rows to append to other tables.
            cluster_by: Optional per-table keys, passed to `cluster_by_range` for each new part.
        """
        version = len(self.versions)
        manifest = dict(self._parts)
        pending = dict(replace or {})
        manifest |= {
            name: [{"version": version, "additions": None}] for name in pending
        }
        for name, part_df in (add or {}).items():
            retained_parts = list(manifest.get(name, []))
            num_appends = 1
            while retained_parts and retained_parts[-1]["additions"] == num_appends:
                part_df = part_df.unionByName(self._read(name, [retained_parts.pop()]))
                num_appends = 2 * num_appends
            manifest[name], pending[name] = [
                *retained_parts,
                {"version": version, "additions": num_appends},
            ], part_df

        for name in pending.keys() & (cluster_by or {}):
            pending[name] = cluster_by_range(pending[name], *cluster_by[name])
        writes = [
            partial(write_table, pending[name], self._path(name, version))
            for name in pending
        ]
        written_parts = dict(
            zip(pending, run_concurrently(self.spark, *writes), strict=True)
        )
        write_marker(self.spark, self._marker(version), manifest)
        self.versions, self._parts = range(version + 1), manifest
        return written_parts

    def has(self, table: str) -> bool:
        """Return whether the table has ever been committed."""
        return table in self._parts

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest version."""
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table} has been committed to {self.folder}"
            )
        return self._read(table, self._parts[table])

    def _read(self, table: str, parts: Sequence[Mapping]) -> DataFrame:
        return self.spark.read.parquet(
            *[self._path(table, part["version"]) for part in parts]
        )

    def _path(self, table: str, version: int) -> str:
        return f"{self.folder}/{table}/version={version}"

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010}"
