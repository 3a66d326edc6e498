"""File listing and marker file utilities for any file system that Spark can access."""

import json
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches a file or directory."""
    return len(_glob_status(spark, path)) > 0


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path if it exists, and raise `FileNotFoundError` if not."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def require_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return the path if it is missing, empty or prior Spark output; else raise `FileExistsError`.

    Overwriting clears the directory first, so this guards against data loss from a mistyped path.
    """
    has_content = is_file(spark, path) or exists(spark, f"{path}/*")
    if has_content and not exists(spark, f"{path}/{{_SUCCESS,_temporary,part-*,*=*}}"):
        raise FileExistsError(
            f"{path} is not the output of an earlier run; not replacing it"
        )
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def input_file_sizes(frame: DataFrame, max_files: int) -> list[int] | None:
    """Return each input file's size in bytes, or None if there are more than `max_files`."""
    files = frame._jdf.inputFiles()
    if len(files) > max_files:
        return None
    resolved_paths = (
        resolve_hadoop_path(frame.sparkSession, unquote(file)) for file in files
    )
    return [
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    ]


def last_child_name(spark: SparkSession, folder: str) -> str | None:
    """Return the entry name that sorts last in `folder`, or None if it is empty or missing."""
    sorted_statuses = _glob_status(spark, f"{folder}/*")
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first file name found at or below the path, skipping markers and checksums."""
    file_system, _ = resolve_hadoop_path(spark, path)
    for status in _glob_status(spark, path):
        files = file_system.listFiles(status.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def fingerprint_files(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return the data file count under a path and a hash of the paths, sizes and timestamps.

    Spark lists the files without reading their contents.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(require_path(spark, path))
    hashes = [
        xxhash64(lit(seed), "path", "length", "modificationTime") for seed in (1, 2)
    ]
    return tuple(files.agg(count("*"), *map(bit_xor, hashes)).first())


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Create or replace a small JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Return a marker file's parsed JSON, or None if it is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> Any:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []
