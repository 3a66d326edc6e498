"""Spark session setup, shared scratch storage and checkpointing utilities."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Clean up this run's unreferenced checkpoints; streaming creates new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ICU case mappings take seconds to initialize in every JVM, and cleaned text is ASCII anyway.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def build_session(
    app_name: str = "jobmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables that all executors can access.

    Clusters must set `spark.checkpoint.dir`. Only a local session falls back to a temporary
    directory, since on a cluster each node would see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="jobmill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def unique_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/jobmill/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value within a `with` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def broadcasts_up_to(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Cap the auto-broadcast join threshold at `max_bytes` within a `with` block."""
    threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY).strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    with setting(spark, _BROADCAST_THRESHOLD_KEY, str(min(threshold_bytes, max_bytes))):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
