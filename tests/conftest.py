"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from jobmill.session import SETTINGS, build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "jobmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def plain_spark(spark) -> SparkSession:
    """A session with Spark's defaults instead of the library's SQL settings."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(key)
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Dataset of about 13,000 postings, large enough for outlier fences, sketches and models."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset of about 1,300 postings, for tests that run a job several times."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Edge-case tables with nulls, duplicates and boundary values."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Empty tables and a header-only CSV export."""
    header_only = make_edge_case_tables()["posting_csv"][:1]
    return write_data_dir(tmp_path_factory.mktemp("empty"), posting_csv=header_only)
