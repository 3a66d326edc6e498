"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmill.schema import EXPORT_COLUMNS, FEED_SCHEMA, LINK_SCHEMA, POSTING_SCHEMA

NAN = float("nan")

SCHEMAS = {
    "postings_raw": POSTING_SCHEMA,
    "posting_csv": "record_id bigint, file_name string, record_no int, record_text string",
    "posting_denylist": "metadata_jobpostid string, remark string",
    "posting_feed": FEED_SCHEMA,
    "jobs": StructType(
        [field for field in POSTING_SCHEMA if field.name != "categories"]
    ),
    "job_categories": LINK_SCHEMA,
    "categories": "category_id bigint, category_name string, sector string",
    "industry_map": "category_name string, industry string",
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def categories_json(*pairs: tuple[object, object]) -> str:
    """Serialize (id, name) pairs as a JSON array for the `categories` column."""
    return json.dumps(
        [{"id": category_id, "category": name} for category_id, name in pairs]
    )


def posting(job_id: str | None = "J1", **changes: object) -> dict:
    """Build a posting that passes every cleaning rule by default; `changes` overrides fields."""
    defaults = {
        "metadata_jobpostid": job_id,
        "categories": categories_json((1, "Software")),
        "employmenttypes": "Permanent",
        "metadata_expirydate": "2024-01-31",
        "metadata_newpostingdate": "2024-01-01",
        "minimumyearsexperience": 3,
        "postedcompany_name": "Example Works",
        "salary_maximum": 6000.0,
        "salary_minimum": 4000.0,
        "status_jobstatus": "Open",
        "title": "Data Engineer",
        "average_salary": 5000.0,
    }
    return {**dict.fromkeys(POSTING_SCHEMA.names), **defaults, **changes}


def version(
    change_id: int, job_id: str | None, changed_at: str, **changes: object
) -> dict:
    """Build a change feed row with no arrival delay by default; `changes` overrides fields."""
    event_time = datetime.fromisoformat(changed_at)
    metadata = {
        "change_id": change_id,
        "changed_at": event_time,
        "received_at": event_time,
    }
    return {**metadata, **posting(job_id, **changes)}


def make_arrow_table(
    rows: Iterable[dict | Sequence], schema: StructType | str
) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` may also be a table name in `SCHEMAS`."""
    schema = SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema))


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"place int, value {data_type}").repartition(
        2
    )
    return [
        result for _, result in sorted(df.select("place", function(df.value)).collect())
    ]


def postings_to_csv(postings: Iterable[dict], *extra_records: str) -> str:
    """Serialize postings in the CSV export format."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, EXPORT_COLUMNS, lineterminator="\n")
    writer.writeheader()
    writer.writerows(postings)
    return buffer.getvalue() + "".join(f"{record}\n" for record in extra_records)


def write_rows(path: Path, rows: Iterable, table_name: str) -> str:
    """Write rows as one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_data_dir(data_dir: Path, **tables: Iterable) -> str:
    """Write every table to `data_dir`. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it shows the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each action in the block. The list is populated on exit."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        recent = map(executions.apply, range(executions.size())[-200:])
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in recent
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    plans = []
    explain_conf = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, explain_conf):
        yield plans
    new_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]
    plans += [plan.partition("Initial Plan")[0] for plan in new_plans]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
            if key in original_conf:
                spark.conf.set(key, original_conf[key])


def file_names(directory: Path) -> set[str]:
    """List relative file paths recursively.

    Spark generates new file names on each write, so comparing listings detects rewrites.
    """
    return {
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    }


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value) if value is not None else ""
        for value in row
        if type(value) is not float
    ]
    floats = [
        (math.isnan(x), float(f"{x:.9g}") if x == x else 0)
        for x in row
        if type(x) is float
    ]
    return [value is not None for value in row], non_floats, floats


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
