"""Check that queries with reference SQL match DuckDB on standard, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from jobmill.queries.catalog import get_all_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Types inferred by sampling are data-dependent by design, so that query is tested separately below.
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in (*QUERIES_WITH_SQL, "csv_scan_sampled_types")
]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def run_comparison(input_dir: str, name: str) -> None:
        query = QUERIES[name]
        assert_matches_sql(
            query(spark.newSession(), input_dir), get_reference_sql(query), input_dir
        )

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if item.function is test_query_matches_its_statement:
            tables, name = item.callspec.params["tables"], item.callspec.params["name"]
            futures[tables, name] = pool.submit(
                run_comparison, request.getfixturevalue(tables), name
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_its_statement(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_preserve_schema_on_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    edge_case_df = QUERIES[name](spark, odd_dir)
    empty_input_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert edge_case_df.collect()
    assert len(empty_input_df.collect()) <= len(edge_case_df.collect())


def test_sampled_types_scan_loads_all_records_from_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir
):
    query = QUERIES["csv_scan_sampled_types"]
    edge_case_df = query(spark, odd_dir)
    empty_input_df = query(spark, empty_dir)
    assert edge_case_df.columns == empty_input_df.columns
    assert dict(edge_case_df.dtypes)["metadata_repostcount"] == "float"
    assert (
        len(edge_case_df.collect())
        == QUERIES["ingest_postings_csv"](spark, odd_dir).count()
    )
    assert empty_input_df.collect() == []
