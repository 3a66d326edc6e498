"""Tests for building, storing and querying the job database."""

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from jobmill.operators.frames import MissingColumnsError
from jobmill.operators.integrity import look_up_jobs_by_id
from jobmill.plans.cleaning import run_cleaning, tier_path
from jobmill.plans.dashboard import run_dashboard, run_sql
from jobmill.plans.normalize import run_normalize
from jobmill.queries.database_steps import keyed_layout
from jobmill.sources.star import LINKS_BY_CATEGORY, read_star, write_star
from jobmill.sources.tables import cluster_by_range, load, write_table, write_tables
from tests.support import (
    TINY_PARTITIONS,
    assert_same_rows,
    categories_json,
    make_df,
    physical_plan,
    posting,
    collect_sorted_rows,
    settings,
    write_rows,
)

POSTINGS = [
    posting(
        "a", categories=categories_json((9, "Legal"), (2, "Insurance"), (9, "Legal"))
    ),
    posting("b", categories=categories_json((3, "F&B")), status_jobstatus="Closed"),
    posting("c", categories=categories_json((4, "Never heard of"))),
    posting("d", categories="not a list"),
]
LINKS = [("a", 2, 1), ("a", 9, 0), ("b", 3, 0), ("c", 4, 0)]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("database")
    for postings in ([posting("replaced")], POSTINGS):
        source = write_rows(base_dir / "raw.parquet", postings, "postings_raw")
        run_normalize(spark, source, str(base_dir / "out"))
    return str(base_dir / "out")


def test_normalize_overwrites_and_validates_tables(spark, database):
    star = read_star(spark, database)
    assert star.jobs.count() == 4 and "categories" not in star.jobs.columns
    assert (
        collect_sorted_rows(star.links)
        == collect_sorted_rows(load(spark, database, LINKS_BY_CATEGORY))
        == LINKS
    )
    cell_counts_df = load(spark, f"{database}/reports", "validation").select(
        "table_name", "cell_count"
    )
    assert dict(cell_counts_df.collect()) == {
        "jobs": 72,
        "job_categories": 12,
        "categories": 8,
    }


def test_normalize_accepts_cleaned_tier_csv(spark, tmp_path):
    source = write_rows(tmp_path / "raw.parquet", POSTINGS, "postings_raw")
    run_cleaning(spark, source, str(tmp_path / "tiers"), profile=False)
    run_normalize(spark, tier_path(str(tmp_path / "tiers"), "C"), str(tmp_path / "out"))
    assert collect_sorted_rows(read_star(spark, str(tmp_path / "out")).links) == LINKS


def test_normalize_accepts_custom_id_column(spark, tmp_path):
    source = str(tmp_path / "raw.parquet")
    schema = "`Ad.No` int, categories string"
    make_df(spark, [(7, categories_json((9, "Legal")))], schema).write.parquet(source)
    links_df = run_normalize(
        spark, source, str(tmp_path / "out"), id_column="Ad.No"
    ).table
    assert collect_sorted_rows(links_df) == [("7", 9, "Legal", 0, 1)]


def test_normalize_raises_on_missing_input_or_categories(spark, tmp_path):
    source = str(tmp_path / "jobs.parquet")
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        run_normalize(spark, source, output_dir)
    make_df(spark, POSTINGS, "jobs").write.parquet(source)
    with pytest.raises(MissingColumnsError, match="categories"):
        run_normalize(spark, source, output_dir)
    with pytest.raises(FileNotFoundError, match="job_categories"):
        read_star(spark, str(tmp_path))


def test_dashboard_counts_links_by_built_in_industry(spark, database, tmp_path):
    result = run_dashboard(spark, database, str(tmp_path))
    assert [tuple(row) for row in result.table.collect()] == [
        ("Business & Professional Services", 0.5, 2, 2, 1.0, None, None, None, None),
        ("Hospitality & Services", 0.25, 1, None, None, 1, 1.0, None, None),
        ("Other / Miscellaneous", 0.25, 1, 1, 1.0, None, None, None, None),
    ]
    metrics = result.reports["headline_metrics"].first()
    assert metrics[-5:] == ("4", "3 (4)", "3 (75.00%)", "1 (25.00%)", "0 (0.00%)")
    assert (
        collect_sorted_rows(result.reports["sector_categories"])[0][1]
        == "Insurance, Legal"
    )


def test_sql_resolves_stored_names_and_dashboard_aliases(spark, database):
    stored_sql = """SELECT title, category_name FROM jobs
        JOIN job_categories ON job_id = metadata_jobpostid JOIN categories USING (category_id)"""
    dashboard_sql = """SELECT j.Title, c.Cat_Name FROM JobCategories jc
        JOIN Categories c ON jc.Cat_ID = c.Cat_ID JOIN Jobs j USING (metadata_jobPostId)"""
    results = [
        collect_sorted_rows(run_sql(spark, database, query))
        for query in (stored_sql, dashboard_sql)
    ]
    assert results[0] == results[1] and len(results[0]) == 4


def test_lookup_by_id_pushes_down_filter_to_both_scans(spark, database):
    matched_df = look_up_jobs_by_id(read_star(spark, database), ["a", "d", "absent"])
    plan = physical_plan(matched_df)
    assert "In(metadata_jobpostid" in plan and "In(job_id" in plan
    pairs_df = matched_df.select("metadata_jobpostid", "category_id")
    assert collect_sorted_rows(pairs_df) == [("d", None), ("a", 2), ("a", 9)]


def test_cluster_by_range_sorts_files_and_splits_hot_key(spark, tmp_path):
    key = when(col("id") % 3 == 0, 0).otherwise(xxhash64("id"))
    skewed_df = spark.range(24_000, numPartitions=16).select(key.alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_table(cluster_by_range(skewed_df, "key"), str(tmp_path))
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(tmp_path.glob("*.parquet"))
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert max(map(len, keys_per_file)) < 24_000 / 4


def test_bucketed_tables_join_without_a_shuffle(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in physical_plan(keyed_layout(spark, small_dir))


def test_hot_join_key_bypasses_buckets_and_spreads_across_tasks(spark, tmp_path):
    ids_df = spark.range(90_000, numPartitions=16)
    job_id_expr = "if(id % 3 = 0, '7', string(id)) metadata_jobpostid"
    tables = {
        "jobs": ids_df.selectExpr(job_id_expr, "md5(string(id)) status_jobstatus"),
        "job_categories": ids_df.selectExpr("string(id) job_id", "1L category_id"),
        "categories": make_df(spark, [], "categories"),
    }
    write_tables(spark, tables, str(tmp_path))
    with settings(spark, TINY_PARTITIONS):
        joined_df = keyed_layout(spark, str(tmp_path), buckets=12)
        rows = joined_df.select(spark_partition_id(), "status_jobstatus").collect()
    partition_sizes = Counter(partition_id for partition_id, _ in rows)
    assert partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 15_000


def test_star_schema_round_trip_preserves_rows_and_types(spark, odd_dir, tmp_path):
    original = read_star(spark, odd_dir)
    write_star(original, str(tmp_path))
    for by_category in (False, True):
        reloaded = read_star(spark, str(tmp_path), by_category=by_category)
        for name, df in reloaded.tables().items():
            assert df.dtypes == original.tables()[name].dtypes
            assert_same_rows(df, original.tables()[name])
