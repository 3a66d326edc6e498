"""Tests for query plan scalability: pushdown, skew handling and no row-wise Python UDFs."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, when, xxhash64

from jobmill.operators import audits, cleaning, enrich, market
from jobmill.operators.membership import filter_bloom_candidates
from jobmill.operators.normalize import StarSchema
from jobmill.operators.skew import (
    broadcast_if_small,
    with_global_row_number,
    splittable_join,
)
from jobmill.plans.cleaning import CHECKED_CANDIDATES_TABLE, run_cleaning
from jobmill.plans.normalize import run_normalize
from jobmill.queries.catalog import get_all_queries
from jobmill.schema import JOB_ID, YEARS_EXPERIENCE
from jobmill.sources.star import read_star
from jobmill.sources.tables import load, spread, table_path, write_table
from tests.support import (
    NO_BROADCASTS,
    TINY_PARTITIONS,
    assert_same_rows,
    executed_plans,
    make_df,
    physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize("hot_id", ["7", None])
def test_enrichment_uses_skew_join_for_hot_job_id(spark, hot_id):
    row_id = col("id")
    jobs = spark.range(60_000, numPartitions=16).select(
        when(row_id % 3 == 0, hot_id).otherwise(row_id.cast("string")).alias(JOB_ID),
        xxhash64(row_id).alias(YEARS_EXPERIENCE),
    )
    links = spark.range(60_000).selectExpr(
        "string(id) job_id", "1L category_id", "0 list_position"
    )
    star = StarSchema(jobs, links, make_df(spark, [(1, "Hotels", None)], "categories"))
    with settings(spark, TINY_PARTITIONS):
        enriched_df = enrich.enrich_jobs(
            star, make_df(spark, [("Hotels", "Guests")], "industry_map")
        )
        assert len(enriched_df.collect()) == 60_000
    assert "skew=true" in physical_plan(enriched_df)


def test_null_join_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, [("a",), (None,)], "key string")
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, found int")
    assert collect_sorted_rows(splittable_join(df, lookup_df, ["key"], "left")) == [
        (None, None),
        ("a", 1),
    ]
    assert collect_sorted_rows(
        splittable_join(df, lookup_df, ["key"], "left_anti")
    ) == [(None,)]
    matched_df = splittable_join(df, lookup_df, ["key"], nulls_match=True)
    assert collect_sorted_rows(matched_df) == [(None, 2), ("a", 1)]


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(20_000).select(md5(col("id").cast("string")).alias("value"))
    with settings(spark, TINY_PARTITIONS):
        numbered_rows = sorted(
            with_global_row_number(df, [col("value")], "place").collect()
        )
    assert [row.place for row in numbered_rows] == list(range(1, 20_001))


def test_lookup_is_broadcast_only_within_size_limits(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    with settings(spark, NO_BROADCASTS):
        assert "Broadcast" in physical_plan(
            df.join(broadcast_if_small(lookup_df, 10), "id")
        )
        assert "Broadcast" not in physical_plan(
            df.join(broadcast_if_small(lookup_df, 9), "id")
        )
        oversized_df = broadcast_if_small(
            lookup_df.withColumn("text", lit("x" * 100)), max_bytes=999
        )
        assert "Broadcast" not in physical_plan(df.join(oversized_df, "id"))


def test_repartitions_only_tables_with_too_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100_000).select(md5(col("id").cast("string")).alias("value"))
    single_file_df = write_table(df.repartition(1), str(tmp_path / "one file"))
    multi_file_df = write_table(df.repartition(parallelism), str(tmp_path / "many"))
    assert ("Exchange" in physical_plan(spread(single_file_df))) == (parallelism > 2)
    assert spread(multi_file_df) is multi_file_df


def test_single_file_with_many_row_groups_is_not_repartitioned(spark, tmp_path):
    path = str(tmp_path / "table.parquet")
    row_count = 2**19 * spark.sparkContext.defaultParallelism
    values = np.random.default_rng(0).random(row_count)
    pq.write_table(pa.table({"value": values}), path, row_group_size=100_000)
    df = spark.read.parquet(path)
    assert spread(df) is df


def test_cleaning_pushes_down_cheap_filters_and_cleans_text_once(spark, small_dir):
    tables = load(spark, small_dir, "postings_raw"), load(
        spark, small_dir, "posting_denylist"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(cleaning.clean_postings(*tables))
    assert (
        "In(employmenttypes" in plan
        and "LessThanOrEqual(average_salary,400000.0)" in plan
    )
    assert plan.count("regexp_replace(replace(title") == 1


def test_sector_report_scans_each_table_once_and_prunes_columns(spark, small_dir):
    plan = physical_plan(market.build_sector_status_report(read_star(spark, small_dir)))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "category_id:bigint,sector:string",
        "job_id:string,category_id:bigint",
        "metadata_jobpostid:string,status_jobstatus:string",
    ]


@pytest.mark.parametrize(
    ("name", "tables"), [("posting_status_history", 1), ("top_employers_by_sector", 3)]
)
def test_plan_branches_reuse_scans(spark, small_dir, name, tables):
    with settings(spark, NO_BROADCASTS):
        result = get_all_queries()[name](spark, small_dir)
        result.collect()
    assert (
        physical_plan(result).partition("Initial Plan")[0].count("FileScan") == tables
    )


@pytest.mark.parametrize("name", ["top_employers_by_sector", "infer_csv_types"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    plan = physical_plan(get_all_queries()[name](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "category_cooccurrence",
        "daily_live_postings",
        "employer_profiles",
        "explode_posting_categories",
        "headline_metrics",
        "infer_pay_period",
        "posting_status_history",
        "readvertised_runs",
        "salary_box_stats",
        "sql_over_star",
    ],
)
def test_queries_avoid_python_workers_and_nested_loop_joins(spark, small_dir, name):
    plan = physical_plan(get_all_queries()[name](spark, small_dir))
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan)


def test_enrich_jobs_avoids_sort_aggregate(spark, small_dir):
    assert "SortAggregate" not in physical_plan(
        get_all_queries()["enrich_jobs"](spark, small_dir)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark,
):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100)
    for num_words, max_candidates in ((1024, 600), (1, 50_000)):
        candidate_ids = {
            row.id
            for row in filter_bloom_candidates(df, keys_df, ["id"], num_words).collect()
        }
        assert (
            candidate_ids >= set(range(0, 50_000, 100))
            and len(candidate_ids) <= max_candidates
        )


def test_cleaning_scans_postings_four_times_and_joins_only_candidates(
    spark, small_dir, tmp_path
):
    source_path, denylist_path = (
        table_path(small_dir, n) for n in ("postings_raw", "posting_denylist")
    )
    with settings(spark, NO_BROADCASTS), executed_plans(spark) as plans:
        result = run_cleaning(
            spark, source_path, str(tmp_path), denylist_path=denylist_path
        )
    scan_plans = [plan for plan in plans if "postings_raw.parquet" in plan]
    assert sum(plan.count("postings_raw.parquet") for plan in scan_plans) == 4
    assert not any("SortMergeJoin" in plan for plan in scan_plans)
    assert (
        load(spark, str(tmp_path), CHECKED_CANDIDATES_TABLE).count()
        < result.table.count() / 50
    )

    queries = get_all_queries()
    query_by_report = {
        "blanks": "blank_profile",
        "employment_mix": None,
        "salaries": "describe_salaries",
    }
    for report_name, query_name in query_by_report.items():
        assert_same_rows(
            result.reports[report_name],
            queries[query_name or report_name](spark, small_dir),
        )
    violations = queries["salary_range_violations"](spark, small_dir)
    assert_same_rows(
        result.reports["salary_ranges"], audits.violation_totals(violations)
    )


def test_normalization_reads_and_parses_categories_column_once(
    spark, small_dir, tmp_path
):
    with executed_plans(spark) as plans:
        run_normalize(spark, table_path(small_dir, "postings_raw"), str(tmp_path))
    assert len(re.findall(r"ReadSchema: \S*categories:string", "".join(plans))) == 1
