"""Tests that sketch estimates stay within their documented error bounds."""

import math

import pytest

from jobmill.operators.employers import approx_frequent_employers
from jobmill.queries import employers, quality, salaries
from jobmill.queries import shared_sql as sql
from jobmill.queries.quality_sql import BLANK_PROFILE, DISTINCT_PROFILE
from tests.support import connect_duckdb


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    for key, exact in exact_counts.items():
        assert abs(estimates[key] - exact) <= (
            max(0.05 * exact, 2) if exact > 1 else 0
        ), key


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    profile = quality.approx_distinct_profile(spark, folder).collect()
    exact_counts = connect_duckdb(folder).sql(
        f"SELECT column_name, distinct_values FROM ({DISTINCT_PROFILE})"
    )
    assert_estimates_close(
        {row.column_name: row.approx_distinct for row in profile},
        dict(exact_counts.fetchall()),
    )
    non_null_sql = (
        f"SELECT column_name, non_null FROM ({BLANK_PROFILE}) WHERE scope = 'raw'"
    )
    assert {row[:2] for row in profile} == set(
        connect_duckdb(folder).sql(non_null_sql).fetchall()
    )


def test_approx_employers_per_sector_are_within_tolerance(spark, folder):
    exact_counts = connect_duckdb(folder).sql(f"""
        SELECT sector, posting_month, count(DISTINCT company) FROM (
            SELECT sector, {sql.POSTING_MONTH} AS posting_month, {sql.COMPANY} AS company
            FROM job_categories JOIN categories USING (category_id)
            JOIN jobs ON job_id = metadata_jobpostid
            WHERE sector IS NOT NULL AND posting_month IS NOT NULL AND company <> '')
        GROUP BY GROUPING SETS ((sector, posting_month), (sector))""")
    estimates = employers.approx_sector_employers(spark, folder).collect()
    assert_estimates_close(
        *[
            {row[:2]: row[2] for row in rows}
            for rows in (estimates, exact_counts.fetchall())
        ]
    )


def test_approx_quartiles_iqr_bounds_and_inlier_counts(spark, folder):
    salaries_by_level_sql = f"""SELECT {sql.EXPERIENCE_LEVEL}, list(average_salary ORDER BY average_salary)
        FROM jobs WHERE {sql.IS_PLAUSIBLE_SALARY} GROUP BY ALL"""
    salaries_by_level = dict(
        connect_duckdb(folder).sql(salaries_by_level_sql).fetchall()
    )
    estimates = salaries.approx_salary_fences(spark, folder).collect()
    assert len(estimates) == len(salaries_by_level)
    for level, posting_count, q1, q3, lower, upper, inlier_count in estimates:
        values = salaries_by_level[level]
        assert posting_count == len(values)
        for estimate, quantile in ((q1, 0.25), (q3, 0.75)):
            min_rank = max(math.floor((quantile - 0.005) * posting_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * posting_count + 1), posting_count
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        if posting_count < 10:
            assert (lower, upper, inlier_count) == (None, None, posting_count)
        else:
            assert (lower, upper) == (
                max(q1 - 1.5 * (q3 - q1), 1000),
                q3 + 1.5 * (q3 - q1),
            )
            assert inlier_count == sum(lower <= value <= upper for value in values)


def test_approx_frequent_employers_are_within_tolerance(spark, folder):
    counts_sql = f"SELECT {sql.COMPANY} AS name, count(*) FROM postings_raw WHERE name <> '' GROUP BY 1"
    exact_counts = dict(connect_duckdb(folder).sql(counts_sql).fetchall())
    total = sum(exact_counts.values())
    estimates = employers.approx_frequent_employers(spark, folder).collect()
    assert {row.company for row in estimates} >= {
        c for c in exact_counts if exact_counts[c] >= 0.005 * total
    }
    for company, estimate, total_postings in estimates:
        assert total_postings == total and exact_counts[company] >= 0.004 * total
        assert abs(estimate - exact_counts[company]) <= 0.001 * total


def test_finds_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = """CASE WHEN id % 200 = 1 THEN 'on the line' WHEN id % 260 = 2 THEN 'just below'
        WHEN id % 3 = 0 THEN 'agency' ELSE concat('firm ', id) END AS postedcompany_name"""
    postings = spark.range(400_000, numPartitions=16).selectExpr(company_expr)
    estimates = dict(
        approx_frequent_employers(postings).drop("total_postings").collect()
    )
    assert estimates.keys() == {"AGENCY", "ON THE LINE"}
    assert abs(estimates["ON THE LINE"] - 2000) <= 400
