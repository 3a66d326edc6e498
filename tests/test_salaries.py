"""Tests for enrichment, outlier removal and the salary analysis job."""

import numpy as np
import pytest

from jobmill.operators import enrich, outliers, salary_reports
from jobmill.operators.normalize import StarSchema
from jobmill.operators.repeated_trim import trim_until_stable
from jobmill.plans.salary import EXTRACT_COLUMNS, EXTRACT_FOLDER, run_salary_analysis
from jobmill.queries import salaries_sql
from jobmill.schema import INDUSTRY, JOB_ID, EXPERIENCE_LEVEL, SALARY, YEARS_EXPERIENCE
from jobmill.sources.csv_files import read_written_csv
from jobmill.sources.tables import load, table_path
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    posting,
    collect_sorted_rows,
    write_rows,
)

LEVEL_SALARY_SCHEMA = f"{EXPERIENCE_LEVEL} string, {SALARY} double"
EVENLY_SPACED_SALARIES = [1000.0 * step for step in range(1, 10)]


def make_level_salary_df(spark, salaries_by_level: dict[str, list]):
    return make_df(
        spark,
        [(level, x) for level in salaries_by_level for x in salaries_by_level[level]],
        LEVEL_SALARY_SCHEMA,
    )


def test_iqr_bounds_require_ten_plausible_rows_and_are_inclusive(spark):
    valid_salaries = {
        "No experience": [3000.0] * 8 + [49_000.0],
        "0-2 years": [3000.0] * 9,
        "3-5 years": [*EVENLY_SPACED_SALARIES, 14_500.0],
        "6-8 years": EVENLY_SPACED_SALARIES,
        "Unknown": [1000.0, 50_000.0],
    }
    rejected_salaries = {
        "No experience": [999.5, 50_000.5, NAN, None],
        "0-2 years": [49_000.0],
        "6-8 years": [14_501.0],
    }
    jobs = make_level_salary_df(spark, valid_salaries).union(
        make_level_salary_df(spark, rejected_salaries)
    )
    assert_same_rows(
        outliers.remove_outliers(jobs), make_level_salary_df(spark, valid_salaries)
    )


def test_job_industry_comes_from_first_known_category(spark):
    job_ids = ["listed", "listed", "tied", "unmapped", "lost", None]
    jobs = make_df(spark, map(posting, job_ids), "jobs")
    links = [
        *[("listed", 99, 0), ("listed", 2, 1), ("listed", 1, 2)],
        *[
            ("tied", 2, 0),
            ("tied", 1, 0),
            ("unmapped", 3, 0),
            ("lost", 99, 0),
            (None, 1, 0),
        ],
    ]
    categories = make_df(
        spark, [(1, "A", None), (2, "B", None), (3, "b", None)], "categories"
    )
    industry_map = make_df(spark, [("A", "Arts"), ("B", "Banks")], "industry_map")
    star = StarSchema(jobs, make_df(spark, links, "job_categories"), categories)
    assert collect_sorted_rows(
        enrich.enrich_jobs(star, industry_map).select(JOB_ID, INDUSTRY)
    ) == [
        (None, "Unknown"),
        ("listed", "Banks"),
        ("listed", "Banks"),
        ("lost", "Unknown"),
        ("tied", "Arts"),
        ("unmapped", "Other / Miscellaneous"),
    ]
    star_without_positions = StarSchema(
        jobs, star.links.drop("list_position"), categories
    )
    assert ("listed", "Arts") in collect_sorted_rows(
        enrich.primary_industries(star_without_positions, industry_map)
    )


def test_correlation_is_null_for_constant_column(spark):
    rows = [(3, 1000.1 + step) for step in range(30)] + [(None, 5000.0)]
    jobs = make_df(spark, rows, f"{YEARS_EXPERIENCE} int, {SALARY} double").repartition(
        7
    )
    assert_same_rows(
        salary_reports.compute_experience_salary_correlation(jobs),
        [(YEARS_EXPERIENCE, None, None, 30), (SALARY, None, 1.0, 30)],
    )


def brute_force_trimmed_stats(level: str, salaries: list[float]) -> tuple:
    values, passes = np.array(salaries), 0
    while len(values) >= 10:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(values):
            break
        values, passes = inliers, passes + 1
    stats = map(float, (values.min(), values.max(), values.mean()))
    return level, len(salaries), len(values), passes, *stats


def test_iterative_trimming_matches_brute_force(spark, data_dir):
    rng = np.random.default_rng(1)
    edge_cases = {
        "No experience": [3000.0] * 8 + [49_000.0, None, NAN, 20.0],
        "0-2 years": [3000.0] * 7 + [3001.0, 3100.0, 49_000.0],
        "3-5 years": [1000 + 1.3**step for step in range(41)],
        "6-8 years": (25_000 + 300 * rng.standard_cauchy(400)).tolist(),
        "Unknown": [4000.0] * 30,
    }
    for jobs in (
        make_level_salary_df(spark, edge_cases),
        enrich.with_level(load(spark, data_dir, "jobs")),
    ):
        salaries_by_level = (
            jobs.where(f"{SALARY} BETWEEN 1000 AND 50000")
            .toPandas()
            .groupby(EXPERIENCE_LEVEL)[SALARY]
        )
        expected = [
            brute_force_trimmed_stats(level, list(values))
            for level, values in salaries_by_level
        ]
        assert max(row[3] for row in expected) > 2
        assert_same_rows(trim_until_stable(jobs), expected)


def test_salary_job_writes_extract_and_all_reports(spark, odd_dir, tmp_path):
    industry_map_path = table_path(odd_dir, "industry_map")
    for _ in range(2):
        result = run_salary_analysis(
            spark, odd_dir, str(tmp_path), industry_map_path=industry_map_path
        )

    sql_by_report = {
        "salary_overview": salaries_sql.SALARY_OVERVIEW,
        "salary_by_experience": salaries_sql.SALARY_BY_EXPERIENCE,
        "salary_box_stats": salaries_sql.SALARY_BOX_STATS,
        "level_filter_effects": salaries_sql.LEVEL_FILTER_EFFECTS,
        "correlation": salaries_sql.EXPERIENCE_SALARY_CORRELATION,
        "industry_ranking": salaries_sql.INDUSTRY_SALARY_RANKING,
        "industry_insights": salaries_sql.INDUSTRY_INSIGHTS,
        "industry_by_level": salaries_sql.INDUSTRY_EXPERIENCE_PIVOT,
    }
    for name, reference_sql in sql_by_report.items():
        assert_matches_sql(
            load(spark, str(tmp_path / "reports"), name), reference_sql, odd_dir
        )

    files = list((tmp_path / EXTRACT_FOLDER).glob("*.csv"))
    header = ",".join(EXTRACT_COLUMNS).encode()
    assert files and all(file.read_bytes().startswith(header) for file in files)
    extract_df = read_written_csv(
        spark, str(tmp_path / EXTRACT_FOLDER), result.table.schema
    )
    extract_size = result.reports["extract_size"].first()
    assert (extract_size.row_count, extract_size.column_count) == (
        extract_df.count(),
        8,
    )


@pytest.mark.parametrize(
    ("columns", "rows", "expected"),
    [
        (
            [YEARS_EXPERIENCE, SALARY],
            [("a", "3", "4000"), ("b", "some", " 5e3 "), ("c", "3", "negotiable")],
            [
                ("a", 3.0, "3-5 years", 4000.0, "Unknown"),
                ("b", None, "Unknown", 5000.0, "Unknown"),
            ],
        ),
        ([SALARY], [("a", "4000"), ("b", "1")], [("a", "Unknown", 4000.0, "Unknown")]),
        ([YEARS_EXPERIENCE], [("a", "0")], [("a", 0.0, "No experience", "Unknown")]),
    ],
)
def test_salary_job_handles_string_and_missing_columns(
    spark, tmp_path, columns, rows, expected
):
    schema = ", ".join(f"{name} string" for name in (JOB_ID, *columns))
    make_df(spark, rows, schema).write.parquet(str(tmp_path / "jobs.parquet"))
    for name in ("job_categories", "categories"):
        write_rows(tmp_path / f"{name}.parquet", [], name)
    result = run_salary_analysis(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result.table, expected)
    assert ("salary_overview" in result.reports) == (SALARY in columns)
    assert ("correlation" in result.reports) == (len(columns) == 2)
