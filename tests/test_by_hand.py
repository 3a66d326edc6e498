"""Test reports on small inputs against hand-computed values, not a reference implementation."""

from datetime import date
from itertools import product

import pytest

from jobmill.queries.catalog import get_all_queries
from tests.support import (
    NAN,
    assert_same_rows,
    categories_json,
    posting,
    version,
    write_data_dir,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def dated(
    job_id: str | None, posted: str, expires: str | None = None, **changes
) -> dict:
    return posting(
        job_id, metadata_newpostingdate=posted, metadata_expirydate=expires, **changes
    )


def postings_with_salaries(*salaries: float | None, **changes) -> list[dict]:
    return [posting(average_salary=salary, **changes) for salary in salaries]


def test_daily_live_postings_fills_date_gaps_without_extending_to_far_future_expiry(
    answer,
):
    rows = [
        dated("a", "2024-02-28", "2024-02-28"),
        dated("a", "2024-02-29", "2024-03-01"),
        *[dated("b", "2024-02-28", "9999-12-31")] * 2,
        dated("c", "2024-03-02", "2024-03-02"),
        dated("backwards", "2024-03-09", "2024-03-08"),
        dated("no such day", "2024-02-30", "2024-03-31"),
        dated(None, "2024-01-01", "2024-12-31"),
    ]
    expected = [
        (date(2024, 2, 28), 2, 0, 2),
        (date(2024, 2, 29), 0, 0, 2),
        (date(2024, 3, 1), 0, 1, 2),
        (date(2024, 3, 2), 1, 1, 2),
    ]
    assert_same_rows(answer("daily_live_postings", postings_raw=rows), expected)


def test_readvertised_runs_split_on_gaps_over_30_days(answer):
    dates = {"a": "2024-01-01", "b": "2024-01-31", "c": "2024-03-02", "d": "2024-03-02"}
    rows = [
        *map(dated, dates, dates.values()),
        dated("e", "2024-06-01"),
        dated("e", "2024-06-02"),
    ]
    vacancy_key = ("EXAMPLE WORKS", "DATA ENGINEER")
    expected = [
        (*vacancy_key, date(2024, 1, 1), date(2024, 1, 31), 2),
        (*vacancy_key, date(2024, 3, 2), date(2024, 3, 2), 2),
    ]
    assert_same_rows(answer("readvertised_runs", postings_raw=rows), expected)


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(answer):
    categories_by_job = {"a": [1, 2, 3], "b": [2, 1], "c": [1], "d": [4], None: [1, 4]}
    links = [
        (job_id, category_id, 0)
        for job_id, ids in categories_by_job.items()
        for category_id in ids
    ]
    expected = [(1, 2, 2, 3, 2, 4 / 3), (1, 3, 1, 3, 1, 4 / 3), (2, 3, 1, 2, 1, 2.0)]
    assert_same_rows(answer("category_cooccurrence", job_categories=links), expected)


def test_month_over_month_ratio_is_null_when_previous_month_is_missing(answer):
    salary_by_date = {
        "2023-03-01": 2e3,
        "2023-03-31": 6e3,
        "2023-04-15": 5e3,
        "2024-03-09": 8e3,
    }
    jobs = [
        dated("a", day, average_salary=salary) for day, salary in salary_by_date.items()
    ]
    jobs.append(dated("a", "2024-02-01", average_salary=999.0))
    expected = [
        ("Unknown", date(2023, 3, 1), 2, 4000.0, None, None),
        ("Unknown", date(2023, 4, 1), 1, 5000.0, 1.25, None),
        ("Unknown", date(2024, 3, 1), 1, 8000.0, None, 2.0),
    ]
    assert_same_rows(answer("industry_salary_trend", jobs=jobs), expected)


def test_whisker_equals_quartile_when_no_values_lie_between_quartile_and_fence(answer):
    stats_df = answer(
        "salary_box_stats", jobs=postings_with_salaries(2e3, 2e3, 2e3, 10e3, None, NAN)
    )
    expected_stats = ("3-5 years", 4, 4, 2000.0, 2000.0, 4000.0, 2000.0, 4000.0, 0, 1)
    assert_same_rows(
        stats_df,
        [(stage, *expected_stats) for stage in ("original", "plausible", "iqr")],
    )


def test_tiers_are_compared_within_each_employment_type(answer):
    rows = [
        *postings_with_salaries(3000.0, 7000.0, 400_001.0),
        *postings_with_salaries(2000.0, postedcompany_name="example  works!"),
        *postings_with_salaries(
            8000.0, minimumyearsexperience=41, postedcompany_name="Other"
        ),
        *postings_with_salaries(
            1000.0, employmenttypes="Contract", postedcompany_name="***"
        ),
        posting("denied"),
    ]
    expected = [
        ("A", "Permanent", 4, 2, 5000.0, 5000.0, 1.0),
        ("B", "Permanent", 3, 1, 4000.0, 3000.0, 0.75),
        ("C", "Permanent", 2, 1, 5000.0, 5000.0, 0.5),
        *[(tier, "Contract", 1, 0, 1000.0, 1000.0, 1.0) for tier in "AB"],
    ]
    comparison_df = answer(
        "tier_comparison", postings_raw=rows, posting_denylist=[("denied", None)]
    )
    assert_same_rows(comparison_df, expected)


def test_keyword_matches_expand_to_adjacent_letters_and_count_once_per_posting(answer):
    titles = [
        "Intern, intern",
        "International 2Temp",
        "Part-Time Contemporary",
        "INTERN",
        None,
    ]
    expected = [
        ("intern", "intern", 2, True),
        ("intern", "international", 1, False),
        ("temp", "temp", 1, True),
        ("temp", "contemporary", 1, False),
        ("parttime", "parttime", 1, True),
    ]
    rows = [posting(title=title) for title in titles]
    assert_same_rows(answer("title_exclusion_audit", postings_raw=rows), expected)


def test_integrity_audit_reports_orphans_and_duplicates_with_row_counts(answer):
    findings_df = answer(
        "star_integrity_audit",
        jobs=[
            posting(job_id) for job_id in ("sound", "twice", "twice", None, None, None)
        ],
        job_categories=[("sound", 1, 0), ("gone", 1, 0), ("gone", 9, 1), (None, 9, 0)],
        categories=[(1, "A", None), (2, "B", None), (2, "b", None)],
    )
    expected = [
        ("null_job_id", None, None, 3),
        ("repeated_job_id", "twice", None, 2),
        ("job_without_link", "twice", None, 2),
        ("link_without_job", "gone", None, 2),
        ("link_without_job", None, None, 1),
        ("link_without_category", None, 9, 2),
        ("several_names", None, 2, 2),
        ("unused_category", None, 2, 2),
    ]
    assert_same_rows(findings_df, expected)


def test_top_employers_breaks_ties_by_name_and_computes_share_over_all_employers(
    answer,
):
    jobs = [posting(name, postedcompany_name=name) for name in "KJIHGFEDCBAA"]
    jobs.append(posting("second", postedcompany_name="k"))
    links = product([*"ABCDEFGHIJK", "second"], (1, 2, 3), [0])
    categories = [(1, "A", "Digital"), (2, "B", "Digital"), (3, "C", None)]
    tied_rows = [
        ("Digital", name, 1, rank, 1 / 12) for rank, name in enumerate("ABCDEFGHI", 2)
    ]
    top_df = answer(
        "top_employers_by_sector",
        jobs=jobs,
        job_categories=links,
        categories=categories,
    )
    assert_same_rows(top_df, [("Digital", "K", 2, 1, 2 / 12), *tied_rows])


def test_equal_salaries_share_the_higher_percentile(answer):
    jobs = [
        *postings_with_salaries(1e3, 2e3, 2e3, 50e3, 50_001.0),
        *postings_with_salaries(9e3, minimumyearsexperience=None),
    ]
    percentiles_df = answer("job_salary_percentiles", jobs=jobs).drop(
        "metadata_jobpostid"
    )
    level_rows = [
        (1e3, 0.25, 0.5),
        (2e3, 0.75, 1.0),
        (2e3, 0.75, 1.0),
        (50e3, 1.0, 25.0),
    ]
    expected = [
        *[("3-5 years", *row) for row in level_rows],
        ("Unknown", 9e3, 1.0, 1.0),
    ]
    assert_same_rows(percentiles_df, expected)


def test_drift_report_assigns_salary_on_quartile_boundary_to_lower_bucket(answer):
    export_rows = [
        *postings_with_salaries(2e3, 2001.0),
        *postings_with_salaries(NAN, 999.0, categories="[]"),
    ]
    report_df = answer(
        "export_drift_report",
        jobs=postings_with_salaries(1e3, 2e3, 3e3, 4e3, 5e3),
        postings_raw=export_rows,
    )
    counts = {"Q1": (2, 1), "Q2": (1, 1), "Q3": (1, 0), "Q4": (1, 0)}
    counts |= {"missing": (0, 1), "implausible": (0, 1)}
    expected = [
        *[
            ("average_salary", bucket, a, b, a / 5, b / 4, 0.55)
            for bucket, (a, b) in counts.items()
        ],
        ("industry", "Unknown", 5, 2, 1.0, 0.5, 0.5),
        ("industry", "Other / Miscellaneous", 0, 2, 0.0, 0.5, 0.5),
    ]
    assert_same_rows(
        report_df.filter("measure IN ('average_salary', 'industry')"), expected
    )


def test_censored_periods_are_at_risk_only_while_observed(answer):
    history = [
        ("a", "2024-07-01 12:00", "Open"),
        ("a", "2024-07-03 11:59", "Closed"),
        ("b", "2024-07-01 12:00", "Open"),
        ("b", "2024-07-03 12:00", "Paused"),
        ("c", "2024-07-01 12:00", "Open"),
        ("c", "2024-07-06 12:00", "Closed"),
        ("d", "2024-07-09 00:00", "Open"),
        (None, "2024-07-10 00:00", "Open"),
    ]
    feed = [
        version(i, job_id, ts, status_jobstatus=status)
        for i, (job_id, ts, status) in enumerate(history)
    ]
    feed.append(
        version(99, "c", "2024-07-02", categories=categories_json((2, "Listed later")))
    )
    survival_df = answer(
        "posting_time_to_close", posting_feed=feed, industry_map=[("Software", "IT")]
    )
    expected = [(1, 4, 1, 1, 0.75), (2, 2, 0, 1, 0.75), (5, 1, 1, 0, 0.0)]
    assert_same_rows(survival_df, [("IT", "Open", *row) for row in expected])
