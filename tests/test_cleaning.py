"""Tests for the cleaning rules and the jobs that apply them."""

import pytest

from jobmill.operators import audits, cleaning
from jobmill.operators.frames import MissingColumnsError
from jobmill.plans import review
from jobmill.plans.cleaning import run_cleaning, tier_path
from jobmill.rules import DEFAULT_DENIED_IDS, CleaningRules
from jobmill.schema import JOB_ID, POSTING_SCHEMA
from jobmill.sources.csv_files import read_written_csv
from jobmill.sources.tables import load
from tests.support import (
    NAN,
    postings_to_csv,
    make_df,
    posting,
    collect_sorted_rows,
    write_rows,
)

# Each posting's id is its expected tier or rejection reason.
RULE_TEST_POSTINGS = [
    posting("C", average_salary=3000.0, minimumyearsexperience=40),
    posting("C", average_salary=400_000.0, title=None, categories="[]"),
    posting("C", title="HR Manager", minimumyearsexperience=-3),
    posting("B", average_salary=2999.5),
    posting("A", minimumyearsexperience=41, average_salary=10.0),
    posting("A", minimumyearsexperience=None),
    posting("blank_categories", categories=" ", employmenttypes="Casual"),
    posting("blank_categories", categories=None),
    posting("employment_type", employmenttypes="permanent", title="Intern"),
    posting("employment_type", employmenttypes=None),
    posting("title_keyword", title="Part-Time Cashier 9/hr"),
    posting("title_keyword", title="International Sales Lead"),
    posting("hourly_title", title="Packer $12.50/hr", average_salary=None),
    posting("hourly_title", title="2 HR Executives"),
    posting("salary_cap", average_salary=400_000.5),
    posting("salary_cap", average_salary=NAN),
    posting("denylist", minimumyearsexperience=41),
]
DENYLIST_ROWS = [
    ("denylist", None),
    ("denylist", "listed twice"),
    ("salary_cap", None),
    ("c", None),
]


@pytest.fixture
def tables(spark):
    return make_df(spark, RULE_TEST_POSTINGS, "postings_raw"), make_df(
        spark, DENYLIST_ROWS, "posting_denylist"
    )


def test_assigns_tier_or_first_failed_rule_to_each_posting(tables):
    rows = cleaning.assign_tiers(*tables).collect()
    assert len(rows) == len(RULE_TEST_POSTINGS)
    for row in rows:
        assert {row.tier, row.reason} == {row[JOB_ID], None}


def test_union_of_rejects_and_tier_a_equals_input(spark, odd_dir):
    tables = load(spark, odd_dir, "postings_raw"), load(
        spark, odd_dir, "posting_denylist"
    )
    output_dfs = [cleaning.clean_postings(*tables), cleaning.rejected(*tables)]
    ids_df = output_dfs[0].select(JOB_ID).union(output_dfs[1].select(JOB_ID))
    assert collect_sorted_rows(ids_df) == collect_sorted_rows(tables[0].select(JOB_ID))


def test_custom_rules_change_tier_assignment(tables):
    custom_rules = CleaningRules(
        title_keywords=(), employment_types=("permanent",), min_salary=6000.0
    )
    cleaned_df = cleaning.clean_postings(*tables, custom_rules)
    assert collect_sorted_rows(
        cleaned_df.select("title", "in_tier_b", "in_tier_c")
    ) == [("Intern", True, False)]


def test_select_tier_raises_on_unknown_tier(tables):
    with pytest.raises(ValueError, match="tier"):
        cleaning.select_tier(cleaning.clean_postings(*tables), "D")


def test_rows_differing_only_in_null_position_count_as_distinct_versions(spark):
    rows = [
        posting("moved", title="x", status_jobstatus=None),
        posting("moved", title=None, status_jobstatus="x"),
        posting(None, average_salary=NAN, salary_minimum=0.0),
        posting(None, average_salary=None, salary_minimum=-0.0),
        posting("single"),
    ]
    duplicates_df = audits.find_duplicate_ids(make_df(spark, rows, "postings_raw"))
    assert collect_sorted_rows(duplicates_df) == [
        (None, 2, 1, 1, 1),
        ("moved", 2, 2, 1, 0),
    ]


def test_cleaning_job_writes_nested_tiers_and_reports_and_overwrites_on_rerun(
    spark, tmp_path
):
    output = tmp_path / "out"
    denylist_path = write_rows(
        tmp_path / "denylist.parquet", DENYLIST_ROWS, "posting_denylist"
    )
    previous_source = write_rows(
        tmp_path / "earlier.parquet", [posting("old")] * 3, "postings_raw"
    )
    source = write_rows(tmp_path / "raw.parquet", RULE_TEST_POSTINGS, "postings_raw")
    assert not run_cleaning(spark, previous_source, str(output), profile=False).reports
    result = run_cleaning(spark, source, str(output), denylist_path=denylist_path)

    schema = cleaning.select_tier(result.table, "A").schema
    assert len(schema) == 16
    for tier, expected_ids in {"A": "AABCCC", "B": "BCCC", "C": "CCC"}.items():
        tier_df = read_written_csv(spark, tier_path(str(output), tier), schema)
        assert "".join(sorted(row[JOB_ID] for row in tier_df.collect())) == expected_ids
    for file in output.glob("tier_*/*.csv"):
        assert file.read_text(encoding="utf-8").startswith(f"\ufeff{JOB_ID},")

    row_counts = {name: report_df.count() for name, report_df in result.reports.items()}
    assert row_counts == {
        "blanks": 38,
        "distinct_values": 19,
        "salary_ranges": 1,
        "duplicates": 1,
        "employment_mix": 2,
        "salaries": 6,
    }


def test_cleaning_job_reads_csv_and_applies_default_denylist(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        postings_to_csv([posting("kept"), posting(DEFAULT_DENIED_IDS[0])])
    )
    result = run_cleaning(spark, str(export_path), str(tmp_path / "out"), profile=False)
    assert collect_sorted_rows(result.table.select(JOB_ID, "postedcompany_name")) == [
        ("kept", "EXAMPLE WORKS")
    ]


def test_cleaning_job_raises_on_missing_input_or_column(spark, tables, tmp_path):
    source = str(tmp_path / "raw.parquet")
    output = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        run_cleaning(spark, source, str(output))
    tables[0].drop("salary_type").write.parquet(source)
    with pytest.raises(MissingColumnsError, match="salary_type"):
        run_cleaning(spark, source, str(output))
    assert not output.exists()


def test_cleaning_job_preserves_extra_columns(spark, tables, tmp_path):
    source = str(tmp_path / "raw.parquet")
    tables[0].withColumnRenamed("positionlevels", "numberOfVacancies").write.parquet(
        source
    )
    result = run_cleaning(spark, source, str(tmp_path / "out"), profile=False)
    assert "numberofvacancies" in result.table.columns


def test_rejects_are_partitioned_by_reason_and_overwritten_on_rerun(tables, tmp_path):
    postings_df, denylist_df = tables
    first_result = review.run_rejects(postings_df, denylist_df, str(tmp_path))
    assert first_result.table.columns == [*POSTING_SCHEMA.names, "reason"]
    assert len(list(tmp_path.glob("rejected.parquet/reason=*"))) == 6
    review.run_rejects(
        postings_df.filter("categories IS NULL"), denylist_df, str(tmp_path)
    )
    partitions = [path.name for path in tmp_path.glob("rejected.parquet/reason=*")]
    assert partitions == ["reason=blank_categories"]


def test_review_jobs_report_totals(spark, tables, tmp_path):
    rows = [
        posting("a", salary_minimum=7000.0),
        *[posting("b", average_salary=1.0)] * 3,
    ]
    postings_df = make_df(spark, [*rows, posting("b")], "postings_raw")
    ranges_df = review.run_salary_range_audit(postings_df, str(tmp_path)).reports[
        "salary_ranges"
    ]
    assert ranges_df.first().asDict() == {"inverted_ranges": 1, "averages_outside": 4}
    duplicates_df = review.run_duplicate_audit(postings_df, str(tmp_path)).reports[
        "duplicates"
    ]
    assert duplicates_df.first().asDict() == {"repeated_rows": 2, "repeated_ids": 3}
    preview_df = review.run_salary_description(*tables, str(tmp_path)).reports[
        "salary_preview"
    ]
    assert [row[JOB_ID] for row in preview_df.collect()] == list("AABCC")
