"""Tests for the CLI, run in-process with the test SparkSession."""

import pytest

from jobmill import cli
from jobmill.commands import COMMANDS
from jobmill.display import format_for_display
from jobmill.rules import CLEANING_RULES, load_rules
from jobmill.sources.tables import load
from tests.support import (
    categories_json,
    postings_to_csv,
    make_df,
    posting,
    version,
    write_rows,
)

# Maps each command to a substring expected in its output. Commands are in dependency order.
CLI_STEPS = {
    "ingest {t}/exports {t}/ingested": "quarantined_records",
    "export {t}/ingested/postings.parquet {t}/exported": "Data Engineer",
    "clean {t}/exports {t}/tiers --no-profile --rules {t}/rules.toml": "EXAMPLE WORKS",
    "rejects {t}/ingested/postings.parquet {t}/rejects": "employment_type",
    "normalize {t}/tiers/tier_a {t}/db": "job_categories",
    "dashboard {t}/db {t}/dashboard": "13 (100.00%)",
    "salaries {t}/db {t}/salaries": "$5,000.00",
    "sql {t}/db": "total_links",
    "lookup {t}/db J3 --save {t}/found.parquet": "J3",
    "update {t}/db {t}/feed {t}/updated": "applied",
    "lookup {t}/updated new": "90000.0",
    "lookup-categories {t}/updated 1 2": "90000.0",
    "drift {t}/ingested/postings.parquet {t}/updated": "implausible",
    "sector-chain {t}/exports {t}/sector-chain --tier C": "Engineering & Technical",
    "salary-chain {t}/ingested/postings.parquet {t}/salary-chain": "Engineering & Technical",
    "train-salaries {t}/db {t}/model": "baseline_error",
    "score-salaries {t}/db {t}/model/salary_model {t}/scores": "predicted_salary",
    "suggest-categories {t}/ingested/postings.parquet {t}/suggested": "model_accuracy",
    "standardize-titles {t}/ingested/postings.parquet {t}/titles": "data engineer",
    "stream-normalize {t}/exports {t}/streamed": "J11",
    "dashboard {t}/streamed {t}/live-dashboard": "13 (100.00%)",
    "stream-clean {t}/feed {t}/clean-stream": "tier_c",
    "stream-alerts {t}/feed {t}/db {t}/alerts": "high",
    "stream-sectors {t}/feed {t}/sectors": "Other / Miscellaneous",
    "stream-salaries {t}/feed {t}/daily": "2024-07-01",
    "stream-quality {t}/feed {t}/quality": "late_versions",
    "query status_counts {t}/db": "Open",
}


@pytest.fixture(autouse=True)
def reuse_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_args: spark)


def test_all_commands_run_end_to_end(spark, tmp_path, capsys):
    overrides = {"categories": categories_json((21, "Information Technology"))}
    postings = [posting(f"J{number}", **overrides) for number in range(12)]
    casual_posting = posting("casual", employmenttypes="Casual", **overrides)
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "export.csv").write_text(
        postings_to_csv([*postings, casual_posting])
    )
    (tmp_path / "rules.toml").write_text(
        '[cleaning]\nemployment_types = ["Permanent", "Casual"]'
    )
    changes = [version(1, "new", "2024-07-01", average_salary=90_000.0)]
    write_rows(tmp_path / "feed" / "1.parquet", changes, "posting_feed")

    assert {command.split()[0] for command in CLI_STEPS} == set(COMMANDS)
    for command, expected in CLI_STEPS.items():
        assert (
            cli.main([arg.format(t=tmp_path) for arg in command.split()]) == 0
        ), command
        assert expected in capsys.readouterr().out, command
    assert load(spark, str(tmp_path), "found").count() == 1


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["normalize", str(tmp_path / "absent"), str(tmp_path)]) == 1
    assert "input not found" in capsys.readouterr().err
    assert cli.main(["query", "no_such_query", str(tmp_path)]) == 1
    assert "list-queries" in capsys.readouterr().err


def test_invalid_sql_prints_single_line_error(small_dir, capsys):
    assert cli.main(["sql", small_dir, "SELECT no_such_column FROM Jobs"]) == 1
    assert (
        capsys.readouterr()
        .err.splitlines()[-1]
        .startswith("jobmill: [UNRESOLVED_COLUMN")
    )


def test_reports_are_sorted_by_stage_and_seniority_or_descending_count(spark):
    rows = [
        ("original", "3-5 years"),
        ("original", "11-15 years"),
        ("iqr", "No experience"),
    ]
    report_df = make_df(spark, rows[::-1], "stage string, experience_level string")
    assert format_for_display("levels", report_df).collect() == rows
    report_df = make_df(
        spark, [("A", 900), ("B", 1000)], "sector string, postings bigint"
    )
    assert format_for_display("sector_status", report_df).collect() == [
        ("B", "1,000"),
        ("A", "900"),
    ]


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["list-queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)


def test_rules_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text("[salary]\nmax_plausible = 80000")
    cleaning_rules, salary_rules = load_rules(str(path))
    assert cleaning_rules == CLEANING_RULES
    assert (salary_rules.min_plausible, salary_rules.max_plausible) == (1000, 80_000)


@pytest.mark.parametrize(
    "text",
    [
        "[salaries]",
        "[salary]\nmax_plausable = 1",
        "[salary]\nmax_plausible = 1",
        '[cleaning]\ntitle_keywords = "intern"',
    ],
)
def test_load_rules_raises_on_invalid_file(tmp_path, text):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError):
        load_rules(str(tmp_path / "rules.toml"))
