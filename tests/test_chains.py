"""End-to-end tests for resuming and rerunning pipeline chains."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from jobmill.plans import chains
from jobmill.plans.stages import StageRunner
from jobmill.queries.dashboard_sql import CSV_TO_SECTOR_REPORT
from jobmill.queries.salaries_sql import POSTINGS_TO_INDUSTRY_SALARIES
from jobmill.schema import POSTING_SCHEMA
from jobmill.sources.csv_archive import unpack_archive
from jobmill.sources.storage import write_marker
from jobmill.sources.tables import load, table_path
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    postings_to_csv,
    file_names,
    posting,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def lookup_paths(data_dir: str) -> dict[str, str]:
    return {
        "denylist_path": table_path(data_dir, "posting_denylist"),
        "industry_map_path": table_path(data_dir, "industry_map"),
    }


def crash_while_normalizing(monkeypatch, run) -> None:
    """Crash the run after it writes a star schema that looks complete but is missing rows."""
    build_star = chains.build_star

    def write_partial_and_crash(postings_df, output_dir):
        build_star(postings_df.limit(3), output_dir)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(chains, "build_star", write_partial_and_crash)
        run()


def test_sector_chain_reruns_only_incomplete_or_stale_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    exports = unpack_archive(
        load(spark, odd_dir, "posting_csv"), str(tmp_path / "exports")
    )
    output = tmp_path / "out"
    run = partial(
        chains.run_sector_chain, spark, exports, str(output), **lookup_paths(odd_dir)
    )
    crash_while_normalizing(monkeypatch, run)
    completed_stage_files = file_names(output / "ingested"), file_names(
        output / "tiers"
    )

    assert_matches_sql(run().table, CSV_TO_SECTOR_REPORT, odd_dir)
    files_before_rerun = file_names(output)
    run()
    assert file_names(output) == files_before_rerun

    tier_a_count = load(spark, str(output / "database"), "jobs").count()
    run(tier="C")
    assert load(spark, str(output / "database"), "jobs").count() < tier_a_count
    assert (
        file_names(output / "ingested"),
        file_names(output / "tiers"),
    ) == completed_stage_files


def test_salary_chain_resumes_and_reports_stage_row_counts(
    spark, odd_dir, tmp_path, monkeypatch
):
    source = table_path(odd_dir, "postings_raw")
    run = partial(
        chains.run_salary_chain, spark, source, str(tmp_path), **lookup_paths(odd_dir)
    )
    crash_while_normalizing(monkeypatch, run)
    tier_files = file_names(tmp_path / "tiers")

    result = run()
    assert_matches_sql(result.table, POSTINGS_TO_INDUSTRY_SALARIES, odd_dir)
    assert file_names(tmp_path / "tiers") == tier_files
    assert list(tmp_path.glob("tiers/tier_b/*.csv"))
    assert list(tmp_path.glob("analysis/modeling_extract/*.csv"))
    counts = dict(
        result.reports["stage_rows"].select("table_name", "row_count").collect()
    )
    assert (
        counts["raw"]
        > counts["tier_b"]
        == counts["jobs"]
        > counts["plausible"]
        > counts["iqr"]
        > 0
    )


def test_stages_rerun_after_input_change_or_failed_attempt(spark, tmp_path):
    source = tmp_path / "input.csv"
    executed_stages = []

    def run(setting: str = "usual", fail: bool = False) -> list[str]:
        def write(stage_dir: str) -> None:
            executed_stages.append(stage_dir.rsplit("/", 1)[1])
            write_marker(spark, f"{stage_dir}/data", setting)
            if fail:
                raise SimulatedCrash

        executed_stages.clear()
        runner = StageRunner(spark, str(tmp_path / "out"))
        runner.run("first", write, inputs=(str(source),), settings=setting)
        runner.run("second", write)
        return executed_stages

    source.write_text("a")
    assert run() == ["first", "second"]
    assert run() == []

    with pytest.raises(SimulatedCrash):
        run("other", fail=True)
    assert run() == ["first"]

    source.write_text("longer")
    assert run() == ["first", "second"]


@pytest.mark.parametrize("chain", [chains.run_sector_chain, chains.run_salary_chain])
def test_chain_reruns_after_same_size_change_to_nested_input_file(
    spark, tmp_path, chain
):
    partition_dir = tmp_path / "input" / "month=1"
    output = tmp_path / "out"
    partition_dir.mkdir(parents=True)

    def write_input_and_run(salary: float) -> tuple[int, int]:
        rows = [posting("a"), posting("b", average_salary=salary)]
        if chain is chains.run_sector_chain:
            (path := partition_dir / "export.csv").write_text(postings_to_csv(rows))
        else:
            table = make_arrow_table(rows, POSTING_SCHEMA)
            path = partition_dir / "export.parquet"
            pq.write_table(table, path, compression="none")
        chain(spark, str(partition_dir.parent), str(output))
        return (
            load(spark, str(output / "database"), "jobs").count(),
            path.stat().st_size,
        )

    job_count, file_size = write_input_and_run(900_000.0)
    assert (job_count, write_input_and_run(100_000.0)) == (1, (2, file_size))
    files_before_rerun = file_names(output)
    chain(spark, str(partition_dir.parent), str(output))
    assert file_names(output) == files_before_rerun
