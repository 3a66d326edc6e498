"""Tests for incremental feed merges with late, out-of-order, replayed and failed batches."""

import pytest

from jobmill.operators.integrity import look_up_jobs_by_category, look_up_jobs_by_id
from jobmill.operators.status_history import build_status_periods
from jobmill.plans.updates import run_database_update, run_job_upsert, run_link_merge
from jobmill.queries import feed_sql
from jobmill.schema import JOB_ID, STATUS
from jobmill.sources import versioned
from jobmill.sources.star import read_current_snapshot, read_star
from jobmill.sources.versioned import VersionedTables
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    categories_json,
    file_names,
    make_df,
    physical_plan,
    posting,
    collect_sorted_rows,
    settings,
    version,
)


@pytest.mark.parametrize("share", [0.25, 1000])
def test_database_update_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path, share
):
    newest_first = sorted(
        make_edge_case_tables()["posting_feed"], key=lambda row: row["changed_at"]
    )[::-1]
    middle_batch = newest_first[100:250]
    newest_batch = newest_first[:100]
    oldest_batch = newest_first[200:]
    for batch in (middle_batch, newest_batch, oldest_batch, middle_batch):
        feed = make_df(spark, batch, "posting_feed")
        run_database_update(
            read_star(spark, odd_dir), feed, str(tmp_path), rewrite_share=share
        )

    updated_star = read_star(spark, str(tmp_path))
    assert_matches_sql(
        updated_star.jobs.drop("changed_at"), feed_sql.UPSERT_JOBS, odd_dir
    )
    assert_matches_sql(updated_star.links, feed_sql.MERGE_CATEGORY_LINKS, odd_dir)
    links_by_category = read_star(spark, str(tmp_path), by_category=True).links
    assert_matches_sql(links_by_category, feed_sql.MERGE_CATEGORY_LINKS, odd_dir)
    quarantine = VersionedTables(spark, str(tmp_path)).read("quarantine")
    null_key_changes = {
        (row["change_id"],) for row in newest_first if row[JOB_ID] is None
    }
    assert null_key_changes and collect_sorted_rows(
        quarantine.select("change_id")
    ) == collect_sorted_rows(null_key_changes)


def test_version_without_categories_supersedes_older_versions(spark, tmp_path):
    links = make_df(spark, [("a", 1, 0), ("b", 1, 0), (None, 1, 0)], "job_categories")
    categories = make_df(spark, [(1, "Software", "Digital")], "categories")
    batches = [
        [
            version(3, "a", "2024-07-03", categories="[]"),
            version(
                4,
                "c",
                "2024-07-03",
                categories=categories_json((2, "Hotels"), (1, "Software")),
            ),
        ],
        [version(9, "a", "2024-07-02", categories=categories_json((5, "Outdated")))],
    ]
    for batch in batches:
        feed = make_df(spark, batch, "posting_feed")
        merged_links = run_link_merge(links, categories, feed, str(tmp_path)).table
    assert collect_sorted_rows(merged_links) == [
        (None, 1, 0, "stored"),
        ("b", 1, 0, "stored"),
        ("c", 1, 1, "feed"),
        ("c", 2, 0, "feed"),
    ]
    stored_categories = VersionedTables(spark, str(tmp_path)).read("categories")
    assert collect_sorted_rows(stored_categories) == [
        (2, "Hotels", None),
        (1, "Software", "Digital"),
    ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def upsert(change_id: int, status: str) -> None:
        rows = [version(change_id, "a", "2024-07-01", status_jobstatus=status)]
        jobs = make_df(spark, [posting("a")] * 2, "jobs")
        run_job_upsert(jobs, make_df(spark, rows, "posting_feed"), str(tmp_path))

    def read_statuses() -> list[tuple]:
        return collect_sorted_rows(
            read_current_snapshot(VersionedTables(spark, str(tmp_path)), "jobs").select(
                STATUS
            )
        )

    def raise_connection_error(*_args):
        raise ConnectionError

    upsert(1, "Closed")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(versioned, "write_marker", raise_connection_error)
        upsert(2, "Re-open")
    assert read_statuses() == [("Closed",)]
    upsert(2, "Re-open")
    assert read_statuses() == [("Re-open",)]


def test_each_commit_adds_a_version_and_compaction_limits_parts_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTables(spark, str(tmp_path)).read("last")
    for commit_index in range(12):
        files_before = file_names(tmp_path)
        df = spark.range(commit_index, commit_index + 1)
        VersionedTables(spark, str(tmp_path)).commit({"last": df}, add={"all": df})
        assert files_before < file_names(tmp_path)
    (tmp_path / "_commits" / f"{12:010}").write_text('{"cut off')
    store = VersionedTables(spark, str(tmp_path))
    assert (
        collect_sorted_rows(store.read("last")) == [(11,)] and len(store.versions) == 12
    )
    assert collect_sorted_rows(store.read("all")) == collect_sorted_rows(zip(range(12)))
    assert (
        len({path.rpartition("/")[0] for path in store.read("all").inputFiles()}) == 2
    )


def test_small_batch_writes_only_changed_rows_and_preserves_lookup_pushdown(
    spark, small_dir, tmp_path
):
    def apply_update(change_id: int, category_id: int) -> dict[str, int]:
        rows = [
            version(
                change_id,
                "new",
                "2024-07-01",
                categories=categories_json((category_id, "New")),
            )
        ]
        feed = make_df(spark, rows, "posting_feed")
        result = run_database_update(read_star(spark, small_dir), feed, str(tmp_path))
        return dict(
            result.reports["rows_written"].select("table_name", "row_count").collect()
        )

    assert apply_update(1, 901)["jobs"] > 500
    for change_id in (2, 3):
        rows_written = apply_update(change_id, 900 + change_id)
        assert rows_written.pop("categories") > 48 and max(rows_written.values()) <= 2

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        jobs_by_id = look_up_jobs_by_id(
            read_star(spark, str(tmp_path)), ["new", "absent"]
        )
        updated_star = read_star(spark, str(tmp_path), by_category=True)
        jobs_by_category = look_up_jobs_by_category(updated_star, [901, 902, 903])
        scans = [
            line
            for line in physical_plan(jobs_by_id).splitlines()
            if "/jobs/version=0" in line
        ]
        assert scans and all("In(metadata_jobpostid" in scan for scan in scans)
        scans = [
            line
            for line in physical_plan(jobs_by_category).splitlines()
            if "/job_cat" in line
        ]
        assert scans and all(
            "_by_category/" in scan and "In(category_id" in scan for scan in scans
        )
    assert collect_sorted_rows(jobs_by_id.select("change_id", "category_id")) == [
        (3, 903)
    ]
    assert collect_sorted_rows(jobs_by_category.select("job_id", "category_id")) == [
        ("new", 903)
    ]
    assert updated_star.categories.filter("category_name = 'New'").count() == 3


def test_status_periods_span_hour_boundaries_and_treat_null_as_a_status(spark):
    history = [
        ("2024-07-01 09:10", None),
        ("2024-07-01 10:05", None),
        ("2024-07-01 10:20", "Closed"),
        ("2024-07-01 10:20", "Open"),
        ("2024-07-03 08:00", "Open"),
        ("2024-07-04 08:00", "Closed"),
        ("2024-07-04 08:01", "Open"),
    ]
    rows = [
        version(i, "a", changed_at, status_jobstatus=status)
        for i, (changed_at, status) in enumerate(history)
    ]
    timestamps = [row["changed_at"] for row in rows]
    periods = build_status_periods(
        make_df(spark, rows[::-1] + rows, "posting_feed")
    ).orderBy("period_no")
    assert [tuple(row)[1:] for row in periods.collect()] == [
        (1, None, timestamps[0], timestamps[3], 2),
        (2, "Open", timestamps[3], timestamps[5], 2),
        (3, "Closed", timestamps[5], timestamps[6], 1),
        (4, "Open", timestamps[6], None, 1),
    ]
