"""Tests that streaming results are unaffected by batching, restarts and batch replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobmill.queries import feed_sql
from jobmill.schema import JOB_ID
from jobmill.sources.star import read_star
from jobmill.sources.tables import load
from jobmill.sources.versioned import VersionedTables
from jobmill.streaming.daily import start_daily_salaries, start_quality_monitor
from jobmill.streaming.loader import start_normalizing
from jobmill.streaming.runtime import read_feed
from jobmill.streaming.screening import start_cleaning, start_salary_alerts
from jobmill.streaming.sector_counts import start_sector_status
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    categories_json,
    connect_duckdb,
    postings_to_csv,
    file_names,
    make_df,
    posting,
    collect_sorted_rows,
    settings,
    version,
    write_rows,
)

# Job name -> (start function, lookup tables, reference SQL for the final result).
JOBS = {
    "cleaning": (start_cleaning, ["posting_denylist"], feed_sql.STREAM_CLEAN_POSTINGS),
    "alerts": (start_salary_alerts, ["jobs"], feed_sql.STREAM_SALARY_ALERTS),
    "sectors": (start_sector_status, ["industry_map"], feed_sql.STREAM_SECTOR_STATUS),
    "salaries": (start_daily_salaries, [], feed_sql.STREAM_DAILY_SALARIES),
    "quality": (start_quality_monitor, [], feed_sql.STREAM_QUALITY_MONITOR),
}


def write_file_atomically(feed_dir: Path, rows: list[dict]) -> None:
    """Write a feed file atomically so a running stream never reads a partial file."""
    file_index = len(list(feed_dir.glob("*.parquet")))
    write_rows(feed_dir / "_incoming", rows, "posting_feed")
    (feed_dir / "_incoming").rename(feed_dir / f"delivery-{file_index}.parquet")


def remove_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = output_dir / "_progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_and_replay_do_not_change_result(
    spark, odd_dir, tmp_path, name
):
    start_job, lookup_names, reference_sql = JOBS[name]
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    rows = make_edge_case_tables()["posting_feed"]
    random.Random(2).shuffle(rows)

    def run_job():
        tables = [load(spark, odd_dir, table) for table in lookup_names]
        return start_job(
            read_feed(spark, str(feed_dir), files_per_batch=1), *tables, str(output_dir)
        ).result()

    feed_dir.mkdir()
    assert run_job().collect() == []
    write_file_atomically(feed_dir, rows[:120])
    write_file_atomically(feed_dir, rows[120:240])
    run_job()
    remove_last_commit(output_dir)
    write_file_atomically(feed_dir, rows[240:])
    expected_columns = connect_duckdb(odd_dir).sql(reference_sql).columns
    assert_matches_sql(run_job().select(*expected_columns), reference_sql, odd_dir)


@pytest.mark.parametrize("name", ["cleaning", "alerts", "salaries", "quality"])
def test_default_session_stores_one_dedup_key_per_version_in_rocksdb(
    plain_spark, odd_dir, tmp_path, name
):
    start_job, lookup_names, _ = JOBS[name]
    rows = [
        version(change_id, "a", "2024-07-01", average_salary=1.0)
        for change_id in range(20)
    ]
    for _ in range(3):
        write_file_atomically(tmp_path / "feed", rows * 2)
    tables = [load(plain_spark, odd_dir, table) for table in lookup_names]
    job = start_job(
        read_feed(plain_spark, str(tmp_path / "feed")), *tables, str(tmp_path / "out")
    )
    job.result()
    [dedup_state] = [
        op
        for op in job.query.lastProgress.stateOperators
        if op.operatorName == "dedupe"
    ]
    assert (
        dedup_state.numRowsTotal == 20
        and "rocksdbPutCount" in dedup_state.customMetrics
    )
    assert "RocksDB" not in plain_spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_cleaning_distributes_hot_key_versions_across_tasks(spark, tmp_path, hot_id):
    write_file_atomically(
        tmp_path / "feed",
        [version(change_id, hot_id, "2024-07-01") for change_id in range(2000)],
    )
    denylist = make_df(spark, [("hot", None)], "posting_denylist")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feed = read_feed(spark, str(tmp_path / "feed"))
        cleaned_df = start_cleaning(feed, denylist, str(tmp_path / "out")).result()
    assert collect_sorted_rows(cleaned_df.groupBy("reason").count()) == [
        (hot_id and "denylist", 2000)
    ]
    files = (tmp_path / "out" / "versions").rglob("*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) < 800


def test_late_version_rewrites_only_its_date_partition(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    table_dir = tmp_path / "out" / "daily_salaries"
    no_experience_row = version(
        3, "c", "2024-07-01", minimumyearsexperience=0, average_salary=5.0
    )
    write_file_atomically(
        feed_dir,
        [
            version(1, "a", "2024-07-01"),
            version(2, "b", "2024-08-30"),
            no_experience_row,
        ],
    )
    feed = read_feed(spark, str(feed_dir))
    job = start_daily_salaries(feed, str(table_dir.parent), interval="100 milliseconds")
    try:
        job.query.processAllAvailable()
        original_files = file_names(table_dir / "change_day=2024-08-30")
        write_file_atomically(
            feed_dir,
            [version(4, "d", "2024-07-01", average_salary=7000.0), no_experience_row],
        )
        job.query.processAllAvailable()
    finally:
        job.query.stop()

    assert file_names(table_dir / "change_day=2024-08-30") == original_files
    first_day_df = job.read().filter("change_day = '2024-07-01'").drop("change_day")
    assert collect_sorted_rows(first_day_df) == [
        ("No experience", 1, 0, None),
        ("3-5 years", 2, 2, 6000.0),
    ]


def test_sector_counts_retract_superseded_versions_after_each_batch(spark, tmp_path):
    def apply_and_get_counts(change: dict, sector: str) -> list[tuple]:
        write_file_atomically(tmp_path / "feed", [change])
        feed = read_feed(spark, str(tmp_path / "feed"))
        industry_map = make_df(spark, [("Software", sector)], "industry_map")
        return collect_sorted_rows(
            start_sector_status(feed, industry_map, str(tmp_path / "out")).result()
        )

    closed_version = version(3, "a", "2024-07-03", status_jobstatus="Closed")
    assert apply_and_get_counts(version(1, "a", "2024-07-01"), "Digital") == [
        ("Digital", "Open", 1)
    ]
    assert apply_and_get_counts(closed_version, "Renamed later") == [
        ("Digital", "Closed", 1)
    ]
    assert apply_and_get_counts(version(2, "a", "2024-07-02"), "Digital") == [
        ("Digital", "Closed", 1)
    ]
    assert (
        apply_and_get_counts(version(4, "a", "2024-07-04", categories=None), "Digital")
        == []
    )


def test_sector_counts_are_correct_after_log_compaction(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("jobmill.streaming.sector_counts.COMPACT_EVERY", 2)
    rows = make_edge_case_tables()["posting_feed"]
    for batch_index in range(6):
        write_file_atomically(tmp_path / "feed", rows[batch_index::6])
    feed = read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    job = start_sector_status(
        feed, load(spark, odd_dir, "industry_map"), str(tmp_path / "out")
    )
    assert_matches_sql(job.result(), feed_sql.STREAM_SECTOR_STATUS, odd_dir)


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    def run_and_get_delivery_counts() -> list[tuple]:
        feed = read_feed(spark, str(tmp_path / "feed"))
        daily_metrics_df = start_quality_monitor(feed, str(tmp_path / "out")).result()
        return collect_sorted_rows(daily_metrics_df.select("deliveries"))

    write_file_atomically(tmp_path / "feed", [version(1, "a", "2024-07-01")])
    assert run_and_get_delivery_counts() == [(1,)]
    write_file_atomically(tmp_path / "feed", [version(2, "b", "2024-07-01")])
    os.utime(tmp_path / "feed" / "delivery-1.parquet", (10**9, 10**9))
    assert run_and_get_delivery_counts() == [(2,)]


def test_stream_rejects_tables_written_by_another_run(spark, tmp_path):
    def ingest_export(file_name: str, output_name: str) -> None:
        (tmp_path / file_name).write_text(postings_to_csv([posting()]))
        start_normalizing(
            spark, str(tmp_path / "*.csv"), str(tmp_path / output_name)
        ).result()

    VersionedTables(spark, str(tmp_path / "foreign")).commit({"jobs": spark.range(1)})
    with pytest.raises(ValueError, match="progress log"):
        ingest_export("1.csv", "foreign")

    ingest_export("2.csv", "shared")
    for _ in range(2):
        VersionedTables(spark, str(tmp_path / "shared")).commit(
            {"jobs": spark.range(1)}
        )
    with pytest.raises(StreamingQueryException, match="progress log"):
        ingest_export("3.csv", "shared")


def test_exports_are_ingested_exactly_once_and_links_are_deduplicated(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    exports_dir.mkdir()

    def ingest_export(file_name: str, postings: list[dict], *raw_records: str) -> None:
        (exports_dir / file_name).write_text(postings_to_csv(postings, *raw_records))
        start_normalizing(
            spark, str(exports_dir), str(output_dir), files_per_batch=1
        ).result()

    assert (
        start_normalizing(spark, str(exports_dir), str(output_dir)).result().collect()
        == []
    )
    initial_json = categories_json((1, "A"), (2, "B"))
    reordered_json = categories_json((2, "B"), (1, "A"), (3, "C"))
    ingest_export(
        "1.csv",
        [posting("a", categories=initial_json), posting(None, categories=initial_json)],
    )
    ingest_export(
        "2.csv",
        [
            posting("a", categories=reordered_json),
            posting("b", categories=initial_json),
        ],
        "," * 19,
    )
    remove_last_commit(output_dir)
    ingest_export("3.csv", [posting(None, categories=categories_json((2, "b")))])

    star = read_star(spark, str(output_dir))
    store = VersionedTables(spark, str(output_dir))
    assert collect_sorted_rows(star.jobs.select(JOB_ID)) == [
        (None,),
        (None,),
        ("a",),
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(star.categories) == [
        (1, "A"),
        (2, "B"),
        (2, "b"),
        (3, "C"),
    ]
    assert collect_sorted_rows(star.links) == [
        *[(None, 1, 0), (None, 2, 0)],
        *[("a", 1, 0), ("a", 2, 0), ("a", 3, 2), ("b", 1, 0), ("b", 2, 1)],
    ]
    assert store.read("job_categories").count() == 7
    assert collect_sorted_rows(store.read("quarantine")) == [("2.csv", "," * 19)]
