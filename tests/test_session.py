"""Tests for scratch directories, session configuration and concurrent actions."""

from types import SimpleNamespace

import pytest

from jobmill.session import (
    broadcasts_up_to,
    checkpoint,
    run_concurrently,
    setting,
    get_shared_dir,
    unique_work_dir,
)
from jobmill.sources.scratch import ScratchDirectory, materialize
from jobmill.sources.storage import exists, fingerprint_files


def make_fake_session(
    master: str, configured_dir: str | None, recorded_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    recorded_dirs = []
    assert (
        get_shared_dir(make_fake_session("yarn", "hdfs:///scratch", recorded_dirs))
        == "hdfs:///scratch"
    )
    assert recorded_dirs == ["hdfs:///scratch"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", None, recorded_dirs))


def test_local_session_falls_back_to_temp_dir():
    recorded_dirs = []
    assert [
        get_shared_dir(make_fake_session("local[2]", None, recorded_dirs))
    ] == recorded_dirs


def test_work_dirs_are_unique_and_checkpoints_use_shared_dir(spark):
    first_dir = unique_work_dir(spark, "test")
    second_dir = unique_work_dir(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    initial_fingerprint = fingerprint_files(spark, checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    assert fingerprint_files(spark, checkpoint_dir) > initial_fingerprint


def test_scratch_cleanup_runs_on_failure_and_preserves_materialized_results(spark):
    with pytest.raises(ZeroDivisionError), ScratchDirectory(spark, "test") as scratch:
        scratch_df = scratch.table(spark.range(7))
        result = materialize(scratch_df, "test")
        raise ZeroDivisionError
    assert not any(exists(spark, file) for file in scratch_df.inputFiles())
    assert result.count() == 7


@pytest.mark.parametrize("key", ["spark.sql.shuffle.partitions", "spark.jobmill.unset"])
def test_config_is_restored_after_override(spark, key):
    original_value = spark.conf.get(key, None)
    with setting(spark, key, "3"):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) == original_value


@pytest.mark.parametrize(
    ("own", "lowered"),
    [("10MB", "4096"), ("10485760b", "4096"), ("2k", "2048"), ("-1", "-1")],
)
def test_broadcast_threshold_is_temporarily_lowered_but_never_raised(
    spark, own, lowered
):
    key = "spark.sql.autoBroadcastJoinThreshold"
    with setting(spark, key, own):
        with broadcasts_up_to(spark, 4096):
            assert spark.conf.get(key) == lowered
        assert spark.conf.get(key) == own


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
