"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest

from perkwise import workspace


def test_staging_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(workspace.materialize(spark.range(3)))
    with workspace.staging_scope(spark):
        [staged_df] = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        scoped_dir = get_table_dir(staged_df)
        assert staged_df.count() == 3
    assert (
        unscoped_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(spark, spark.range(5).count, lambda: "quick") == [
        5,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_overlapping_writes_restore_shuffle_cleanup_setting(spark):
    session = spark.newSession()
    config_key = workspace.SHUFFLE_CLEANUP_SETTING
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def simulate_first_write():
        with workspace._shuffle_cleanup_enabled(session):
            first_started.set()
            assert second_started.wait(60)
        first_finished.set()

    def simulate_second_write():
        assert first_started.wait(60)
        with workspace._shuffle_cleanup_enabled(session):
            second_started.set()
            assert first_finished.wait(60)
            return session.conf.get(config_key)

    assert workspace.run_concurrently(
        session, simulate_first_write, simulate_second_write
    ) == [None, "true"]
    assert session.conf.get(config_key) == "false"
