"""Tests that streaming and refresh jobs reach the same state regardless of failures or batching."""

import math
import statistics
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from perkwise import Warehouse, definitions
from perkwise.jobs import discover_jobs
from perkwise.plans import refresh
from perkwise.sources.batch_table import BatchTable
from perkwise.sources.keyed_table import KeyedTable
from perkwise.streaming import activity, intake, live_segments
from tests.support import laws
from tests.support.expected import ExpectedResults, assert_same_rows
from tests.support.tables import (
    MAY_START,
    add_file,
    make_edge_case_tables,
    csv_line,
    make_delivery,
    make_sessions,
    write_warehouse,
)

# Job name -> (incremental input, output where a failure is injected after the second batch).
JOBS = {
    "stream_export_intake": ("export_lines", "sessions"),
    "stream_session_enrichment": ("session_feed", "sessions"),
    "stream_hourly_conversion": ("session_feed", "hours"),
    "stream_active_users": ("sessions", "progress"),
    "stream_persona_perks": ("session_feed", "deliveries"),
    "stream_cluster_scoring": ("session_feed", "scores"),
    "stream_adaptive_segments": ("session_feed", "members"),
    "merge_session_feed": ("session_feed", "sessions"),
    "refresh_user_features": ("session_feed", "features"),
    "refresh_persona_perks": ("session_feed", "perks"),
}


class InjectedFailure(Exception):
    """Simulated failure raised immediately after a write."""


def inject_write_failures(write_fn, doomed_paths):
    def write_then_fail_once(table, batch_number, *args, **kwargs):
        result = write_fn(table, batch_number, *args, **kwargs)
        if batch_number >= 2 and table.path in doomed_paths:
            doomed_paths.remove(table.path)
            raise InjectedFailure("made-up outage")
        return result

    return write_then_fail_once


def run_in_pieces(spark, name, folder, doomed_paths):
    """Run a job on a third of its input, inject a failure during the rest, then rerun it twice."""
    (input_table, output_table), tables = JOBS[name], make_edge_case_tables(seed=2)
    rows = tables.pop(input_table)
    source = write_warehouse(folder / "tables", **tables, **{input_table: rows[::3]})

    def run_job():
        return discover_jobs()[name](
            spark, Warehouse(spark, source, batch_bytes=1), folder / "out"
        )

    run_job()
    add_file(source, input_table, rows[1::3])
    add_file(source, input_table, rows[2::3])
    doomed_paths.add(str(folder / "out" / output_table))
    with pytest.raises(
        (InjectedFailure, StreamingQueryException), match="made-up outage"
    ):
        run_job()
    return (
        run_job().toArrow(),
        run_job().toArrow(),
        ExpectedResults(source),
        folder / "out",
    )


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    failure_paths = set()
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(
            KeyedTable,
            "commit",
            inject_write_failures(KeyedTable.commit, failure_paths),
        )
        patch.setattr(
            BatchTable,
            "append",
            inject_write_failures(BatchTable.append, failure_paths),
        )
        job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
        return {
            name: pool.submit(run_in_pieces, spark, name, job_dir, failure_paths)
            for name, job_dir in job_dirs.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_resumed_job_matches_uninterrupted_run(interrupted, name):
    resumed_result, rerun_result, expected, _ = interrupted[name].result()
    assert_same_rows(rerun_result, resumed_result)
    if definitions.has_sql_definition(name):
        assert_same_rows(resumed_result, expected.table(name))
    else:
        getattr(laws, name)(resumed_result.to_pandas(), expected)


def test_streamed_export_lines_are_written_exactly_once(interrupted):
    *_, expected, output_dir = interrupted["stream_export_intake"].result()
    expected_sessions = expected.table("load_session_export")
    saved_sessions = expected.query(f"FROM '{output_dir}/sessions/*/*.parquet'")
    assert_same_rows(
        saved_sessions.select(expected_sessions.column_names), expected_sessions
    )
    validation_sql = definitions.statement("judged_export_lines")
    assert_same_rows(
        expected.query(
            f"SELECT line_id, file_name FROM '{output_dir}/quarantine/*/*.parquet'"
        ),
        expected.query(
            f"SELECT line_id, file_name FROM ({validation_sql}) WHERE status = 'rejected'"
        ),
    )


def test_csv_files_are_ingested_once_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    # Synthetic input: a header, a record with two unparseable values, and a truncated record.
    (landing_dir / "a.csv").write_text(
        f"session_id,\n{csv_line(nights='two', married='?')}\nx,1"
    )
    first_result = intake.stream_export_intake(
        spark, landing_dir, tmp_path / "out"
    ).collect()
    assert first_result == [("a.csv", 1, 1, 1, 2)]
    (landing_dir / "b.csv").write_text(csv_line(nights=2))
    second_result = intake.stream_export_intake(
        spark, landing_dir, tmp_path / "out"
    ).collect()
    assert sorted(second_result) == [*first_result, ("b.csv", 1, 0, 0, 0)]


@pytest.mark.parametrize("name", ["stream_session_enrichment", "merge_session_feed"])
def test_deliveries_with_null_session_id_are_quarantined_once(interrupted, name):
    *_, expected, output_dir = interrupted[name].result()
    assert_same_rows(
        expected.query(
            f"SELECT delivery_id FROM '{output_dir}/quarantine/**/*.parquet'"
        ),
        expected.query(
            "SELECT DISTINCT delivery_id FROM session_feed WHERE session_id IS NULL"
        ),
    )


def test_correction_retracts_hourly_aggregate_and_stale_delivery_is_ignored(
    spark, tmp_path
):
    original, corrected = make_sessions(1, 2, session_id="s", flight_booked=True)
    source = write_warehouse(
        tmp_path / "tables", session_feed=[make_delivery(1, 1, original)]
    )

    def run_hourly_conversion():
        return activity.stream_hourly_conversion(
            spark, source, tmp_path / "out"
        ).collect()

    assert run_hourly_conversion() == [(MAY_START, 1, 1, 0, 1.0)]
    add_file(
        source,
        "session_feed",
        [make_delivery(3, 2, corrected | {"flight_booked": None})],
    )
    assert run_hourly_conversion() == [(corrected["session_start"], 1, 0, 0, 0.0)]
    add_file(source, "session_feed", [make_delivery(2, 2, original)])
    assert run_hourly_conversion() == [(corrected["session_start"], 1, 0, 0, 0.0)]


def test_reassigned_session_updates_both_users_and_duplicates_are_dropped(
    spark, tmp_path
):
    sessions = [
        *make_sessions(1),
        *make_sessions(2, 7),
        *make_sessions(3),
        *make_sessions(4, 4) * 2,
    ]
    feed = [make_delivery(1, 0, sessions[0] | {"user_id": 2})]
    source = write_warehouse(tmp_path, sessions=sessions, session_feed=feed)
    statuses_df = refresh.refresh_persona_perks(spark, source).select(
        "user_id", "status"
    )
    assert dict(statuses_df.collect()) == {
        1: "removed",
        2: "added",
        3: "same",
        4: "removed",
    }


def test_adaptive_centroids_shift_only_for_updated_users(spark, tmp_path):
    sessions = [
        row
        for user_id in range(40)
        for row in make_sessions(user_id, page_clicks=100 * (user_id % 4))
    ]
    updated_sessions = [
        row | {"page_clicks": 330} for row in sessions if row["page_clicks"] == 300
    ]
    feed = [make_delivery(index, 0, row) for index, row in enumerate(updated_sessions)]
    source = write_warehouse(tmp_path, sessions=sessions, session_feed=feed)
    # After standardization, clicks per session and clicks per trip each increase by 30 / stddev.
    updated_centroid_shift = math.sqrt(2) * 30 / statistics.pstdev([0, 100, 200, 300])
    for user in live_segments.stream_adaptive_segments(spark, source).collect():
        assert (user.cluster, user.distance) == (
            user.trained_cluster,
            pytest.approx(0, abs=1e-9),
        )
        expected_shift = updated_centroid_shift if user.user_id % 4 == 3 else 0
        assert user.centre_shift == pytest.approx(expected_shift, abs=1e-9)
