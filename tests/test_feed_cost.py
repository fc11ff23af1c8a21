"""Tests for the number of rows that incremental feed jobs read to process a small batch."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from perkwise import definitions
from perkwise.jobs import discover_jobs
from perkwise.sources import buckets
from tests.support.event_log import event_log, count_rows_read
from tests.support.expected import ExpectedResults, assert_same_rows
from tests.support.tables import (
    MAY_START,
    add_file,
    make_delivery,
    make_sessions,
    write_warehouse,
)

JOBS = (
    "merge_session_feed",
    "refresh_user_features",
    "refresh_persona_perks",
    "stream_session_enrichment",
    "stream_hourly_conversion",
    "stream_persona_perks",
    "stream_cluster_scoring",
    "stream_adaptive_segments",
)
USERS, VISITS, TRIPS = 200, 150, 5


@pytest.fixture(scope="module")
def caught_up(shuffling_spark, tmp_path_factory):
    """Run every job on a large and a small batch, leaving another small batch pending."""
    base_dir = tmp_path_factory.mktemp("feed")
    sessions = [
        row
        for user_id in range(USERS)
        for row in make_sessions(user_id, VISITS, page_clicks=user_id)
    ]
    # A lookup reads one row group per key, so keep the trip count per user realistically small.
    for row in sessions[:: VISITS // TRIPS]:
        row["trip_id"] = row["session_id"]
    tables = {
        "sessions": sessions,
        "users": [
            {"user_id": user_id, "has_children": False} for user_id in range(20_000)
        ],
        "flights": [
            {"trip_id": row["session_id"], "base_fare_usd": 9.0} for row in sessions
        ],
        "hotels": [
            {"trip_id": row["session_id"], "check_out_time": MAY_START}
            for row in sessions
        ],
        "session_feed": [
            make_delivery(index, 0, row) for index, row in enumerate(sessions[::2])
        ],
    }
    source = write_warehouse(base_dir / "tables", **tables)

    def run_job(name):
        return discover_jobs()[name](shuffling_spark, source, base_dir / name)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(buckets, "ROW_GROUP_BYTES", 1_000)
        for user_id in (1, 2):
            list(pool.map(run_job, JOBS))
            reassigned_session = sessions[VISITS * user_id] | {"user_id": 10 + user_id}
            add_file(
                source,
                "session_feed",
                [make_delivery(-user_id, user_id, reassigned_session)],
            )
        yield run_job, source, sum(map(len, tables.values()))


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_and_rerun_avoid_full_scans(
    shuffling_spark, caught_up, tmp_path, name
):
    run_job, source, total_rows = caught_up
    for attempt in ("batch", "rerun"):
        with event_log(shuffling_spark, tmp_path / attempt):
            result_df = run_job(name)
    assert 0 < count_rows_read(tmp_path / "batch") < 0.1 * total_rows
    assert count_rows_read(tmp_path / "rerun") < 5
    if definitions.has_sql_definition(name):
        assert_same_rows(result_df.toArrow(), ExpectedResults(source).table(name))
