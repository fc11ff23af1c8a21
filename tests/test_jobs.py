"""Check every job on several datasets against its SQL definition or a brute-force fallback."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from perkwise import definitions
from perkwise.jobs import discover_jobs
from tests.support import laws
from tests.support.expected import ExpectedResults, assert_same_rows
from tests.support.tables import make_edge_case_tables, write_warehouse

JOBS = discover_jobs()
# Together, these jobs cover every session deduplication strategy.
DUPLICATE_HANDLING_JOBS = (
    "base_sessions",
    "user_tracked_profile",
    "source_integrity_audit",
    "perk_test_lift",
    "merge_session_feed",
    "refresh_user_features",
    "stream_active_users",
)
CASES = [
    *((tables, job) for tables in ("sample", "awkward", "empty") for job in JOBS),
    *(("hot_copies", job) for job in DUPLICATE_HANDLING_JOBS),
]
EMPTY_INPUT_ROW_COUNTS = {"approx_describe_numeric": 13, "approx_monthly_users": 1}


@pytest.fixture(scope="module")
def inputs(spark, shuffling_spark, sample_tables, tmp_path_factory):
    def write_tables(tables):
        return write_warehouse(tmp_path_factory.mktemp("tables"), files=2, **tables)

    return {
        "sample": (spark, sample_tables),
        "awkward": (shuffling_spark, write_tables(make_edge_case_tables())),
        "hot_copies": (
            shuffling_spark,
            write_tables(make_edge_case_tables(seed=1, hot_copies=True)),
        ),
        "empty": (spark, write_tables({})),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected jobs in a thread pool, since a single job leaves most cores idle."""

    def run_job(tables, job):
        return JOBS[job](*inputs[tables]).toArrow()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["job"])
        for item in request.session.items
        if item.function is test_job
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job(inputs, results, tables, job):
    result = results[tables, job].result()
    expected = ExpectedResults(inputs[tables][1])
    if definitions.has_sql_definition(job):
        assert_same_rows(result, expected.table(job))
    elif tables == "empty":
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
    else:
        getattr(laws, job)(result.to_pandas(), expected)
