"""Check physical plans for the optimizations that keep jobs efficient on large tables."""

import re

import pytest

from perkwise import Cohort
from perkwise.features import travel
from tests.support.tables import make_edge_case_tables, write_warehouse


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def cohort(shuffling_spark, sample_tables):
    return Cohort.of(shuffling_spark, sample_tables)


def extract_shuffle_keys(plan):
    matches = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_base_table_prunes_columns_and_pushes_down_cutoff_filter(cohort, plan_of):
    plan = plan_of(cohort.base_table(["flight_booked"]))
    assert set(re.findall(r"(\w+)\.parquet\]", plan)) == {"sessions"}
    assert plan.count("GreaterThan(session_start,2023-01-04T00:00)") == plan.count(
        "ReadSchema"
    )
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        "session_id",
        "user_id",
        "session_start",
        "flight_booked",
    }


def test_base_table_shuffles_sessions_once(cohort, plan_of):
    plan = plan_of(cohort.base_table(["session_id", "gender"]))
    # One shuffle for per-user counts, then one each for sessions, active users and accounts on the salted key.
    assert extract_shuffle_keys(plan) == ["user_id", *["user_id, user_id_slice"] * 3]


def test_features_shuffle_each_input_once_without_broadcast(cohort, plan_of):
    plan = plan_of(travel.undated_model_features(cohort))
    assert extract_shuffle_keys(plan) == [
        *["trip_id"] * 3,
        *["user_id"] * 3,
        "user_id, user_id_slice",
    ]
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)
    assert len(re.findall(r"row_number\(\), 1, Partial", plan)) == 2


def test_hot_key_duplicates_are_aggregated_before_shuffle(
    shuffling_spark, tmp_path, plan_of
):
    source = write_warehouse(tmp_path, **make_edge_case_tables(hot_copies=True))
    plan = plan_of(Cohort.of(shuffling_spark, source).sessions([]))
    assert re.search(r"Exchange \(\d+\)\s+\+- HashAggregate", plan)
