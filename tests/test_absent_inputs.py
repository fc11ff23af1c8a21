"""Tests for jobs on a warehouse with missing optional columns or tables."""

import pyarrow.parquet as pq
import pytest

from perkwise.plans import clusters, perks, preparation, user_features
from tests.support.expected import ExpectedResults, assert_same_rows

HOTEL_STAY_COLUMNS = (
    "hotel_price_per_room_night_usd",
    "hotel_total_spend_usd",
    "nights",
    "rooms",
)


@pytest.fixture
def without(sample_tables, tmp_path):
    def copy_warehouse(*excluded):
        for name in {"sessions", "users", "flights", "hotels"}.difference(excluded):
            table = pq.read_table(f"{sample_tables}/{name}.parquet")
            selected_columns = [
                column for column in table.column_names if column not in excluded
            ]
            pq.write_table(table.select(selected_columns), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return copy_warehouse


@pytest.mark.parametrize(
    ("absent", "lost"),
    [
        (
            "rooms",
            {
                f"{name}_{agg}"
                for name in HOTEL_STAY_COLUMNS[1::2]
                for agg in ("mean", "sum")
            },
        ),
        ("destination", {"unique_destinations_count", "top_destination"}),
        (
            "hotels",
            {f"{name}_{agg}" for name in HOTEL_STAY_COLUMNS for agg in ("mean", "sum")},
        ),
        ("users", {"age", "age_group"}),
    ],
)
def test_profile_omits_features_with_missing_inputs(
    spark, sample_tables, without, absent, lost
):
    result = user_features.user_profile_features(spark, without(absent)).toArrow()
    full_profile = ExpectedResults(sample_tables).table("user_profile_features")
    assert set(full_profile.column_names) - set(result.column_names) == lost
    unaffected = result.drop_columns(
        ["total_revenue_usd", "high_value_flag", "family_flag"]
    )
    assert_same_rows(unaffected, full_profile.select(unaffected.column_names))


def test_missing_rooms_column_defaults_to_one_room(spark, sample_tables, without):
    spend_columns = ["user_id", "total_hotel_spend"]
    result = user_features.user_model_features(spark, without("rooms")).select(
        spend_columns
    )
    per_room_spend = (
        ExpectedResults(sample_tables)
        .table("user_travel_features")
        .select(spend_columns)
    )
    assert_same_rows(result.toArrow(), per_room_spend)


@pytest.mark.parametrize(
    "job",
    [preparation.base_sessions, perks.persona_perks, clusters.saved_cluster_profiles],
)
def test_jobs_run_without_a_hotels_table(shuffling_spark, without, job):
    assert not job(shuffling_spark, without("hotels")).isEmpty()
