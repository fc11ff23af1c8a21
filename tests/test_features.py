"""Tests for the base table, feature builders and personas, using hand-computed expectations."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from perkwise import Cohort, Warehouse, conform
from perkwise.features import personas, profile, summary, travel
from perkwise.plans import perks, preparation, user_features
from perkwise.sources import schemas
from perkwise.sources.sinks import create_local_df
from perkwise.workspace import materialize
from tests.support.expected import ExpectedResults, assert_same_rows
from tests.support.tables import MAY_START, make_sessions, write_warehouse


@pytest.fixture(scope="module")
def base_table(spark, sample_tables):
    return materialize(Cohort.of(spark, sample_tables).base_table())


def test_active_users_counts_rows_strictly_after_cutoff(spark, tmp_path):
    at_cutoff = {
        "session_id": "edge",
        "user_id": 3,
        "session_start": datetime(2023, 1, 4),
    }
    sessions = [
        *make_sessions(1),
        *make_sessions(2, 7),
        *make_sessions(3, 7),
        at_cutoff,
        *make_sessions(4, 4) * 2,
    ]
    source = write_warehouse(tmp_path, sessions=sessions + make_sessions(None))

    def get_active_users(**options):
        users_df = preparation.active_users(spark, Warehouse(spark, source, **options))
        return sorted(map(tuple, users_df.collect()))

    assert get_active_users() == [(1, 8, 8), (4, 8, 4)]
    assert get_active_users(cutoff=MAY_START + timedelta(days=5), min_sessions=2) == [
        (1, 2, 2)
    ]


def test_deduplication_keeps_latest_booking_per_trip_with_nulls_first(spark, tmp_path):
    later = MAY_START + timedelta(days=30)
    flights = [
        {"trip_id": "t", "departure_time": later, "destination": "dated"},
        {"trip_id": "t", "departure_time": None, "destination": "undated"},
    ]
    hotels = [
        {"trip_id": "t", "check_in_time": MAY_START, "hotel_name": "z"},
        {
            "trip_id": "t",
            "check_in_time": later,
            "hotel_name": "b",
            "hotel_per_room_usd": 90.0,
        },
        {
            "trip_id": "t",
            "check_in_time": later,
            "hotel_name": "b",
            "hotel_per_room_usd": math.nan,
        },
        {"trip_id": "t", "check_in_time": later, "hotel_name": "a"},
    ]
    tables = {
        "sessions": make_sessions(1, trip_id="t"),
        "flights": flights,
        "hotels": hotels,
    }
    cohort = Cohort.of(spark, write_warehouse(tmp_path, **tables))
    rows = cohort.base_table(
        ["destination", "hotel_name", schemas.NIGHTLY_PRICE_COLUMN]
    ).collect()
    assert rows == [("undated", "b", None)] * 8


def test_model_features_for_cancelled_trip_and_no_trips(spark, tmp_path):
    booking = {"trip_id": "t", "flight_booked": True, "hotel_booked": True}
    sessions = make_sessions(1, page_clicks=3, cancellation=False)
    sessions[0] |= booking | {"flight_discount_amount": 0.25}
    sessions[1] |= booking | {"cancellation": True}
    stay = {
        "check_in_time": MAY_START,
        "check_out_time": MAY_START + timedelta(hours=71),
        "rooms": 2,
    }
    source = write_warehouse(
        tmp_path,
        sessions=sessions + make_sessions(2),
        users=[{"user_id": 1, "birthdate": date(2000, 1, 1), "has_children": True}],
        flights=[{"trip_id": "t", "departure_time": MAY_START + timedelta(hours=2)}],
        hotels=[{"trip_id": "t", "hotel_per_room_usd": 100.0, **stay}],
    )
    features_df = user_features.user_model_features(
        spark, source, as_of=date(2040, 1, 1)
    )
    user_with_trip, user_without_trip = (
        row.asDict() for row in sorted(features_df.collect())
    )
    assert {
        name: value for name, value in user_with_trip.items() if value
    } == pytest.approx(
        {
            "user_id": 1,
            "num_trips": 1,
            "num_flights": 2,
            "num_hotels": 2,
            "cancellation_rate": 1 / 8,
            "avg_trip_duration_days": 2,
            "multi_booking_rate": 1,
            "total_flight_spend": 0.25,
            "total_hotel_spend": 800,
            "total_spend": 800.25,
            "avg_spend_per_trip": 800.25,
            "hotel_vs_flight_ratio": 800 / 800.25,
            "num_sessions": 8,
            "avg_session_duration": 10,
            "avg_clicks_per_session": 3,
            "click_to_booking_ratio": 24,
            "avg_lead_time_days": -0.5,
            "lead_time_variability": math.sqrt(0.5),
            "age": 40,
            "age_bucket_40_60": 1,
            "has_children": 1,
            "family_travel_intensity": 1,
            "avg_discount_amount": 0.25 / 8,
        }
    )
    assert {name: value for name, value in user_without_trip.items() if value != 0} == {
        "user_id": 2,
        "num_sessions": 8,
        "avg_session_duration": 10,
        "last_trip_recency_days": 9999,
        "age_bucket_under_25": 1,
    }


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (travel.travel_features, "user_travel_features"),
        (travel.model_features, "user_model_features"),
        (profile.profile_features, "user_profile_features"),
        (summary.summary_features, "user_summary_features"),
    ],
)
def test_features_from_denormalized_table_match_sql(
    base_table, sample_tables, build, statement
):
    assert_same_rows(
        build(base_table).toArrow(), ExpectedResults(sample_tables).table(statement)
    )


def test_features_are_omitted_for_missing_columns(spark):
    rows = [(1, True, 80.0), (1, None, 20.0)]
    schema = f"user_id int, hotel_booked boolean, {schemas.NIGHTLY_PRICE_COLUMN} double"
    sessions_df = create_local_df(spark, rows, schema)
    assert profile.profile_features(sessions_df).first().asDict() == {
        "user_id": 1,
        "sessions_count": 2,
        "hotel_booked_sum": 1,
        f"{schemas.NIGHTLY_PRICE_COLUMN}_mean": 50,
        f"{schemas.NIGHTLY_PRICE_COLUMN}_sum": 100,
        "booking_count": 1,
        "booking_rate": 0.5,
        "total_revenue_usd": 100,
        "family_flag": 0,
        "high_value_flag": 0,
        "frequent_flag": 0,
    }
    user_summary = summary.summary_features(sessions_df).first().asDict()
    assert user_summary == {"user_id": 1, "total_sessions": 2, "total_hotels_booked": 1}
    assert None not in travel.model_features(sessions_df).first()


def test_missing_rooms_column_defaults_to_one_room(base_table):
    no_rooms_df = travel.model_features(base_table.drop("rooms"))
    columns = ["user_id", "total_hotel_spend"]
    per_room_df = travel.travel_features(base_table)
    assert_same_rows(
        no_rooms_df.select(columns).toArrow(), per_room_df.select(columns).toArrow()
    )


def test_optional_columns_add_features(spark):
    rows = [(1, 100.0, 30.0, 20, "ios", 4), (1, 300.0, None, 22, "ios", None)]
    schema = """user_id int, flight_distance_km double, hotel_total_spend_usd double, age int,
                OS string, events_count int"""
    sessions_df = create_local_df(spark, rows, schema)
    assert travel.travel_features(sessions_df).first().avg_km_flown == 200
    assert travel.model_features(sessions_df).first().avg_km_flown == 200
    user_summary = summary.summary_features(sessions_df).first()
    assert (user_summary.avg_age, user_summary.avg_hotel_spend_usd) == (21, 30)
    user_profile = profile.profile_features(sessions_df).first()
    assert (
        user_profile.top_device,
        user_profile.events_count_mean,
        user_profile.total_revenue_usd,
    ) == ("ios", 4, 30)


def test_cohort_supports_distance_and_tracking_columns(shuffling_spark, sample_tables):
    columns = [*schemas.BASE, *schemas.TRACKING_DETAILS, "flight_distance_km"]
    cohort = Cohort.of(shuffling_spark, sample_tables).using(columns)
    expected = ExpectedResults(sample_tables)
    distances = expected.table("user_km_flown").drop_columns("measured_sessions")
    assert_same_rows(
        travel.travel_features(cohort).select(distances.column_names).toArrow(),
        distances,
    )
    bookings = expected.table("user_booking_activity")
    assert_same_rows(
        summary.summary_features(cohort).select(bookings.column_names).toArrow(),
        bookings,
    )


def test_conform_normalizes_external_schema(spark):
    rows = [("ann", "2023-05-01 10:00:00", "2023-05-01T10:30:00", 1, "Oslo")] * 2
    rows.append(("ann", "soon", None, 0, "Rome"))
    schema = "guest string, session_start string, session_end string, Cancelled int, to_city string"
    user = profile.profile_features(
        conform(create_local_df(spark, rows, schema), "guest")
    ).first()
    assert (user.user_id, user.sessions_count, user.session_duration_min_sum) == (
        "ann",
        3,
        60,
    )
    assert (user.cancellation_sum, user.top_destination) == (2, "Oslo")


def test_personas_use_first_matching_rule_and_nulls_never_match(spark):
    metrics = [
        "revenue",
        "clicks",
        "cancel_share",
        "nights",
        "hotels",
        "bags",
        "discount_usage",
    ]
    cases = {
        "Jetsetter": [2, 2, 2, 2, 2, 2, 2],
        "Flexer": [2, 1, 2, 2, 2, 2, 2],
        "Lounger": [1, 2, 1, 2, 1, 2, 2],
        "Packmaster": [0, 0, 0, 2, 0, 2, 2],
        "Bargainer": [2, None, 0, None, 2, None, 2],
        "Default": [1, 1, 1, 1, 1, 1, 1],
    }
    schema = schemas.to_ddl({"wanted": "string", **dict.fromkeys(metrics, "int")})
    users_df = create_local_df(
        spark, [(name, *values) for name, values in cases.items()], schema
    )
    users_df = users_df.withColumn("is_parent", lit(None).cast("boolean"))
    thresholds = personas.fit_thresholds(users_df.where("wanted = 'Default'"))
    assert all(
        row.persona == row.wanted
        for row in personas.assign_personas(users_df, thresholds).collect()
    )
    unmatched_df = personas.assign_personas(users_df, dict.fromkeys(thresholds))
    assert {row.perk for row in unmatched_df.collect()} == {"10% Discount"}


def test_rerun_with_new_quantile_level_overwrites_assignments(
    spark, sample_tables, tmp_path
):
    user_count = perks.persona_perks(spark, sample_tables, tmp_path).count()
    perks.persona_perks(spark, sample_tables, tmp_path, high_level=1.0)
    saved_rows = spark.read.parquet(str(tmp_path / "perks")).collect()
    assert len(saved_rows) == user_count
    assert {row.persona for row in saved_rows} == {"Packmaster", "Default"}
