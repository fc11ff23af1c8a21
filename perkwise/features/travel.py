"""Travel, spending, engagement, timing, demographic and discount features per user."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from perkwise.features.totals import Features, Sessions, UserTotals
from perkwise.functions.numbers import flag, zero_if_null
from perkwise.functions.timing import (
    AGE_DATE,
    days_between,
    age_in_fractional_years,
    local_time,
)
from perkwise.sources import schemas
from perkwise.workspace import materialize

RECENCY = "last_trip_recency_days"
LAST_CHECK_OUT = "last_check_out"
# Sentinel recency for users with no hotel check-out.
NO_TRIP_RECENCY = 9999

# Session-level input columns for the model features.
MODEL_INPUTS = (
    *schemas.SESSIONS,
    "birthdate",
    "married",
    "has_children",
    "departure_time",
    "check_in_time",
    "check_out_time",
    "rooms",
    schemas.NIGHTLY_PRICE_COLUMN,
)

# Schema of the non-null features used for clustering.
MODEL_FEATURES = {
    "num_trips": "bigint",
    "num_flights": "bigint",
    "num_hotels": "bigint",
    "cancellation_rate": "double",
    "avg_trip_duration_days": "double",
    "multi_booking_rate": "double",
    "total_flight_spend": "double",
    "total_hotel_spend": "double",
    "total_spend": "double",
    "avg_spend_per_trip": "double",
    "hotel_vs_flight_ratio": "double",
    "num_sessions": "bigint",
    "avg_session_duration": "double",
    "avg_clicks_per_session": "double",
    "click_to_booking_ratio": "double",
    "avg_lead_time_days": "double",
    "lead_time_variability": "double",
    RECENCY: "bigint",
    "age": "double",
    "age_bucket_under_25": "int",
    "age_bucket_25_40": "int",
    "age_bucket_40_60": "int",
    "age_bucket_60_plus": "int",
    "married": "int",
    "has_children": "int",
    "family_travel_intensity": "bigint",
    "flight_discount_usage_rate": "double",
    "hotel_discount_usage_rate": "double",
    "avg_discount_amount": "double",
}


def travel_features(sessions: Sessions, as_of: date = AGE_DATE) -> DataFrame:
    """Build descriptive features. Missing values stay null, and hotel spend is for one room."""
    totals = UserTotals(sessions)
    recency = days_between(
        totals.max("check_out_time"), totals.latest("check_out_time")
    )
    features = {
        **_trip_features(totals),
        **_spending_features(totals, "room_cost", epsilon=1e-6),
        **_engagement_features(totals, epsilon=1e-6),
        **_lead_time_features(totals),
        RECENCY: recency,
        "age": age_in_fractional_years(totals.birth_day(), as_of),
        "married": totals.account("married"),
        "has_children": totals.account("has_children"),
        **_discount_features(totals),
    }
    return totals.select(features).drop("total_spend")


def model_features(sessions: Sessions, as_of: date = AGE_DATE) -> DataFrame:
    """Build numeric, non-null clustering features, using defaults for missing inputs."""
    users = materialize(undated_model_features(sessions, as_of))
    if isinstance(sessions, DataFrame) and "check_out_time" in sessions.columns:
        # Rows with a null user_id get no features, but still count toward the latest check-out.
        return with_recency(users, sessions.agg(F.max("check_out_time")).first()[0])
    return with_recency(users, get_latest_check_out(users))


def undated_model_features(sessions: Sessions, as_of: date = AGE_DATE) -> DataFrame:
    """Compute the features in `model_definitions`. Each row depends only on that user's data."""
    totals = UserTotals(sessions)
    return totals.select(model_definitions(totals, as_of))


def model_definitions(totals: UserTotals, as_of: date = AGE_DATE) -> Features:
    """Return the model feature expressions, with the last check-out in place of recency."""
    trip_features = _trip_features(totals)
    hotel_cost_col = "stay_cost" if totals.has("rooms") else "room_cost"
    age = zero_if_null(age_in_fractional_years(totals.birth_day(), as_of))
    has_children = flag(totals.account("has_children"))
    return {
        **_fill_nulls_with_zero(trip_features),
        **_fill_nulls_with_zero(
            _spending_features(totals, hotel_cost_col, epsilon=1e-9)
        ),
        **_fill_nulls_with_zero(_engagement_features(totals, epsilon=1e-9)),
        **_fill_nulls_with_zero(_lead_time_features(totals)),
        LAST_CHECK_OUT: totals.max("check_out_time"),
        "age": age,
        "age_bucket_under_25": flag(age < 25),
        "age_bucket_25_40": flag((age >= 25) & (age < 40)),
        "age_bucket_40_60": flag((age >= 40) & (age < 60)),
        "age_bucket_60_plus": flag(age >= 60),
        "married": flag(totals.account("married")),
        "has_children": has_children,
        "family_travel_intensity": has_children * trip_features["num_trips"],
        **_fill_nulls_with_zero(_discount_features(totals)),
    }


def get_latest_check_out(users: DataFrame) -> datetime | None:
    """Return the latest check-out across users, used as the reference time for recency."""
    return users.agg(F.max(LAST_CHECK_OUT)).first()[0]


def recency_at(horizon: datetime | None) -> Column:
    """Return the days from the last check-out to `horizon`, defaulting to `NO_TRIP_RECENCY`."""
    return coalesce(
        days_between(LAST_CHECK_OUT, local_time(horizon)), lit(NO_TRIP_RECENCY)
    )


def with_recency(users: DataFrame, horizon: datetime | None) -> DataFrame:
    """Replace each user's last check-out with their recency as of `horizon`."""
    recency_df = users.withColumn(LAST_CHECK_OUT, recency_at(horizon))
    return recency_df.withColumnRenamed(LAST_CHECK_OUT, RECENCY)


def _trip_features(totals: UserTotals) -> Features:
    features = {
        "num_trips": totals.distinct("trip_id"),
        "num_flights": totals.sum("flight_booked"),
        "num_hotels": totals.sum("hotel_booked"),
        "cancellation_rate": totals.mean("cancellation"),
    }
    if "flight_distance_km" in totals.sessions.columns:
        features["avg_km_flown"] = totals.mean("flight_distance_km")
    if totals.expects("stay_days"):
        features["avg_trip_duration_days"] = totals.mean("stay_days")
    features["multi_booking_rate"] = try_divide(
        totals.combined_trips(), features["num_trips"]
    )
    return features


def _spending_features(
    totals: UserTotals, hotel_cost_col: str, epsilon: float
) -> Features:
    """Return spending features. `epsilon` avoids division by zero for users with no spend."""
    # By convention in these tables, flight spend sums discount amounts rather than fares.
    flight_spend = totals.sum("flight_discount_amount").cast("double")
    hotel_spend = totals.sum(hotel_cost_col).cast("double")
    total_spend = flight_spend + hotel_spend
    return {
        "total_flight_spend": flight_spend,
        "total_hotel_spend": hotel_spend,
        "total_spend": total_spend,
        "avg_spend_per_trip": try_divide(total_spend, totals.distinct("trip_id")),
        "hotel_vs_flight_ratio": try_divide(hotel_spend, total_spend + epsilon),
    }


def _engagement_features(totals: UserTotals, epsilon: float) -> Features:
    """Return engagement features. `epsilon` avoids division by zero for users with no trips."""
    smoothed_trip_count = totals.distinct("trip_id") + epsilon
    return {
        "num_sessions": totals.session_count(),
        "avg_session_duration": totals.mean("session_duration_min"),
        "avg_clicks_per_session": totals.mean("page_clicks"),
        "click_to_booking_ratio": totals.sum("page_clicks") / smoothed_trip_count,
    }


def _lead_time_features(totals: UserTotals) -> Features:
    return {
        "avg_lead_time_days": totals.mean("lead_days"),
        "lead_time_variability": totals.deviation("lead_days"),
    }


def _discount_features(totals: UserTotals) -> Features:
    return {
        "flight_discount_usage_rate": totals.mean("flight_discount"),
        "hotel_discount_usage_rate": totals.mean("hotel_discount"),
        "avg_discount_amount": totals.mean("discount_amount"),
    }


def _fill_nulls_with_zero(features: Features) -> Features:
    return {name: zero_if_null(value) for name, value in features.items()}
