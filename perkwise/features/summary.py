"""Compact per-user numeric features for component analysis and cluster count selection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, unix_date

from perkwise.features.totals import Features, Sessions, UserTotals
from perkwise.functions.numbers import flag, zero_if_null
from perkwise.functions.timing import AGE_DATE, age_in_whole_years


def summary_features(sessions: Sessions, as_of: date = AGE_DATE) -> DataFrame:
    """Compute sixteen non-null features per user.

    Features with missing inputs are omitted. Optional columns, such as country or booking
    date, add extra features.
    """
    totals = UserTotals(sessions)
    return totals.select(summary_definitions(totals, as_of))


def summary_definitions(totals: UserTotals, as_of: date = AGE_DATE) -> Features:
    """Return the column expressions for `summary_features`."""
    # Maps each feature name to its (input quantity, expression builder).
    feature_specs = {
        "age": (
            "birthdate",
            lambda x: age_in_whole_years(unix_date(totals.first_known(x)), as_of),
        ),
        "avg_clicks": ("page_clicks", totals.mean),
        "total_cancellation": ("cancellation", totals.sum),
        "gender": ("gender", lambda name: flag(totals.account_is(name, "M"))),
        "married": ("married", lambda name: flag(totals.account(name))),
        "session_duration_min": ("session_duration_min", totals.mean),
        "avg_flight_discount": ("flight_discount", totals.mean),
        "total_flight_discount": ("flight_discount", totals.sum),
        "avg_hotel_discount": ("hotel_discount", totals.mean),
        "total_hotel_discount": ("hotel_discount", totals.sum),
        "total_sessions": ("user_id", totals.count),
        "total_flights_booked": ("flight_booked", totals.sum),
        "total_hotels_booked": ("hotel_booked", totals.sum),
        "avg_flight_fare_usd": ("base_fare_usd", totals.mean),
        "total_flight_fare_usd": ("base_fare_usd", totals.sum),
        "avg_age": ("age", totals.mean),
        "n_unique_destinations": ("destination", totals.distinct),
    }
    if "hotel_total_spend_usd" in totals.sessions.columns:
        feature_specs["avg_hotel_spend_usd"] = ("hotel_total_spend_usd", totals.mean)
        feature_specs["total_hotel_spend_usd"] = ("hotel_total_spend_usd", totals.sum)
    features = {
        name: zero_if_null(build_expr(quantity))
        for name, (quantity, build_expr) in feature_specs.items()
        if totals.has(quantity)
    }
    return features | booking_activity(totals)


def booking_activity(totals: UserTotals) -> Features:
    """Return booking date range and distinct month, country and trip type counts, if tracked."""
    features = {}
    if totals.has("booking_day"):
        first = totals.min("booking_day")
        last = totals.max("booking_day")
        features |= {
            "first_booking": first,
            "last_booking": last,
            "days_active": zero_if_null(datediff(last, first)).cast("bigint"),
            "bookings_per_month": totals.distinct("booking_month"),
        }
    distinct_count_cols = {
        "n_unique_countries": "country",
        "n_unique_trip_types": "trip_type",
    }
    for name, category_col in distinct_count_cols.items():
        if totals.has(category_col):
            features[name] = totals.distinct(category_col)
    return features
