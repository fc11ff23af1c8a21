"""Wide per-user marketing profile, built from feature groups that can also be used separately."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, to_date, try_divide

from perkwise.features.totals import Features, Sessions, UserTotals
from perkwise.functions.numbers import bucketize, flag
from perkwise.functions.timing import DAYS_PER_YEAR, days_between
from perkwise.sources.schemas import NIGHTLY_PRICE_COLUMN

# Session columns that the profile counts, averages or ranks, when present.
BOOKING_FLAGS = ("flight_booked", "hotel_booked", "flight_discount", "hotel_discount")
TRACKING_FLAGS = ("is_logged_in", "is_mobile")
AMOUNTS = (
    "session_duration_min",
    "flight_discount_amount",
    "hotel_discount_amount",
    "flight_fare_usd",
    NIGHTLY_PRICE_COLUMN,
    "hotel_total_spend_usd",
    "nights",
    "rooms",
    "base_fare_usd",
)
ENGAGEMENT = ("email_opens", "email_clicks", "page_views", "clicks", "events_count")
CHANNELS = ("device", "device_type", "os", "browser", "source", "utm_source")

# Right-open age buckets. Marketing's established labels are one year off these bounds.
AGE_EDGES = (0, 24, 34, 44, 54, 64, 120)
AGE_LABELS = ("<25", "25-34", "35-44", "45-54", "55-64", "65+")

HIGH_VALUE_QUANTILE = 0.9
FREQUENT_USER_QUANTILE = 0.75


def profile_features(sessions: Sessions) -> DataFrame:
    """Build one wide row per user, omitting features whose input columns are missing."""
    totals = UserTotals(sessions)
    value_features = value_flags(totals)
    features = {
        "sessions_count": totals.session_count(),
        **_sum_features(totals, BOOKING_FLAGS + TRACKING_FLAGS),
        **_mean_and_sum_features(totals, AMOUNTS),
        **_sum_features(totals, ["cancellation"]),
        **_mean_and_sum_features(totals, ENGAGEMENT),
        **_rate_features(totals),
        "total_revenue_usd": value_features["total_revenue_usd"],
        **destination_features(totals),
        **cadence_features(totals),
        **age_features(totals),
        **_top_device(totals),
        "family_flag": flag((totals.mean("rooms") > 1) | (totals.mean("nights") > 4)),
        "high_value_flag": value_features["high_value_flag"],
        "frequent_flag": value_features["frequent_flag"],
    }
    return totals.select(features)


def revenue(totals: UserTotals) -> Column:
    """Sum fares and hotel spend, falling back to nightly prices if those inputs are missing."""
    if totals.has("base_fare_usd") or totals.has("hotel_total_spend_usd"):
        amount = totals.sum("base_fare_usd") + totals.sum("hotel_total_spend_usd")
    else:
        amount = totals.sum("flight_fare_usd") + totals.sum(NIGHTLY_PRICE_COLUMN)
    # Round so that floating-point summation order cannot affect threshold comparisons.
    return F.round(amount.cast("double"), 8)


def discount_usage(totals: UserTotals) -> Column:
    """Return the mean number of flight and hotel discounts offered per session."""
    offer_count = totals.sum("flight_discount") + totals.sum("hotel_discount")
    return try_divide(offer_count, totals.session_count())


def destination_features(totals: UserTotals) -> Features:
    """Return each user's distinct destination count and most frequent destination."""
    if not totals.has("destination"):
        return {}
    return {
        "unique_destinations_count": totals.distinct("destination"),
        "top_destination": totals.most_frequent("destination"),
    }


def cadence_features(totals: UserTotals) -> Features:
    """Return session frequency and recency features as of the dataset's latest session end."""
    if not totals.has("session_start"):
        return {}
    first = totals.min("session_start")
    last = totals.max("session_start")
    features = {"first_session": first, "last_session": last}
    if totals.has("session_end"):
        features["days_since_last_session"] = days_between(
            last, totals.latest("session_end")
        )
    span_days = days_between(first, last)
    avg_gap_days = try_divide(span_days, totals.session_count() - 1)
    return features | {
        "active_span_days": span_days,
        "avg_days_between_sessions": avg_gap_days,
    }


def age_features(totals: UserTotals) -> Features:
    """Return age in whole years and age group as of the dataset's latest session end."""
    if not totals.has("birthdate", "session_end"):
        return {}
    age_days = datediff(
        to_date(totals.latest("session_end")), totals.first_known("birthdate")
    )
    age = (age_days / DAYS_PER_YEAR).cast("int")
    return {"age": age, "age_group": bucketize(age, AGE_EDGES, AGE_LABELS)}


def value_flags(totals: UserTotals) -> Features:
    """Flag users whose revenue or session count exceeds its quantile threshold across all users."""
    session_count = totals.session_count()
    total_revenue = revenue(totals)
    revenue_threshold = totals.quantile(total_revenue, HIGH_VALUE_QUANTILE)
    session_threshold = totals.quantile(session_count, FREQUENT_USER_QUANTILE)
    return {
        "sessions_count": session_count,
        "total_revenue_usd": total_revenue,
        "revenue_p90": revenue_threshold,
        "sessions_p75": session_threshold,
        "high_value_flag": flag(total_revenue > revenue_threshold),
        "frequent_flag": flag(session_count > session_threshold),
    }


def channel_features(totals: UserTotals) -> Features:
    """Return login and mobile visit counts, engagement metrics and the most frequent device."""
    return {
        **_sum_features(totals, TRACKING_FLAGS),
        **_mean_and_sum_features(totals, ENGAGEMENT),
        **_top_device(totals),
    }


def categorical_features(totals: UserTotals) -> Features:
    """Return the categorical features: top destination, age group, gender and home location."""
    return {
        "top_destination": totals.most_frequent("destination"),
        "age_group": age_features(totals).get("age_group", lit(None).cast("string")),
        **{
            name: totals.first_known(name)
            for name in ("gender", "home_country", "home_city")
        },
    }


def _rate_features(totals: UserTotals) -> Features:
    booking_count = totals.sum("flight_booked") + totals.sum("hotel_booked")
    booking_rate = try_divide(booking_count, totals.session_count())
    features = {"booking_count": booking_count, "booking_rate": booking_rate}
    if totals.has("flight_discount") or totals.has("hotel_discount"):
        features["discount_usage_rate"] = discount_usage(totals)
    return features


def _top_device(totals: UserTotals) -> Features:
    channel_cols = [
        name for name in totals.sessions.columns if name.lower() in CHANNELS
    ]
    return {"top_device": totals.most_frequent(channel_cols[0])} if channel_cols else {}


def _sum_features(totals: UserTotals, quantities: Iterable[str]) -> Features:
    return {f"{name}_sum": totals.sum(name) for name in filter(totals.has, quantities)}


def _mean_and_sum_features(totals: UserTotals, quantities: Iterable[str]) -> Features:
    features = {}
    for name in filter(totals.has, quantities):
        features |= {f"{name}_mean": totals.mean(name), f"{name}_sum": totals.sum(name)}
    return features
