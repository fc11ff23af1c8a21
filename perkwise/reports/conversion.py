"""Reports on booking conversion by discount, engagement, age and family status."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
)

from perkwise.features.cohort import IS_BOOKED
from perkwise.functions.columns import alias_columns
from perkwise.functions.timing import AGE_DATE, minutes_between, age_in_whole_years
from perkwise.operators.summaries import describe_series
from perkwise.reports import requires_columns

# Maps each discount category's display name to the SQL predicate that selects its sessions.
DISCOUNT_CATEGORIES = {
    "Flight Discount": "flight_discount",
    "Flight No Discount": "NOT flight_discount",
    "Hotel Discount": "hotel_discount",
    "Hotel No Discount": "NOT hotel_discount",
}


@requires_columns("flight_discount", "hotel_discount", "flight_booked", "hotel_booked")
def discount_conversion(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the session conversion rate with and without each discount type, per `by` group."""
    category_structs = [
        struct(
            lit(name).alias("category"),
            count_if(expr(predicate)).alias("session_count"),
            count_if(expr(predicate) & expr(IS_BOOKED)).alias("booked_sessions"),
        )
        for name, predicate in DISCOUNT_CATEGORIES.items()
    ]
    counts = sessions.groupBy(*by).agg(array(category_structs).alias("categories"))
    rate = try_divide("booked_sessions", "session_count")
    return counts.select(*by, inline("categories")).withColumn("conversion_rate", rate)


@requires_columns(
    "session_id",
    "page_clicks",
    "session_start",
    "session_end",
    "flight_booked",
    "hotel_booked",
)
def unbooked_engagement(sessions: DataFrame) -> DataFrame:
    """Return page clicks and duration for each session known to have no booking."""
    duration = minutes_between("session_start", "session_end").alias(
        "session_duration_min"
    )
    return sessions.where(~expr(IS_BOOKED)).select(
        "session_id", "page_clicks", duration
    )


@requires_columns("flight_booked", "page_clicks")
def clicks_distribution(sessions: DataFrame) -> DataFrame:
    """Compute exact page click statistics for sessions with and without a flight booking."""
    clicks = sessions.selectExpr(
        "flight_booked AS series", "double(page_clicks) AS value"
    ).dropna()
    stats = describe_series(clicks, [True, False]).where("non_null_count > 0")
    return stats.withColumnsRenamed(
        {"series": "flight_booked", "non_null_count": "session_count"}
    )


@requires_columns("birthdate", "flight_booked")
def age_histogram(sessions: DataFrame, as_of: date = AGE_DATE) -> DataFrame:
    """Count sessions by user age in whole years and flight booking status."""
    valid_sessions = sessions.where(
        "birthdate IS NOT NULL AND flight_booked IS NOT NULL"
    )
    age = age_in_whole_years(unix_date("birthdate"), as_of).alias("age")
    return valid_sessions.groupBy(age, "flight_booked").agg(
        count("*").alias("session_count")
    )


@requires_columns("has_children", "flight_booked")
def booking_share_by_children(sessions: DataFrame) -> DataFrame:
    """Compute the share of sessions with a flight booking for users with and without children."""
    valid_sessions = sessions.where(
        "has_children IS NOT NULL AND flight_booked IS NOT NULL"
    )
    metrics = {
        "session_count": "count(*)",
        "booked_share": "avg(int(flight_booked))",
        "not_booked_share": "avg(int(NOT flight_booked))",
    }
    return valid_sessions.groupBy("has_children").agg(*alias_columns(metrics))
