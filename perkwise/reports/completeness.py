"""Reports on data volume and missing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    try_divide,
)

from perkwise.features.cohort import IS_BOOKED
from perkwise.functions.columns import alias_columns
from perkwise.operators.summaries import count_missing_values
from perkwise.reports import requires_columns
from perkwise.sources import schemas


@requires_columns(*schemas.BASE)
def null_profile(sessions: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each incomplete column."""
    missing_percent = expr(
        "try_divide(100 * missing_values, missing_values + present_values)"
    )
    missing_counts = count_missing_values(sessions).where("missing_values > 0")
    return missing_counts.withColumn("missing_percent", missing_percent)


@requires_columns(
    "user_id",
    "flight_booked",
    "hotel_booked",
    "flight_discount",
    "hotel_discount",
    "flight_discount_amount",
    "hotel_discount_amount",
)
def headline_figures(sessions: DataFrame) -> DataFrame:
    """Summarize session and user counts, conversion and missing discount amounts in one row."""
    booked_count = count_if(expr(IS_BOOKED))
    no_flight_amount = isnull("flight_discount_amount")
    no_hotel_amount = isnull("hotel_discount_amount")
    metrics = {
        "total_sessions": count("*"),
        "total_users": count_distinct("user_id"),
        "booked_sessions": booked_count,
        "conversion_rate": try_divide(booked_count, count("*")),
        "null_flight_amounts": count_if(no_flight_amount),
        "null_hotel_amounts": count_if(no_hotel_amount),
        "flight_discounts_without_amount": count_if(
            col("flight_discount") & no_flight_amount
        ),
        "hotel_discounts_without_amount": count_if(
            col("hotel_discount") & no_hotel_amount
        ),
    }
    return sessions.agg(*alias_columns(metrics))
