"""Reports on the timing and seasonality of sessions, bookings and travel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, month, to_date, when

from perkwise.features.cohort import IS_BOOKED
from perkwise.functions.columns import alias_columns, nth_name
from perkwise.functions.timing import (
    MONTHS,
    WEEKDAYS,
    days_between,
    month_start,
    weekday_number,
)
from perkwise.operators.summaries import histogram
from perkwise.reports import requires_columns
from perkwise.sources.sinks import create_local_df


@requires_columns("session_start", "flight_booked", "hotel_booked")
def hourly_traffic(sessions: DataFrame) -> DataFrame:
    """Count sessions, flight bookings and total bookings per date and hour.

    Sessions with a null start time are excluded. The four calendar reports below take this
    aggregate as input instead of session-level rows.
    """
    group_keys = {
        "session_date": to_date("session_start"),
        "hour": F.hour("session_start"),
    }
    counts = {
        "session_count": count("*"),
        "flight_bookings": count_if("flight_booked"),
        "bookings": count_if(expr(IS_BOOKED)),
    }
    return (
        sessions.where("session_start IS NOT NULL")
        .groupBy(*alias_columns(group_keys))
        .agg(*alias_columns(counts))
    )


def sessions_per_day(traffic: DataFrame) -> DataFrame:
    """Count sessions by start date."""
    return traffic.groupBy("session_date").agg(*_sum_columns("session_count"))


def monthly_activity(traffic: DataFrame) -> DataFrame:
    """Count sessions and flight bookings per month."""
    by_month = traffic.groupBy(month_start("session_date").alias("month_start"))
    return by_month.agg(*_sum_columns("session_count", "flight_bookings"))


def booking_seasonality(traffic: DataFrame) -> DataFrame:
    """Count booked sessions separately by weekday, hour of day and month of year."""
    unpivoted = _booking_times(traffic).unpivot("bookings", None, "dimension", "slot")
    counts = unpivoted.groupBy("dimension", "slot").agg(*_sum_columns("bookings"))
    dimension = col("dimension")
    slot_name = when(dimension == "weekday", nth_name("slot", WEEKDAYS))
    slot_name = slot_name.when(dimension == "month", nth_name("slot", MONTHS))
    return counts.select("dimension", "slot", slot_name.alias("slot_name"), "bookings")


def booking_heatmap(traffic: DataFrame) -> DataFrame:
    """Pivot booked session counts by weekday and hour. Cells with no bookings are null."""
    hours = list(range(24))
    pivoted = (
        _booking_times(traffic).groupBy("weekday").pivot("hour", hours).sum("bookings")
    )
    pivoted = pivoted.toDF("weekday_number", *(f"h{hour:02d}" for hour in hours))
    weekday_lookup = _build_calendar_lookup(traffic.sparkSession, "weekday", WEEKDAYS)
    return weekday_lookup.join(pivoted, "weekday_number", "left")


@requires_columns("departure_time", "nights")
def departures_by_month(sessions: DataFrame) -> DataFrame:
    """Compute the departure count and mean length of stay for each month of the year.

    Both are null for months with no departures.
    """
    stats = (
        sessions.where("departure_time IS NOT NULL")
        .groupBy(month("departure_time").alias("month_number"))
        .agg(count("*").alias("departures"), avg("nights").alias("avg_nights"))
    )
    return _build_calendar_lookup(sessions.sparkSession, "month", MONTHS).join(
        stats, "month_number", "left"
    )


@requires_columns("nights")
def nights_histogram(sessions: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of hotel nights with equal-width bins."""
    return histogram(sessions, "nights", bins, "session_count")


@requires_columns("session_start", "departure_time")
def lead_time_histogram(sessions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute a histogram of whole days from session start to departure with equal-width bins."""
    lead_days = days_between("session_start", "departure_time")
    return histogram(
        sessions.where("departure_time IS NOT NULL"), lead_days, bins, "session_count"
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _booking_times(traffic: DataFrame) -> DataFrame:
    date_parts = {
        "weekday": weekday_number("session_date"),
        "month": month("session_date"),
    }
    return traffic.where("bookings > 0").select(
        "bookings", "hour", *alias_columns(date_parts)
    )


def _build_calendar_lookup(
    spark: SparkSession, unit: str, names: Sequence[str]
) -> DataFrame:
    return create_local_df(
        spark, enumerate(names, start=1), f"{unit}_number int, {unit}_name string"
    )
