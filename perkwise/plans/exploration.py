"""Jobs that run the exploratory reports on the base table, one at a time or all together."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from perkwise.features.cohort import Cohort
from perkwise.functions.timing import AGE_DATE
from perkwise.reports import Report, completeness, conversion, destinations, seasons
from perkwise.sources.sinks import write_table
from perkwise.sources.warehouse import Source
from perkwise.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    staging_scope,
)

# These take the hourly traffic, so that all of them share one scan of the sessions.
CALENDAR_REPORTS = (
    seasons.sessions_per_day,
    seasons.monthly_activity,
    seasons.booking_seasonality,
    seasons.booking_heatmap,
)
REPORTS = (
    completeness.null_profile,
    conversion.discount_conversion,
    conversion.unbooked_engagement,
    conversion.clicks_distribution,
    conversion.age_histogram,
    conversion.booking_share_by_children,
    *CALENDAR_REPORTS,
    seasons.departures_by_month,
    seasons.nights_histogram,
    seasons.lead_time_histogram,
    destinations.top_destinations,
    destinations.priciest_destinations,
    destinations.top_routes,
    destinations.origins_of_top_destinations,
    destinations.month_destination_crosstab,
)


def exploration_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store every report as a table of its own name, and return the headline figures.

    The base table is joined once; each report then reads only its own columns of it.
    """
    folder = resolve_output_folder(spark, output_dir, "exploration_report")
    reports = (completeness.headline_figures, *REPORTS)
    with staging_scope(spark):
        base = materialize(
            _compact_null_profile_columns(
                Cohort.of(spark, source).base_table(), reports
            )
        )
        return write_reports(base, folder, reports)[0]


def write_reports(
    sessions: DataFrame,
    folder: str,
    reports: Iterable[Callable[..., DataFrame]] = REPORTS,
) -> list[DataFrame]:
    """Run reports side by side on materialized sessions, and store each under its own name."""
    traffic = materialize(seasons.hourly_traffic(sessions))

    def store(report: Callable[..., DataFrame]) -> DataFrame:
        rows = traffic if report in CALENDAR_REPORTS else sessions
        return write_table(report(rows), f"{folder}/{report.__name__}")

    return run_concurrently(
        sessions.sparkSession, *(partial(store, report) for report in reports)
    )


def discount_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Whether discounts sell: the booked share of sessions that were offered one, and the rest."""
    return _run_on_base_table(conversion.discount_conversion, spark, source)


def unbooked_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """The clicks and minutes of each visit that booked nothing, to spot interest that was lost."""
    return _run_on_base_table(conversion.unbooked_engagement, spark, source)


def clicks_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """How much more visitors click when they book a flight: mean, spread and quartiles."""
    return _run_on_base_table(conversion.clicks_distribution, spark, source)


def age_histogram(
    spark: SparkSession, source: Source, as_of: date = AGE_DATE
) -> DataFrame:
    """Which ages visit and which fly: sessions per year of age, split by flight booking."""
    return _run_on_base_table(conversion.age_histogram, spark, source, as_of=as_of)


def booking_share_by_children(spark: SparkSession, source: Source) -> DataFrame:
    """Whether parents book a flight in more or fewer of their visits than other users."""
    return _run_on_base_table(conversion.booking_share_by_children, spark, source)


def sessions_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """The daily traffic of active users, which shows trends and gaps in the data."""
    return seasons.sessions_per_day(
        _run_on_base_table(seasons.hourly_traffic, spark, source)
    )


def monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Whether flight bookings keep pace with traffic: both counts for each month."""
    return seasons.monthly_activity(
        _run_on_base_table(seasons.hourly_traffic, spark, source)
    )


def booking_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """When people book, for timing campaigns: bookings per weekday, hour and calendar month."""
    return seasons.booking_seasonality(
        _run_on_base_table(seasons.hourly_traffic, spark, source)
    )


def booking_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """The booking week at a glance: a row per weekday and a column per hour."""
    return seasons.booking_heatmap(
        _run_on_base_table(seasons.hourly_traffic, spark, source)
    )


def departures_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """When people travel and for how long: departures and mean hotel nights per calendar month."""
    return _run_on_base_table(seasons.departures_by_month, spark, source)


def nights_histogram(spark: SparkSession, source: Source, bins: int = 20) -> DataFrame:
    """How long hotel stays are, as a histogram of nights."""
    return _run_on_base_table(seasons.nights_histogram, spark, source, bins=bins)


def lead_time_histogram(
    spark: SparkSession, source: Source, bins: int = 10
) -> DataFrame:
    """How early people plan, as a histogram of days from session to departure."""
    return _run_on_base_table(seasons.lead_time_histogram, spark, source, bins=bins)


def top_destinations(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Where demand is: the leading destinations, with and without flights that lack a date."""
    return _run_on_base_table(
        destinations.top_destinations, spark, source, places=places
    )


def priciest_destinations(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Where a booking is worth most: the leading destinations by mean fare."""
    return _run_on_base_table(
        destinations.priciest_destinations, spark, source, places=places
    )


def top_routes(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """The busiest connections between two airports, each direction on its own."""
    return _run_on_base_table(destinations.top_routes, spark, source, places=places)


def origins_of_top_destinations(spark: SparkSession, source: Source) -> DataFrame:
    """Where to advertise the three biggest destinations: the five cities that send most to each."""
    return _run_on_base_table(destinations.origins_of_top_destinations, spark, source)


def month_destination_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """The high and low seasons of the five biggest destinations, as departures per month."""
    return _run_on_base_table(destinations.month_destination_crosstab, spark, source)


def _compact_null_profile_columns(
    sessions: DataFrame, reports: Iterable[Callable[..., DataFrame]]
) -> DataFrame:
    """Of the columns that only the null profile reads, keep just whether they hold a value."""
    readers = {seasons.hourly_traffic, *reports} - {
        completeness.null_profile,
        *CALENDAR_REPORTS,
    }
    unread = set(sessions.columns).difference(*(report.columns for report in readers))
    return sessions.withColumns({name: when(isnotnull(name), True) for name in unread})


def _run_on_base_table(
    report: Report, spark: SparkSession, source: Source, **options
) -> DataFrame:
    return report(Cohort.of(spark, source).base_table(report.columns), **options)
