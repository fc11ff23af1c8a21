"""Jobs that prepare session-level data: the base table, its subsets, and CSV imports."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from perkwise.features.cohort import Cohort
from perkwise.functions.columns import (
    Expression,
    column,
    alias_columns,
    explode_matching_names,
)
from perkwise.functions.numbers import zero_if_null
from perkwise.functions.timing import AGE_DATE
from perkwise.sources import exports
from perkwise.sources.schemas import NIGHTLY_PRICE_COLUMN, TABLES
from perkwise.sources.sinks import write_csv, write_table
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    staging_scope,
)


def base_sessions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Join active users' recent sessions with user, flight and hotel data, and export as CSV."""
    base_df = materialize(Cohort.of(spark, source).base_table())
    write_csv(
        base_df,
        f"{resolve_output_folder(spark, output_dir, 'base_sessions')}/base_sessions",
    )
    return base_df


def active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with enough recent session rows to be segmented, counting duplicate rows."""
    cohort = Cohort.of(spark, source)
    counts = {"session_rows": F.sum("copies"), "distinct_sessions": count("*")}
    users = cohort.sessions([]).groupBy("user_id").agg(*alias_columns(counts))
    return users.where(col("session_rows") >= cohort.warehouse.min_sessions)


def load_session_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into a typed table and quarantine malformed lines.

    `source` holds either an export_lines table or the CSV files themselves.
    """
    folder = resolve_output_folder(spark, output_dir, "load_session_export")
    with staging_scope(spark):
        lines = materialize(exports.read_lines(Warehouse.of(spark, source)))
        valid_df = exports.loaded_rows(lines)
        rejected_df = exports.having(lines, exports.REJECTED).select(
            *TABLES["export_lines"]
        )
        loaded_df, _ = run_concurrently(
            spark,
            lambda: write_table(valid_df, f"{folder}/sessions"),
            lambda: write_table(rejected_df, f"{folder}/quarantine"),
        )
    return loaded_df


def trip_sessions_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions that have a trip_id, labelled by cancellation status."""
    statuses = {"cancelled": "cancellation", "not_cancelled": "NOT cancellation"}
    sessions = Cohort.of(spark, source).base_table().where("trip_id IS NOT NULL")
    return _explode_groups(sessions, statuses, "trip_status")


def demographic_groups(
    spark: SparkSession, source: Source, current_year: int = AGE_DATE.year
) -> DataFrame:
    """Return one row per session and matching demographic group. The three groups can overlap."""
    groups = {
        "married_with_children": "married AND has_children",
        "single_no_children": "NOT married AND NOT has_children",
        "under_30": current_year - year("birthdate") < 30,
    }
    return _explode_groups(Cohort.of(spark, source).base_table(), groups, "group_name")


def booking_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking sessions labelled as flight only, hotel only, or both."""
    groups = {
        "flight_only": "flight_booked AND NOT hotel_booked",
        "hotel_only": "hotel_booked AND NOT flight_booked",
        "both_booked": "flight_booked AND hotel_booked",
    }
    return _explode_groups(Cohort.of(spark, source).base_table(), groups, "group_name")


def trip_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking time, cancellation time and value (counted once) per user and trip."""
    columns = [
        "user_id",
        "trip_id",
        "session_start",
        "cancellation",
        "flight_booked",
        "hotel_booked",
        "base_fare_usd",
        NIGHTLY_PRICE_COLUMN,
        "nights",
        "rooms",
    ]
    hotel_cost = col(NIGHTLY_PRICE_COLUMN) * col("nights") * col("rooms")
    agg_exprs = {
        "session_count": "count(*)",
        "booked_at": "min(session_start) FILTER (WHERE cancellation IS NOT TRUE)",
        "cancelled_at": "min(session_start) FILTER (WHERE cancellation)",
        "has_flight": "bool_or(flight_booked IS TRUE)",
        "has_hotel": "bool_or(hotel_booked IS TRUE)",
        "trip_value_usd": F.max(
            zero_if_null("base_fare_usd") + zero_if_null(hotel_cost)
        ),
    }
    sessions = Cohort.of(spark, source).base_table(columns).where("trip_id IS NOT NULL")
    trips = sessions.groupBy("user_id", "trip_id").agg(*alias_columns(agg_exprs))
    return trips.withColumn(
        "kept_value_usd", expr("IF(cancelled_at IS NULL, trip_value_usd, 0)")
    )


def _explode_groups(
    sessions: DataFrame, groups: Mapping[str, Expression], label_column: str
) -> DataFrame:
    """Return one row per session and matching group, using a single scan."""
    # Spark can push this predicate down to the scan, unlike the filter on the label column.
    matched = sessions.where(reduce(operator.or_, map(column, groups.values())))
    labelled = matched.select(explode_matching_names(groups).alias(label_column), "*")
    return labelled.where(col(label_column).isNotNull())
