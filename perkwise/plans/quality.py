"""Data quality jobs run before modelling: nulls, duplicates, orphaned keys and distributions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from perkwise.features import profile
from perkwise.features.cohort import Cohort, find_hot_keys
from perkwise.functions.columns import alias_columns, explode_matching_names
from perkwise.functions.numbers import zero_if_null
from perkwise.functions.timing import month_start
from perkwise.operators import summaries
from perkwise.operators.skew import salted_left_join_nullable
from perkwise.reports import completeness
from perkwise.sources import exports, schemas
from perkwise.sources.sinks import create_local_df, write_table
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.workspace import materialize, resolve_output_folder

SOURCE_TABLES = ("sessions", "users", "flights", "hotels")

SESSION_CHECKS = {
    "null_user": "user_id IS NULL",
    "unknown_user": "user_id IS NOT NULL AND is_known_user IS NULL",
    "ends_before_start": "ends_early",
    "missing_flight": "flight_booked AND coalesce(flights, 0) = 0",
    "missing_hotel": "hotel_booked AND coalesce(hotels, 0) = 0",
}
TRIP_CHECKS = {
    "flight_without_session": "flights > 0 AND sessions = 0",
    "hotel_without_session": "hotels > 0 AND sessions = 0",
    "several_flights": "flights > 1",
    "several_hotels": "hotels > 1",
}

# A distinct-count sketch keeps 2 ** SKETCH_BITS hashes, for a standard error of about 0.8%.
SKETCH_BITS = 14


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report null counts for the base table columns that contain nulls."""
    return completeness.null_profile(Cohort.of(spark, source).base_table())


def duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact duplicate rows in each source table and in the loaded export."""
    warehouse = Warehouse.of(spark, source)
    tables = {name: warehouse.table(name) for name in SOURCE_TABLES}
    tables["export"] = exports.loaded_rows(exports.read_lines(warehouse)).drop(
        "line_id"
    )
    counts = (
        summaries.count_duplicate_rows(df).select(lit(name).alias("source_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact summary statistics and quartiles for the base table's numeric columns."""
    return summaries.describe_numeric_columns(
        _select_base_columns(spark, source, "int", "double")
    )


def approx_describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics and approximate quartiles for the base table's numeric columns."""
    return summaries.approx_describe_numeric_columns(
        _select_base_columns(spark, source, "int", "double")
    )


def describe_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, distinct count and mode of the base table's string columns."""
    return summaries.describe_text_columns(
        _select_base_columns(spark, source, "string")
    )


def feature_summary_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize every user profile feature for review before modelling."""
    return summaries.describe_columns(
        profile.profile_features(Cohort.of(spark, source))
    )


def source_integrity_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count referential integrity violations, invalid times and trips that cause join fan-out.

    Writes the session and trip ids that fail each check to the `offenders` table.
    """
    warehouse = Warehouse.of(spark, source)
    raw_sessions = warehouse.table("sessions")
    hot_keys = find_hot_keys(warehouse, ["sessions"], [raw_sessions])
    users = warehouse.table("users").selectExpr("user_id", "true AS is_known_user")
    trips = materialize(_count_rows_per_trip(warehouse))
    sessions = raw_sessions.selectExpr(
        "session_id",
        "user_id",
        "trip_id",
        "flight_booked",
        "hotel_booked",
        "session_end < session_start AS ends_early",
    ).distinct()
    sessions = salted_left_join_nullable(sessions, "user_id", [users], hot_keys)
    sessions = salted_left_join_nullable(sessions, "trip_id", [trips], hot_keys)

    violations = _find_violations(sessions, "session_id", SESSION_CHECKS).unionByName(
        _find_violations(trips, "trip_id", TRIP_CHECKS)
    )
    folder = resolve_output_folder(spark, output_dir, "source_integrity_audit")
    saved_violations = write_table(violations, f"{folder}/offenders")
    violation_counts = saved_violations.groupBy("check_name").agg(
        count("*").alias("violations")
    )
    checks = create_local_df(
        spark, zip([*SESSION_CHECKS, *TRIP_CHECKS]), "check_name string"
    )
    return checks.join(violation_counts, "check_name", "left").fillna(0)


def approx_monthly_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users, sessions and trips per month and overall, before cohort filtering.

    The overall row merges the monthly sketches, so the sessions are scanned once.
    """
    id_columns = {
        "approx_users": "user_id",
        "approx_sessions": "session_id",
        "approx_trips": "trip_id",
    }
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = {
        name: theta_sketch_agg(when(isnotnull(key), xxhash64(key)), SKETCH_BITS)
        for name, key in id_columns.items()
    }
    sessions = (
        Warehouse.of(spark, source).table("sessions").where("session_start IS NOT NULL")
    )
    monthly_sketches = sessions.groupBy(
        month_start("session_start").alias("month")
    ).agg(count("*").alias("session_rows"), *alias_columns(sketches))
    # Each month also rolls up into 'all'; the placeholder row keeps 'all' present on empty input.
    labels = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    labelled = monthly_sketches.withColumn("month_label", labels).unionByName(
        create_local_df(spark, [["all"]], "month_label string"),
        allowMissingColumns=True,
    )
    estimates = {
        name: theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS))
        for name in id_columns
    }
    return labelled.groupBy("month_label").agg(
        zero_if_null(F.sum("session_rows")).alias("session_rows"),
        *alias_columns(estimates),
    )


def _select_base_columns(
    spark: SparkSession, source: Source, *dtypes: str
) -> DataFrame:
    columns = [name for name, dtype in schemas.BASE.items() if dtype in dtypes]
    return Cohort.of(spark, source).base_table(columns)


def _count_rows_per_trip(warehouse: Warehouse) -> DataFrame:
    """Count the rows per trip_id in each of sessions, flights and hotels."""
    tables = ("sessions", "flights", "hotels")
    trip_refs = (
        warehouse.table(name).select("trip_id", lit(name).alias("at"))
        for name in tables
    )
    trips = (
        reduce(DataFrame.unionByName, trip_refs)
        .where("trip_id IS NOT NULL")
        .groupBy("trip_id")
    )
    return trips.agg(
        *alias_columns({name: count_if(col("at") == name) for name in tables})
    )


def _find_violations(
    df: DataFrame, id_column: str, checks: Mapping[str, str]
) -> DataFrame:
    failed_check = explode_matching_names(checks).alias("check_name")
    return df.select(failed_check, col(id_column).alias("offender")).where(
        "check_name IS NOT NULL"
    )
