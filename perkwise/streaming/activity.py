"""Streaming jobs that incrementally maintain session counts per hour and per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    get,
    sort_array,
    try_divide,
)

from perkwise.features.cohort import IS_BOOKED, filter_recent_user_sessions
from perkwise.functions.columns import alias_columns
from perkwise.functions.numbers import flag
from perkwise.functions.timing import hour_start
from perkwise.operators.ranking import top_n_per_group
from perkwise.sources import feed, schemas
from perkwise.sources.keyed_table import KeyedTable
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.streaming.batches import process_available_batches
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

# Maps each hourly count column to the predicate a session must satisfy to be counted.
COUNT_CONDITIONS = {
    "session_count": "true",
    "booked_sessions": IS_BOOKED,
    "cancellations": "cancellation",
}
HOURLY_COUNTS_SCHEMA = {
    "hour_start": "timestamp_ntz",
    **dict.fromkeys(COUNT_CONDITIONS, "bigint"),
}
HOURLY_ACTIVITY_SCHEMA = {**HOURLY_COUNTS_SCHEMA, "conversion_rate": "double"}
# Each session's latest contribution to the hourly counts, stored so that it can be retracted.
CONTRIBUTIONS_SCHEMA = {
    "session_id": "string",
    **schemas.DELIVERY_METADATA,
    **HOURLY_COUNTS_SCHEMA,
}

ACTIVE_USERS_SCHEMA = {
    "user_id": "bigint",
    "session_rows": "bigint",
    "activated_at": "timestamp_ntz",
    "last_session": "timestamp_ntz",
}
# Per-user state. Its size is bounded regardless of the user's session count.
PROGRESS_SCHEMA = {
    "user_id": "bigint",
    "session_rows": "bigint",
    "last_session": "timestamp_ntz",
    "earliest_starts": "array<timestamp_ntz>",
}


def stream_hourly_conversion(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update session counts, bookings and conversion rates in the `hours` table from the feed.

    A correction retracts the contribution of the session's previous version.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_hourly_conversion")
    contributions = KeyedTable(spark, f"{folder}/contributions", CONTRIBUTIONS_SCHEMA)
    hours = KeyedTable(spark, f"{folder}/hours", HOURLY_ACTIVITY_SCHEMA)

    def update_hourly_counts(upserts: DataFrame, batch_number: int) -> None:
        retractions = upserts.select(
            "old.hour_start", *(-col(f"old.{name}") for name in COUNT_CONDITIONS)
        )
        deltas = (
            upserts.select(*HOURLY_COUNTS_SCHEMA)
            .union(retractions)
            .where("hour_start IS NOT NULL")
        )
        affected_hours = deltas.select("hour_start").distinct()
        totals = (
            deltas.unionByName(
                hours.rows_for(affected_hours, batch_number - 1).select(
                    *HOURLY_COUNTS_SCHEMA
                )
            )
            .groupBy("hour_start")
            .agg(*alias_columns({name: F.sum(name) for name in COUNT_CONDITIONS}))
            .withColumn(
                "conversion_rate", try_divide("booked_sessions", "session_count")
            )
        )
        hours.commit(
            batch_number, totals.where("session_count > 0"), replacing=affected_hours
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        upserts = materialize(
            feed.get_upserts(batch_df, contributions, batch_number - 1), spark
        )
        run_concurrently(
            spark,
            lambda: update_hourly_counts(upserts, batch_number),
            lambda: contributions.commit(batch_number, upserts),
        )

    deliveries = Warehouse.of(spark, source).stream("session_feed")
    contribution_stream = deliveries.select(
        "session_id",
        *schemas.DELIVERY_METADATA,
        hour_start("session_start").alias("hour_start"),
        *alias_columns(
            {
                name: flag(condition).cast("bigint")
                for name, condition in COUNT_CONDITIONS.items()
            }
        ),
    )
    process_available_batches(contribution_stream, folder, process_batch)
    return hours.read()


def stream_active_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain the `active_users` table, with the start time of each user's qualifying session."""
    warehouse = Warehouse.of(spark, source)
    folder = resolve_output_folder(spark, output_dir, "stream_active_users")
    progress = KeyedTable(spark, f"{folder}/progress", PROGRESS_SCHEMA)
    active_users = KeyedTable(spark, f"{folder}/active_users", ACTIVE_USERS_SCHEMA)
    min_sessions = warehouse.min_sessions

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        users = materialize(_aggregate_batch_progress(batch_df, min_sessions), spark)
        if batch_number > 1:
            users = materialize(
                _merge_progress(
                    users, progress.rows_for(users, batch_number - 1), min_sessions
                )
            )
        with_activation = users.withColumn(
            "activated_at", get("earliest_starts", min_sessions - 1)
        )
        run_concurrently(
            spark,
            lambda: progress.commit(batch_number, users),
            lambda: active_users.commit(
                batch_number, with_activation.where("activated_at IS NOT NULL")
            ),
        )

    sessions = filter_recent_user_sessions(
        warehouse.stream("sessions"), warehouse
    ).select("user_id", "session_start")
    process_available_batches(sessions.dropna(), folder, process_batch)
    return active_users.read()


def _aggregate_batch_progress(sessions: DataFrame, min_sessions: int) -> DataFrame:
    """Aggregate a batch per user: row count, latest start and earliest `min_sessions` starts."""
    counts = sessions.groupBy("user_id").agg(
        count("*").alias("session_rows"), F.max("session_start").alias("last_session")
    )
    earliest_by_user = top_n_per_group(
        sessions, "user_id", ["session_start"], min_sessions
    ).groupBy("user_id")
    sorted_starts = sort_array(collect_list("session_start")).alias("earliest_starts")
    return counts.join(earliest_by_user.agg(sorted_starts), "user_id")


def _merge_progress(
    batch_progress: DataFrame, previous_progress: DataFrame, min_sessions: int
) -> DataFrame:
    """Merge batch progress with the same users' previous state (at most two rows per user)."""
    sorted_starts = sort_array(flatten(collect_list("earliest_starts")))
    aggregations = {
        "session_rows": F.sum("session_rows"),
        "last_session": F.max("last_session"),
        "earliest_starts": F.slice(sorted_starts, 1, min_sessions),
    }
    return (
        batch_progress.unionByName(previous_progress)
        .groupBy("user_id")
        .agg(*alias_columns(aggregations))
    )
