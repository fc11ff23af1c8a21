"""Helpers for processing a stream as numbered micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from perkwise.features.cohort import Cohort
from perkwise.operators.ranking import first_per_key
from perkwise.sources import feed, schemas
from perkwise.sources.keyed_table import KeyedTable
from perkwise.workspace import run_concurrently, materialize, staging_scope

# The latest delivery of each session and the user it assigns the session to.
DELIVERIES_SCHEMA = {
    "session_id": "string",
    "user_id": "bigint",
    **schemas.DELIVERY_METADATA,
}
# Per (user, session): the latest version, or a tombstone if the user no longer owns the session.
FEED_SESSIONS_SCHEMA = {"entry": "string", **schemas.SESSIONS, "is_vacated": "boolean"}


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` with each available micro-batch and its 1-based batch number.

    On restart, an unfinished batch is replayed with the same rows and batch number.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(spark):
            process_batch(batch_df, batch_id + 1)

    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def process_session_feed(
    cohort: Cohort, folder: str, on_update: Callable[[DataFrame, Cohort, int], None]
) -> None:
    """Apply the session feed as a stream of upserts over the stored sessions.

    For each batch, `on_update` receives the affected users, their current sessions and the batch
    number. The `deliveries` and `fed_sessions` tables hold the feed state by session and by user,
    respectively. Like the stored tables, they are read by key lookup to avoid full scans.
    """
    spark = cohort.warehouse.spark
    deliveries = KeyedTable(spark, f"{folder}/deliveries", DELIVERIES_SCHEMA)
    feed_sessions = KeyedTable(
        spark, f"{folder}/fed_sessions", FEED_SESSIONS_SCHEMA, sought_by="user_id"
    )

    def build_entries(upserts: DataFrame) -> DataFrame:
        previous_owners = upserts.select("session_id", "old.user_id").union(
            cohort.owners_of(upserts)
        )
        with_tombstones = upserts.withColumn("is_vacated", lit(False)).unionByName(
            previous_owners.withColumn("is_vacated", lit(True)),
            allowMissingColumns=True,
        )
        keyed_entries = with_tombstones.withColumn(
            "entry", concat("user_id", lit(" "), "session_id")
        )
        valid_entries = keyed_entries.where("user_id IS NOT NULL").select(
            *FEED_SESSIONS_SCHEMA
        )
        return materialize(first_per_key(valid_entries, "entry", ["is_vacated"]))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        upserts = materialize(
            feed.get_upserts(batch_df, deliveries, batch_number - 1), spark
        )
        entries, _ = run_concurrently(
            spark,
            lambda: build_entries(upserts),
            lambda: deliveries.commit(batch_number, upserts),
        )
        affected_users, _ = run_concurrently(
            spark,
            lambda: materialize(entries.select("user_id").distinct()),
            lambda: feed_sessions.commit(batch_number, entries),
        )
        on_update(
            affected_users,
            cohort.after(
                feed_sessions.rows_near(affected_users, batch_number), affected_users
            ),
            batch_number,
        )

    process_available_batches(
        cohort.warehouse.stream("session_feed"), folder, process_batch
    )
