"""Session change feed of full-row updates, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct

from perkwise.operators.ranking import first_per_key
from perkwise.sources.keyed_table import KeyedTable


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the last received record per session, breaking ties by highest `delivery_id`."""
    valid_rows = feed.where("session_id IS NOT NULL")
    return first_per_key(
        valid_rows, "session_id", [desc("received_at"), desc("delivery_id")]
    )


def get_upserts(batch: DataFrame, target_table: KeyedTable, version: int) -> DataFrame:
    """Return each session's latest record in `batch` if newer than the target row at `version`.

    The `old` struct holds the row being replaced and is null for new sessions. A target row with
    no delivery metadata is treated as older than any incoming record.
    """
    matched_rows = target_table.rows_for(batch.select("session_id").distinct(), version)
    old_rows = matched_rows.select("session_id", struct("*").alias("old"))
    joined = get_latest_deliveries(batch).join(old_rows, "session_id", "left")
    return joined.where("""old.received_at IS NULL OR received_at > old.received_at
           OR (received_at = old.received_at AND delivery_id > old.delivery_id)""")
