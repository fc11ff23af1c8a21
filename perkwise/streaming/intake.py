"""Append-only streaming ingestion of export lines and enriched session messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perkwise.features.details import DetailTables
from perkwise.functions.columns import alias_columns
from perkwise.functions.numbers import flag, zero_if_null, nullify_non_finite
from perkwise.operators.skew import HotKeys, salted_left_join_nullable
from perkwise.sources import exports, schemas
from perkwise.sources.batch_table import BatchTable
from perkwise.sources.keyed_table import KeyedTable
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.streaming.batches import process_available_batches
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

COUNT_COLUMNS = ("loaded_rows", "rejected_lines", "skipped_lines", "unparsable_fields")
FILE_COUNTS_SCHEMA = {"file_name": "string", **dict.fromkeys(COUNT_COLUMNS, "bigint")}
AUDITED_ROWS_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    **schemas.BASE,
    "unparsable_fields": "int",
}


def stream_export_intake(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest export lines as they arrive and return data quality counts per file.

    `source` contains either an export_lines table or the raw CSV files. Typed rows are
    appended to `sessions`, and malformed lines to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_export_intake")
    sessions = BatchTable(spark, f"{folder}/sessions", AUDITED_ROWS_SCHEMA)
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", schemas.TABLES["export_lines"]
    )
    file_counts = BatchTable(spark, f"{folder}/tallies", FILE_COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        lines = materialize(
            exports.parsed(exports.judge_batch(batch_df, batch_number)), spark
        )
        statuses = exports.LOADED, exports.REJECTED, exports.SKIPPED
        status_flags = {
            name: flag(col("status") == status)
            for name, status in zip(COUNT_COLUMNS, statuses)
        }
        run_concurrently(
            spark,
            lambda: sessions.append(
                batch_number, exports.having(lines, exports.LOADED)
            ),
            lambda: quarantine.append(
                batch_number, exports.having(lines, exports.REJECTED)
            ),
            lambda: file_counts.append(
                batch_number, _sum_counts_per_file(lines.withColumns(status_flags))
            ),
        )

    process_available_batches(
        exports.stream_lines(Warehouse.of(spark, source)), folder, process_batch
    )
    return _sum_counts_per_file(file_counts.read())


def stream_session_enrichment(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate session feed deliveries and enrich them to the base table schema.

    Enriched rows are appended to `sessions`; deliveries with a null session_id go to `quarantine`.
    The `seen` table retains all delivery IDs because a duplicate can arrive at any time.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_session_enrichment")
    warehouse = replace(Warehouse.of(spark, source), lookup_dir=f"{folder}/lookups")
    sessions = BatchTable(
        spark, f"{folder}/sessions", schemas.DELIVERY_METADATA | schemas.BASE
    )
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", schemas.TABLES["session_feed"]
    )
    seen_ids = KeyedTable(spark, f"{folder}/seen", {"delivery_id": "bigint"})

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        duplicate_ids = seen_ids.rows_for(
            batch_df.select("delivery_id").distinct(), batch_number - 1
        )
        deliveries = materialize(
            batch_df.distinct().join(duplicate_ids, "delivery_id", "left_anti"), spark
        )
        valid_deliveries = deliveries.where("session_id IS NOT NULL")
        run_concurrently(
            spark,
            lambda: sessions.append(
                batch_number, _enrich_deliveries(valid_deliveries, warehouse)
            ),
            lambda: quarantine.append(
                batch_number, deliveries.where("session_id IS NULL")
            ),
            lambda: seen_ids.commit(batch_number, deliveries),
        )

    process_available_batches(warehouse.stream("session_feed"), folder, process_batch)
    return sessions.read()


def _sum_counts_per_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name").agg(
        *alias_columns({name: zero_if_null(F.sum(name)) for name in COUNT_COLUMNS})
    )


def _enrich_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    details = DetailTables.for_sessions(warehouse, deliveries)
    hot_keys = HotKeys.among(deliveries.select("user_id", "trip_id"))
    accounts = details.accounts(schemas.BASE)
    trips = details.trips(schemas.BASE)
    df = nullify_non_finite(deliveries)
    df = salted_left_join_nullable(
        df, "user_id", accounts, hot_keys, spread_by="delivery_id"
    )
    return salted_left_join_nullable(
        df, "trip_id", trips, hot_keys, spread_by="delivery_id"
    )
