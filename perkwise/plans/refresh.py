"""Jobs that incrementally update stored tables from the session feed.

The first run in an output folder performs the initial load. Every run then ingests the
unprocessed feed files, including late-arriving deliveries, and writes only the affected rows.
An interrupted run is safe to retry, and nothing is recomputed when there are no new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from perkwise.features import personas, travel
from perkwise.features.cohort import Cohort
from perkwise.operators.ranking import first_per_key
from perkwise.sources import feed, filesystem, schemas
from perkwise.sources.batch_table import BatchTable
from perkwise.sources.keyed_table import KeyedTable
from perkwise.sources.sinks import write_json_document
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.streaming.batches import process_available_batches, process_session_feed
from perkwise.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    staging_scope,
)

MERGED_SESSIONS_SCHEMA = {
    **schemas.SESSIONS,
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
    "merge_action": "string",
}
# Store the last check-out so recency can be recomputed for a new horizon without reading sessions.
STORED_FEATURES_SCHEMA = {
    "user_id": "bigint",
    **travel.MODEL_FEATURES,
    travel.LAST_CHECK_OUT: "timestamp_ntz",
}


def merge_session_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected sessions into the `sessions` table, batch by batch.

    Deliveries with a null session_id are written to `quarantine`.
    """
    warehouse = Warehouse.of(spark, source)
    folder = resolve_output_folder(spark, output_dir, "merge_session_feed")
    table = KeyedTable(spark, f"{folder}/sessions", MERGED_SESSIONS_SCHEMA)
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", schemas.TABLES["session_feed"]
    )
    null_metadata = {
        name: lit(None).cast(dtype) for name, dtype in schemas.DELIVERY_METADATA.items()
    }
    initial_sessions = warehouse.table("sessions").distinct().withColumns(null_metadata)
    table.create(initial_sessions.withColumn("merge_action", lit("kept")))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        action = expr(
            "IF(old.merge_action IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        upserts = feed.get_upserts(batch_df, table, batch_id - 1).withColumn(
            "merge_action", action
        )
        quarantined_df = quarantine.with_batches().where(col("batch") < batch_id)
        invalid_df = batch_df.where("session_id IS NULL").distinct()
        run_concurrently(
            spark,
            lambda: table.commit(batch_id, upserts),
            lambda: quarantine.append(
                batch_id, invalid_df.join(quarantined_df, "delivery_id", "left_anti")
            ),
        )

    process_available_batches(warehouse.stream("session_feed"), folder, upsert_batch)
    return table.read().drop("received_at")


def refresh_user_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete users in the model `features` table based on the feed.

    Features are recomputed only for users affected by the feed.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh_user_features")
    cohort = Cohort.for_feed(spark, source, folder)
    table = KeyedTable(spark, f"{folder}/features", STORED_FEATURES_SCHEMA)

    def initialize() -> None:
        if not table.exists:
            users = materialize(travel.undated_model_features(cohort))
            recency = travel.recency_at(travel.get_latest_check_out(users))
            table.create(users.withColumn(travel.RECENCY, recency))

    def publish(affected_ids: DataFrame, rebuilt: DataFrame) -> None:
        existing = table.read()
        inactive_ids = existing.where(~cohort.stays_active()).select("user_id")
        unaffected = existing.where(cohort.stays_active()).join(
            affected_ids, "user_id", "left_anti"
        )
        # Rebuilt users have no recency yet; the rest need it recomputed if the horizon changed.
        all_users = unaffected.unionByName(rebuilt, allowMissingColumns=True)
        recency = travel.recency_at(travel.get_latest_check_out(all_users))
        changed = all_users.where(~recency.eqNullSafe(col(travel.RECENCY)))
        table.update(
            changed.withColumn(travel.RECENCY, recency),
            affected_ids.union(inactive_ids).distinct(),
        )

    rebuild_schema = {
        name: dtype
        for name, dtype in STORED_FEATURES_SCHEMA.items()
        if name != travel.RECENCY
    }
    _refresh(
        cohort,
        folder,
        travel.undated_model_features,
        rebuild_schema,
        initialize,
        publish,
    )
    return table.read().drop(travel.LAST_CHECK_OUT)


def refresh_persona_perks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reassign personas from the feed, update `perks`, and return a diff against the initial load.

    Measures are recomputed only for affected users, but the refitted thresholds apply to all users.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh_persona_perks")
    cohort = Cohort.for_feed(spark, source, folder)
    measures = KeyedTable(spark, f"{folder}/measures", personas.USER_MEASURES)
    table = KeyedTable(spark, f"{folder}/perks", personas.ASSIGNMENT_SCHEMA)

    def initialize() -> None:
        if not table.exists:
            measures.create(personas.user_measures(cohort))
            table.create(
                personas.assign_personas(
                    measures.read(), personas.fit_thresholds(measures.read())
                )
            )

    def publish(affected_ids: DataFrame, rebuilt: DataFrame) -> None:
        measures.update(rebuilt, replacing=affected_ids)
        latest = personas.segment(measures.read().where(cohort.stays_active()))
        existing = table.read()
        table.update(
            latest.join(existing, ["user_id", "priority"], "left_anti"),
            replacing=existing.join(latest, "user_id", "left_anti"),
        )

    _refresh(
        cohort, folder, personas.user_measures, measures.schema, initialize, publish
    )
    before = table.read(version=0).selectExpr("user_id", "persona AS old_persona")
    after = table.read().selectExpr("user_id", "persona AS new_persona", "perk")
    status = """CASE WHEN old_persona IS NULL THEN 'added' WHEN new_persona IS NULL THEN 'removed'
                     WHEN old_persona != new_persona THEN 'changed' ELSE 'same' END"""
    return before.join(after, "user_id", "full").withColumn("status", expr(status))


def _refresh(
    cohort: Cohort,
    folder: str,
    build_features: Callable[[Cohort], DataFrame],
    schema: schemas.Schema,
    initialize: Callable[[], None],
    publish: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Run `build_features` for users affected by new deliveries, then `publish` them in one call.

    `publish` receives the affected user ids and the rebuilt rows of those who are active. Rows are
    staged by batch in the `rebuilt` table; the `published` folder tracks the last published batch.
    """
    spark = cohort.warehouse.spark
    staging_table = BatchTable(spark, f"{folder}/rebuilt", schema)

    def rebuild_batch(
        affected_ids: DataFrame, batch_cohort: Cohort, batch_id: int
    ) -> None:
        staging_table.append(
            batch_id, affected_ids.join(build_features(batch_cohort), "user_id", "left")
        )

    with staging_scope(spark):
        run_concurrently(
            spark,
            initialize,
            lambda: process_session_feed(cohort, folder, rebuild_batch),
        )
        last_published = max(
            map(int, filesystem.list_child_names(spark, f"{folder}/published")),
            default=-1,
        )
        if last_published < (last_staged := staging_table.last_batch):
            pending = staging_table.with_batches().where(col("batch") > last_published)
            if last_staged > max(last_published, 0) + 1:
                pending = materialize(
                    first_per_key(pending, "user_id", [desc("batch")])
                )
            publish(
                pending.select("user_id"),
                pending.where("num_sessions IS NOT NULL").drop("batch"),
            )
            write_json_document(spark, last_staged, f"{folder}/published/{last_staged}")
