"""Streaming jobs that update each user's segment as their sessions arrive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit

from perkwise.clustering.kmeans import KMeansModel, run_lloyd
from perkwise.clustering.points import Points
from perkwise.clustering.precision import DEFAULT_PRECISION
from perkwise.clustering.storage import Model
from perkwise.features import personas, travel
from perkwise.features.cohort import Cohort
from perkwise.plans.scoring import Scorer
from perkwise.sources import schemas
from perkwise.sources.keyed_table import KeyedTable
from perkwise.sources.sinks import read_json_document, write_json_document, write_table
from perkwise.sources.warehouse import Source
from perkwise.streaming.batches import process_session_feed
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

TRAINED_CLUSTERS_SCHEMA = {"user_id": "bigint", "trained_cluster": "int"}
SCORES_SCHEMA = {"user_id": "bigint", "live_cluster": "int", "distance": "double"}
# Each user's scaled features and the cluster whose centroid they currently contribute to.
MEMBERS_SCHEMA = {
    "user_id": "bigint",
    **dict.fromkeys(travel.MODEL_FEATURES, "double"),
    "cluster": "int",
}


def stream_persona_perks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain the `perks` table using `thresholds` fitted once on the stored sessions."""
    folder = resolve_output_folder(spark, output_dir, "stream_persona_perks")
    cohort = Cohort.for_feed(spark, source, folder)
    perks = KeyedTable(spark, f"{folder}/perks", personas.ASSIGNMENT_SCHEMA)
    if not perks.exists:
        user_metrics = materialize(personas.user_measures(cohort))
        fitted_thresholds = personas.fit_thresholds(user_metrics)
        write_json_document(spark, fitted_thresholds, f"{folder}/thresholds")
        perks.create(
            personas.assign_personas(
                user_metrics.where(cohort.stays_active()), fitted_thresholds
            )
        )
    thresholds = read_json_document(spark, f"{folder}/thresholds")

    def update_perks(
        affected_users: DataFrame, sessions: Cohort, batch_number: int
    ) -> None:
        assignments = personas.assign_personas(
            personas.user_measures(sessions), thresholds
        )
        perks.commit(batch_number, assignments, replacing=affected_users)

    process_session_feed(cohort, folder, update_perks)
    return perks.read()


def stream_cluster_scoring(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain the `scores` table using a k-means `model` trained on the stored sessions.

    Returns each user's live cluster alongside their training-time cluster from `trained`.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_cluster_scoring")
    cohort = Cohort.for_feed(spark, source, folder)
    scores = KeyedTable(spark, f"{folder}/scores", SCORES_SCHEMA)
    if not scores.exists:
        fitted_scorer, users = _train(cohort, folder)
        scores.create(
            _score_live_users(fitted_scorer, users.where(cohort.stays_active()))
        )
    scorer = Scorer.load(spark, f"{folder}/model")

    def update_scores(
        affected_users: DataFrame, sessions: Cohort, batch_number: int
    ) -> None:
        updated_scores = _score_live_users(
            scorer, travel.undated_model_features(sessions)
        )
        scores.commit(batch_number, updated_scores, replacing=affected_users)

    process_session_feed(cohort, folder, update_scores)
    return _read_trained_clusters(spark, folder).join(scores.read(), "user_id", "full")


def stream_adaptive_segments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the k-means centroids from the feed and return each active user's current segment.

    This is online k-means with each user counted once. Each batch removes the affected users
    from their clusters and runs Lloyd's algorithm on their new features, holding all other
    users' contributions to the centroids fixed. Centroids are saved under `centres` after each
    batch. Feature scaling is not refitted.

    Returns:
        One row per user: trained_cluster (if any), the cluster with the nearest current centroid,
        the distance to that centroid, and centre_shift, the centroid's drift since training.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_adaptive_segments")
    cohort = Cohort.for_feed(spark, source, folder)
    members = KeyedTable(spark, f"{folder}/members", MEMBERS_SCHEMA)
    if not members.exists:
        fitted_scorer, users = _train(cohort, folder)
        inactive_users = fitted_scorer.label_trained(
            users.where(~cohort.stays_active())
        )
        initial_model = _update_centroids(
            fitted_scorer.kmeans,
            leaving=inactive_users,
            joining=inactive_users.limit(0),
        )
        Model(initial_model).save(spark, f"{folder}/centres/0")
        members.create(fitted_scorer.label_trained(users.where(cohort.stays_active())))
    scorer = Scorer.load(spark, f"{folder}/model")

    def load_model_snapshot(batch_number: int) -> KMeansModel:
        return Model.load(spark, f"{folder}/centres/{batch_number}").steps[0]

    def update_segments(
        affected_users: DataFrame, sessions: Cohort, batch_number: int
    ) -> None:
        leaving = members.rows_for(affected_users, batch_number - 1)
        joining = materialize(scorer.scaled(travel.undated_model_features(sessions)))
        updated_model = _update_centroids(
            load_model_snapshot(batch_number - 1), leaving, joining
        )
        Model(updated_model).save(spark, f"{folder}/centres/{batch_number}")
        members.commit(
            batch_number, updated_model.transform(joining), replacing=affected_users
        )

    process_session_feed(cohort, folder, update_segments)
    latest_model = load_model_snapshot(members.version)
    shifts = [
        math.dist(trained, latest)
        for trained, latest in zip(scorer.kmeans.means, latest_model.means)
    ]
    centre_shift = get(lit(shifts).cast("array<double>"), "cluster").alias(
        "centre_shift"
    )
    assignments = latest_model.for_new_users().transform(members.read().drop("cluster"))
    return assignments.join(
        _read_trained_clusters(spark, folder), "user_id", "left"
    ).select("user_id", "trained_cluster", "cluster", "distance", centre_shift)


def _train(cohort: Cohort, folder: str) -> tuple[Scorer, DataFrame]:
    """Train on the stored sessions, save `model` and `trained`, and return the scorer and users."""
    spark = cohort.warehouse.spark
    users = materialize(travel.undated_model_features(cohort))
    scorer = Scorer.train(users)
    labels = scorer.label_trained(users).selectExpr(
        "user_id", "cluster AS trained_cluster"
    )
    run_concurrently(
        spark,
        lambda: scorer.save(spark, f"{folder}/model"),
        lambda: write_table(labels, f"{folder}/trained"),
    )
    return scorer, users


def _read_trained_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TRAINED_CLUSTERS_SCHEMA)).parquet(
        f"{folder}/trained"
    )


def _score_live_users(scorer: Scorer, users: DataFrame) -> DataFrame:
    return scorer.score(users).withColumnRenamed("cluster", "live_cluster")


def _update_centroids(
    model: KMeansModel, leaving: DataFrame, joining: DataFrame
) -> KMeansModel:
    """Return the model after removing the `leaving` members and clustering the `joining` users."""
    if not model.k:
        return model
    sizes = model.sizes.copy()
    sums = model.means * model.sizes[:, None]
    retractions = leaving.groupBy("cluster").agg(count("*"), *map(F.sum, model.columns))
    for cluster, removed_count, *removed_sums in retractions.collect():
        sizes[cluster] -= removed_count
        sums[cluster] -= removed_sums
    with Points.of(joining, model.columns).cached() as points:
        return run_lloyd(
            points, [model.means], DEFAULT_PRECISION, bystanders=(sizes, sums)
        )[0]
