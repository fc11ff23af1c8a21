"""Jobs that each run one clustering method on the active users' standardized model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, when

from perkwise.clustering.dbscan import DEFAULT_MIN_NEIGHBOURS, DEFAULT_RADIUS, dbscan
from perkwise.clustering.kmeans import fit_kmeans
from perkwise.clustering.microclusters import DEFAULT_SEED, MicroClusters
from perkwise.clustering.mixture import fit_mixture
from perkwise.clustering.nearby import neighbour_distances
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig
from perkwise.clustering.scaling import FeatureSpace, Scaler
from perkwise.clustering.storage import Model
from perkwise.clustering.ward import fit_ward
from perkwise.features import travel
from perkwise.features.cohort import Cohort
from perkwise.operators.summaries import segment_means
from perkwise.sources import schemas
from perkwise.sources.sinks import read_csv, create_local_df, write_csv, write_table
from perkwise.sources.warehouse import Source
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

DEFAULT_CLUSTERS = 4


def kmeans_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Fit k-means, save the `model`, and return each user's cluster and centroid distance."""
    users = travel.model_features(Cohort.of(spark, source))
    model = train_kmeans(users, n_clusters, seed, precision)
    model.save(
        spark, f"{resolve_output_folder(spark, output_dir, 'kmeans_clusters')}/model"
    )
    return model.transform(users).select("user_id", "cluster", "distance")


def gmm_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Fit a Gaussian mixture, save the `model`, and return each user's most probable component."""
    users = travel.model_features(Cohort.of(spark, source))
    with FeatureSpace.of(users) as space:
        initial_model = fit_kmeans(space.scaled, n_clusters, seed, precision)
        model = Model(space.scaler, fit_mixture(space.scaled, initial_model, precision))
    model.save(
        spark, f"{resolve_output_folder(spark, output_dir, 'gmm_clusters')}/model"
    )
    return model.transform(users).select(
        "user_id", "cluster", "probability", "log_density"
    )


def ward_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    n_clusters: int = DEFAULT_CLUSTERS,
    leaves: int = DEFAULT_PRECISION.leaves,
) -> DataFrame:
    """Merge `leaves` micro-clusters using Ward linkage and return each user's cluster.

    Writes the micro-clusters and their sums of squares to `leaves`, and each user's leaf to
    `user_leaves`.
    """
    users = travel.model_features(Cohort.of(spark, source))
    folder = resolve_output_folder(spark, output_dir, "ward_clusters")
    micro_clusters, user_leaves = write_leaves(users, folder, n_clusters, leaves)
    leaf_clusters = enumerate(
        fit_ward(travel.MODEL_FEATURES, micro_clusters, n_clusters).clusters
    )
    cluster_lookup = broadcast(
        create_local_df(spark, leaf_clusters, "leaf int, cluster int")
    )
    return user_leaves.join(cluster_lookup, "leaf").select("user_id", "cluster")


def dbscan_clusters(
    spark: SparkSession,
    source: Source,
    radius: float = DEFAULT_RADIUS,
    min_neighbours: int = DEFAULT_MIN_NEIGHBOURS,
) -> DataFrame:
    """Return each user's DBSCAN cluster (-1 for noise) and whether the user is a core point."""
    users = travel.model_features(Cohort.of(spark, source))
    scaler = Scaler.of(users)
    return dbscan(scaler.transform(users), scaler.columns, radius, min_neighbours)


def dbscan_radius_curve(
    spark: SparkSession, source: Source, min_neighbours: int = DEFAULT_MIN_NEIGHBOURS
) -> DataFrame:
    """Return each user's DBSCAN core distance and the share of core points at that radius."""
    users = travel.model_features(Cohort.of(spark, source))
    scaler = Scaler.of(users)
    return neighbour_distances(scaler.transform(users), scaler.columns, min_neighbours)


def saved_cluster_profiles(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the features and k-means labels to CSV, then profile the clusters from those files."""
    folder = resolve_output_folder(spark, output_dir, "saved_cluster_profiles")
    users = travel.model_features(Cohort.of(spark, source))

    def write_labels() -> None:
        labelled = train_kmeans(users).transform(users)
        labels = labelled.selectExpr("user_id", "cluster AS cluster_kmeans")
        write_csv(labels, f"{folder}/labels_kmeans")

    run_concurrently(
        spark, lambda: write_csv(users, f"{folder}/features"), write_labels
    )
    return profile_saved_run(spark, folder)


def profile_saved_run(
    spark: SparkSession, folder: str, method: str = "kmeans"
) -> DataFrame:
    """Compute the size and feature means of each cluster from a saved clustering run.

    Raises:
        ValueError: if a user has no label, or more than one.
    """
    labels = read_labels(spark, folder, method).toDF("user_id", "cluster")
    labelled = read_features(spark, folder).join(labels, "user_id", "left")
    profiles = materialize(segment_means(labelled, "cluster"))
    if unlabelled := profiles.where("cluster IS NULL").first():
        raise ValueError(
            f"{unlabelled.n_users} users in {folder} do not have exactly one label."
        )
    return profiles


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unscaled model features saved by a clustering run."""
    schema = schemas.to_ddl({"user_id": "bigint", **travel.MODEL_FEATURES})
    return read_csv(spark, f"{folder}/features", schema)


def read_labels(spark: SparkSession, folder: str, method: str) -> DataFrame:
    """Read each user's saved `cluster_<method>` label; users with multiple rows get null."""
    label_col = f"cluster_{method}"
    labels = read_csv(
        spark, f"{folder}/labels_{method}", f"user_id bigint, {label_col} int"
    )
    return labels.groupBy("user_id").agg(
        when(count("*") == 1, F.max(label_col)).alias(label_col)
    )


def write_leaves(
    users: DataFrame, folder: str, n_clusters: int, leaves: int
) -> tuple[MicroClusters, DataFrame]:
    """Write and return the Ward micro-clusters (`leaves`) and user assignments (`user_leaves`)."""
    with FeatureSpace.of(users) as space:
        micro_clusters = MicroClusters.of(space.scaled, n_clusters, leaves=leaves)
    leaf_model = Model(
        space.scaler,
        fit_ward(space.scaled.columns, micro_clusters, len(micro_clusters)),
    )
    user_leaves = leaf_model.transform(users).selectExpr("user_id", "cluster AS leaf")
    rows = zip(
        range(len(micro_clusters)),
        micro_clusters.sizes,
        micro_clusters.squares,
        micro_clusters.means.tolist(),
    )
    schema = "leaf int, n_users bigint, sum_of_squares double, centre array<double>"
    write_table(create_local_df(users.sparkSession, rows, schema), f"{folder}/leaves")
    return micro_clusters, write_table(user_leaves, f"{folder}/user_leaves")


def train_kmeans(
    users: DataFrame,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> Model:
    """Fit a scaler and k-means pipeline on the users' model features."""
    with FeatureSpace.of(users, travel.MODEL_FEATURES) as space:
        return Model(
            space.scaler, fit_kmeans(space.scaled, n_clusters, seed, precision)
        )
