"""Jobs that segment users with k-means and select the number of clusters.

Where a job takes `components`, a value below 1 is the fraction of variance to retain; otherwise
it is the number of principal components.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perkwise.clustering.kmeans import fit_kmeans
from perkwise.clustering.microclusters import DEFAULT_SEED
from perkwise.clustering.pca import Projection
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig
from perkwise.clustering.scaling import FeatureSpace
from perkwise.clustering.search import (
    CLUSTER_COUNTS,
    Candidate,
    ClusterCountSearch,
    select_best_candidate,
)
from perkwise.clustering.storage import Model
from perkwise.features import summary, travel
from perkwise.features.cohort import Cohort
from perkwise.operators.summaries import segment_means
from perkwise.sources.sinks import create_local_df, write_csv
from perkwise.sources.warehouse import Source
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

DEFAULT_COMPONENTS = 0.95


def quick_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    n_clusters: int = 4,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Fit baseline k-means on unscaled summary features, adding a silhouette and 2-D projection.

    Writes the explained variance ratios of the two principal components to `components`.
    """
    users = _materialize_summary_features(spark, source)
    with FeatureSpace.of(users) as space:
        model = fit_kmeans(space.raw, n_clusters, seed, precision)
        [(_, silhouette)] = ClusterCountSearch(precision=precision).rate(
            space.raw, [model]
        )
    projection = Projection.fit(space.moments, standardize=False).leading(2)
    _write_components(
        spark, projection, resolve_output_folder(spark, output_dir, "quick_segments")
    )
    score = lit(silhouette).cast("double").alias("silhouette")
    return (
        Model(model, projection)
        .transform(users)
        .select("user_id", "cluster", score, "pc1", "pc2")
    )


def best_k_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Segment users on unscaled summary features, using the k with the best silhouette score.

    Writes the metrics for each k to `scores`, and the size and feature means of each cluster to
    `profiles`.
    """
    folder = resolve_output_folder(spark, output_dir, "best_k_segments")
    users = _materialize_summary_features(spark, source)
    segmented = segment_unscaled(
        users, folder, ClusterCountSearch(cluster_counts, seed, precision)
    )
    return segmented.select("user_id", "cluster", "best_k", "silhouette", "pc1", "pc2")


def cluster_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    components: float = DEFAULT_COMPONENTS,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Segment users on PCA-reduced summary features and export the `report`.

    Also writes the retained `components` and the `scores` for each k.
    """
    folder = resolve_output_folder(spark, output_dir, "cluster_report")
    users = _materialize_summary_features(spark, source)
    return write_segment_report(
        users, folder, components, ClusterCountSearch(cluster_counts, seed, precision)
    )


def travel_feature_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    components: float = DEFAULT_COMPONENTS,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Segment users on PCA-reduced numeric travel features.

    Writes the retained `components` and the `scores` for each k.
    """
    folder = resolve_output_folder(spark, output_dir, "travel_feature_segments")
    features = travel.travel_features(Cohort.of(spark, source))
    users = features.drop("married", "has_children").fillna(0)
    search = ClusterCountSearch(cluster_counts, seed, precision)
    segmented = segment_in_components(users, folder, components, search)
    return segmented.select("user_id", "cluster", "pc1", "pc2", "best_k", "silhouette")


def plane_kmeans_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    components: float = 2.0,
    n_clusters: int = 5,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Cluster users on principal components (two by default) and save the pipeline as `model`."""
    users = _materialize_summary_features(spark, source)
    with FeatureSpace.of(users) as space:
        projection = Projection.fit(space.moments).keeping(components)
        model = Model(
            projection, fit_kmeans(space.raw.through(projection), n_clusters, seed)
        )
    model.save(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'plane_kmeans_clusters')}/model",
    )
    return model.transform(users).select(
        "user_id", *projection.output_columns, "cluster"
    )


def elbow_sweep(
    spark: SparkSession,
    source: Source,
    components: float = DEFAULT_COMPONENTS,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Return the k-means inertia and centroids for each k on PCA-reduced summary features."""
    with FeatureSpace.of(_materialize_summary_features(spark, source)) as space:
        projection = Projection.fit(space.moments).keeping(components)
        models = ClusterCountSearch(cluster_counts, seed, precision).sweep(
            space.raw.through(projection)
        )
    rows = [(model.k, model.inertia, model.centres.tolist()) for model in models]
    return create_local_df(
        spark, rows, "k int, inertia double, centers array<array<double>>"
    )


def silhouette_sweep(
    spark: SparkSession,
    source: Source,
    components: float = DEFAULT_COMPONENTS,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Return the silhouette score and centroids for each k, flagging the best k."""
    with FeatureSpace.of(_materialize_summary_features(spark, source)) as space:
        projection = Projection.fit(space.moments).keeping(components)
        candidates = _fit_candidates(
            projection, space, ClusterCountSearch(cluster_counts, seed, precision)
        )
    best = select_best_candidate(candidates)
    rows = [
        (
            candidate.model.k,
            candidate.silhouette,
            candidate is best,
            candidate.model.centres.tolist(),
        )
        for candidate in candidates
    ]
    schema = "k int, silhouette double, is_best boolean, centers array<array<double>>"
    return create_local_df(spark, rows, schema)


def segment_unscaled(
    users: DataFrame, folder: str, search: ClusterCountSearch
) -> DataFrame:
    """Cluster materialized, unscaled features, adding cluster, best_k, silhouette, pc1 and pc2."""
    spark = users.sparkSession
    with FeatureSpace.of(users) as space:
        candidates = search.rate(space.raw, search.sweep(space.raw))
    segmented = _assign_best_clusters(users, candidates)
    profiles = segment_means(segmented.select(*users.columns, "cluster"), "cluster")
    run_concurrently(
        spark,
        lambda: _write_scores(spark, candidates, folder),
        lambda: write_csv(profiles, f"{folder}/profiles"),
    )
    return Projection.fit(space.moments).leading(2).transform(segmented)


def write_segment_report(
    users: DataFrame, folder: str, components: float, search: ClusterCountSearch
) -> DataFrame:
    """Run `segment_in_components` and write the result to `report` as CSV."""
    report = segment_in_components(users, folder, components, search)
    write_csv(report, f"{folder}/report")
    return report


def segment_in_components(
    users: DataFrame, folder: str, components: float, search: ClusterCountSearch
) -> DataFrame:
    """Cluster materialized features after PCA, adding cluster, pc1, pc2, best_k and silhouette."""
    spark = users.sparkSession
    with FeatureSpace.of(users) as space:
        full_projection = Projection.fit(space.moments)
        reduced_projection = full_projection.keeping(components)
        candidates = _fit_candidates(reduced_projection, space, search)
    run_concurrently(
        spark,
        lambda: _write_components(spark, reduced_projection, folder),
        lambda: _write_scores(spark, candidates, folder),
    )
    projected = full_projection.leading(max(len(reduced_projection.axes), 2)).transform(
        users
    )
    segmented = _assign_best_clusters(projected, candidates)
    return segmented.select(
        *users.columns, "cluster", "pc1", "pc2", "best_k", "silhouette"
    )


def _materialize_summary_features(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(summary.summary_features(Cohort.of(spark, source)))


def _fit_candidates(
    projection: Projection, space: FeatureSpace, search: ClusterCountSearch
) -> list[Candidate]:
    """Fit a model per k on the projected features and score each on all standardized features."""
    models = search.sweep(space.raw.through(projection))
    return search.rate(space.scaled, models, fitted_in=projection.of_scaled_features())


def _assign_best_clusters(
    users: DataFrame, candidates: Sequence[Candidate]
) -> DataFrame:
    """Add cluster, best_k and silhouette, or return an empty DataFrame if there is no candidate."""
    best = select_best_candidate(candidates)
    if best is None:
        null_columns = (
            "int(NULL) AS cluster",
            "int(NULL) AS best_k",
            "double(NULL) AS silhouette",
        )
        return users.where("false").selectExpr("*", *null_columns)
    metric_columns = {"best_k": lit(best.model.k), "silhouette": lit(best.silhouette)}
    return best.model.transform(users).withColumns(metric_columns)


def _write_scores(
    spark: SparkSession, candidates: Sequence[Candidate], folder: str
) -> None:
    rows = [(model.k, silhouette, model.inertia) for model, silhouette in candidates]
    scores = create_local_df(spark, rows, "k int, silhouette double, inertia double")
    write_csv(scores.coalesce(1), f"{folder}/scores")


def _write_components(spark: SparkSession, projection: Projection, folder: str) -> None:
    schema = "component int, variance_ratio double, cumulative_ratio double"
    components = create_local_df(spark, projection.explained_variance(), schema)
    write_csv(components.coalesce(1), f"{folder}/components")
