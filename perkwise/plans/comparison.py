"""Jobs that run several clustering methods on the same users, then evaluate and save the results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from perkwise.clustering.dbscan import DEFAULT_MIN_NEIGHBOURS, DEFAULT_RADIUS, dbscan
from perkwise.clustering.evaluation import pairwise_adjusted_rand_index, evaluate
from perkwise.clustering.kmeans import fit_kmeans
from perkwise.clustering.microclusters import DEFAULT_SEED, MicroClusters
from perkwise.clustering.mixture import fit_mixture
from perkwise.clustering.pca import Projection
from perkwise.clustering.points import Points
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig
from perkwise.clustering.scaling import FeatureSpace
from perkwise.clustering.storage import Model, Step
from perkwise.clustering.ward import fit_ward
from perkwise.features import personas, travel
from perkwise.features.cohort import Cohort
from perkwise.plans.clusters import DEFAULT_CLUSTERS
from perkwise.plans.user_features import build_export_features
from perkwise.sources.sinks import create_local_df, write_csv
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

log = logging.getLogger(__name__)

METHODS = ("kmeans", "gmm", "agg", "dbscan")
METRICS_SCHEMA = (
    "method string, n_clusters int, silhouette double, davies_bouldin double"
)


@dataclass(frozen=True)
class ComparisonConfig:
    """The clustering methods to run and their parameters."""

    methods: Sequence[str] = METHODS
    n_clusters: int = DEFAULT_CLUSTERS
    radius: float = DEFAULT_RADIUS
    min_neighbours: int = DEFAULT_MIN_NEIGHBOURS
    precision: PrecisionConfig = DEFAULT_PRECISION
    seed: int = DEFAULT_SEED

    def run(self, users: DataFrame, folder: str) -> DataFrame:
        """Run each method and return one row per method and user, with the cluster and metrics.

        `users` must be materialized, with an integer user_id and non-null numeric features.
        Writes the CSV tables `features`, `standardized`, `projection`, `metrics` and
        `labels_<method>` to `folder`, and saves the `scaler` and each fitted model under `models`.
        """
        spark = users.sparkSession
        methods = self._known_methods()
        with FeatureSpace.of(users) as space:
            columns = space.scaled.columns
            scaled = materialize(space.scaler.transform(users))
            projected = Projection.fit(space.moments).leading(2).transform(users)
            steps, dbscan_labels, *_ = run_concurrently(
                spark,
                partial(self.fit_models, space.scaled),
                partial(self._density_labels, scaled, columns),
                partial(write_csv, users, f"{folder}/features"),
                partial(write_csv, scaled, f"{folder}/standardized"),
                partial(
                    write_csv,
                    projected.select("user_id", "pc1", "pc2"),
                    f"{folder}/projection",
                ),
            )

        labelled = materialize(_with_labels(scaled, steps, dbscan_labels))
        models = {method: Model(space.scaler, step) for method, step in steps.items()}
        models["scaler"] = Model(space.scaler)
        scores, *_ = run_concurrently(
            spark,
            partial(
                evaluate,
                labelled,
                columns,
                methods,
                self.precision.silhouette_tolerance,
            ),
            *(partial(_write_labels, labelled, method, folder) for method in methods),
            *(
                partial(models[name].save, spark, f"{folder}/models/{name}")
                for name in models
            ),
        )
        rows = [(method, *scores[method]) for method in methods]
        metrics = create_local_df(spark, rows, METRICS_SCHEMA)
        write_csv(metrics.coalesce(1), f"{folder}/metrics")

        if not methods:
            return create_local_df(
                spark, [], f"user_id bigint, cluster int, {METRICS_SCHEMA}"
            )
        results = labelled.unpivot("user_id", methods, "method", "cluster")
        return results.join(broadcast(metrics), "method")

    def fit_models(self, points: Points) -> dict[str, Step]:
        """Fit the requested models, sharing micro-clusters and initializing the GMM from k-means."""
        requested = set(self.methods)
        if requested.isdisjoint(["kmeans", "gmm", "agg"]):
            return {}
        k, precision = self.n_clusters, self.precision
        micro_clusters = MicroClusters.of(points, k, self.seed, precision.leaves)
        models: dict[str, Step] = {}
        if not requested.isdisjoint(["kmeans", "gmm"]):
            models["kmeans"] = fit_kmeans(
                points, k, self.seed, precision, micro_clusters
            )
        if "gmm" in requested:
            models["gmm"] = fit_mixture(points, models["kmeans"], precision)
        if "agg" in requested:
            models["agg"] = fit_ward(points.columns, micro_clusters, k)
        return {
            method: model for method, model in models.items() if method in requested
        }

    def _known_methods(self) -> list[str]:
        for unknown in sorted(set(self.methods) - set(METHODS)):
            log.warning("Skipping the unknown clustering method %r.", unknown)
        return [method for method in METHODS if method in self.methods]

    def _density_labels(
        self, scaled: DataFrame, columns: Sequence[str]
    ) -> DataFrame | None:
        if "dbscan" not in self.methods:
            return None
        labels = dbscan(scaled, columns, self.radius, self.min_neighbours)
        return labels.selectExpr("user_id", "cluster AS dbscan")


def compare_clustering_methods(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    methods: Sequence[str] = METHODS,
    n_clusters: int = DEFAULT_CLUSTERS,
    radius: float = DEFAULT_RADIUS,
    min_neighbours: int = DEFAULT_MIN_NEIGHBOURS,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Cluster the active users with each method, evaluate the results and save all outputs."""
    users = travel.model_features(Cohort.of(spark, source))
    folder = resolve_output_folder(spark, output_dir, "compare_clustering_methods")
    return ComparisonConfig(methods, n_clusters, radius, min_neighbours, precision).run(
        users, folder
    )


def compare_export_clusterings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    methods: Sequence[str] = METHODS,
    n_clusters: int = DEFAULT_CLUSTERS,
    radius: float = DEFAULT_RADIUS,
    min_neighbours: int = DEFAULT_MIN_NEIGHBOURS,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Compare clustering methods on all users in a session-level CSV export.

    See `load_session_export` for the expected `source`.
    """
    users = build_export_features(Warehouse.of(spark, source))
    folder = resolve_output_folder(spark, output_dir, "compare_export_clusterings")
    return ComparisonConfig(methods, n_clusters, radius, min_neighbours, precision).run(
        users, folder
    )


def clustering_agreement(
    spark: SparkSession,
    source: Source,
    n_clusters: int = DEFAULT_CLUSTERS,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute the pairwise adjusted Rand index of the persona, k-means, GMM and Ward labels."""
    users = personas.with_model_features(Cohort.of(spark, source))
    with FeatureSpace.of(users, travel.MODEL_FEATURES) as space:
        steps = ComparisonConfig(n_clusters=n_clusters, precision=precision).fit_models(
            space.scaled
        )
    scaled = space.scaler.transform(users).withColumn("persona", col("priority"))
    return pairwise_adjusted_rand_index(
        _with_labels(scaled, steps, None), ["persona", *steps]
    )


def _with_labels(
    scaled: DataFrame, models: Mapping[str, Step], dbscan_labels: DataFrame | None
) -> DataFrame:
    """Add one cluster label column per method, named after that method."""
    for method, model in models.items():
        scaled = model.transform(scaled).selectExpr(
            *scaled.columns, f"cluster AS {method}"
        )
    return scaled if dbscan_labels is None else scaled.join(dbscan_labels, "user_id")


def _write_labels(labelled: DataFrame, method: str, folder: str) -> None:
    labels = labelled.select("user_id", col(method).alias(f"cluster_{method}"))
    write_csv(labels, f"{folder}/labels_{method}")
