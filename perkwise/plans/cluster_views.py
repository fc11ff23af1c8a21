"""Jobs that aggregate clustering results into small tables for plotting and inspection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from perkwise.clustering.kmeans import fit_kmeans
from perkwise.clustering.pca import Projection
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig
from perkwise.clustering.scaling import FeatureSpace
from perkwise.clustering.storage import Model
from perkwise.clustering.ward import iter_merges
from perkwise.features import profile, travel
from perkwise.features.cohort import Cohort
from perkwise.features.totals import UserTotals
from perkwise.operators.summaries import segment_modes
from perkwise.plans.clusters import DEFAULT_CLUSTERS, write_leaves, train_kmeans
from perkwise.sources.sinks import create_local_df
from perkwise.sources.warehouse import Source
from perkwise.workspace import materialize, resolve_output_folder

GRID_CELLS = 50


def cluster_scatter(
    spark: SparkSession,
    source: Source,
    n_clusters: int = DEFAULT_CLUSTERS,
    grid_size: int = GRID_CELLS,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Return scatter plot data for the k-means clusters on the first two principal components.

    Points are binned into a `grid_size` by `grid_size` grid, so the output stays small for any
    number of users. Each row is one marker: the mean position of a cluster's users in one cell.
    """
    users = travel.model_features(Cohort.of(spark, source))
    with FeatureSpace.of(users) as space:
        projection = Projection.fit(space.moments).leading(2)
        kmeans = fit_kmeans(space.scaled, n_clusters, precision=precision)
    projected = (
        Model(projection, space.scaler, kmeans)
        .transform(users)
        .select("cluster", "pc1", "pc2")
    )
    return aggregate_scatter_markers(materialize(projected), ["cluster"], grid_size)


def aggregate_scatter_markers(
    projected: DataFrame, group_cols: Sequence[str], grid_size: int = GRID_CELLS
) -> DataFrame:
    """Aggregate materialized (`pc1`, `pc2`) points into one marker per group and grid cell."""
    extent = projected.agg(
        F.min("pc1"), F.max("pc1"), F.min("pc2"), F.max("pc2")
    ).first()
    grid_x = _grid_cell("pc1", *extent[:2], grid_size).alias("grid_x")
    grid_y = _grid_cell("pc2", *extent[2:], grid_size).alias("grid_y")
    return projected.groupBy(*group_cols, grid_x, grid_y).agg(
        avg("pc1").alias("pc1"), avg("pc2").alias("pc2"), count("*").alias("n_users")
    )


def cluster_profile_categorical(
    spark: SparkSession,
    source: Source,
    n_clusters: int = DEFAULT_CLUSTERS,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> DataFrame:
    """Return each k-means cluster's size and the mode of each of its categorical attributes."""
    totals = UserTotals(Cohort.of(spark, source))
    attributes = profile.categorical_features(totals)
    base_features = materialize(
        totals.select({**travel.model_definitions(totals), **attributes})
    )
    users = travel.with_recency(
        base_features, travel.get_latest_check_out(base_features)
    )
    model = train_kmeans(users, n_clusters, precision=precision)
    modes = segment_modes(
        model.transform(users).select("cluster", *attributes), "cluster"
    )
    sizes = create_local_df(
        spark, enumerate(model.steps[-1].sizes), "cluster int, n_users bigint"
    )
    return broadcast(sizes).join(modes, "cluster")


def ward_dendrogram(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    leaves: int = DEFAULT_PRECISION.leaves,
) -> DataFrame:
    """Return the merges of the Ward dendrogram, starting from `leaves` micro-clusters.

    Groups are identified by their first leaf. Leaf sizes and sums of squares are written to
    `leaves`, and each user's leaf to `user_leaves`, so any cut can be mapped back to users.
    The height is the standard Ward distance: the square root of twice the increase in the sum of
    squares. A jump in height suggests where to cut.
    """
    users = travel.model_features(Cohort.of(spark, source))
    micro_clusters, _ = write_leaves(
        users, resolve_output_folder(spark, output_dir, "ward_dendrogram"), 1, leaves
    )
    rows = [
        (step, len(micro_clusters) - step, *groups_and_sizes, math.sqrt(2 * cost))
        for step, (*groups_and_sizes, cost) in enumerate(
            iter_merges(micro_clusters), start=1
        )
    ]
    schema = """step int, groups_left int, kept_group int, absorbed_group int, kept_users bigint,
                absorbed_users bigint, height double"""
    return create_local_df(spark, rows, schema)


def _grid_cell(
    axis: str, low: float | None, high: float | None, grid_size: int
) -> Column:
    """Return the equal-width bin index between `low` and `high`; the last bin includes `high`."""
    position = try_divide(col(axis) - lit(low), lit(high) - lit(low))
    return least(floor(zeroifnull(position) * grid_size), lit(grid_size - 1)).cast(
        "int"
    )
