"""Exact nearest-neighbour search over a large table, using spatial partitioning to prune pairs.

Each query row first searches its own box to get an upper bound on its search radius, and then
searches only the boxes within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, pmod, try_divide

from perkwise.clustering.boxes import SpatialPartitioner
from perkwise.clustering.matrices import as_matrix, squared_distances, squared_norms
from perkwise.clustering.sites import per_user, sites_of
from perkwise.operators.ranking import with_running_total, top_n_per_group
from perkwise.operators.skew import skew_aware_join
from perkwise.operators.tiles import map_groups
from perkwise.workspace import materialize

# Relative and absolute padding on the search radius, so rounding cannot exclude the nearest row.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class SpatialIndex:
    """Rows with an `id` and a `vector`, partitioned into boxes. Equal ids are co-located."""

    boxes: SpatialPartitioner
    placed: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> SpatialIndex:
        """Build the index from a materialized DataFrame."""
        partitioner = SpatialPartitioner.fit(df, reach=0.0)
        assigned_df = partitioner.place(df.withColumn("reach", lit(0.0)), hosts=True)
        block_key = concat_ws("#", "box", pmod(F.hash("id"), "blocks"))
        return cls(
            partitioner,
            materialize(assigned_df.select(*df.columns, block_key.alias("block"))),
        )

    def meet(
        self,
        visitors: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        radii_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `compare` to the query rows (`visitors`) and indexed rows of each searched block.

        Args:
            radii_df: the search radius (`reach`) for each query `id`. A query without a radius
                searches every box. If omitted, each query searches only its own box.
        """
        if radii_df is None:
            visitors = visitors.withColumn("reach", lit(0.0))
        else:
            radius = coalesce(
                col("reach") * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE,
                lit(math.inf),
            )
            visitors = visitors.join(radii_df, "id", "left").withColumn("reach", radius)
        query_df = self.boxes.place(visitors, hosts=False)
        query_df = query_df.withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        query_df = materialize(
            query_df.withColumn("block", concat_ws("#", "box", "block"))
        )

        def compare_if_nonempty(queries: pa.Table, targets: pa.Table) -> pa.Table:
            return compare(queries, targets) if targets else pa.table({})

        return map_groups(query_df, self.placed, "block", compare_if_nonempty, schema)


def neighbour_distances(users: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Compute each user's `k_distance` to their k-th nearest neighbour, including themselves.

    `core_share` is the fraction of all users with an equal or smaller k_distance. Both are null
    if there are fewer than k users. `users` must be materialized.
    """
    if k < 1:
        raise ValueError("The neighbour count must be positive.")
    sites_df = sites_of(users, columns)
    index = SpatialIndex.of(sites_df)
    find_nearest = partial(_find_nearest_sites, k=k)

    def compute_k_distances(radii_df: DataFrame | None) -> DataFrame:
        schema = "id bigint, distance double, weight bigint"
        candidates_df = index.meet(
            sites_df.select("id", "vector"), find_nearest, schema, radii_df
        )
        nearest_df = top_n_per_group(candidates_df, "id", ["distance"], k)
        running_weight = F.sum("weight").over(
            Window.partitionBy("id").orderBy("distance")
        )
        at_least_k_df = nearest_df.withColumn("within", running_weight).where(
            col("within") >= k
        )
        return at_least_k_df.groupBy("id").agg(F.min("distance").alias("reach"))

    exact_df = compute_k_distances(compute_k_distances(None)).withColumnRenamed(
        "reach", "k_distance"
    )
    distances_df = materialize(sites_df.drop("vector").join(exact_df, "id"))
    counts_df = distances_df.groupBy("k_distance").agg(F.sum("weight").alias("weight"))
    core_share = try_divide("users", lit(users.count())).alias("core_share")
    cdf_df = with_running_total(counts_df, "k_distance", "weight", "users").select(
        "k_distance", core_share
    )
    metrics_df = skew_aware_join(
        distances_df, "k_distance", cdf_df, "inner", spread_by="id"
    )
    return per_user(
        users, columns, metrics_df.select("site", "k_distance", "core_share")
    )


def _find_nearest_sites(visitors: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    queries = as_matrix(visitors["vector"])
    candidates = as_matrix(targets["vector"])
    k = min(k, len(candidates))
    nearest_idx = np.empty((len(queries), k), np.intp)
    distances = []
    for rows, sq_distances in squared_distances(queries, candidates):
        nearest_idx[rows] = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        # Recompute distances from vector differences so they are identical across tasks.
        diffs = (candidates[nearest_idx[rows]] - queries[rows, None]).reshape(
            -1, queries.shape[1]
        )
        distances.append(np.sqrt(squared_norms(diffs)))
    return pa.table(
        {
            "id": np.repeat(visitors["id"].to_numpy(), k),
            "distance": np.concatenate(distances),
            "weight": targets["weight"].take(nearest_idx.ravel()),
        }
    )
