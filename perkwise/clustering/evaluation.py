"""Evaluation metrics for comparing clustering methods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from perkwise.clustering import pairwise, scores
from perkwise.clustering.dbscan import NOISE
from perkwise.clustering.points import Points
from perkwise.functions.columns import alias_columns
from perkwise.workspace import run_concurrently


class ClusteringScores(NamedTuple):
    """The cluster count, excluding noise, and two scores that treat noise as one cluster."""

    n_clusters: int
    silhouette: float | None = None
    davies_bouldin: float | None = None


def evaluate(
    users: DataFrame, columns: Sequence[str], labels: Sequence[str], tolerance: float
) -> dict[str, ClusteringScores]:
    """Compute clustering scores for each label column of the materialized users.

    Scores are None if there are fewer than two clusters or if every group is a singleton.
    Silhouette estimates are refined until they converge within `tolerance`.
    """
    results = dict.fromkeys(labels, ClusteringScores(0))
    low_cardinality_labels = []
    for label, n_groups, n_clusters, max_size in _compute_cluster_stats(users, labels):
        results[label] = ClusteringScores(n_clusters)
        if n_clusters < 2 or max_size == 1:
            continue
        if n_groups <= scores.MAX_CLUSTERS:
            low_cardinality_labels.append(label)
        else:
            estimate_fn = partial(pairwise.silhouette_of_many, users, columns, label)
            silhouette = scores.refine_until_converged(
                estimate_fn, float, Points.of(users, columns), tolerance
            )
            davies_bouldin = pairwise.davies_bouldin_of_many(users, columns, label)
            results[label] = ClusteringScores(n_clusters, silhouette, davies_bouldin)

    if low_cardinality_labels:
        with Points.of(users, columns, low_cardinality_labels).cached() as points:
            metric_fns = partial(scores.silhouettes, points, tolerance), partial(
                scores.overlaps, points
            )
            silhouettes, overlaps = run_concurrently(users.sparkSession, *metric_fns)
        for label, silhouette_result, overlap in zip(
            low_cardinality_labels, silhouettes, overlaps, strict=True
        ):
            results[label] = ClusteringScores(
                results[label].n_clusters,
                silhouette_result.overall,
                overlap.davies_bouldin,
            )
    return results


def pairwise_adjusted_rand_index(users: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) for each pair of label columns.

    The index is 1 for identical clusterings, about 0 for independent ones, and null if both are
    trivial. Pair counts are derived from group sizes, without enumerating pairs of users.
    """
    comparisons = [
        struct(
            *alias_columns(
                {"first": lit(left), "second": lit(right), "x": left, "y": right}
            )
        )
        for left, right in combinations(labels, 2)
    ]
    contingency_df = (
        users.groupBy(*labels).count().select("count", inline(array(comparisons)))
    )
    pair_keys = ["first", "second"]
    grouping_sets = [
        [*pair_keys, "x", "y"],
        [*pair_keys, "x"],
        [*pair_keys, "y"],
        pair_keys,
    ]
    sizes_df = contingency_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.grouping_id().alias("margin"), F.sum("count").cast("double").alias("size")
    )
    joint_pairs, first_pairs, second_pairs, total_pairs = (
        F.sum(when(col("margin") == grouping_id, expr("size * (size - 1) / 2")))
        for grouping_id in range(len(grouping_sets))
    )
    expected_pairs = first_pairs * try_divide(second_pairs, total_pairs)
    ari = try_divide(
        joint_pairs - expected_pairs, (first_pairs + second_pairs) / 2 - expected_pairs
    )
    return sizes_df.groupBy(*pair_keys).agg(ari.alias("adjusted_rand_index"))


def _compute_cluster_stats(
    users: DataFrame, labels: Sequence[str]
) -> list[tuple[str, int, int, int]]:
    """Return each label column's name, group counts with and without noise, and max group size."""
    if not labels:
        return []
    sizes_df = (
        users.unpivot([], list(labels), "label", "group")
        .groupBy("label", "group")
        .count()
    )
    aggregations = count("*"), count_if(col("group") != NOISE), F.max("count")
    return sizes_df.groupBy("label").agg(*aggregations).collect()
