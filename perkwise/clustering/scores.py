"""Linear-time clustering quality metrics: silhouette scores and the Davies-Bouldin index.

Each metric evaluates all clusterings that the points are labelled with in two passes. The first
computes cluster statistics and the second compares every user against them, so a clustering may
have at most `MAX_CLUSTERS` clusters. Use `pairwise` for clusterings that have more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np

from perkwise.clustering.matrices import (
    group_sums,
    find_nearest_centres,
    squared_distances,
    squared_norms,
)
from perkwise.clustering.microclusters import sample_anchors
from perkwise.clustering.points import Block, Points
from perkwise.workspace import run_concurrently

MAX_CLUSTERS = 1_000
# Initial anchor count for silhouette estimates, and its growth factor per refinement.
FIRST_ANCHORS = 256
ANCHOR_GROWTH_FACTOR = 4
# Relative tolerance below which a variance or distance is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11

T = TypeVar("T")


class Subclusters(NamedTuple):
    """Statistics for one clustering, with each cluster split into subclusters by nearest anchor.

    Entries are sorted by label and anchor. `spreads` are mean squared distances to the `means`.
    """

    labels: np.ndarray
    anchors: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def merged(self) -> Subclusters:
        """Merge the subclusters into one entry per cluster."""
        labels, cluster_idx = np.unique(self.labels, return_inverse=True)
        sizes = np.bincount(cluster_idx, self.sizes)
        means = (
            group_sums(cluster_idx, self.means * self.sizes[:, None], len(labels))
            / sizes[:, None]
        )
        sum_squares = self.sizes * (
            self.spreads + squared_norms(self.means - means[cluster_idx])
        )
        variances = np.bincount(cluster_idx, sum_squares) / sizes
        return Subclusters(labels, np.zeros_like(labels), sizes, means, variances)


class ClusterMembers(NamedTuple):
    """A batch of labelled users, with their nearest anchors if subclusters are used."""

    vectors: np.ndarray
    labels: np.ndarray
    anchors: np.ndarray | None


class ClusterMeans(NamedTuple):
    """Per-cluster means of a metric, sorted by cluster label."""

    labels: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    @property
    def overall(self) -> float:
        """The mean over all users."""
        return float(np.average(self.values, weights=self.sizes))


class ClusterOverlaps(NamedTuple):
    """Each cluster's mean distance to its centroid, and the cluster that it overlaps most."""

    labels: np.ndarray
    sizes: np.ndarray
    scatters: np.ndarray
    worst_ratios: np.ndarray
    rivals: np.ndarray

    @property
    def davies_bouldin(self) -> float:
        """The unweighted mean of the clusters' maximum similarity ratios; lower is better."""
        return float(self.worst_ratios.mean())


def silhouettes(points: Points, tolerance: float) -> list[ClusterMeans]:
    """Estimate silhouettes, adding anchors until every clustering's overall score converges."""
    estimate = partial(silhouettes_at, points)
    return refine_until_converged(
        estimate, lambda scores: [score.overall for score in scores], points, tolerance
    )


def refine_until_converged(
    estimate: Callable[[np.ndarray], T],
    get_metrics: Callable[[T], Sequence[float] | float],
    points: Points,
    tolerance: float,
) -> T:
    """Rerun `estimate` with more anchors until its metrics change by at most `tolerance`.

    In the worst case this stops once every distinct vector is an anchor and the result is exact.
    """
    max_anchors = FIRST_ANCHORS
    anchors = sample_anchors(points, max_anchors)
    jobs = partial(estimate, anchors[::ANCHOR_GROWTH_FACTOR]), partial(
        estimate, anchors
    )
    coarse, fine = run_concurrently(points.frame.sparkSession, *jobs)
    while len(anchors) > max_anchors // 2:
        if np.allclose(get_metrics(coarse), get_metrics(fine), rtol=0, atol=tolerance):
            break
        max_anchors *= ANCHOR_GROWTH_FACTOR
        anchors = sample_anchors(points, max_anchors)
        coarse, fine = fine, estimate(anchors)
    return fine


def silhouettes_at(points: Points, anchors: np.ndarray) -> list[ClusterMeans]:
    """Estimate the mean Euclidean silhouette over all users, using the given anchors.

    The only approximation is to replace a user's mean distance to a subcluster's members with
    the RMS distance, which follows exactly from its mean and variance. Subclusters are small
    relative to those distances, and the overestimate largely cancels in the silhouette ratio.
    """
    return _cluster_means(
        points, compute_subclusters(points, anchors), _compute_silhouettes, anchors
    )


def squared_silhouettes(points: Points) -> list[ClusterMeans]:
    """Compute the exact mean silhouette using squared Euclidean distances."""
    return _cluster_means(points, compute_subclusters(points), _compute_silhouettes)


def overlaps(points: Points) -> list[ClusterOverlaps]:
    """Compute the exact per-cluster terms of the Davies-Bouldin index."""
    clusterings = compute_subclusters(points)
    results = []
    for clusters, scatter in zip(
        clusterings, _cluster_means(points, clusterings, _distance_to_mean)
    ):
        stats = clusters.means, scatter.values
        ratios, most_similar = worst_ratios(*stats, *stats)
        # If a cluster overlaps no other, fall back to the first cluster other than itself.
        most_similar = np.where(
            most_similar == np.arange(len(most_similar)),
            min(1, len(most_similar) - 1),
            most_similar,
        )
        results.append(ClusterOverlaps(*scatter, ratios, scatter.labels[most_similar]))
    return results


def compute_subclusters(
    points: Points, anchors: np.ndarray | None = None
) -> list[Subclusters]:
    """Compute each clustering's subclusters in one pass. Without anchors, no cluster is split."""

    def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple:
        unique_keys, groups = np.unique(keys, return_inverse=True)
        return unique_keys, group_sums(groups, values, len(unique_keys))

    def summarize_block(block: Block) -> list:
        vectors = block.vectors
        values = np.vstack([np.ones(len(vectors)), squared_norms(vectors), vectors.T]).T
        anchor_idx = 0 if anchors is None else find_nearest_centres(vectors, anchors)
        return [
            sum_by_key(_subcluster_keys(labels, anchor_idx), values)
            for labels in block.labels
        ]

    def merge(left: list, right: list) -> list:
        return [
            sum_by_key(*map(np.concatenate, zip(*pair)))
            for pair in zip(left, right, strict=True)
        ]

    clusterings = []
    for keys, sums in points.aggregate(summarize_block, merge) or []:
        sizes = sums[:, 0]
        mean_squares = sums[:, 1] / sums[:, 0]
        means = sums[:, 2:] / sums[:, :1]
        variances = mean_squares - squared_norms(means)
        variances[variances < _ROUNDING_TOLERANCE * mean_squares] = 0
        clusterings.append(
            Subclusters(*np.divmod(keys, 2**31), sizes, means, variances)
        )
    return clusterings


def mean_distances(
    users: ClusterMembers, pieces: Subclusters
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's mean intra-cluster distance and mean nearest-cluster distance.

    The first is NaN if the user's cluster is a singleton or missing from `pieces`. The second is
    infinite if there is no other cluster. Distances are squared if `users.anchors` is None.
    """
    cluster_labels, offsets = np.unique(pieces.labels, return_index=True)
    sizes = np.add.reduceat(pieces.sizes, offsets)
    if users.anchors is not None:
        keys = _subcluster_keys(pieces.labels, pieces.anchors)
        user_keys = _subcluster_keys(users.labels, users.anchors)
        subcluster_idx = keys.searchsorted(user_keys).clip(max=len(keys) - 1)
        # Exclude the user's zero self-distance from their subcluster's mean squared distance.
        self_correction = (
            1 - (keys[subcluster_idx] == user_keys) / pieces.sizes[subcluster_idx]
        )

    # The cluster count can grow with the user count, so process users in chunks to bound memory.
    intra_dist, inter_dist = np.empty((2, len(users.labels)))
    for rows, distances in squared_distances(
        users.vectors, pieces.means, pieces.spreads
    ):
        if users.anchors is not None:
            distances[
                np.arange(len(distances)), subcluster_idx[rows]
            ] *= self_correction[rows]
            np.sqrt(distances, out=distances)
        distances *= pieces.sizes
        totals = np.add.reduceat(distances, offsets, axis=1)
        is_member = users.labels[rows, None] == cluster_labels
        n_peers = is_member @ (sizes - 1)
        intra_dist[rows] = totals.sum(axis=1, where=is_member) / np.where(
            n_peers > 0, n_peers, np.nan
        )
        inter_dist[rows] = np.min(
            totals / sizes, axis=1, where=~is_member, initial=np.inf
        )
    return intra_dist, inter_dist


def worst_ratios(
    means: np.ndarray,
    scatters: np.ndarray,
    other_means: np.ndarray,
    other_scatters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's maximum similarity ratio and the index of the most similar cluster.

    The ratio is the sum of two scatters divided by the centroid distance, with ties going to the
    lowest index. Clusters with the same centroid, such as a cluster and itself, have ratio 0.
    """
    max_ratios = np.empty(len(means))
    most_similar = np.empty(len(means), int)
    for rows, sq_distances in squared_distances(means, other_means):
        distances = np.sqrt(sq_distances)
        scatter_sums = scatters[rows, None] + other_scatters
        ratios = scatter_sums / np.where(
            distances > _ROUNDING_TOLERANCE * scatter_sums, distances, np.inf
        )
        max_ratios[rows] = ratios.max(axis=1)
        most_similar[rows] = np.isclose(
            ratios, max_ratios[rows, None], rtol=1e-12, atol=0
        ).argmax(axis=1)
    return max_ratios, most_similar


def _cluster_means(
    points: Points,
    partitions: Sequence[Subclusters],
    value: Callable[[ClusterMembers, Subclusters], np.ndarray],
    anchors: np.ndarray | None = None,
) -> list[ClusterMeans]:
    """Average the per-user metric `value` by cluster, for all clusterings in one pass."""
    clusterings = [subclusters.merged() for subclusters in partitions]
    if any(len(clusters.labels) > MAX_CLUSTERS for clusters in clusterings):
        raise ValueError(f"A partition has more than {MAX_CLUSTERS} clusters.")

    def summarize_block(block: Block) -> list:
        anchor_idx = (
            None if anchors is None else find_nearest_centres(block.vectors, anchors)
        )
        sums = []
        for labels, subclusters, clusters in zip(
            block.labels, partitions, clusterings, strict=True
        ):
            values = value(
                ClusterMembers(block.vectors, labels, anchor_idx), subclusters
            )
            cluster_idx = clusters.labels.searchsorted(labels)
            sums.append(np.bincount(cluster_idx, values, len(clusters.labels)))
        return sums

    return [
        ClusterMeans(
            clusters.labels, clusters.sizes.astype(np.int64), sums / clusters.sizes
        )
        for clusters, sums in zip(
            clusterings, points.sum(summarize_block) if partitions else [], strict=True
        )
    ]


def _compute_silhouettes(users: ClusterMembers, pieces: Subclusters) -> np.ndarray:
    """Compute each user's silhouette, or 0 if undefined (e.g. singletons or zero distances)."""
    intra_dist, inter_dist = mean_distances(users, pieces)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = np.isfinite(max_dist) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(intra_dist)),
        where=is_defined,
    )


def _distance_to_mean(users: ClusterMembers, clusters: Subclusters) -> np.ndarray:
    cluster_idx = clusters.labels.searchsorted(users.labels)
    distances = np.sqrt(squared_norms(users.vectors - clusters.means[cluster_idx]))
    return np.where(clusters.spreads[cluster_idx] > 0, distances, 0)


def _subcluster_keys(labels: np.ndarray, anchors: np.ndarray | int) -> np.ndarray:
    return labels.astype(np.int64) * 2**31 + anchors
