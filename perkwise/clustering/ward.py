"""Ward's hierarchical clustering, with micro-clusters of all users as the leaves.

Merging individual users would take quadratic time. The earliest merges only join near
neighbours, so micro-clusters are used to approximate them. More leaves give a finer hierarchy,
which is exact once each distinct vector is a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from perkwise.clustering.matrices import find_nearest_centres, squared_norms
from perkwise.clustering.microclusters import MicroClusters
from perkwise.clustering.points import with_predictions


class Merge(NamedTuple):
    """A merge of two clusters, each identified by its lowest leaf index.

    Attributes:
        cost: the resulting increase in the within-cluster sum of squares.
    """

    kept: int
    absorbed: int
    kept_users: int
    absorbed_users: int
    cost: float


@dataclass(frozen=True, eq=False)
class WardModel:
    """A flat cut of the dendrogram. Users are assigned to the cluster of their nearest anchor."""

    columns: Sequence[str]
    anchors: np.ndarray
    clusters: np.ndarray

    def transform(self, users: DataFrame) -> DataFrame:
        """Add a `cluster` column with each user's cluster label."""
        anchors = self.anchors
        labels = self.clusters.astype(np.int32)

        def predict(vectors: np.ndarray) -> dict[str, np.ndarray]:
            return {"cluster": labels[find_nearest_centres(vectors, anchors)]}

        return with_predictions(users, self.columns, predict, "cluster int")


def fit_ward(columns: Sequence[str], leaves: MicroClusters, k: int) -> WardModel:
    """Merge until k clusters remain. With fewer than k leaves, each leaf is its own cluster."""
    labels = np.arange(len(leaves))
    for merge in islice(iter_merges(leaves), max(len(leaves) - k, 0)):
        labels[labels == merge.absorbed] = merge.kept
    return WardModel(columns, leaves.anchors, np.unique(labels, return_inverse=True)[1])


def iter_merges(leaves: MicroClusters) -> Iterator[Merge]:
    """Yield merges bottom-up, always choosing the pair of clusters with the lowest Ward cost."""
    sizes = leaves.sizes.astype(float)
    means = leaves.means.copy()
    is_active = np.ones(len(leaves), bool)

    def compute_merge_costs(cluster: int) -> np.ndarray:
        costs = squared_norms(means - means[cluster]) / (1 / sizes + 1 / sizes[cluster])
        return np.where(is_active & (np.arange(len(leaves)) != cluster), costs, np.inf)

    # Ward linkage is reducible, so a cached nearest neighbour stays valid until either is merged.
    nearest = np.zeros(len(leaves), int)
    min_costs = np.full(len(leaves), np.inf)
    stale_clusters = range(len(leaves))
    for _ in range(len(leaves) - 1):
        for cluster in stale_clusters:
            costs = compute_merge_costs(cluster)
            nearest[cluster], min_costs[cluster] = costs.argmin(), costs.min()
        target, source = pair = sorted(
            [int(min_costs.argmin()), int(nearest[min_costs.argmin()])]
        )
        yield Merge(target, source, *map(int, sizes[pair]), float(min_costs.min()))
        means[target] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[target] += sizes[source]
        is_active[source], min_costs[source], nearest[target] = False, np.inf, source
        stale_clusters = np.flatnonzero(is_active & np.isin(nearest, pair))
