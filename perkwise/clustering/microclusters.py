"""Micro-clusters: a compact summary of all users, from which larger clusters are built."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from perkwise.clustering.matrices import (
    ROUNDING_TOLERANCE,
    group_sums,
    find_nearest_centres,
    squared_norms,
)
from perkwise.clustering.points import Block, Points
from perkwise.clustering.precision import DEFAULT_PRECISION

DEFAULT_SEED = 42
MICROCLUSTERS_PER_CLUSTER = 16


@dataclass(frozen=True, eq=False)
class MicroClusters:
    """Statistics of users grouped by the nearest of the `anchors`, which are distinct user vectors.

    If there are only a few distinct vectors, each is an anchor. `squares` holds each
    micro-cluster's sum of squared distances to its mean, which is its quantization error.
    """

    anchors: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(
        cls,
        points: Points,
        n_clusters: int = 1,
        seed: int = DEFAULT_SEED,
        leaves: int = DEFAULT_PRECISION.leaves,
    ) -> MicroClusters:
        """Sample `leaves` anchors, or more for large `n_clusters`, and aggregate users by anchor."""
        if n_clusters < 1:
            raise ValueError("There must be at least one cluster.")
        anchors = sample_anchors(
            points, max(leaves, MICROCLUSTERS_PER_CLUSTER * n_clusters), seed
        )
        if not len(anchors):
            return cls(anchors, np.zeros(0), anchors, np.zeros(0))

        def compute_block_stats(block: Block) -> tuple:
            groups = find_nearest_centres(block.vectors, anchors)
            sq_distances = squared_norms(block.vectors - anchors[groups])
            sizes, sums_of_squares = (
                np.bincount(groups, x, len(anchors)) for x in (None, sq_distances)
            )
            return (
                sizes,
                group_sums(groups, block.vectors, len(anchors)),
                sums_of_squares,
            )

        sizes, sums, sums_of_squares = points.sum(compute_block_stats)
        means = sums / sizes[:, None]
        sums_of_squares = np.maximum(
            sums_of_squares - sizes * squared_norms(means - anchors), 0
        )
        return cls(anchors, sizes, means, sums_of_squares)

    def __len__(self) -> int:
        return len(self.anchors)


def sample_anchors(points: Points, limit: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Sample up to `limit` distinct user vectors that cover both dense regions and outliers.

    Half are sampled uniformly, and the rest in proportion to their squared distance from those, as
    in k-means|| (Bahmani et al., 2012). Results depend on user ids and the seed, not partitioning.
    """
    rng = np.random.default_rng(seed)
    anchors = np.zeros((0, len(points.columns)))
    n_samples = limit // 2
    # Two sampling rounds are enough, unless there are many duplicate vectors.
    while len(anchors) <= limit // 2:
        sample = _weighted_sample(
            points, anchors, n_samples, rng.integers(2**63, dtype=np.uint64) * 2 + 1
        )
        if len(sample):
            anchors = np.vstack([anchors, sample])
            anchors = anchors[
                find_nearest_centres(anchors, anchors) == np.arange(len(anchors))
            ]
        if len(sample) < n_samples:
            break
        n_samples = limit - len(anchors)
    return anchors


def _weighted_sample(
    points: Points, anchors: np.ndarray, n_samples: int, hash_multiplier: np.uint64
) -> np.ndarray:
    """Take a weighted sample without replacement by keeping the smallest exponential random keys."""

    def take_smallest(keys: np.ndarray, vectors: np.ndarray) -> tuple:
        indices = np.argsort(keys)[:n_samples]
        return keys[indices], vectors[indices]

    def sample_block(block: Block) -> tuple:
        vectors = block.vectors
        keys = -np.log((block.hashes * hash_multiplier + 0.5) / 2.0**64)
        if not len(anchors):
            return take_smallest(keys, vectors)
        weights = squared_norms(
            vectors - anchors[find_nearest_centres(vectors, anchors)]
        )
        is_new = weights > 100 * ROUNDING_TOLERANCE * squared_norms(vectors)
        return take_smallest(keys[is_new] / weights[is_new], vectors[is_new])

    result = points.aggregate(
        sample_block,
        lambda *samples: take_smallest(*map(np.concatenate, zip(*samples))),
    )
    return anchors[:0] if result is None else result[1]
