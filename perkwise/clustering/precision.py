"""Settings that trade accuracy against cost in the clustering algorithms."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PrecisionConfig:
    """Limits and tolerances for a clustering job. All users are included under any settings.

    Attributes:
        leaves: number of micro-clusters used to summarize the users. They are the leaves of the
            Ward hierarchy and the input to k-means restarts. If this exceeds twice the number of
            distinct vectors, each vector is its own micro-cluster and the hierarchy is exact.
        max_iterations: maximum number of passes before k-means or the mixture model stops, logs a
            warning and marks the model as not `converged`.
        settled_share: k-means converges when a pass reassigns at most this fraction of users.
        density_tolerance: the mixture model converges when a pass changes the mean log density
            by less than this.
        silhouette_tolerance: a silhouette estimate is refined until quadrupling the number of
            anchors changes it by at most this.
    """

    leaves: int = 512
    max_iterations: int = 300
    settled_share: float = 0.005
    density_tolerance: float = 1e-3
    silhouette_tolerance: float = 0.005

    def __post_init__(self) -> None:
        if self.leaves < 2 or self.max_iterations < 1 or self.silhouette_tolerance < 0:
            raise ValueError(
                "Clustering takes two leaves, one iteration and a tolerance from 0."
            )


DEFAULT_PRECISION = PrecisionConfig()
