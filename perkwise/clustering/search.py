"""Model selection for the number of k-means clusters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from perkwise.clustering.kmeans import KMeansModel, fit_kmeans_models
from perkwise.clustering.matrices import find_nearest_centres
from perkwise.clustering.microclusters import DEFAULT_SEED, MicroClusters
from perkwise.clustering.pca import Projection
from perkwise.clustering.points import Points
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig
from perkwise.clustering.scores import silhouettes

CLUSTER_COUNTS = tuple(range(2, 11))


class Candidate(NamedTuple):
    """A k-means model and its mean silhouette, which is None for fewer than two clusters."""

    model: KMeansModel
    silhouette: float | None


class ClusterCountSearch(NamedTuple):
    """A grid search over cluster counts, with its seed and precision settings."""

    cluster_counts: Sequence[int] = CLUSTER_COUNTS
    seed: int = DEFAULT_SEED
    precision: PrecisionConfig = DEFAULT_PRECISION

    def sweep(self, points: Points) -> list[KMeansModel]:
        """Fit a model for each k below the number of distinct vectors, sharing the data passes."""
        if not points.columns:
            return []
        k_values, seed, precision = self
        micro_clusters = MicroClusters.of(points, max(k_values), seed, precision.leaves)
        return fit_kmeans_models(
            points,
            [k for k in k_values if k < len(micro_clusters)],
            micro_clusters,
            seed,
            precision,
        )

    def rate(
        self,
        points: Points,
        models: Sequence[KMeansModel],
        fitted_in: Projection | None = None,
    ) -> list[Candidate]:
        """Score models by silhouette in the space of `points`, even if `fitted_in` a projection."""
        if all(model.k < 2 for model in models):
            return [Candidate(model, None) for model in models]
        all_centres = [model.centres for model in models]

        def predict_labels(vectors: np.ndarray) -> list[np.ndarray]:
            vectors = fitted_in.apply(vectors) if fitted_in else vectors
            return [find_nearest_centres(vectors, centres) for centres in all_centres]

        scores = silhouettes(
            points.labelled(predict_labels), self.precision.silhouette_tolerance
        )
        return [
            Candidate(model, score.overall if model.k > 1 else None)
            for model, score in zip(models, scores, strict=True)
        ]


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate | None:
    """Return the candidate with the highest silhouette, breaking ties by fewest clusters."""
    scored = [candidate for candidate in candidates if candidate.silhouette is not None]
    return max(scored, key=lambda c: (c.silhouette, -c.model.k), default=None)
