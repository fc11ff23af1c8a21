"""K-means using Lloyd's algorithm over all users, with multiple models sharing each pass.

Restarts run on the micro-clusters, so they need no extra passes over the data. The best restart
is already close to its final centres and converges in a few full passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perkwise.clustering.matrices import group_sums, find_nearest_centres, squared_norms
from perkwise.clustering.microclusters import DEFAULT_SEED, MicroClusters
from perkwise.clustering.points import Points, with_predictions
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig

log = logging.getLogger(__name__)

# Number of initializations for a single k, and for each k in a sweep.
NUM_INITS = 40
SWEEP_NUM_INITS = 10
STRICT_CONVERGENCE = PrecisionConfig(settled_share=0.0)


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """A fitted k-means model.

    Attributes:
        centres: cluster centres; users are assigned to the nearest, ties going to the lowest index.
        means: the mean of each cluster's training users; equals `centres` at full convergence.
        sizes: the number of training users in each cluster.
        inertia: the sum of squared distances from the training users to their centres.
        iterations: the number of passes over the users that produced these centres.
        converged: False if the iteration limit was reached before assignments stabilized.
    """

    columns: Sequence[str]
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    iterations: int = 0
    converged: bool = True

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    def for_new_users(self) -> KMeansModel:
        """Return a model that assigns each user to the cluster with the nearest mean."""
        return replace(self, centres=self.means)

    def transform(self, users: DataFrame) -> DataFrame:
        """Add each user's cluster and distance to its mean; both are null if k is 0."""
        if not self.k:
            return users.select(
                "*", expr("int(NULL) cluster"), expr("double(NULL) distance")
            )
        centres, means = self.centres, self.means

        def predict(vectors: np.ndarray) -> dict[str, np.ndarray]:
            clusters = find_nearest_centres(vectors, centres)
            distances = np.sqrt(squared_norms(vectors - means[clusters]))
            return {"cluster": clusters, "distance": distances}

        return with_predictions(
            users, self.columns, predict, "cluster int, distance double"
        )


class _CentreUpdate(NamedTuple):
    """The centres to evaluate next, and the previous iteration's centres, if any."""

    centres: np.ndarray
    before: np.ndarray | None = None

    def tally(self, vectors: np.ndarray) -> tuple:
        """Return the cluster sizes, vector sums, inertia and number of reassigned users."""
        clusters = find_nearest_centres(vectors, self.centres)
        return (
            np.bincount(clusters, minlength=len(self.centres)),
            group_sums(clusters, vectors, len(self.centres)),
            squared_norms(vectors - self.centres[clusters]).sum(),
            (
                np.inf
                if self.before is None
                else np.sum(clusters != find_nearest_centres(vectors, self.before))
            ),
        )


def fit_kmeans(
    points: Points,
    k: int,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
    summary: MicroClusters | None = None,
) -> KMeansModel:
    """Fit k clusters from the best of `NUM_INITS` restarts, capping k at the distinct vector count."""
    summary = (
        MicroClusters.of(points, k, seed, precision.leaves)
        if summary is None
        else summary
    )
    initial_centres = _select_initial_centres(
        summary, min(k, len(summary)), NUM_INITS, seed
    )
    return run_lloyd(
        points, [initial_centres], precision, spare_centres=summary.anchors
    )[0]


def fit_kmeans_models(
    points: Points,
    cluster_counts: Iterable[int],
    summary: MicroClusters,
    seed: int = DEFAULT_SEED,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> list[KMeansModel]:
    """Fit one model per cluster count, with no empty clusters; no count may exceed `len(summary)`."""
    initial_centres = [
        _select_initial_centres(summary, k, SWEEP_NUM_INITS, seed)
        for k in cluster_counts
    ]
    return run_lloyd(points, initial_centres, precision, spare_centres=summary.anchors)


def run_lloyd(
    points: Points,
    initial_centres: Sequence[np.ndarray],
    precision: PrecisionConfig = STRICT_CONVERGENCE,
    spare_centres: np.ndarray | None = None,
    bystanders: tuple[np.ndarray, np.ndarray] | None = None,
) -> list[KMeansModel]:
    """Run Lloyd's algorithm to convergence from each initialization, one pass per iteration.

    Args:
        spare_centres: candidate centres for empty clusters; if None, these are not relocated.
        bystanders: per-cluster counts and vector sums of additional users that are not in
            `points` and whose assignments are fixed.
    """
    models = [
        KMeansModel(points.columns, init, init, np.zeros(len(init)), 0.0)
        for init in initial_centres
    ]
    pending = {
        index: _CentreUpdate(init)
        for index, init in enumerate(initial_centres)
        if len(init)
    }
    for iteration in range(1, precision.max_iterations + 1):
        if not pending:
            break
        stats = _aggregate_cluster_stats(points, list(pending.values()))
        for index, (sizes, sums, inertia, n_reassigned) in zip(
            list(pending), stats, strict=True
        ):
            # This pass's reassignment count measures the stability of the previous pass's model.
            is_stable = n_reassigned <= precision.settled_share * sizes.sum()
            if is_stable and (spare_centres is None or models[index].sizes.all()):
                del pending[index]
                continue
            if bystanders:
                sizes = sizes + bystanders[0]
                sums = sums + bystanders[1]
            centres = pending[index].centres
            means = _compute_means(sums, sizes, centres)
            model_args = centres, means, sizes, float(inertia), iteration
            models[index] = KMeansModel(points.columns, *model_args)
            pending[index] = _CentreUpdate(
                _relocate_empty_clusters(means, sizes, spare_centres), before=centres
            )
    for index in pending:
        models[index] = replace(models[index], converged=False)
        log.warning(
            "K-means for k=%d did not converge in %d passes.",
            models[index].k,
            iteration,
        )
    return models


def _aggregate_cluster_stats(points: Points, updates: Sequence[_CentreUpdate]) -> list:
    """Aggregate the cluster statistics for every update in a single pass over all users."""
    stats = points.sum(
        lambda block: [update.tally(block.vectors) for update in updates]
    )
    return stats or [
        update.tally(np.zeros((0, len(points.columns)))) for update in updates
    ]


def _compute_means(
    sums: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def _relocate_empty_clusters(
    centres: np.ndarray, sizes: np.ndarray, candidates: np.ndarray | None
) -> np.ndarray:
    """Move each empty cluster's centre to the candidate farthest from its nearest centre."""
    if candidates is None:
        return centres
    centres = centres.copy()
    for empty_cluster in np.flatnonzero(sizes == 0):
        sq_distances = squared_norms(
            candidates - centres[find_nearest_centres(candidates, centres)]
        )
        centres[empty_cluster] = candidates[sq_distances.argmax()]
    return centres


def _select_initial_centres(
    summary: MicroClusters, k: int, n_inits: int, seed: int
) -> np.ndarray:
    """Return the centres of the lowest-inertia run on the micro-clusters, largest cluster first."""
    if not k:
        return summary.means[:0]
    rng = np.random.default_rng([seed, k])
    runs = [
        _run_local_lloyd(summary, _init_kmeans_plus_plus(summary, k, rng))
        for _ in range(n_inits)
    ]
    _, centres, sizes = min(runs, key=lambda run: run[0])
    return centres[np.lexsort([*centres.round(9).T, -sizes])]


def _init_kmeans_plus_plus(
    summary: MicroClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose centres with size-weighted greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    means = summary.means
    weights = summary.sizes / summary.sizes.sum()
    centre_indices = [rng.choice(len(means), p=weights)]
    sq_distances = squared_norms(means - means[centre_indices[0]])
    for _ in range(k - 1):
        trials = rng.choice(
            len(means),
            2 + int(np.log(k)),
            p=sq_distances * weights / (sq_distances @ weights),
        )
        trial_sq_distances = np.minimum(
            sq_distances, [squared_norms(means - means[trial]) for trial in trials]
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        centre_indices.append(trials[best_trial])
        sq_distances = trial_sq_distances[best_trial]
    return means[centre_indices]


def _run_local_lloyd(
    summary: MicroClusters, centres: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on the micro-clusters and return inertia, centres and cluster sizes."""
    clusters = find_nearest_centres(summary.means, centres)
    inertia = np.inf
    while True:
        member_weights = (clusters == np.arange(len(centres))[:, None]) * summary.sizes
        sizes = member_weights.sum(axis=1)
        centres = _compute_means(member_weights @ summary.means, sizes, centres)
        clusters = find_nearest_centres(summary.means, centres)
        sq_distances = squared_norms(summary.means - centres[clusters])
        previous_inertia = inertia
        inertia = sq_distances @ summary.sizes
        if not inertia < previous_inertia:
            return inertia, centres, sizes
