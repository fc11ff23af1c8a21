"""Full-covariance Gaussian mixture model, fitted by expectation-maximization over all users."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from perkwise.clustering.kmeans import KMeansModel
from perkwise.clustering.matrices import find_nearest_centres, squared_norms
from perkwise.clustering.points import Block, Points, with_predictions
from perkwise.clustering.precision import DEFAULT_PRECISION, PrecisionConfig

log = logging.getLogger(__name__)

# Added to each covariance diagonal to keep it invertible with constant or collinear features.
REGULARIZATION = 1e-6

# Maps vectors to each user's component probabilities and log density.
Posterior = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class MixtureModel:
    """A fitted Gaussian mixture: component weights, means, covariances and convergence status."""

    columns: Sequence[str]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    iterations: int = 0
    converged: bool = True

    def posterior(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior probabilities (one row per component) and each user's log density."""
        log_joint = []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances):
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            eigenvalues = np.maximum(eigenvalues, REGULARIZATION)
            sq_mahalanobis = squared_norms(
                (vectors - mean) @ (eigenvectors / np.sqrt(eigenvalues))
            )
            log_joint.append(
                np.log(weight)
                - (sq_mahalanobis + np.log(2 * np.pi * eigenvalues).sum()) / 2
            )
        max_log_joint = np.max(log_joint, axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        return scaled_joint / scaled_joint.sum(axis=0), max_log_joint + np.log(
            scaled_joint.sum(axis=0)
        )

    def transform(self, users: DataFrame) -> DataFrame:
        """Add each user's `cluster` (most probable component), `probability` and `log_density`."""

        def predict(vectors: np.ndarray) -> dict[str, np.ndarray]:
            probabilities, log_density = self.posterior(vectors)
            return {
                "cluster": probabilities.argmax(axis=0).astype(np.int32),
                "probability": probabilities.max(axis=0),
                "log_density": log_density,
            }

        schema = "cluster int, probability double, log_density double"
        return with_predictions(users, self.columns, predict, schema)


def fit_mixture(
    points: Points,
    initial_model: KMeansModel,
    precision: PrecisionConfig = DEFAULT_PRECISION,
) -> MixtureModel:
    """Fit a mixture initialized with one component per k-means cluster, one pass per iteration."""
    centres = initial_model.centres
    if not initial_model.k:
        return MixtureModel(points.columns, np.zeros(0), centres, np.zeros(0))

    def hard_assign(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.eye(len(centres))[:, find_nearest_centres(vectors, centres)], np.full(
            len(vectors), -np.inf
        )

    model, log_likelihood = _run_em_step(points, hard_assign, initial_model.means)
    for iteration in range(1, precision.max_iterations + 1):
        previous_log_likelihood = log_likelihood
        model, log_likelihood = _run_em_step(points, model.posterior, model.means)
        if abs(log_likelihood - previous_log_likelihood) < precision.density_tolerance:
            return replace(model, iterations=iteration)
    log.warning("The mixture did not converge in %d passes.", iteration)
    return replace(model, iterations=iteration, converged=False)


def _run_em_step(
    points: Points, posterior: Posterior, approx_means: np.ndarray
) -> tuple[MixtureModel, float]:
    """Run one EM step and return the updated model and the mean log density under `posterior`.

    Each component's sums are centred on its `approx_means` row to avoid catastrophic cancellation.
    """

    def compute_block_stats(block: Block) -> tuple:
        probabilities, log_density = posterior(block.vectors)
        sums, outer_products = [], []
        for responsibilities, origin in zip(probabilities, approx_means, strict=True):
            offsets = block.vectors - origin
            sums.append(responsibilities @ offsets)
            outer_products.append((offsets.T * responsibilities) @ offsets)
        return (
            probabilities.sum(axis=1),
            np.array(sums),
            np.array(outer_products),
            log_density.sum(),
        )

    sizes, sums, outer_products, log_density = points.sum(compute_block_stats)
    sizes = np.maximum(sizes, np.finfo(float).eps)
    shifts = sums / sizes[:, None]
    covariances = (
        outer_products / sizes[:, None, None] - shifts[:, :, None] * shifts[:, None, :]
    )
    covariances += REGULARIZATION * np.eye(len(points.columns))
    model = MixtureModel(
        points.columns, sizes / sizes.sum(), approx_means + shifts, covariances
    )
    return model, log_density / sizes.sum()
