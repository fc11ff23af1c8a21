"""Principal component analysis (PCA) from a covariance matrix computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from perkwise.clustering.scaling import Moments, Scaler
from perkwise.functions.numbers import weighted_sum


@dataclass(frozen=True, eq=False)
class Projection:
    """Centres and scales features, then projects them onto principal axes as pc1, pc2, ...

    Attributes:
        factors: scale factor applied to each centred feature before projection.
        axes: unit vectors in descending order of variance, each with its largest loading positive.
        variance_ratios: explained variance ratio of each axis; all 0 if the total variance is 0.
    """

    columns: Sequence[str]
    means: np.ndarray
    factors: np.ndarray
    axes: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, standardize: bool = True) -> Projection:
        """Fit all components. Features are centred but not scaled if `standardize` is false."""
        factors = (
            Scaler.fit(moments).factors
            if standardize
            else np.ones(len(moments.columns))
        )
        variances, eigenvectors = np.linalg.eigh(
            moments.covariance * np.outer(factors, factors)
        )
        variances = np.maximum(variances[::-1], 0)
        axes = eigenvectors.T[::-1]
        top_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        ratios = variances / (variances.sum() or 1)
        return cls(
            moments.columns,
            moments.means,
            factors,
            axes * np.sign(top_loadings),
            ratios,
        )

    @property
    def output_columns(self) -> list[str]:
        """The column names of the components."""
        return [f"pc{i}" for i in range(1, len(self.axes) + 1)]

    def leading(self, k: int) -> Projection:
        """Keep only the first `k` components."""
        return replace(
            self, axes=self.axes[:k], variance_ratios=self.variance_ratios[:k]
        )

    def explaining(self, min_ratio: float) -> Projection:
        """Keep the fewest components that explain `min_ratio` of the variance; none if it is 0."""
        explained_before = np.cumsum(self.variance_ratios) - self.variance_ratios
        is_needed = (explained_before < min_ratio - 1e-12) & (self.variance_ratios > 0)
        return self.leading(np.count_nonzero(is_needed))

    def keeping(self, components: float) -> Projection:
        """Select components by explained variance ratio if `components` < 1, else by count."""
        return (
            self.explaining(components)
            if components < 1
            else self.leading(int(components))
        )

    def explained_variance(self) -> list[tuple[int, float, float]]:
        """Return each component's 1-based index, explained variance ratio and cumulative ratio."""
        return list(
            zip(count(1), self.variance_ratios, np.cumsum(self.variance_ratios))
        )

    def of_scaled_features(self) -> Projection:
        """Return a projection with the same axes for already centred and scaled vectors."""
        return replace(
            self, means=np.zeros_like(self.means), factors=np.ones_like(self.factors)
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Project the rows of a matrix."""
        return ((self.axes * self.factors) @ (vectors - self.means).T).T

    def transform(self, users: DataFrame) -> DataFrame:
        """Add the components as columns."""
        scores = (
            weighted_sum(self.columns, self.means, axis * self.factors)
            for axis in self.axes
        )
        return users.withColumns(dict(zip(self.output_columns, scores, strict=True)))
