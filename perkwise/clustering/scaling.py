"""Means, covariances and standardization of user features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from perkwise.clustering.points import Block, Points
from perkwise.functions.numbers import weighted_sum
from perkwise.operators.summaries import numeric_columns

# A range below this fraction of the mean is rounding error, so the feature is treated as constant.
CONSTANT_FEATURE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Moments:
    """The mean vector and population covariance. Constant features have zero covariance."""

    columns: Sequence[str]
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, points: Points) -> Moments:
        """Compute the moments in a single pass."""
        n_features = len(points.columns)
        stats = points.aggregate(_block_moments, _merge_moments)
        if stats is None:
            return cls(
                points.columns, np.zeros(n_features), np.zeros((n_features, n_features))
            )
        count, means, scatter, mins, maxs = stats
        has_variance = maxs - mins > CONSTANT_FEATURE_TOLERANCE * np.abs(means)
        return cls(
            points.columns,
            means,
            scatter / count * np.outer(has_variance, has_variance),
        )


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardizes features to mean 0 and population variance 1. Constant features become 0."""

    columns: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, moments: Moments) -> Scaler:
        """Build a scaler from precomputed moments."""
        return cls(
            moments.columns, moments.means, np.sqrt(moments.covariance.diagonal())
        )

    @classmethod
    def of(cls, users: DataFrame, columns: Iterable[str] | None = None) -> Scaler:
        """Fit a scaler on non-null `columns` (default: all numeric) with a single aggregation."""
        columns = tuple(columns or numeric_columns(users))
        agg_templates = "avg({0})", "stddev_pop({0})", "double(max({0})) - min({0})"
        agg_exprs = (
            template.format(f"`{name}`")
            for template in agg_templates
            for name in columns
        )
        stats = np.nan_to_num(np.array(users.selectExpr(*agg_exprs).first(), float))
        means, stddevs, ranges = stats.reshape(len(agg_templates), -1)
        return cls(
            columns,
            means,
            stddevs * (ranges > CONSTANT_FEATURE_TOLERANCE * np.abs(means)),
        )

    @property
    def output_columns(self) -> Sequence[str]:
        """The output column names, which match the input columns."""
        return self.columns

    @property
    def factors(self) -> np.ndarray:
        """The scale factor applied to each centred feature."""
        return 1 / np.where(self.deviations > 0, self.deviations, np.inf)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Scale the rows of a matrix."""
        return (vectors - self.means) * self.factors

    def transform(self, users: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        scaled_columns = {
            name: weighted_sum([name], [mean], [factor]) if factor else lit(0.0)
            for name, mean, factor in zip(
                self.columns, self.means, self.factors, strict=True
            )
        }
        return users.withColumns(scaled_columns)


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """User feature vectors cached for repeated passes, along with their moments."""

    raw: Points
    moments: Moments

    @classmethod
    @contextmanager
    def of(
        cls,
        users: DataFrame,
        columns: Iterable[str] | None = None,
        labels: Sequence[str] = (),
    ) -> Iterator[FeatureSpace]:
        """Yield a cached feature space and unpersist it on exit. Arguments match `Points.of`."""
        with Points.of(users, columns, labels).cached() as points:
            yield cls(points, Moments.of(points))

    @property
    def scaler(self) -> Scaler:
        """The scaler fitted on these users."""
        return Scaler.fit(self.moments)

    @property
    def scaled(self) -> Points:
        """The points with standardized features."""
        return self.raw.through(self.scaler)


def _block_moments(block: Block) -> tuple:
    vectors = block.vectors
    means = vectors.mean(axis=0)
    centred = vectors - means
    return (
        len(vectors),
        means,
        centred.T @ centred,
        vectors.min(axis=0),
        vectors.max(axis=0),
    )


def _merge_moments(one: tuple, other: tuple) -> tuple:
    """Merge centred sums (Chan, Golub and LeVeque, 1979) to avoid catastrophic cancellation."""
    counts, means, scatters, mins, maxs = zip(one, other, strict=True)
    weight = counts[1] / sum(counts)
    delta = means[1] - means[0]
    scatter = sum(scatters) + counts[0] * weight * np.outer(delta, delta)
    return (
        sum(counts),
        means[0] + weight * delta,
        scatter,
        np.minimum(*mins),
        np.maximum(*maxs),
    )
