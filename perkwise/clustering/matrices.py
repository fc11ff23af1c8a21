"""NumPy kernels that tasks run on their local data, with one vector per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of distances computed per chunk, sized to fit in the CPU cache.
DISTANCES_PER_CHUNK = 2**16
# Squared distance differences below this fraction of the squared norms are rounding error.
ROUNDING_TOLERANCE = 1e-14


def as_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each vector."""
    return np.einsum("ij,ij->i", vectors, vectors)


def distance_factors(
    left: np.ndarray, right: np.ndarray, right_offset: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is the pairwise squared distances plus `right_offset`.

    The product is biased down to absorb rounding error, so equal vectors give 0 or slightly less.
    """
    # |a - b|^2 = |a|^2 - 2ab + |b|^2
    left_sq_norms, right_sq_norms = (
        squared_norms(side) * (1 - ROUNDING_TOLERANCE) for side in (left, right)
    )
    return (
        np.vstack([left.T, left_sq_norms, np.ones(len(left))]).T,
        np.vstack([-2 * right.T, np.ones(len(right)), right_sq_norms + right_offset]),
    )


def squared_distances(
    left: np.ndarray,
    right: np.ndarray,
    right_offset: np.ndarray | float = 0.0,
    chunk_size: int | None = None,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of `left` with their squared distances to `right`, plus `right_offset`.

    The distance between equal vectors is exactly 0.
    """
    left, right = distance_factors(left, right, right_offset)
    chunk_size = chunk_size or max(DISTANCES_PER_CHUNK // max(right.shape[1], 1), 16)
    for start in range(0, len(left), chunk_size):
        rows = slice(start, start + chunk_size)
        sq_distances = left[rows] @ right
        yield rows, np.maximum(sq_distances, 0, out=sq_distances)


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index."""
    indices = np.empty(len(vectors), np.int32)
    sq_norms = squared_norms(vectors)
    for rows, sq_distances in squared_distances(vectors, centres):
        min_sq_distances = sq_distances.min(axis=1)
        tie_thresholds = min_sq_distances + 10 * ROUNDING_TOLERANCE * (
            min_sq_distances + sq_norms[rows]
        )
        indices[rows] = (sq_distances <= tie_thresholds[:, None]).argmax(axis=1)
    return indices


def group_sums(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group, for groups 0 to `n_groups` - 1."""
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    )
