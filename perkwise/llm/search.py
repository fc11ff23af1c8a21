"""Exact top-k search by inner product, pruned by Cauchy-Schwarz bounds (Li et al., 2017).

Candidates are scanned by descending norm in batches (waves) of increasing size. Each wave updates
a query's score threshold, and the query is pruned once no remaining vector has a large enough norm
to reach it. Within a wave, query blocks are paired with candidate blocks. Each score is first
bounded by the partial inner product over the leading singular directions plus the product of the
residual norms; only pairs whose bound reaches the threshold are scored exactly. A task emits at
most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    dense_rank,
    desc,
    exists,
    floor,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from perkwise.operators.ranking import with_global_row_number
from perkwise.operators.tiles import BlockedTable, map_tiles
from perkwise.workspace import materialize

FIRST_WAVE = 2**11
WAVE_GROWTH = 16
# Fraction of the candidates' total squared norm captured by the leading singular directions.
EXPLAINED_ENERGY_RATIO = 0.85
# Maximum vector components per block, and number of pairwise bounds computed per chunk.
BLOCK_COMPONENTS = 2**19
PAIRS_PER_CHUNK = 2**18
MAX_DIMENSIONS = 2**12
# Widen bounds by this fraction of the product of the two norms to absorb floating-point error.
BOUND_TOLERANCE = 1e-6
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to `floor(scale * x)`; return null if any is null or non-finite."""
    is_invalid = exists(vector, lambda x: x.isNull() | ~(F.abs(x) < math.inf))
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top k candidates as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, and gets fewer than k rows if there are too few candidates. Ties go to the
    smaller id. Rows with a null id, vector or component are skipped, duplicate rows count once,
    and an id with multiple vectors gets its highest score. Shorter vectors are zero-padded.
    Scores are clamped to the bigint range.
    """
    # Among identical vectors, only the k smallest ids can rank, plus one in case of a self-match.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    eligible = _filter_valid_vectors(candidates).withColumn(
        "copy", dense_rank().over(by_id)
    )
    eligible = eligible.where(col("copy") <= k + 1).drop("copy").distinct()
    eligible = with_global_row_number(eligible, desc("length"), "vec_id")
    queries = materialize(_filter_valid_vectors(queries).distinct())
    vectors = eligible.select("vector").union(queries.select("vector"))
    n_dims = vectors.select(F.max(array_size("vector"))).first()[0] or 1
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} components.")
    axes = _top_singular_vectors(eligible, n_dims)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_tile(query_block, candidate_block, axes, k)

    def to_blocks(rows: DataFrame, n_rows: int) -> BlockedTable:
        return BlockedTable(
            rows, "vec_id", math.ceil(n_rows * n_dims / BLOCK_COMPONENTS)
        )

    top_k = _rank_top_k(
        queries.sparkSession.createDataFrame([], MATCH_SCHEMA).limit(0), k
    )
    start = 0
    wave_size = FIRST_WAVE
    total = eligible.count()
    while start < total:
        wave = eligible.where(col("number").between(start, start + wave_size - 1))
        active = _prune_queries(
            queries, top_k, k, wave.select(F.max("length")).first()[0]
        )
        if not (n_active := active.count()):
            break
        blocked_tables = to_blocks(active, n_active), to_blocks(
            wave, min(wave_size, total - start)
        )
        matches = map_tiles(*blocked_tables, search, MATCH_SCHEMA)
        top_k = materialize(_rank_top_k(top_k.drop("rank").unionByName(matches), k))
        start = start + wave_size
        wave_size = wave_size * WAVE_GROWTH
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed.withColumn("length", sqrt(squared_norm)).dropna()


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    pairs = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return pairs.withColumn("rank", row_number().over(by_score)).where(col("rank") <= k)


def _prune_queries(
    queries: DataFrame, top_k: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Add each query's score threshold as `bar`, keeping those reachable with norm `max_norm`."""
    thresholds = top_k.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS bar"
    )
    joined = queries.join(thresholds, "vec_id", "left").fillna({"bar": -math.inf})
    return joined.where(col("length") * max_norm * (1 + BOUND_TOLERANCE) >= col("bar"))


def _top_singular_vectors(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the leading right singular vectors of the input rows as matrix columns."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims, n_dims))
        for batch in batches:
            rows = _to_matrix(batch["vector"], n_dims).astype(np.float64)
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, part double"
    )
    cells, sums = partials.groupBy("cell").sum("part").toArrow().columns
    gram = np.zeros(n_dims * n_dims)
    gram[cells.to_numpy()] = sums.to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(n_dims, n_dims), hermitian=True)
    return axes[
        :,
        : np.searchsorted(np.cumsum(energies), EXPLAINED_ENERGY_RATIO * energies.sum())
        + 1,
    ]


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    is_filled = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_filled] = pc.list_flatten(vectors).to_numpy()
    return matrix


class RotatedVectors(NamedTuple):
    """Vectors paired with bounding vectors whose inner products upper-bound the exact scores."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, axes: np.ndarray) -> RotatedVectors:
        """Build bounding vectors from the projection onto `axes`, residual norm and tolerance."""
        exact = _to_matrix(rows["vector"], len(axes))
        norms = rows["length"].to_numpy()
        projected = exact @ axes
        residual = np.sqrt(np.maximum(norms**2 - np.square(projected).sum(axis=1), 0))
        bounding = np.column_stack(
            [projected, residual, math.sqrt(BOUND_TOLERANCE) * norms]
        )
        return cls(rows["vec_id"].to_numpy(), exact, norms, bounding)


def search_tile(
    query_block: pa.Table, candidates: pa.Table, axes: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top k candidates that meet its score threshold (`bar`)."""
    queries = RotatedVectors.of(query_block, axes)
    candidates = RotatedVectors.of(candidates.sort_by([("length", "descending")]), axes)
    thresholds = query_block["bar"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    start = 0
    while start < len(candidates.ids):
        active = np.flatnonzero(
            queries.lengths * candidates.lengths[start] * (1 + BOUND_TOLERANCE)
            >= thresholds
        )
        if not len(active):
            break
        # Start with small chunks, since the thresholds rise fastest early on.
        stop = start + min(max(start, 4 * k), max(PAIRS_PER_CHUNK // len(active), 1))
        bounds = queries.bounding[active] @ candidates.bounding[start:stop].T
        rows, columns = np.nonzero(bounds >= thresholds[active, None])
        pairs = np.stack([active[rows], start + columns])
        rows, columns = pairs[:, queries.ids[pairs[0]] != candidates.ids[pairs[1]]]
        scores = _exact_scores(queries, rows, candidates, columns)
        matches = np.stack([rows, candidates.ids[columns], scores])[
            :, scores >= thresholds[rows]
        ]
        top_k, ranks = _select_top_k(np.hstack([top_k, matches]), k)
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        start = stop
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_scores(
    one: RotatedVectors, rows: np.ndarray, other: RotatedVectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    chunk_size = max(BLOCK_COMPONENTS // one.exact.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", one.exact[rows[chunk]], other.exact[columns[chunk]]
        )
    for pair in np.flatnonzero(one.lengths[rows] * other.lengths[columns] > 2.0**62):
        unclamped = one.exact[rows[pair]].astype(object) @ other.exact[
            columns[pair]
        ].astype(object)
        scores[pair] = min(max(unclamped, -(2**63)), 2**63 - 1)
    return scores


def _select_top_k(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k distinct matches and their ranks.

    Each column of `matches` is a (query index, candidate id, score) triple.
    """
    matches = matches[:, np.lexsort([~matches[2], matches[1], matches[0]])]
    matches = matches[:, (np.diff(matches[:2], prepend=-1) != 0).any(axis=0)]
    matches = matches[:, np.lexsort([~matches[2], matches[0]])]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) + 1
    return matches[:, ranks <= k], ranks[ranks <= k]
