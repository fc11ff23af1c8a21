"""Test that top-k inner product search matches brute force while pruning most pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from perkwise.llm import search
from perkwise.llm.search import quantize, top_inner_products
from tests.llm.support import to_multiset, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, x) for i, x in rows if i is not None and x is not None and None not in x
        ]

    scores = {}
    for query_id, query in filter_valid(queries):
        query_scores = scores.setdefault(query_id, {})
        for vec_id, vector in filter_valid(candidates):
            if vec_id != query_id:
                score = min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                )
                query_scores[vec_id] = max(score, query_scores.get(vec_id, score))
    return to_multiset(
        (query_id, rank, vec_id, query_scores[vec_id])
        for query_id, query_scores in scores.items()
        for rank, vec_id in enumerate(
            sorted(query_scores, key=lambda i: (-query_scores[i], i))[:k], 1
        )
    )


@pytest.mark.parametrize("spread", [2, 1_000])
def test_multi_pass_blocked_search_matches_brute_force(
    shuffling_spark, monkeypatch, spread
):
    monkeypatch.setattr(search, "FIRST_WAVE", 16)
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 1_000)
    rng = np.random.default_rng(spread)
    matrix = (
        rng.normal(size=(700, 6)) * [8, 4, 2, 1, 1, 1] * rng.lognormal(size=(700, 1))
    )
    rows = list(enumerate((matrix * spread / 8).astype(int).tolist()))
    rows += [(i, rows[0][1]) for i in range(1_000, 1_300)] + [
        rows[10],
        (20, [9 * spread] * 6),
    ]
    rows += [
        (-10, []),
        (-20, [spread]),
        (-30, None),
        (-40, [1, None]),
        (None, [99 * spread] * 6),
    ]
    queries = [row for row in rows if not (row[0] or 0) % 10]
    dfs = (
        with_conflicting_columns(shuffling_spark.createDataFrame(x, VECTORS_SCHEMA))
        for x in (queries, rows)
    )
    assert to_multiset(top_inner_products(*dfs, 5)) == brute_force_top_k(
        queries, rows, 5
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, [1, 2])],
        [(1, [0, 0]), (2, [0, 0]), (3, [])],
        [(1, [3, 1]), (2, [-3, 0]), (3, [-1, -9])],
        [
            (1, [2**40, 1]),
            (2, [2**40, 2]),
            (3, [2**20, 1]),
            (4, [2**20, 2]),
            (5, [-(2**62), 0]),
        ],
    ],
)
def test_search_matches_brute_force_on_edge_case_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert to_multiset(top_inner_products(vectors, vectors, 5)) == brute_force_top_k(
        rows, rows, 5
    )


def test_search_prunes_most_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(5_000, 32)) * 1_000 / np.arange(1, 33)).astype(int)
    columns = {
        "vec_id": range(5_000),
        "vector": list(matrix),
        "bar": [-math.inf] * 5_000,
    }
    table = pa.table({**columns, "length": np.linalg.norm(matrix, axis=1)})
    exact_scores = search._exact_scores
    pair_counts = []
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or exact_scores(*args),
    )
    assert len(search.search_tile(table[:100], table, np.eye(32)[:, :8], 5)) == 500
    assert sum(pair_counts) < 0.05 * 100 * 5_000


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        [0.999, -0.001, 0.0],
        [1.0, math.nan],
        [-math.inf],
        [None],
        None,
        [],
        [3e38, -3e38],
    ]
    vectors = spark.createDataFrame(zip(rows), "x array<float>").select(
        quantize("x", 256)
    )
    expected = [[255, -1, 0], None, None, None, None, [], [2**63 - 1, -(2**63)]]
    assert [row[0] for row in vectors.collect()] == expected
