"""Connected components of a graph represented as an edge list.

Large-star and small-star steps alternate until every component is a star around its smallest
node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so even a long chain
converges in few iterations. After each step, edges are also contracted within each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr

from perkwise.operators.skew import skew_aware_join
from perkwise.workspace import materialize

# Number of Arrow batches of edges that a task contracts at a time.
CONTRACTED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component; roots get no row.

    `edges` must have two integer columns. Direction is ignored and duplicates are allowed.
    """
    edges = edges.toDF("node", "root").selectExpr(
        "bigint(node) AS node", "bigint(root) AS root"
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges = materialize(
            edges.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
        if _is_star_forest(edges):
            return edges
        edges = next(steps)(edges).where("node != root").distinct()


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of indices, updating `roots` in place to the smallest index of each component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars that preserve connectivity, each rooted at its smallest node."""
    while chunk := list(islice(batches, CONTRACTED_BATCHES)):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.split(indices, 2))
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.unpivot([], None, "side", "id").groupBy("id")
    flagged = endpoints.agg(
        expr("bool_or(side = 'node') AND count(*) > 1").alias("is_tangled")
    )
    return flagged.where("is_tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its root's smallest neighbour, if that is smaller than the root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, "root", min_roots, "left", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and all of its roots to the smallest of those roots."""
    joined = skew_aware_join(
        edges, "node", _min_root_per_node(edges), "inner", spread_by="root"
    )
    return joined.select(explode(array("node", "root")), "lowest").toDF("node", "root")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
