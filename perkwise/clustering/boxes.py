"""Spatial partitioning of feature space into boxes of a few thousand rows, for any input size.

Each row has an `id`, a `vector` and a `reach` (search radius). A host row is assigned to the box
that contains it and replicated to every later box within its radius. A non-host input row is
replicated to all boxes within its radius. Every layout co-locates the same neighbouring rows; a
good layout also minimizes unnecessary comparisons.

The top-level splits are fitted on a bounded sample. If that sample is too sparse for the input,
each box is counted and split further in its own task, one level at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64

from perkwise.clustering.matrices import as_matrix, squared_norms
from perkwise.operators.skew import skew_aware_join
from perkwise.operators.tiles import map_groups
from perkwise.workspace import materialize

BOX_ROWS = 2_048
# A box with no useful split is processed in blocks of this many rows.
BLOCK_ROWS = 131_072
SAMPLED_ROWS_PER_BOX = 64
# Sample size limit for one tree. It bounds the boxes created per step, not the total.
SAMPLED_ROWS_PER_LEVEL = 65_536
CANDIDATE_SPLITS_PER_AXIS = 15
# A row can be replicated to any number of boxes, so tasks flush after buffering this many copies.
REPLICA_BATCH_SIZE = 8_192
# Sentinel `blocks` value for a box that is split again at the next level.
_NEEDS_SPLIT = 0


class _SpatialNode(NamedTuple):
    """A k-d tree node: a leaf processed in `blocks`, or a split into two `halves` along an axis."""

    number: int
    low: np.ndarray
    high: np.ndarray
    blocks: int = 1
    axis: int = 0
    halves: tuple[_SpatialNode, ...] = ()


@dataclass(frozen=True, eq=False)
class SpatialPartitioner:
    """A top-level tree plus, per deeper level, a table of each pending `box`'s subtree (`cuts`)."""

    n_rows: int
    top: _SpatialNode
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, rows: DataFrame, reach: float) -> SpatialPartitioner:
        """Fit a partitioner to materialized rows, treating all as hosts with radius `reach`."""
        n_rows = rows.count()
        fraction = min(_base_sample_fraction(), SAMPLED_ROWS_PER_LEVEL / max(n_rows, 1))
        sampled = rows.select("vector").sample(fraction, seed=0).toArrow()["vector"]
        sample = as_matrix(sampled) if len(sampled) else np.zeros((0, 1))
        partitioner = cls(
            n_rows, _build_tree(sample, np.ones(len(sample), bool), fraction, reach)
        )
        if fraction == _base_sample_fraction():
            return partitioner
        assigned_df = partitioner.place(
            rows.select("id", "vector", lit(reach).alias("reach")), hosts=True
        )
        while not (
            pending_df := materialize(assigned_df.where(f"blocks = {_NEEDS_SPLIT}"))
        ).isEmpty():
            level_df = materialize(_fit_next_level(pending_df, reach))
            partitioner = cls(n_rows, partitioner.top, (*partitioner.levels, level_df))
            assigned_df = _assign_child_boxes(pending_df, level_df)
        return partitioner

    def place(self, rows: DataFrame, hosts: bool) -> DataFrame:
        """Return one copy of each row per assigned `box`, with `blocks` and `is_host` columns."""
        root = self.top

        def assign_top_level(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for copies in _assign_to_leaves(pa.table(batch), root):
                    yield from copies.to_batches()

        rows = rows.withColumns(
            {"box": lit(""), "blocks": lit(1), "is_host": lit(hosts)}
        )
        assigned_df = rows.mapInArrow(assign_top_level, rows.schema.toNullable())
        for level_df in self.levels:
            assigned_df = materialize(assigned_df)
            is_pending = col("blocks") == _NEEDS_SPLIT
            reassigned_df = _assign_child_boxes(assigned_df.where(is_pending), level_df)
            assigned_df = assigned_df.where(~is_pending).unionByName(reassigned_df)
        return assigned_df


def _base_sample_fraction() -> float:
    return min(SAMPLED_ROWS_PER_BOX / BOX_ROWS, 1.0)


def _fit_next_level(rows: DataFrame, reach: float) -> DataFrame:
    """Fit a subtree for each box, with a sample fraction based on the box's actual row count."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        vectors = as_matrix(sample["vector"])
        is_host = sample["is_host"].to_numpy()
        subtree = _build_tree(vectors, is_host, sample["share"][0].as_py(), reach)
        return pa.table(
            {"box": sample["box"][:1], "cuts": [cloudpickle.dumps(subtree)]}
        )

    fraction = least(
        lit(_base_sample_fraction()), SAMPLED_ROWS_PER_LEVEL / F.count("*")
    ).alias("share")
    with_fraction_df = skew_aware_join(
        rows, "box", materialize(rows.groupBy("box").agg(fraction)), "inner", "id"
    )
    sample_df = with_fraction_df.where(
        xxhash64("id", "box") / 2.0**64 + 0.5 < col("share")
    )
    return sample_df.groupBy("box").applyInArrow(fit_subtree, "box string, cuts binary")


def _assign_child_boxes(rows: DataFrame, level_df: DataFrame) -> DataFrame:
    def assign_group(box_rows: pa.Table, box_splits: pa.Table) -> pa.Table:
        default_leaf = _SpatialNode(0, np.zeros(0), np.zeros(0))
        root = (
            cloudpickle.loads(box_splits["cuts"][0].as_py())
            if box_splits
            else default_leaf
        )
        return pa.concat_tables(_assign_to_leaves(box_rows, root))

    return map_groups(rows, level_df, "box", assign_group, rows.schema.toNullable())


def _build_tree(
    sample: np.ndarray, is_host: np.ndarray, fraction: float, reach: float
) -> _SpatialNode:
    """Recursively build a k-d tree from `sample`, which holds the given fraction of the rows."""
    node_ids = count()
    radii = np.full(len(sample), reach)

    def split_node(
        box: _SpatialNode, hosts: np.ndarray, replicas: np.ndarray
    ) -> _SpatialNode:
        is_oversized = len(hosts) > SAMPLED_ROWS_PER_BOX
        if not is_oversized and box.number and fraction < _base_sample_fraction():
            return box._replace(blocks=_NEEDS_SPLIT)
        split = (
            _find_best_split(sample[hosts], sample[replicas], reach)
            if is_oversized
            else None
        )
        if split is None:
            n_blocks = math.ceil((len(hosts) + len(replicas)) / fraction / BLOCK_ROWS)
            return box._replace(blocks=max(n_blocks, 1))
        axis, threshold = split
        axis_mask = np.arange(sample.shape[1]) == axis
        lower = _SpatialNode(
            next(node_ids), box.low, np.where(axis_mask, threshold, box.high)
        )
        upper = _SpatialNode(
            next(node_ids), np.where(axis_mask, threshold, box.low), box.high
        )
        box = box._replace(axis=axis, halves=(lower, upper))
        children = _route_to_children(box, sample, radii, hosts, replicas)
        return box._replace(halves=tuple(split_node(*child) for child in children))

    unbounded = np.full(sample.shape[1], np.inf)
    root = _SpatialNode(next(node_ids), -unbounded, unbounded)
    return split_node(root, np.flatnonzero(is_host), np.flatnonzero(~is_host))


def _find_best_split(
    hosts: np.ndarray, replicas: np.ndarray, reach: float
) -> tuple[int, float] | None:
    """Return the (axis, threshold) that saves the most comparisons, or None if no split helps.

    If `reach` is 0, choose the split that maximizes the hosts' between-group variance instead.
    """
    best_gain, best_split = 0.0, None
    ranks = np.linspace(0, len(hosts), CANDIDATE_SPLITS_PER_AXIS + 2)[1:-1].astype(int)
    for axis, (values, replica_values) in enumerate(
        zip(np.sort(hosts.T), np.sort(replicas.T), strict=True)
    ):
        n_below = np.union1d(
            values.searchsorted(values[ranks]),
            values.searchsorted(values[ranks], "right"),
        )
        n_below = n_below[(n_below >= max(ranks[0], 1)) & (n_below <= ranks[-1])]
        n_above = len(values) - n_below
        # Within a gap, split outside the lower value's radius and, if possible, the upper value's.
        lower_values = values[n_below - 1]
        upper_values = values[n_below]
        outside_radius = np.nextafter(lower_values + 1.01 * reach, np.inf)
        thresholds = np.minimum(
            np.maximum((lower_values + upper_values) / 2, outside_radius), upper_values
        )
        if reach:
            n_lower_replicas = replica_values.searchsorted(thresholds + reach)
            n_upper_replicas = len(replica_values) - replica_values.searchsorted(
                thresholds - reach
            )
            n_upper_replicas += n_below - values.searchsorted(thresholds - reach)
            costs = n_below * (n_below / 2 + n_lower_replicas) + n_above * (
                n_above / 2 + n_upper_replicas
            )
            gains = len(values) * (len(values) / 2 + len(replica_values)) - costs
        else:
            gains = np.cumsum(values - values.mean())[n_below - 1] ** 2 / (
                n_below * n_above
            )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, float(thresholds[gains.argmax()]))
    return best_split


def _route_to_children(
    box: _SpatialNode,
    vectors: np.ndarray,
    radii: np.ndarray,
    hosts: np.ndarray,
    replicas: np.ndarray,
) -> Iterator[tuple[_SpatialNode, np.ndarray, np.ndarray]]:
    """Yield each child of a box with the indices of its hosts and replicas in `vectors`."""

    def filter_replicas(child: _SpatialNode) -> np.ndarray:
        offsets = vectors[replicas] - np.clip(vectors[replicas], child.low, child.high)
        return replicas[squared_norms(offsets) <= radii[replicas] ** 2]

    lower, upper = box.halves
    split_offsets = upper.low[box.axis] - vectors[hosts, box.axis]
    boundary_hosts = hosts[(split_offsets > 0) & (split_offsets <= radii[hosts])]
    yield lower, hosts[split_offsets > 0], filter_replicas(lower)
    yield upper, hosts[split_offsets <= 0], np.concatenate(
        [filter_replicas(upper), boundary_hosts]
    )


def _assign_to_leaves(rows: pa.Table, root: _SpatialNode) -> Iterator[pa.Table]:
    """Yield one box's rows in batches, with a copy per leaf where the row is a host or replica."""
    vectors = as_matrix(rows["vector"])
    radii = rows["reach"].to_numpy()
    is_host = rows["is_host"].to_numpy()
    stack = [(root, np.flatnonzero(is_host), np.flatnonzero(~is_host))]
    index_groups, places, n_copies = [], [], 0
    while stack:
        box, hosts, replicas = stack.pop()
        if not box.halves:
            if n_copies >= REPLICA_BATCH_SIZE:
                yield _copies(rows, index_groups, places)
                index_groups, places, n_copies = [], [], 0
            index_groups += [hosts, replicas]
            n_copies += len(hosts) + len(replicas)
            assignment = {
                "box": f"{rows['box'][0]}/{box.number}",
                "blocks": np.int32(box.blocks),
            }
            places += [assignment | {"is_host": True}, assignment | {"is_host": False}]
        elif len(hosts) or len(replicas):
            stack += _route_to_children(box, vectors, radii, hosts, replicas)
    yield _copies(rows, index_groups, places)


def _copies(
    rows: pa.Table, index_groups: list[np.ndarray], places: list[dict]
) -> pa.Table:
    """Copy the rows in each index group and set their box assignment columns from `places`."""
    places = pa.Table.from_pylist(places).take(
        np.repeat(range(len(index_groups)), [*map(len, index_groups)])
    )
    copies = rows.drop_columns(places.column_names).take(np.concatenate(index_groups))
    return pa.table(
        [*copies.columns, *places.columns], copies.column_names + places.column_names
    )
