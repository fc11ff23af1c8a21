"""Exact fixed-radius neighbour search that avoids comparing all pairs of vectors.

Each row is assigned to its own box (as a host row) and replicated to every later box within the
radius, so each neighbour pair is compared in exactly one task. Boxes are split in sparse regions;
splits in the gaps of count and binary features need no replication. Boxes that remain oversized
are processed in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, pmod

from perkwise.clustering.boxes import BOX_ROWS, SpatialPartitioner
from perkwise.clustering.matrices import (
    ROUNDING_TOLERANCE,
    as_matrix,
    squared_distances,
)
from perkwise.operators.tiles import group_into_tiles

_HOST_BATCH_SIZE = 256


@dataclass(frozen=True, eq=False)
class Tile:
    """The rows of one task, hosts first. A two-block tile yields only cross-block pairs."""

    rows: pa.Table
    radius: float
    across_blocks: bool

    def close_pairs(
        self, get_groups: Callable[[], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique neighbour pairs that include a host, as arrays of row indices.

        Rows that the caller has already merged into one group are not compared. Dense regions
        merge quickly, so the cost stays roughly linear regardless of the number of close pairs.
        """
        vectors = as_matrix(self.rows["vector"])
        blocks = self.rows["block"].to_numpy()
        for hosts, candidates, groups in self._comparisons(get_groups):
            for rows, sq_distances in squared_distances(
                vectors[candidates], vectors[hosts]
            ):
                neighbour_idx, host_idx = np.divmod(
                    np.flatnonzero(sq_distances <= self.radius**2), len(hosts)
                )
                neighbour_idx = candidates[rows][neighbour_idx]
                host_idx = hosts[host_idx]
                mask = (host_idx < neighbour_idx) & (
                    groups[host_idx] != groups[neighbour_idx]
                )
                mask &= (
                    blocks[host_idx] != blocks[neighbour_idx]
                ) == self.across_blocks
                if mask.any():
                    yield host_idx[mask], neighbour_idx[mask]

    def _comparisons(self, get_groups: Callable[[], np.ndarray]) -> Iterator[tuple]:
        """Pair growing host batches with later rows, skipping pairs within the dominant group."""
        indices = np.arange(len(self.rows))
        all_hosts = indices[self.rows["is_host"].to_numpy()]
        start = 0
        while start < len(all_hosts):
            hosts = all_hosts[start : start + min(start + 16, _HOST_BATCH_SIZE)]
            candidates, groups = indices[start:], get_groups()
            group_ids, sizes = np.unique(groups[hosts], return_counts=True)
            is_dominant = (groups == group_ids[sizes.argmax()]) & (
                4 * sizes.max() > len(hosts)
            )
            if is_dominant[hosts].any():
                yield hosts[is_dominant[hosts]], candidates[
                    ~is_dominant[candidates]
                ], groups
            if not is_dominant[hosts].all():
                yield hosts[~is_dominant[hosts]], candidates, groups
            start += len(hosts)


@dataclass(frozen=True, eq=False)
class NeighbourSearch:
    """Fixed-radius neighbour search over rows with a unique `id` and a `vector`."""

    radius: float
    boxes: SpatialPartitioner

    @classmethod
    def fit(cls, df: DataFrame, radius: float) -> NeighbourSearch:
        """Fit the partitioner on a materialized DataFrame. Any layout yields the same pairs."""
        # Pad the radius so that pairs exactly on the boundary are included despite rounding.
        radius *= 1 + 10 * ROUNDING_TOLERANCE
        return cls(radius, SpatialPartitioner.fit(df, radius))

    def map_tiles(
        self, df: DataFrame, reduce_tile: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `reduce_tile` to each tile, keeping its neighbour pairs local to the task."""
        radius = self.radius

        def process_tile(key, tile):
            sorted_rows = tile.sort_by([("is_host", "descending"), ("id", "ascending")])
            return reduce_tile(
                Tile(sorted_rows, radius, across_blocks=key[1] != key[2])
            )

        tiled_df = (
            self.boxes.place(df.withColumn("reach", lit(radius)), hosts=True)
            .withColumn("block", pmod(F.hash("id"), "blocks"))
            .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
            .withColumn("first", least("block", "partner"))
            .withColumn("second", greatest("block", "partner"))
        )
        tiles = group_into_tiles(
            tiled_df, 1 + self.boxes.n_rows // BOX_ROWS, "box", "first", "second"
        )
        return tiles.applyInArrow(process_tile, schema)
