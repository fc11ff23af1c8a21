"""Tiled all-pairs computations between the rows of two tables.

Both tables are partitioned into blocks. Each task reduces a tile (one block from each table) to
a few values per row, so memory stays bounded and row pairs are never emitted or shuffled.
Tiles run in batches (waves) to limit the partitions per stage and the block replicas on disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from perkwise.operators.skew import skew_aware_join, get_shuffle_partitions
from perkwise.workspace import materialize, materialize_sequentially

MIN_BLOCK_ROWS = 2**11
MAX_BLOCK_ROWS = 2**17
# Group blocks are smaller because each extra block only replicates the group's few shared rows.
GROUP_BLOCK_ROWS = 2**14
TILES_PER_CORE = 4
# Maximum blocks per table in a wave, unless more are needed to keep all cores busy.
BLOCKS_PER_WAVE = 32


class BlockedTable(NamedTuple):
    """A table hash-partitioned by `key` into `count` blocks."""

    rows: DataFrame
    key: str
    count: int

    @classmethod
    def few(cls, rows: DataFrame, key: str) -> BlockedTable:
        """Use the fewest blocks that fit in memory, as the other table is replicated per block."""
        return cls._up_to(rows, key, 1)

    @classmethod
    def many(cls, rows: DataFrame, key: str) -> BlockedTable:
        """Use enough blocks to keep all cores busy when the other table has few blocks."""
        return cls._up_to(rows, key, _target_tile_count(rows))

    @classmethod
    def square(cls, rows: DataFrame, key: str) -> BlockedTable:
        """Use enough blocks to keep all cores busy in a self-join."""
        return cls._up_to(rows, key, math.sqrt(2 * _target_tile_count(rows)))

    @classmethod
    def _up_to(cls, rows: DataFrame, key: str, wanted: float) -> BlockedTable:
        n_rows = rows.count()
        n_blocks = max(min(wanted, n_rows / MIN_BLOCK_ROWS), n_rows / MAX_BLOCK_ROWS, 1)
        return cls(rows, key, math.ceil(n_blocks))


def map_tiles(
    left: BlockedTable,
    right: BlockedTable,
    reduce_tile: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `reduce_tile` to each pair of non-empty blocks and combine the results.

    If `left` is `right`, each unordered pair is processed once, and a block paired with itself
    is passed as the same object for both arguments.
    """
    is_symmetric = left is right
    wave_size = max(BLOCKS_PER_WAVE, math.isqrt(_target_tile_count(left.rows)))

    def group_by_tile(
        table: BlockedTable, block_col: str, other_col: str, wave: dict[str, range]
    ) -> GroupedData:
        rows = table.rows.withColumn(
            block_col, pmod(xxhash64(table.key), table.count).cast("int")
        )
        rows = rows.where(
            col(block_col).between(wave[block_col][0], wave[block_col][-1])
        )
        other_block_ids = sequence(lit(wave[other_col][0]), lit(wave[other_col][-1]))
        rows = rows.withColumn(other_col, explode(other_block_ids))
        rows = rows.where("_left <= _right") if is_symmetric else rows
        # Tiles are small but compute-intensive, so each gets its own partition. Diagonal tiles of
        # a self-join are half the work, so they are scheduled last to fill idle cores.
        height = len(wave["_left"])
        width = len(wave["_right"])
        tile_id = expr(
            f"pmod(_left - _right - 1, {width}) * {height} + _left % {height}"
        )
        partitioned = rows.withColumn("_tile", tile_id).repartitionById(
            height * width, "_tile"
        )
        return partitioned.groupBy("_left", "_right", "_tile")

    def process_tile(tile_key, left_block, right_block):
        if not left_block or not right_block:
            return pa.table({})
        return reduce_tile(
            left_block,
            left_block if is_symmetric and tile_key[0] == tile_key[1] else right_block,
        )

    def process_wave(wave: dict[str, range]) -> DataFrame:
        tiles = group_by_tile(left, "_left", "_right", wave).cogroup(
            group_by_tile(right, "_right", "_left", wave)
        )
        return tiles.applyInArrow(process_tile, schema)

    waves = [
        {
            "_left": range(left.count)[i : i + wave_size],
            "_right": range(right.count)[j : j + wave_size],
        }
        for i in range(0, left.count, wave_size)
        for j in range(i if is_symmetric else 0, right.count, wave_size)
    ]
    if len(waves) == 1:
        return process_wave(waves[0])
    return materialize_sequentially(map(process_wave, waves))


def map_groups(
    rows: DataFrame,
    shared: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each block of a key's `rows`, together with that key's `shared` rows.

    `rows` must be materialized and have an `id` column. A key may have any number of `rows`, but
    its `shared` rows must fit in a single task's memory.
    """
    n_blocks = ceil(F.count("*") / min(GROUP_BLOCK_ROWS, MAX_BLOCK_ROWS)).alias(
        "_blocks"
    )
    block_counts = materialize(rows.groupBy(key).agg(n_blocks))
    salted = skew_aware_join(rows, key, block_counts, "inner", spread_by="id")
    salted = salted.select(
        *rows.columns, pmod(xxhash64("id"), "_blocks").alias("_block")
    )
    replicated = shared.join(block_counts, key).selectExpr(
        "*", "explode(sequence(0, _blocks - 1)) AS _block"
    )

    def process_block(block: pa.Table, shared_rows: pa.Table) -> pa.Table:
        return (
            func(block.drop_columns("_block"), shared_rows) if block else pa.table({})
        )

    n_tiles = block_counts.select(F.sum("_blocks")).first()[0] or 1
    left, right = (
        group_into_tiles(df, n_tiles, key, "_block") for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(process_block, schema)


def group_into_tiles(rows: DataFrame, n_tiles: int, *keys: str) -> GroupedData:
    """Group rows into about `n_tiles` tiles, in partitions that Spark will not coalesce."""
    max_partitions = max(
        get_shuffle_partitions(rows.sparkSession), _target_tile_count(rows)
    )
    return rows.repartition(min(n_tiles, max_partitions), *keys).groupBy(*keys)


def _target_tile_count(rows: DataFrame) -> int:
    return TILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
