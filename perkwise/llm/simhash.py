"""Detect near-duplicate documents by clustering SimHash fingerprints on Hamming distance.

Fingerprints are deduplicated, joined on Golay blocking keys (which have no false negatives) and
verified by exact Hamming distance. Hot keys are split into tiles of bounded size, and each task
emits only a spanning forest of the edges it finds, so the full pair set is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from perkwise.llm import golay
from perkwise.llm.rows import DOCUMENT_KEY, document_key, rebatch_by_group
from perkwise.llm.texts import make_text_udf
from perkwise.operators.components import connected_components, union_pairs
from perkwise.operators.skew import skew_aware_join
from perkwise.workspace import materialize

HASH_SEED = 42
# Hot keys are split into blocks of about this many fingerprints; a tile is a pair of blocks.
BLOCK_ROWS = 2048
# Fingerprints sampled per block to detect hot keys. Affects only partitioning, not results.
PROBES_PER_BLOCK = 32
VERIFY_BATCH_ROWS = 2**17
LINKS_PER_TASK = 500_000


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is
    treated as one shingle, and a text that is null or has no words has fingerprint 0.
    """

    def hash_text(encoded: bytes) -> int:
        words = encoded.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).view(np.int64)[0]

    return make_text_udf(
        lambda texts: pa.array(map(hash_text, texts), "int64"), "bigint"
    )(text)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` (at most 5) are connected, and each
    component is labelled with its smallest id. Texts with no words are matched like any others.
    Rows with a null id are included, but `component_id` is null only if all ids in the component
    are null. Other columns are ignored.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns.

    The row with the smallest id is kept. If several rows share that id, only one of them is kept.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance)
    representatives = clustered.where(
        "id_key = leader.id_key AND text_key = leader.text_key"
    )
    rows = docs.select(*document_key(), struct("*").alias("row")).dropDuplicates(
        DOCUMENT_KEY
    )
    return rows.join(
        representatives.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY
    ).select("row.*")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's representative as `leader`."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", *document_key(), fingerprint))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY, "doc_id")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    roots = find_hamming_components(distinct.select("fingerprint"), max_distance)
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    lookup = skew_aware_join(
        with_roots.drop("leader"),
        "root",
        representatives,
        "inner",
        spread_by="fingerprint",
    )
    return skew_aware_join(
        fingerprints, "fingerprint", lookup, "inner", spread_by="id_key"
    )


def find_hamming_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map distinct `fingerprint` values to the smallest in their connected component, as `root`.

    Fingerprints that are their own root are omitted.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys cover distances from 0 to {golay.MAX_DISTANCE} bits."
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(
            batches, _is_tile_start, VERIFY_BATCH_ROWS
        ):
            yield _find_spanning_edges(
                batch["fingerprint"].to_numpy(), offsets, max_distance
            )

    tiles = _assign_tiles(fingerprints, max_distance).repartition("key", "tile")
    edges = tiles.sortWithinPartitions("key", "tile").mapInArrow(
        find_edges, "node bigint, root bigint"
    )
    edges = materialize(edges.distinct())
    n_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    return connected_components(edges.coalesce(n_partitions)).toDF(
        "fingerprint", "root"
    )


def _assign_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `key`, `tile` and `fingerprint`; any two fingerprints sharing a key share a tile."""
    stride = max(BLOCK_ROWS // PROBES_PER_BLOCK, 1)
    sample = fingerprints.where(xxhash64("fingerprint") % stride == 0)
    n_blocks = ceil(F.count("*") * stride / BLOCK_ROWS).alias("blocks")
    hot_keys = (
        _explode_blocking_keys(sample, max_distance)
        .groupBy("key")
        .agg(n_blocks)
        .where("blocks > 2")
    )
    keyed = _explode_blocking_keys(fingerprints, max_distance).join(
        materialize(hot_keys), "key", "left"
    )

    block_id = pmod(F.hash("fingerprint"), "blocks")
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), block_id)
    paired = keyed.select(
        "*", block_id.alias("own"), explode_outer(other_blocks).alias("other")
    )
    tile_expr = "coalesce(least(own, other) * blocks + greatest(own, other), 0) AS tile"
    return paired.selectExpr("key", tile_expr, "fingerprint")


def _explode_blocking_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row_indices = golay.fuzzy_keys(values, max_distance)
            yield pa.record_batch({"key": keys, "fingerprint": values[row_indices]})

    return fingerprints.mapInArrow(explode_keys, "key bigint, fingerprint bigint")


def _is_tile_start(rows: pa.RecordBatch) -> np.ndarray:
    changes = np.diff(rows["key"].to_numpy()) | np.diff(rows["tile"].to_numpy())
    return np.append(True, changes != 0)


def _find_spanning_edges(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each tile by increasing lag and return a spanning forest of matches."""
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    active = np.arange(len(values))
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    edge_buffer, n_buffered = [], 0
    for lag in count(1):
        active = active[active + lag < tile_ends[active]]
        diff_bits = (values[active] ^ values[active + lag]).view(np.uint64)
        matches = active[np.bitwise_count(diff_bits) <= max_distance]
        edge_buffer.append(node_indices[np.stack([matches, matches + lag])])
        n_buffered += len(matches)
        if n_buffered > len(values) or not len(active):
            union_pairs(roots, *np.concatenate(edge_buffer, axis=1))
            edge_buffer, n_buffered = [], 0
        if not len(active):
            is_non_root = nodes != nodes[roots]
            return pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )
