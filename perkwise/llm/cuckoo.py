"""A cuckoo filter for 64-bit keys, stored as a table of fixed-size shards (Fan et al., 2014).

It has no false negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom filter, it
supports deletion.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, lit, pmod, sequence, shiftright

from perkwise.operators.skew import skew_aware_join
from perkwise.workspace import materialize

BUCKETS = 2**14
SLOTS_PER_BUCKET = 4
TAG_VALUES = 2**16 - 1
SHARD_BYTES = BUCKETS * SLOTS_PER_BUCKET * 2
MAX_LOAD_FACTOR = 0.85
MAX_EVICTIONS = 500
# Larger filters are not broadcast; lookup keys are shuffled to their shards instead.
MAX_BROADCAST_BYTES = 2**26
PROBED_KEYS_PER_TASK = 2**20
SHARD_SCHEMA = "shard bigint, tags binary, stash array<bigint>"


class Shard:
    """Buckets of 16-bit tags (fingerprints), where 0 is an empty slot, plus an overflow stash."""

    def __init__(self, tags: bytes = b"", stash: list[int] | None = None):
        self.buckets = (
            np.frombuffer(tags or bytes(SHARD_BYTES), "<u2")
            .reshape(-1, SLOTS_PER_BUCKET)
            .tolist()
        )
        self.stash = stash or []
        self._chance = random.Random(0)

    def insert(self, key: int) -> None:
        """Insert a key, evicting tags to their alternate buckets until an empty slot is found."""
        tag, bucket = _tag(key), _primary_bucket(key)
        for _ in range(MAX_EVICTIONS):
            if self._swap(bucket, tag, old=0, new=tag):
                return
            bucket = _alternate_bucket(bucket, tag)
            slot = self._chance.randrange(SLOTS_PER_BUCKET)
            tag, self.buckets[bucket][slot] = self.buckets[bucket][slot], tag
        self.stash.append(int(_stash_entry(bucket, tag)))

    def delete(self, key: int) -> None:
        """Delete a previously inserted key."""
        tag, bucket = _tag(key), _primary_bucket(key)
        if not self._swap(bucket, tag, old=tag, new=0):
            self.stash.remove(_stash_entry(bucket, tag))

    def _swap(self, bucket: int, tag: int, old: int, new: int) -> bool:
        for slots in (
            self.buckets[bucket],
            self.buckets[_alternate_bucket(bucket, tag)],
        ):
            if old in slots:
                slots[slots.index(old)] = new
                return True
        return False


@dataclass(frozen=True)
class CuckooFilter:
    """A filter with `n_shards` shards. `shards` has one row per shard that has ever held a key."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def with_room_for(cls, spark: SparkSession, n_keys: int) -> CuckooFilter:
        """Create an empty filter with a `capacity` of at least `n_keys`."""
        n_shards = max(
            math.ceil(n_keys / (MAX_LOAD_FACTOR * BUCKETS * SLOTS_PER_BUCKET)), 1
        )
        return cls(spark.createDataFrame([], SHARD_SCHEMA).limit(0), n_shards)

    @property
    def capacity(self) -> int:
        """The number of keys the filter can store before inserts slow down."""
        return math.ceil(self.n_shards * MAX_LOAD_FACTOR * BUCKETS * SLOTS_PER_BUCKET)

    def changed(self, changes: DataFrame) -> CuckooFilter:
        """Return a new filter with each `key` inserted if its `step` is 1, or deleted if -1."""

        def update_shard(shard_table: pa.Table, updates: pa.Table) -> pa.Table:
            if not updates:
                return shard_table
            shard = Shard(
                *shard_table["tags"].to_pylist(), *shard_table["stash"].to_pylist()
            )
            for step, key in sorted(
                zip(updates["step"].to_pylist(), updates["key"].to_pylist())
            ):
                (shard.insert if step > 0 else shard.delete)(key)
            tags = np.array(shard.buckets, "<u2").tobytes()
            stash = pa.array([shard.stash], pa.list_(pa.int64()))
            return pa.table(
                {"shard": updates["shard"][:1], "tags": [tags], "stash": stash}
            )

        updates = changes.select(self._shard(), "key", "step").groupBy("shard")
        new_shards = (
            self.shards.groupBy("shard")
            .cogroup(updates)
            .applyInArrow(update_shard, SHARD_SCHEMA)
        )
        return CuckooFilter(materialize(new_shards), self.n_shards)

    def screen(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return the rows whose `key` may be in the filter.

        `spread_by` names a column that varies among rows with the same key, used to mitigate skew.
        """
        if self.n_shards * SHARD_BYTES > MAX_BROADCAST_BYTES:
            return self._screen_by_shard(materialize(rows), spread_by)
        n_shards = self.n_shards
        buckets, stash = np.zeros((n_shards, BUCKETS, SLOTS_PER_BUCKET), "<u2"), []
        for row in self.shards.collect():
            buckets[row.shard] = np.frombuffer(row.tags, "<u2").reshape(
                -1, SLOTS_PER_BUCKET
            )
            stash += row.stash

        def probe(keys: pa.Array) -> pa.Array:
            keys = keys.to_numpy()
            return pa.array(_contains(buckets, stash, (keys >> 32) % n_shards, keys))

        return rows.where(arrow_udf(probe, "boolean")("key"))

    def _screen_by_shard(self, rows: DataFrame, spread_by: str) -> DataFrame:
        def probe(shard_table: pa.Table, keys: pa.Table) -> pa.Table:
            if not shard_table or not keys:
                return pa.table({})
            buckets = np.frombuffer(shard_table["tags"][0].as_py(), "<u2").reshape(
                1, -1, SLOTS_PER_BUCKET
            )
            is_match = _contains(
                buckets, shard_table["stash"][0].as_py(), 0, keys["key"].to_numpy()
            )
            return keys.select(["key"]).filter(is_match)

        n_salts = max(math.ceil(rows.count() / self.n_shards / PROBED_KEYS_PER_TASK), 1)
        replicas = self.shards.withColumn(
            "part", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        keys = rows.select(
            self._shard(), pmod(F.hash("key"), n_salts).alias("part"), "key"
        )
        groups = replicas.groupBy("shard", "part").cogroup(
            keys.distinct().groupBy("shard", "part")
        )
        matched_keys = groups.applyInArrow(probe, "key bigint")
        return skew_aware_join(rows, "key", matched_keys, "left_semi", spread_by)

    def _shard(self) -> Column:
        return pmod(shiftright("key", 32), self.n_shards).alias("shard")


def _contains(
    buckets: np.ndarray, stash: list[int], shard_ids: np.ndarray | int, keys: np.ndarray
) -> np.ndarray:
    tags, primary = _tag(keys), _primary_bucket(keys)
    slots = np.hstack(
        [
            buckets[shard_ids, primary],
            buckets[shard_ids, _alternate_bucket(primary, tags)],
        ]
    )
    return (slots == tags[:, None]).any(axis=1) | np.isin(
        _stash_entry(primary, tags), stash
    )


def _tag(key):
    return (key & 0xFFFF) % TAG_VALUES + 1


def _primary_bucket(key):
    return (key >> 16) % BUCKETS


def _alternate_bucket(bucket, tag):
    return bucket ^ (tag * 0x5BD1E995 >> 8) % BUCKETS


def _stash_entry(bucket, tag):
    return np.minimum(bucket, _alternate_bucket(bucket, tag)) << 16 | tag
