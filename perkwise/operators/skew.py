"""Salted shuffles and joins that keep hot keys and null keys from overloading a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 1 / 4
# Salt bucket size for the hottest key, as a fraction of a partition; small enough to spread evenly.
SALT_PARTITION_SHARE = 1 / 32
SAMPLED_ROWS_PER_PARTITION = 2_000
# Up to this row count, a single task can run the whole join quickly, so skew does not matter.
FEW_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Key values that are too frequent to process in a single task.

    They are estimated from a sample, but affect only partitioning, never which rows are returned.

    Attributes:
        hashes: the hashes of each key column's hot values; at most four per shuffle partition.
        slices: the number of salt buckets per hot value.
    """

    hashes: dict[str, list[int]]
    slices: int

    @classmethod
    def find(cls, keys: DataFrame, about_rows: int) -> HotKeys:
        """Detect hot values in every column of `keys` in a single scan."""
        num_partitions = get_shuffle_partitions(keys.sparkSession)
        sample_fraction = (
            SAMPLED_ROWS_PER_PARTITION * num_partitions / max(about_rows, 1)
        )
        sample = keys.sample(min(sample_fraction, 1.0), seed=0)
        hashed = [when(col(name).isNotNull(), xxhash64(name)) for name in keys.columns]
        # The constant at position 0 counts every sampled row, so it always sorts first.
        values = sample.select(
            posexplode(array(lit(0), *hashed)).alias("position", "hash")
        )
        counts = values.dropna().groupBy("position", "hash").count()
        max_hot_keys = math.ceil(len(hashed) * num_partitions / HOT_PARTITION_SHARE)
        top_counts = (
            counts.orderBy(desc("count"), "position").limit(1 + max_hot_keys).collect()
        )

        hashes: dict[str, list[int]] = {name: [] for name in keys.columns}
        num_buckets = 1
        for position, key_hash, count in top_counts[1:]:
            partition_share = count / top_counts[0]["count"] * num_partitions
            if count > 1 and partition_share > HOT_PARTITION_SHARE:
                hashes[keys.columns[position - 1]].append(key_hash)
                num_buckets = max(
                    num_buckets, math.ceil(partition_share / SALT_PARTITION_SHARE)
                )
        return cls(hashes, num_buckets)

    @classmethod
    def among(cls, keys: DataFrame) -> HotKeys | None:
        """Run `find` on keys that are cheap to count; return None if too few for skew to matter."""
        row_count = keys.count()
        return cls.find(keys, row_count) if row_count > FEW_ROWS else None

    def any_in(self, key: str) -> bool:
        """Return whether the `key` column has any hot values."""
        return bool(self.hashes[key])

    def is_hot(self, key: str) -> Column:
        """Return a predicate that is true for rows whose `key` value is hot."""
        return xxhash64(key).isin(self.hashes[key])

    def salted(self, key: str) -> list[str]:
        """Return the shuffle columns: `key`, plus its salt column if it has hot values."""
        return [key, _salt_column_name(key)] if self.any_in(key) else [key]

    def split(self, rows: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Salt the rows of hot keys by hashing `spread_by`, which should vary within each key."""
        if not self.any_in(key) or _salt_column_name(key) in rows.columns:
            return rows
        salt = when(self.is_hot(key), pmod(F.hash(spread_by), self.slices)).otherwise(0)
        return rows.withColumn(_salt_column_name(key), salt)

    def replicate(self, dimension: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's dimension row across all salt buckets."""
        if not self.any_in(key):
            return dimension
        max_salt = when(self.is_hot(key), self.slices - 1).otherwise(0)
        return dimension.withColumn(
            _salt_column_name(key), explode(sequence(lit(0), max_salt))
        )


def salted_join(
    facts: DataFrame,
    key: str,
    dimensions: Sequence[DataFrame],
    hot_keys: HotKeys | None,
    how: str = "left",
    spread_by: str = "session_id",
) -> DataFrame:
    """Join `facts`, whose `key` must be non-null, to `dimensions` with at most one row per key.

    All joins share one shuffle of the fact table, with hot keys salted. Spark still broadcasts
    any dimension that is small enough.

    Args:
        hot_keys: the hot keys of `facts`, or None if it is too small for skew to matter.
        how: `left`, `inner` or `left_semi`.
        spread_by: the column of `facts` to derive the salt from; it should vary within each key.
    """
    hot_keys = hot_keys or HotKeys({key: []}, slices=1)
    facts = hot_keys.split(facts, key, spread_by)
    for dimension in dimensions:
        facts = facts.join(
            hot_keys.replicate(dimension, key), hot_keys.salted(key), how
        )
    return facts.drop(_salt_column_name(key)) if hot_keys.any_in(key) else facts


def salted_left_join_nullable(
    facts: DataFrame,
    key: str,
    dimensions: Sequence[DataFrame],
    hot_keys: HotKeys | None,
    spread_by: str = "session_id",
) -> DataFrame:
    """Run a left `salted_join` on a nullable join key. Rows with a null key bypass the shuffle."""
    if hot_keys is None or not dimensions:
        return salted_join(facts, key, dimensions, None)
    joined = salted_join(
        facts.where(isnotnull(key)), key, dimensions, hot_keys, spread_by=spread_by
    )
    return joined.unionByName(facts.where(isnull(key)), allowMissingColumns=True)


def skew_aware_join(
    facts: DataFrame, key: str, dimension: DataFrame, how: str, spread_by: str
) -> DataFrame:
    """Detect hot keys in `facts`, which should already be materialized, and run `salted_join`."""
    return salted_join(
        facts, key, [dimension], HotKeys.among(facts.select(key)), how, spread_by
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_column_name(key: str) -> str:
    return f"{key}_slice"
