"""Parquet tables sorted by hash bucket, so that key lookups can skip most row groups."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, pmod, xxhash64

from perkwise.sources import filesystem

BUCKET_COLUMN = "key_bucket"
BUCKETS = 2**20
# Above this limit a lookup would read much of the table anyway, so fall back to a full scan.
MAX_FILTER_BUCKETS = 2**15
ROW_GROUP_BYTES = 2**24
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def write_bucketed(
    rows: DataFrame, key: str, path: str, spread_by: Column | None
) -> None:
    """Add the hash bucket of `key` as `BUCKET_COLUMN` and write the rows sorted by it.

    Args:
        spread_by: if given, rows are range-partitioned by bucket and this expression, which splits
            hot keys across files. Otherwise, existing partitions are sorted without a shuffle.
    """
    rows = rows.withColumn(BUCKET_COLUMN, _bucket(key))
    if spread_by is not None:
        rows = rows.withColumn("_spread", spread_by).repartitionByRange(
            BUCKET_COLUMN, "_spread"
        )
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    writer = (
        rows.drop("_spread")
        .sortWithinPartitions(BUCKET_COLUMN)
        .write.options(**options)
    )
    writer.mode("overwrite").parquet(path)


def build_bucket_filter(keys: DataFrame, key: str) -> Column | None:
    """Build a filter on the buckets of `keys` for Parquet predicate pushdown.

    Return None if there are too many buckets for filtering to be worthwhile.
    """
    buckets = keys.where(isnotnull(key)).select(_bucket(key)).distinct()
    bucket_ids = [
        str(bucket) for (bucket,) in buckets.limit(MAX_FILTER_BUCKETS + 1).collect()
    ]
    if len(bucket_ids) > MAX_FILTER_BUCKETS:
        return None
    return (
        expr(f"{BUCKET_COLUMN} IN ({', '.join(bucket_ids)})")
        if bucket_ids
        else lit(False)
    )


def is_small(spark: SparkSession, *paths: str) -> bool:
    """Return whether the total file size under `paths` is within the broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    total_bytes = sum(filesystem.stored_bytes(spark, path) for path in paths)
    return not total_bytes or total_bytes <= int(amount) * _BYTE_UNITS[unit]


def _bucket(key: str) -> Column:
    return pmod(xxhash64(key), BUCKETS).cast("int")
