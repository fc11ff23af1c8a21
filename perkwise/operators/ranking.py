"""Global and per-group ranking and top-N operators.

Spark also applies rank filters map-side, so each task shuffles at most `n` rows per group,
regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from perkwise.workspace import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, key: str, order_by: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def first_per_key(df: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in sort order."""
    return top_n_per_group(df, key, order_by, 1, "_place").drop("_place")


def top(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `n` rows of the whole DataFrame, ranked from 1."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 0-based global row `number` in sort order; each task sorts only one range partition."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "number": monotonically_increasing_id()}
    with_ids = materialize(partitioned.withColumns(id_cols))
    # This window and the broadcast process only one row per shuffle partition.
    stats = with_ids.groupBy("_range").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    offsets = stats.selectExpr(
        "_range", "sum(n) OVER (ORDER BY _range) - n - first AS _shift"
    )
    with_offsets = with_ids.join(broadcast(offsets), "_range")
    return with_offsets.select(*df.columns, expr("number + _shift").alias("number"))


def with_running_total(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a running total of `value_col` ordered by a unique `key`, without a single-task sort."""
    partitioned = materialize(
        df.repartitionByRange(key).withColumn("_range", spark_partition_id())
    )
    # This window and the broadcast process only one row per shuffle partition.
    partition_sums = partitioned.groupBy("_range").agg(F.sum(value_col).alias("n"))
    offsets = partition_sums.selectExpr(
        "_range", "sum(n) OVER (ORDER BY _range) - n AS _offset"
    )
    total = col("_offset") + F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(key)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, total.alias(output_col)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, smallest on ties."""
    sort_key = when(col(value_col).isNotNull(), struct(-col(count_col), col(value_col)))
    return F.min(sort_key)[value_col]
