"""Mix corpus sources to target weights by systematic sampling, using only Spark SQL.

Within a source, documents are assigned consecutive intervals whose lengths equal their expected
copy counts, shifted by a single random offset. A document is emitted once per integer in its
interval. Documents are ordered by size, so each source deviates from its target by less than the
size of its largest document.

The prefix sum has three levels (sizes per source, slices per size, rows per slice), so no task
holds a whole source or all copies of a text. It is exact and thus independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from perkwise.operators.ranking import with_global_row_number
from perkwise.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Documents with the same source and size are hashed into slices of at most about this many rows.
ROWS_PER_SLICE, LEAST_SLICES = 100_000, 16
COPIES_TYPE = "decimal(25, 12)"
CELL_KEY = ["source_key", "size", "slice"]


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for source mixing. Sizes are word counts; a null text has size 0.

    Attributes:
        weights: a mapping of source to weight (None for the null source; 0 if not listed), or a
            sequence cycled over the sources in code point order, with the null source last.
        total_share: output size relative to the corpus size.
        max_repeats: caps each source's target at this multiple of its size. The excess is
            redistributed by weight. If all sources are capped, the mix is smaller than requested.
        seed: random seed for the offsets and the order of documents of equal size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row `mix_sources` emits, without shuffling any text.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `source`, `size`,
    the source's `source_size` and `target`, and `copies`. Null is treated as a regular source.
    A source with no words gets target 0 and no copies. Other columns are ignored.
    """
    allocated = _with_copies(
        materialize(_with_word_counts(docs, col("doc_id"), config)), config
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its copy count from `allocate_copies`, preserving all columns."""
    allocated = _with_copies(
        _with_word_counts(docs, struct("*").alias("row"), config), config
    )
    return allocated.select(inline(array_repeat("row", col("copies").cast("int"))))


def _with_word_counts(docs: DataFrame, payload: Column, config: MixConfig) -> DataFrame:
    return docs.select(
        payload,
        # Non-null key that preserves the source sort order, with nulls last.
        coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key"),
        "source",
        regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )


def _with_copies(rows: DataFrame, config: MixConfig) -> DataFrame:
    n_slices = max(math.ceil(rows.count() / ROWS_PER_SLICE), LEAST_SLICES)
    rows = rows.withColumn("slice", pmod("draw", lit(n_slices)))
    cells = materialize(rows.groupBy("source", *CELL_KEY).agg(count("*").alias("n")))

    copies = col("expected") * col("n").cast("decimal(12, 0)")
    offset = (pmod(xxhash64(lit(config.seed), "source_key"), 10**9) / 1e9).cast(
        COPIES_TYPE
    )
    sizes = cells.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    sizes = sizes.join(_compute_source_targets(cells, config), "source_key")
    sizes = sizes.withColumn(
        "start", offset + _exclusive_cumsum(copies, CELL_KEY[:1], "size")
    )
    cells = cells.drop("source").join(sizes.drop("n"), CELL_KEY[:2])
    cells = cells.withColumn(
        "start", col("start") + _exclusive_cumsum(copies, CELL_KEY[:2], "slice")
    )
    # Every row matches a cell, but an inner join would recompute word counts to filter null sizes.
    rows = rows.join(cells, CELL_KEY, "left")
    rows = rows.withColumn(
        "start", col("start") + _exclusive_cumsum(col("expected"), CELL_KEY, "draw")
    )
    return rows.withColumn(
        "copies", expr("bigint(floor(start + expected) - floor(start))")
    )


def _exclusive_cumsum(value: Column, group: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0)).cast(COPIES_TYPE)


def _compute_source_targets(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target and `expected` copies per document."""
    sources = cells.groupBy("source_key", "source").agg(
        expr("sum(size * n) AS source_size")
    )
    sources = _with_weights(sources, config.weights)
    sources = materialize(
        sources.withColumn("cap", col("source_size") * config.max_repeats)
    )
    target = least(
        "cap", col("weight") * _words_per_weight(sources, config.total_share)
    )
    expected = coalesce(try_divide(target, "source_size"), lit(0)).cast(COPIES_TYPE)
    return sources.select(
        "source_key", "source_size", target.alias("target"), expected.alias("expected")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(x)
        for x in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none below zero.")
    if isinstance(weights, Mapping):
        cases = [when(col("source").eqNullSafe(s), x) for s, x in zip(weights, values)]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight = lit(values)[col("number") % len(values)]
    return with_global_row_number(sources, "source_key").withColumn("weight", weight)


def _words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Find the words per unit of weight at which the capped targets exhaust the budget.

    Uses water-filling: each iteration redistributes the remaining budget among uncapped sources,
    until no further source reaches its cap.
    """
    level = 0.0
    while True:
        is_capped = col("weight") * level > col("cap")
        remaining = total_share * F.sum("source_size") - F.sum(
            col("cap") * is_capped.cast("int")
        )
        level_df = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        )
        next_level = level_df.first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level
