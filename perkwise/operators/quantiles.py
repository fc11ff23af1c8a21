"""Exact quantiles without sorting the data or collecting a column into a single task.

Spark's `percentile` keeps every distinct value in the memory of a single task. Here each scan
only builds a histogram with a bounded number of bins, and the next scan refines the bins that
contain a target rank, until each holds a single value. This takes two scans for a million values
and about four for a trillion.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    log1p,
    percentile_approx,
    signum,
)

from perkwise.sources.sinks import create_local_df

SKETCH_ACCURACY = 2_000
# The value range is unknown on the first scan, so it uses log-scale bins, this many per factor of e.
BINS_PER_MAGNITUDE = 256
BINS_PER_ZOOM = 4096

# A series name and a quantile level between 0 and 1.
Quantile = tuple[Hashable, float]


class _Bin(NamedTuple):
    """A histogram bin: the minimum and maximum of `size` consecutive values in sorted order."""

    low: float
    high: float
    size: int


class _RankLocation(NamedTuple):
    """The location of a target value: its series, its bin and its 0-based rank within that bin."""

    series: Hashable
    bin: _Bin
    rank: int


def exact_quantiles(
    frame: DataFrame, wanted: Iterable[Quantile]
) -> dict[Quantile, float | None]:
    """Compute the quantile for each (column, level), interpolating linearly at level * (n - 1).

    Values must be finite or null. Nulls are skipped, and a column with no values returns None.
    """
    wanted = list(wanted)
    values = unpivot_to_series(frame, list(dict.fromkeys(name for name, _ in wanted)))
    return weighted_quantiles(values.withColumn("weight", lit(1)), wanted)


def weighted_quantiles(
    values: DataFrame, wanted: Sequence[Quantile]
) -> dict[Quantile, float | None]:
    """Like `exact_quantiles`, but for rows of `series`, `value` and a frequency `weight`."""
    if not all(0 <= level <= 1 for _, level in wanted):
        raise ValueError("Quantile levels must lie between 0 and 1.")
    magnitude = signum("value") * log1p(F.abs("value"))
    bins = _count_bins(values, "series", magnitude * BINS_PER_MAGNITUDE)
    positions = {
        (series, level): Fraction(str(level))
        * (sum(bin_.size for bin_ in bins[series]) - 1)
        for series, level in wanted
        if series in bins
    }
    locations = {
        (series, rank): _locate_rank(series, bins[series], rank)
        for (series, _), position in positions.items()
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        key: loc for key, loc in locations.items() if loc.bin.low < loc.bin.high
    }:
        locations |= zip(
            unresolved,
            _refine_locations(values, list(unresolved.values())),
            strict=True,
        )

    quantiles: dict[Quantile, float | None] = dict.fromkeys(wanted)
    for (series, level), position in positions.items():
        lower = locations[series, math.floor(position)].bin.low
        upper = locations[series, math.ceil(position)].bin.low
        quantiles[series, level] = lower + (upper - lower) * float(position % 1)
    return quantiles


def approximate_quantiles(
    frame: DataFrame, wanted: Iterable[Quantile]
) -> dict[Quantile, float | None]:
    """Estimate quantiles in one scan, with relative rank error at most `1 / SKETCH_ACCURACY`."""
    wanted = list(wanted)
    estimates = [
        percentile_approx(col(name).cast("double"), level, SKETCH_ACCURACY)
        for name, level in wanted
    ]
    return dict(zip(wanted, frame.agg(*estimates).first(), strict=True))


def unpivot_to_series(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `series` (the column name) and `value`, dropping nulls."""
    numeric_df = frame.selectExpr(
        *by, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    return numeric_df.unpivot(list(by), None, "series", "value").where(
        "value IS NOT NULL"
    )


def _count_bins(
    values: DataFrame, group: str, position: Column
) -> dict[Hashable, list[_Bin]]:
    """Return each group's bins in ascending order; `position` must be non-decreasing in `value`."""
    histogram = values.groupBy(group, floor(position)).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    bins = defaultdict(list)
    for name, _, low, high, size in histogram.collect():
        bins[name].append(_Bin(low, high, size))
    return {name: sorted(group_bins) for name, group_bins in bins.items()}


def _locate_rank(series: Hashable, bins: Sequence[_Bin], rank: int) -> _RankLocation:
    """Locate `rank` within the bins. A rank on a bin boundary resolves to an exact value."""
    for bin_ in bins:
        if rank in (0, bin_.size - 1):
            value = bin_.high if rank else bin_.low
            return _RankLocation(series, _Bin(value, value, 1), 0)
        if rank < bin_.size:
            return _RankLocation(series, bin_, rank)
        rank -= bin_.size
    raise RuntimeError("The values changed between two scans; materialize them first.")


def _refine_locations(
    values: DataFrame, places: Sequence[_RankLocation]
) -> list[_RankLocation]:
    """Subdivide each location's bin with one more scan and locate its rank in the sub-bins."""
    spans = list(dict.fromkeys((loc.series, loc.bin) for loc in places))
    bounds = create_local_df(
        values.sparkSession,
        [
            (span_id, series, span.low, span.high)
            for span_id, (series, span) in enumerate(spans)
        ],
        f"span int, series {dict(values.dtypes)['series']}, low double, high double",
    )
    in_range = values.join(broadcast(bounds), "series").where(
        "value BETWEEN low AND high"
    )
    sub_bins = _count_bins(
        in_range, "span", expr("(value - low) / (high - low)") * BINS_PER_ZOOM
    )
    return [
        _locate_rank(loc.series, sub_bins[spans.index((loc.series, loc.bin))], loc.rank)
        for loc in places
    ]
