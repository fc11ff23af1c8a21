"""Numeric helpers with explicit NaN and null handling."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull

from perkwise.functions.columns import Expression, column


def finite(value: Expression) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(col(name)) for name in float_cols})


def zero_if_null(value: Expression) -> Column:
    """Return the value, or 0 if it is null."""
    return zeroifnull(column(value))


def flag(condition: Expression) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(column(condition), 1).otherwise(0)


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the [lower, upper) bucket containing the value, or null if none does."""
    label = when(value < edges[0], None)
    for upper_edge, name in zip(edges[1:], labels, strict=True):
        label = label.when(value < upper_edge, name)
    return label


def weighted_sum(
    columns: Iterable[str], offsets: Iterable[float], weights: Iterable[float]
) -> Column:
    """Return the sum of (value - offset) * weight across the columns.

    The sum is built as a single SQL expression because a model may have hundreds of terms.
    """
    terms = zip(columns, offsets, weights, strict=True)
    return expr(
        " + ".join(
            f"(`{name}` - {offset:.17e}) * {weight:.17e}"
            for name, offset, weight in terms
        )
    )
