"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, elt, explode, lit, when

# A Column or a SQL expression string, which can be just a column name.
Expression = Column | str


def column(value: Expression) -> Column:
    """Convert an expression to a `Column`."""
    return F.expr(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, Expression]) -> list[Column]:
    """Convert a mapping of names to expressions into a list of aliased columns."""
    return [column(expr).alias(name) for name, expr in expressions.items()]


def nth_name(index: Expression, names: Sequence[str]) -> Column:
    """Return the name at the given 1-based index."""
    return elt(column(index), *map(lit, names))


def explode_matching_names(conditions: Mapping[str, Expression]) -> Column:
    """Explode to one row per condition, containing its name if true and null otherwise."""
    return explode(
        array(*(when(column(expr), name) for name, expr in conditions.items()))
    )
