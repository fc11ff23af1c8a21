"""Single-pass aggregation of sessions to one row per user.

Every step partially aggregates before shuffling, so a hot user with a third of all sessions
costs no more than the same number of sessions spread across other users.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping, when

from perkwise.features.quantities import get_input_columns, with_quantities
from perkwise.operators.ranking import most_frequent

BOOKED_FLAGS = ("flight_booked", "hotel_booked")

# Maps each simple statistic to its (partial aggregate, merge aggregate) functions.
_SIMPLE_AGGREGATES = {
    "sum": (F.sum, F.sum),
    "count": (count, F.sum),
    "squares": (lambda value: F.sum(F.pow(value, 2)), F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


class AggregateSpec(NamedTuple):
    """A statistic to compute for a quantity over a user's sessions.

    Besides the simple statistics, three treat the quantity as categorical: `distinct` (distinct
    count), `top` (mode) and `combined` (count of values with both a flight and a hotel booked).
    """

    quantity: str
    statistic: str

    @property
    def name(self) -> str:
        """The output column name."""
        return f"{self.quantity}_{self.statistic}"

    @property
    def is_plain(self) -> bool:
        """Whether this is a simple aggregate, which needs no grouping by its quantity."""
        return self.statistic in _SIMPLE_AGGREGATES

    @property
    def inputs(self) -> set[str]:
        """The session columns required to compute this aggregate."""
        return {
            *get_input_columns(self.quantity),
            *(BOOKED_FLAGS if self.statistic == "combined" else ()),
        }

    def of_sessions(self) -> Column:
        """Return the aggregate over sessions: complete for simple statistics, otherwise partial."""
        if self.is_plain:
            return _SIMPLE_AGGREGATES[self.statistic][0](self.quantity)
        if self.statistic == "combined":
            return expr("boolean(max(flight_booked)) AND boolean(max(hotel_booked))")
        return count(self.quantity)

    def of_subtotals(self) -> Column:
        """Return the expression that merges a user's partial aggregates."""
        match self.statistic:
            case "distinct":
                return count(self.quantity)
            case "top":
                return most_frequent(self.quantity, self.name)
            case "combined":
                return count(when(col(self.name), col(self.quantity)))
        return _SIMPLE_AGGREGATES[self.statistic][1](self.name)


def roll_up(sessions: DataFrame, specs: Collection[AggregateSpec]) -> DataFrame:
    """Compute the given aggregates per user_id.

    If any are categorical, sessions are pre-aggregated by user and value, so no task has to
    hold all of a user's values.
    """
    sessions = with_quantities(sessions, dict.fromkeys(spec.quantity for spec in specs))
    category_cols = sorted({spec.quantity for spec in specs if not spec.is_plain})
    partials = _partial_aggregates(sessions, specs, category_cols)
    if not category_cols:
        return partials
    merge_aggs = (spec.of_subtotals().alias(spec.name) for spec in specs)
    return partials.groupBy("user_id").agg(*merge_aggs)


def _partial_aggregates(
    sessions: DataFrame, specs: Collection[AggregateSpec], category_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by user and each category column, leaving the other category columns null."""
    aggs = [spec.of_sessions().alias(spec.name) for spec in specs]
    if len(category_cols) <= 1:
        return sessions.groupBy("user_id", *category_cols).agg(*aggs)

    grouping_sets = [["user_id", name] for name in category_cols]
    is_first_set = (grouping(category_cols[0]) == 0).alias("is_first_set")
    partials = sessions.groupingSets(grouping_sets, "user_id", *category_cols).agg(
        is_first_set, *aggs
    )
    # Each grouping set covers all sessions; keep simple aggregates in one to avoid double counting.
    simple_cols = (spec.name for spec in specs if spec.is_plain)
    masked_cols = {name: when(col("is_first_set"), col(name)) for name in simple_cols}
    return partials.withColumns(masked_cols)
