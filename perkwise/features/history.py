"""Month-end snapshots of cumulative per-user aggregates, computed in one pass over sessions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    try_divide,
)

from perkwise.features.cohort import Cohort
from perkwise.features.quantities import with_quantities
from perkwise.features.rollup import AggregateSpec
from perkwise.features.totals import UserTotals
from perkwise.functions.columns import alias_columns
from perkwise.functions.timing import month_start

MONTH = "month_start"


class MonthlyTotals(UserTotals):
    """`UserTotals` with one row per user and `MONTH`, cumulative through the end of that month.

    Sessions are aggregated by month, then accumulated over a per-user window, so only sums,
    counts, means and distinct counts are supported.
    """

    def __init__(self, cohort: Cohort, months: Sequence[date]):
        super().__init__(cohort)
        self._months = months

    def _inputs(self, specs: Iterable[AggregateSpec]) -> set[str]:
        return super()._inputs(specs) | {"session_start"}

    def _rolled_up(
        self, sources: Sequence[tuple[DataFrame, list[AggregateSpec]]]
    ) -> DataFrame:
        agg_cols = [spec.name for _, specs in sources for spec in specs]
        increments = (df for source in sources for df in _monthly_increments(*source))
        increments = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), increments
        )
        window = Window.partitionBy("user_id").orderBy(MONTH)
        running_sums = (F.sum(name).over(window).alias(name) for name in agg_cols)
        snapshots = increments.select(
            "user_id", MONTH, lead(MONTH).over(window).alias("until"), *running_sums
        )
        # Forward-fill each snapshot. If several rows share a month, only the last is emitted.
        months = F.filter(
            lit(list(self._months)).cast("array<date>"),
            lambda month: (month >= col(MONTH))
            & ((month < col("until")) | isnull("until")),
        )
        return snapshots.select("user_id", explode(months).alias(MONTH), *agg_cols)


def compute_spell_stats(history: DataFrame, segment_col: str) -> DataFrame:
    """Compute duration and retention per segment from a history with a row per user and `MONTH`.

    A spell is a run of a user's consecutive rows in one segment, and may be ongoing. The result
    has one row per observed segment, with `n_users`, `user_months`, `spells`, `comebacks` (spells
    after a user's first), `mean_spell_months` and `retention`. Retention is the share of
    month-to-month transitions that stay in the segment, or null if there are no transitions.
    """
    window = Window.partitionBy("user_id").orderBy(MONTH)
    transition_flags = {
        "opens": ~lag(segment_col).over(window).eqNullSafe(col(segment_col)),
        "stays": lead(segment_col).over(window) == col(segment_col),
    }
    user_aggs = {
        "months": count("*"),
        "opened": count_if("opens"),
        "stayed": count_if("stays"),
        "followed": count("stays"),
    }
    segment_aggs = {
        "n_users": count("*"),
        "user_months": F.sum("months"),
        "spells": F.sum("opened"),
        "comebacks": F.sum("opened") - count("*"),
        "mean_spell_months": try_divide(F.sum("months"), F.sum("opened")),
        "retention": try_divide(F.sum("stayed"), F.sum("followed")),
    }
    # Aggregating per user first reuses the window's shuffle and avoids a distinct count.
    transitions = history.select(
        "user_id", segment_col, *alias_columns(transition_flags)
    )
    user_stats = transitions.groupBy("user_id", segment_col).agg(
        *alias_columns(user_aggs)
    )
    return user_stats.groupBy(segment_col).agg(*alias_columns(segment_aggs))


def _monthly_increments(
    sessions: DataFrame, specs: list[AggregateSpec]
) -> Iterator[DataFrame]:
    """Yield monthly increments per user. A distinct value counts in the month it first appears."""
    if any(
        spec.statistic not in ("sum", "count", "squares", "distinct") for spec in specs
    ):
        raise ValueError(
            "Only sums, counts and distinct counts can accumulate by month."
        )
    sessions = with_quantities(sessions, dict.fromkeys(spec.quantity for spec in specs))
    sessions = sessions.withColumn(MONTH, month_start("session_start"))
    if simple_aggs := [
        spec.of_sessions().alias(spec.name) for spec in specs if spec.is_plain
    ]:
        yield sessions.groupBy("user_id", MONTH).agg(*simple_aggs)
    for spec in (spec for spec in specs if not spec.is_plain):
        first_seen = sessions.groupBy("user_id", spec.quantity).agg(
            F.min(MONTH).alias(MONTH)
        )
        yield first_seen.groupBy("user_id", MONTH).agg(
            count(spec.quantity).alias(spec.name)
        )
