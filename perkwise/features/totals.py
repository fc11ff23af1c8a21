"""Per-user aggregates. Every feature table is a projection over these."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    lit,
    min_by,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from perkwise.features.cohort import Cohort
from perkwise.features.quantities import is_available
from perkwise.features.rollup import BOOKED_FLAGS, AggregateSpec, roll_up
from perkwise.functions.columns import alias_columns
from perkwise.functions.numbers import zero_if_null, nullify_non_finite
from perkwise.functions.timing import local_time
from perkwise.operators.quantiles import approximate_quantiles, exact_quantiles
from perkwise.sources import schemas
from perkwise.workspace import materialize

Sessions = Cohort | DataFrame
Features = Mapping[str, Column]

_COLUMN_TYPES = schemas.BASE | schemas.TRACKING_DETAILS
_TRIP_COLUMNS = {"trip_id", *schemas.FLIGHT_DETAILS, *schemas.HOTEL_DETAILS}
_ROW_COUNT = AggregateSpec("user_id", "count")


class UserTotals:
    """Builds a table with one row per user from the aggregates its features require.

    The methods register aggregates and return columns for use in feature definitions; `select`
    then computes them all together. A quantity missing from the sessions is treated as all null:
    its sum is 0 and its mean is null.

        totals = UserTotals(sessions)
        totals.select({"nights": totals.sum("nights"), "trips": totals.distinct("trip_id")})
    """

    def __init__(self, sessions: Sessions, exact: bool = True):
        self.sessions = sessions
        self._exact = exact
        self._totals: set[AggregateSpec] = set()
        self._account_columns: set[str] = set()
        self._account_figures: dict[str, tuple[Column, Callable[[Column], Column]]] = {}
        self._latest: dict[str, Column] = {}
        self._quantiles: dict[str, tuple[Column, float]] = {}

    def has(self, *quantities: str) -> bool:
        """Return whether the sessions provide all the given columns or derived quantities."""
        return all(is_available(name, self.sessions.columns) for name in quantities)

    def expects(self, quantity: str) -> bool:
        """Return whether the sessions should provide a quantity, even if the tables lack it."""
        is_cohort = isinstance(self.sessions, Cohort)
        return is_available(
            quantity, self.sessions.wanted if is_cohort else self.sessions.columns
        )

    def row_count(self) -> Column:
        """Count rows. A cohort has one row per session."""
        return self._ask(_ROW_COUNT)

    def session_count(self) -> Column:
        """Count distinct sessions, falling back to the row count if there is no session_id."""
        needs_dedup = isinstance(self.sessions, DataFrame) and self.has("session_id")
        return self.distinct("session_id") if needs_dedup else self.row_count()

    def sum(self, quantity: str) -> Column:
        """Sum non-null values, defaulting to 0. For a boolean, count the true values."""
        return zero_if_null(self._statistic(quantity, "sum", "bigint"))

    def count(self, quantity: str) -> Column:
        """Count non-null values."""
        return zero_if_null(self._statistic(quantity, "count", "bigint"))

    def mean(self, quantity: str) -> Column:
        """Return the mean of the non-null values, or null if there are none."""
        return try_divide(self.sum(quantity), self.count(quantity))

    def deviation(self, quantity: str) -> Column:
        """Return the sample standard deviation of integers, whose sums have no rounding error."""
        count = self.count(quantity).cast("double")
        total = self.sum(quantity)
        numerator = count * self._statistic(quantity, "squares", "double") - total**2
        return sqrt(try_divide(greatest(numerator, lit(0)), count * (count - 1)))

    def min(self, quantity: str) -> Column:
        """Return the minimum non-null value."""
        return self._statistic(quantity, "min", _COLUMN_TYPES.get(quantity, "double"))

    def max(self, quantity: str) -> Column:
        """Return the maximum non-null value."""
        return self._statistic(quantity, "max", _COLUMN_TYPES.get(quantity, "double"))

    def distinct(self, category: str) -> Column:
        """Count distinct non-null values."""
        return zero_if_null(self._statistic(category, "distinct", "bigint"))

    def most_frequent(self, category: str) -> Column:
        """Return the most frequent non-null value across sessions, taking the smallest on ties."""
        return self._statistic(category, "top", "string")

    def combined_trips(self) -> Column:
        """Count trips with both a flight and a hotel booking, possibly in different sessions."""
        if not self.has(*BOOKED_FLAGS):
            return lit(0)
        return zero_if_null(self._statistic("trip_id", "combined", "bigint"))

    def account(self, name: str) -> Column:
        """Return an account column, taking the maximum if the user's rows conflict."""
        return self._of_account("greatest", name, col(name), F.max, _COLUMN_TYPES[name])

    def first_known(self, name: str) -> Column:
        """Return an account column's first non-null value by line_id, if line_id is available."""
        if not self.has("line_id"):
            return self.account(name)
        first = partial(min_by, ord=when(isnotnull(name), col("line_id")))
        return self._of_account("first", name, col(name), first, _COLUMN_TYPES[name])

    def account_is(self, name: str, value: str) -> Column:
        """Return whether an account column equals `value` in any of the user's rows."""
        return self._of_account(
            f"{value}_as", name, col(name) == value, F.max, "boolean"
        )

    def birth_day(self) -> Column:
        """Return the birthdate in days since the epoch, averaged if the user's rows conflict."""
        return self._of_account("mean", "birthdate", unix_date("birthdate"), avg, "int")

    def is_active(self) -> Column:
        """Return whether the user meets the cohort's minimum session count."""
        return (
            self._ask(AggregateSpec("copies", "sum"))
            >= self.sessions.warehouse.min_sessions
        )

    def latest(self, timestamp_col: str) -> Column:
        """Return the latest timestamp across the sessions of all selected users."""
        self._latest[f"latest_{timestamp_col}"] = self.max(timestamp_col)
        return col(f"latest_{timestamp_col}")

    def quantile(self, metric: Column, probability: float) -> Column:
        """Return a quantile of a metric across all selected users, approximate unless `exact`."""
        name = f"quantile_{len(self._quantiles)}"
        self._quantiles[name] = (metric, probability)
        return col(name)

    def select(self, features: Features, inactive_too: bool = False) -> DataFrame:
        """Return user_id and features per user.

        A cohort is filtered to active users unless `inactive_too` is set; a DataFrame is not.
        """
        if isinstance(self.sessions, Cohort):
            is_active = self.is_active()
            users = self._cohort_totals(self.sessions)
            users = users if inactive_too else users.where(is_active)
        else:
            users = self._frame_totals(self.sessions)
        if self._latest or self._quantiles:
            users = self._with_overall_figures(materialize(users))
        # Drop a DataFrame's null user_id rows last, since they count toward the latest timestamps.
        return users.where("user_id IS NOT NULL").select(
            "user_id", *alias_columns(features)
        )

    def _statistic(self, quantity: str, statistic: str, fallback_dtype: str) -> Column:
        if not self.has(quantity):
            return lit(None).cast(fallback_dtype)
        return self._ask(AggregateSpec(quantity, statistic))

    def _of_account(
        self,
        prefix: str,
        name: str,
        value: Column,
        agg_func: Callable,
        fallback_dtype: str,
    ) -> Column:
        if not self.has(name):
            return lit(None).cast(fallback_dtype)
        self._account_columns.add(name)
        self._account_figures[f"{prefix}_{name}"] = value, agg_func
        return col(f"{prefix}_{name}")

    def _ask(self, spec: AggregateSpec) -> Column:
        self._totals.add(spec)
        return F.expr(spec.name)

    def _cohort_totals(self, cohort: Cohort) -> DataFrame:
        """Aggregate visits, trips and tracking separately so that each shuffles few columns.

        Activity and account columns are resolved per user, so they need no session-level join.
        """
        specs = sorted(self._totals)
        trip_specs = [spec for spec in specs if spec.inputs & _TRIP_COLUMNS]
        tracking_specs = [
            spec for spec in specs if spec.inputs & schemas.TRACKING_DETAILS.keys()
        ]
        visit_specs = [
            spec for spec in specs if spec not in trip_specs + tracking_specs
        ]

        needs_dedup = any(
            spec.statistic not in ("min", "max") and spec.quantity != "copies"
            for spec in visit_specs
        )
        get_visits = cohort.sessions if needs_dedup else cohort.counted_rows
        sources = [
            (get_visits(sorted(self._inputs(visit_specs) - {"copies"})), visit_specs)
        ]
        if trip_specs:
            sources.append((cohort.trip_sessions(self._inputs(trip_specs)), trip_specs))
        if tracking_specs:
            sources.append(
                (cohort.tracked_sessions(self._inputs(tracking_specs)), tracking_specs)
            )
        users = _join_on_user_id(
            [self._rolled_up(sources), *cohort.details.accounts(self._account_columns)]
        )
        return users.withColumns(
            {name: expr for name, (expr, _) in self._account_figures.items()}
        )

    def _inputs(self, specs: Iterable[AggregateSpec]) -> set[str]:
        return {name for spec in specs for name in spec.inputs}

    def _rolled_up(
        self, sources: Sequence[tuple[DataFrame, list[AggregateSpec]]]
    ) -> DataFrame:
        return _join_on_user_id(
            [roll_up(sessions, specs) for sessions, specs in sources]
        )

    def _frame_totals(self, df: DataFrame) -> DataFrame:
        agg_dfs = [roll_up(nullify_non_finite(df), sorted({_ROW_COUNT, *self._totals}))]
        if account_aggs := {
            name: agg(expr) for name, (expr, agg) in self._account_figures.items()
        }:
            agg_dfs.append(df.groupBy("user_id").agg(*alias_columns(account_aggs)))
        return _join_on_user_id(agg_dfs)

    def _with_overall_figures(self, users: DataFrame) -> DataFrame:
        """Compute global statistics across all users and add them as literals to avoid a join."""
        literals = {}
        if self._latest:
            timestamps = users.agg(*map(F.max, self._latest.values())).first()
            literals |= zip(self._latest, map(local_time, timestamps), strict=True)
        if self._quantiles:
            metrics = {name: metric for name, (metric, _) in self._quantiles.items()}
            requested = [
                (name, probability)
                for name, (_, probability) in self._quantiles.items()
            ]
            quantile_func = exact_quantiles if self._exact else approximate_quantiles
            results = quantile_func(
                users.where("user_id IS NOT NULL").select(*alias_columns(metrics)),
                requested,
            )
            literals |= {
                name: lit(value).cast("double") for (name, _), value in results.items()
            }
        return users.withColumns(literals)


def _join_on_user_id(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "user_id", "left"), dfs)
