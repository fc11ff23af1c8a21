"""Detail tables that enrich sessions, reduced to one row per join key before joining."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_first

from perkwise.functions.numbers import nullify_non_finite
from perkwise.operators.ranking import first_per_key
from perkwise.sources import schemas
from perkwise.sources.warehouse import Warehouse

MAX_BROADCAST_KEYS = 200_000


@dataclass(frozen=True, eq=False)
class DetailTables:
    """The account, trip and tracking tables. Only tables with a requested column are read.

    Attributes:
        scope: optional DataFrame of at most `MAX_BROADCAST_KEYS` sessions whose join keys are
            used to filter the tables on read.
    """

    warehouse: Warehouse
    scope: DataFrame | None = None

    @classmethod
    def for_sessions(cls, warehouse: Warehouse, sessions: DataFrame) -> DetailTables:
        """Scope the tables to materialized `sessions`, if small enough, to avoid full shuffles."""
        return cls(
            warehouse, sessions if sessions.count() <= MAX_BROADCAST_KEYS else None
        )

    def accounts(self, columns: Collection[str]) -> list[DataFrame]:
        """Return the requested account columns per user_id, or an empty list if there are none."""
        selected_cols = [name for name in schemas.USER_DETAILS if name in columns]
        if not selected_cols:
            return []
        return [
            nullify_non_finite(
                self._table("users", "user_id").select("user_id", *selected_cols)
            )
        ]

    def trips(self, columns: Collection[str]) -> list[DataFrame]:
        """Return the requested columns of the latest flight and hotel per trip_id.

        Deduplicating before the join prevents flight-by-hotel fan-out on group trips.
        """
        detail_dfs = []
        if selected_cols := [
            name for name in schemas.FLIGHT_DETAILS if name in columns
        ]:
            flights = self._table("flights", "trip_id")
            detail_dfs.append(
                _get_latest_bookings(flights, "departure_time", selected_cols)
            )
        if selected_cols := [name for name in schemas.HOTEL_DETAILS if name in columns]:
            hotels = self._table("hotels", "trip_id")
            hotels = hotels.withColumnRenamed(
                schemas.STORED_NIGHTLY_PRICE_COLUMN, schemas.NIGHTLY_PRICE_COLUMN
            )
            detail_dfs.append(
                _get_latest_bookings(hotels, "check_in_time", selected_cols)
            )
        return detail_dfs

    def tracking(self, columns: Collection[str]) -> DataFrame:
        """Return the requested tracking columns, deduplicated by session_id."""
        selected_cols = [name for name in schemas.TRACKING_DETAILS if name in columns]
        extras = self._table("session_extras", "session_id").select(
            "session_id", *selected_cols
        )
        return extras.dropDuplicates(["session_id"])

    def _table(self, name: str, join_key: str) -> DataFrame:
        if self.scope is None or self.warehouse.is_small(name):
            return self.warehouse.table(name)
        keys = self.scope.select(join_key).distinct()
        return self.warehouse.rows_near(name, join_key, keys).join(
            broadcast(keys), join_key, "left_semi"
        )


def _get_latest_bookings(
    bookings: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per trip by `time_col`. Nulls rank first; other columns break ties."""
    sort_cols = [
        time_col,
        *(name for name in bookings.columns if name not in ("trip_id", time_col)),
    ]
    # Drop sort columns after the last requested one, since they cannot affect the output.
    sort_cols = sort_cols[: 1 + max(map(sort_cols.index, columns))]
    candidates = nullify_non_finite(bookings.selectExpr("trip_id", *sort_cols))
    latest = first_per_key(
        candidates, "trip_id", [desc_nulls_first(name) for name in sort_cols]
    )
    return latest.selectExpr("trip_id", *columns)
