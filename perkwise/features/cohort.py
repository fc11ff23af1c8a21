"""The session cohort under analysis and the session-level base table of its active users."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from perkwise.features.details import DetailTables
from perkwise.features.quantities import is_available
from perkwise.functions.numbers import nullify_non_finite
from perkwise.functions.timing import local_time
from perkwise.operators.skew import HotKeys, salted_join, salted_left_join_nullable
from perkwise.sources import filesystem, schemas
from perkwise.sources.sinks import read_json_document, write_json_document
from perkwise.sources.warehouse import DETAIL_TABLES, Source, Warehouse
from perkwise.workspace import run_concurrently, materialize

IS_BOOKED = "flight_booked OR hotel_booked"

# Approximate Parquet size of a session row, used only to size the hot key detection sample.
_BYTES_PER_SESSION = 32
# Duplicate sessions share user_id and session_start, which are cheaper to scan than session_id.
_DEDUP_KEY = "user_and_start"


@dataclass(frozen=True, eq=False)
class Cohort:
    """The recent sessions in a warehouse. Each method reads only the requested columns.

    Attributes:
        rows: session rows, including duplicates.
        hot: hot keys in the rows, or None if the data is too small for skew to matter.
        wanted: session-level columns exposed to feature builders, where available.
        counts_copies: whether duplicate rows count toward a user's activity.
    """

    warehouse: Warehouse
    rows: DataFrame
    details: DetailTables
    hot: HotKeys | None
    wanted: tuple[str, ...] = tuple(schemas.BASE)
    counts_copies: bool = True

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Cohort:
        """Build a cohort from the stored sessions."""
        warehouse = Warehouse.of(spark, source)
        sessions = filter_recent_user_sessions(warehouse.table("sessions"), warehouse)
        hot_keys = find_hot_keys(warehouse, ["sessions"], [sessions])
        return cls(warehouse, sessions, DetailTables(warehouse), hot_keys)

    @classmethod
    def for_feed(cls, spark: SparkSession, source: Source, state_dir: str) -> Cohort:
        """Build a cohort for an incremental feed job that persists its state in `state_dir`.

        Its tables support key lookups. Session and feed hot keys are detected once and reused.
        """
        warehouse = replace(
            Warehouse.of(spark, source), lookup_dir=f"{state_dir}/lookups"
        )
        tables = ["sessions", "session_feed"]
        path = f"{state_dir}/hot_keys"
        dfs = [
            filter_recent_user_sessions(warehouse.table(name), warehouse)
            for name in tables
        ]
        if filesystem.is_write_complete(spark, path):
            hot_keys = HotKeys(**read_json_document(spark, path))
        elif hot_keys := find_hot_keys(warehouse, tables, dfs):
            write_json_document(spark, asdict(hot_keys), path)
        return cls(warehouse, dfs[0], DetailTables(warehouse), hot_keys)

    @cached_property
    def columns(self) -> tuple[str, ...]:
        """The requested columns that exist in, or can be derived from, the stored tables."""
        detail_cols = set(self.wanted).difference(schemas.SESSIONS)
        tables = [
            "sessions",
            *(x for x in DETAIL_TABLES if detail_cols & schemas.TABLES[x].keys()),
        ]
        readers = (partial(self.warehouse.stored_columns, name) for name in tables)
        stored_cols = {
            name
            for names in run_concurrently(self.warehouse.spark, *readers)
            for name in names
        }
        if schemas.STORED_NIGHTLY_PRICE_COLUMN in stored_cols:
            stored_cols.add(schemas.NIGHTLY_PRICE_COLUMN)
        return tuple(name for name in self.wanted if is_available(name, stored_cols))

    def using(self, columns: Collection[str]) -> Cohort:
        """Return a copy of the cohort that exposes `columns` to feature builders."""
        return replace(self, wanted=tuple(columns))

    def after(self, updates: DataFrame, user_ids: DataFrame) -> Cohort:
        """Return the cohort for `user_ids` with `updates` upserted over their stored sessions.

        An `is_vacated` row is a tombstone for a session reassigned to another user. Only these
        users' history is processed, and each session counts once toward activity.
        """
        stored = self.warehouse.rows_near("sessions", "user_id", user_ids)
        stored, upserts = (
            salted_join(
                df.select(*schemas.SESSIONS),
                "user_id",
                [user_ids],
                self.hot,
                "left_semi",
            )
            for df in (
                self._recent(stored),
                filter_recent_user_sessions(
                    updates.where("NOT is_vacated"), self.warehouse
                ),
            )
        )
        merged = materialize(
            stored.join(updates, "session_id", "left_anti").unionByName(upserts)
        )
        details = DetailTables.for_sessions(self.warehouse, merged)
        return replace(self, rows=merged, details=details, counts_copies=False)

    def owners_of(self, sessions: DataFrame) -> DataFrame:
        """Look up the stored session_id and user_id for distinct `sessions`, omitting new ones."""
        columns = "session_id", "user_id", "session_start"
        stored = self._recent(
            self.warehouse.rows_near("sessions", "session_id", sessions, columns)
        )
        return stored.join(sessions, "session_id", "left_semi").select(
            "session_id", "user_id"
        )

    def stays_active(self) -> Column:
        """Return whether `num_sessions` meets the activity minimum after a deduplicating merge."""
        return col("num_sessions") >= self.warehouse.min_sessions

    def sessions(self, columns: Collection[str], near: str = "user_id") -> DataFrame:
        """Deduplicate sessions with a non-null `near` key, adding `copies` as the activity count.

        Duplicates match on every column, so they can be dropped under any partitioning. Setting
        `near` to the caller's next join or grouping key avoids a second shuffle.
        """
        required_cols = {"session_id", "user_id", near, *columns}
        df = self.rows.where(col(near).isNotNull())
        df = df.selectExpr(
            *(name for name in schemas.SESSIONS if name in required_cols)
        )
        # Repartitioning would shuffle every duplicate of a hot session; groupBy pre-aggregates.
        if self.hot is not None and not self.hot.any_in(_DEDUP_KEY):
            df = self.hot.split(df, near, "session_id").repartition(
                *self.hot.salted(near)
            )
        row_count = count("*") if self.counts_copies else lit(1)
        return nullify_non_finite(
            df.groupBy(*df.columns).agg(row_count.alias("copies"))
        )

    def counted_rows(self, columns: Collection[str]) -> DataFrame:
        """Return session rows weighted by `copies`. Unlike `sessions`, duplicates may remain."""
        if not self.counts_copies:
            return self.sessions(columns)
        return nullify_non_finite(
            self.rows.selectExpr("user_id", *columns, "1 AS copies")
        )

    def trip_sessions(self, columns: Collection[str]) -> DataFrame:
        """Return deduplicated sessions with a trip, joined to flight, hotel and account columns."""
        sessions = self.sessions(columns, near="trip_id")
        sessions = salted_join(
            sessions, "trip_id", self.details.trips(columns), self.hot
        )
        return salted_join(
            sessions, "user_id", self.details.accounts(columns), self.hot
        )

    def tracked_sessions(self, columns: Collection[str]) -> DataFrame:
        """Return one row per tracked session, with its user_id and tracking columns."""
        sessions = self.rows.select("session_id", "user_id").dropDuplicates(
            ["session_id"]
        )
        return sessions.join(self.details.tracking(columns), "session_id")

    def active_users(self) -> DataFrame:
        """Return the user_id and session_rows count of each active user."""
        users = (
            self.counted_rows([])
            .groupBy("user_id")
            .agg(F.sum("copies").alias("session_rows"))
        )
        return users.where(col("session_rows") >= self.warehouse.min_sessions)

    def base_table(self, columns: Sequence[str] = tuple(schemas.BASE)) -> DataFrame:
        """Return the given columns for each session of an active user."""
        trip_dfs = self.details.trips(columns)
        sessions = self.sessions([*columns, "trip_id"] if trip_dfs else columns)
        user_dfs = [self.active_users(), *self.details.accounts(columns)]
        active = salted_join(sessions, "user_id", user_dfs, self.hot).where(
            "session_rows IS NOT NULL"
        )
        return salted_left_join_nullable(
            active, "trip_id", trip_dfs, self.hot
        ).selectExpr(*columns)

    def _recent(self, df: DataFrame) -> DataFrame:
        """Filter to recent sessions, deduplicating only hot ones to avoid skew on session_id."""
        df = filter_recent_user_sessions(df, self.warehouse)
        if self.hot is None or not self.hot.any_in(_DEDUP_KEY):
            return df
        df = _with_dedup_key(df)
        is_hot = self.hot.is_hot(_DEDUP_KEY)
        deduplicated = df.where(is_hot).dropDuplicates(["session_id"])
        return df.where(~is_hot).unionByName(deduplicated).drop(_DEDUP_KEY)


def filter_recent_user_sessions(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep sessions that have a user_id and start after the warehouse cutoff, if set."""
    return filter_after_cutoff(df.where("user_id IS NOT NULL"), warehouse)


def filter_after_cutoff(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep sessions that start after the warehouse cutoff, if set."""
    if warehouse.cutoff is None:
        return df
    return df.where(col("session_start") > local_time(warehouse.cutoff))


def find_hot_keys(
    warehouse: Warehouse, tables: Sequence[str], dfs: Sequence[DataFrame]
) -> HotKeys | None:
    """Detect hot user, trip and session keys in `dfs`, or return None if all `tables` are small."""
    if all(map(warehouse.is_small, tables)):
        return None
    key_dfs = (
        _with_dedup_key(df).select("user_id", "trip_id", _DEDUP_KEY) for df in dfs
    )
    estimated_rows = sum(map(warehouse.stored_bytes, tables)) // _BYTES_PER_SESSION
    return HotKeys.find(reduce(DataFrame.union, key_dfs), estimated_rows)


def _with_dedup_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_DEDUP_KEY, xxhash64("user_id", "session_start"))
