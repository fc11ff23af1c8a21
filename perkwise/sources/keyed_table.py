"""Upserts and deletes on plain Parquet, with cost driven by change size rather than table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from perkwise.operators.ranking import first_per_key
from perkwise.sources import buckets, filesystem, schemas
from perkwise.sources.sinks import create_local_df

FOLD_EVERY = 8


class KeyedTable:
    """A merge-on-read table with one row per key, stored as immutable version directories.

    The primary key is the first column of the schema. Version 0 is the optional base snapshot, and
    versions 1, 2, ... are deltas with one batch of changes each. A version is visible only once its
    write completes. Commits are idempotent, so an interrupted job can safely retry its last step.
    Concurrent writers are not supported.

    Every 8th version compacts the previous 7, every 64th the previous 63, and so on. This limits
    both the number of directories read and write amplification.

    Rows are sorted by the hash bucket of `sought_by`, which is the key or a component of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        sought_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = next(iter(schema))
        self.sought_by = sought_by or self.key
        self.version = self._last_complete_version()

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version >= 0

    def create(self, rows: DataFrame) -> None:
        """Write the base snapshot unless the table already exists."""
        self.commit(0, rows)

    def update(self, upserts: DataFrame, replacing: DataFrame | None = None) -> None:
        """Commit the changes as the next version."""
        self.commit(max(self.version, 0) + 1, upserts, replacing)

    def commit(
        self, version: int, upserts: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Commit `upserts` as `version` and delete any keys in `replacing` that are not upserted."""
        if version <= self.version:
            return
        if version > max(self.version, 0) + 1:
            raise ValueError(
                f"{self.path} is at version {self.version}; cannot skip to {version}"
            )
        rows = upserts.selectExpr(*self.schema, "false AS is_deleted")
        if replacing is not None:
            rows = rows.join(replacing.select(self.key), self.key, "full")
            rows = rows.fillna({"is_deleted": True})
        rows = rows.withColumn("version", lit(version))
        if versions_to_compact := [
            v
            for v in _change_versions(version - 1)
            if v > version - _version_span(version)
        ]:
            rows = self._newest(
                rows.unionByName(
                    self._open(versions_to_compact).drop(buckets.BUCKET_COLUMN)
                )
            )
        spread_by = col(self.key) if versions_to_compact or not version else None
        buckets.write_bucketed(rows, self.sought_by, self._folder(version), spread_by)
        self.version = version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        return self._current(self._versions(version), lit(True))

    def rows_near(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return a superset of the rows matching `keys` on `sought_by`.

        Row groups are pruned where possible.
        """
        versions = self._versions(version)
        is_small = buckets.is_small(self.spark, *map(self._folder, versions))
        bucket_filter = (
            None if is_small else buckets.build_bucket_filter(keys, self.sought_by)
        )
        return self._current(
            versions, lit(True) if bucket_filter is None else bucket_filter
        )

    def rows_for(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Look up rows by the given distinct keys. Small key sets are broadcast to avoid a shuffle."""
        return self.rows_near(keys, version).join(
            keys.select(self.key), self.key, "left_semi"
        )

    def _versions(self, version: int | None) -> list[int]:
        base_versions = (
            [0] if filesystem.is_write_complete(self.spark, self._folder(0)) else []
        )
        return base_versions + _change_versions(
            self.version if version is None else version
        )

    def _current(self, versions: list[int], bucket_filter: Column) -> DataFrame:
        delta_versions = [version for version in versions if version]
        base_rows = self._open([version for version in versions if not version]).where(
            bucket_filter
        )
        if not delta_versions:
            return base_rows.selectExpr(*self.schema)
        changes = self._open(delta_versions).where(bucket_filter)
        upserts = (
            changes if len(delta_versions) == 1 else self._newest(changes)
        ).where("NOT is_deleted")
        unchanged_rows = base_rows.join(changes, self.key, "left_anti")
        return upserts.unionByName(unchanged_rows).selectExpr(*self.schema)

    def _last_complete_version(self) -> int:
        names = filesystem.list_child_names(self.spark, self.path)
        versions = sorted(
            (int(name[1:]) for name in names if name[1:].isdigit()), reverse=True
        )
        committed = (
            v
            for v in versions
            if filesystem.is_write_complete(self.spark, self._folder(v))
        )
        return next(committed, -1)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _open(self, versions: list[int]) -> DataFrame:
        metadata_columns = {
            "is_deleted": "boolean",
            "version": "int",
            buckets.BUCKET_COLUMN: "int",
        }
        schema_ddl = schemas.to_ddl({**self.schema, **metadata_columns})
        if not versions:
            return create_local_df(self.spark, [], schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(*map(self._folder, versions))

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.key, [desc("version")])


def _change_versions(version: int) -> list[int]:
    """Return the delta versions that together contain every change up to `version`."""
    return (
        [*_change_versions(version - _version_span(version)), version]
        if version > 0
        else []
    )


def _version_span(version: int) -> int:
    """Return the number of versions compacted into `version` (>= 1), including itself."""
    return (
        1 if version % FOLD_EVERY else FOLD_EVERY * _version_span(version // FOLD_EVERY)
    )
