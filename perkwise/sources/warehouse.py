"""The booking site's warehouse tables and the criteria that define the analysis cohort."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from perkwise.sources import buckets, filesystem, schemas
from perkwise.sources.sinks import create_local_df

log = logging.getLogger(__name__)

# Optional tables that only enrich sessions and may be missing from a warehouse.
DETAIL_TABLES = ("users", "flights", "hotels", "session_extras")


@dataclass(frozen=True, eq=False)
class Warehouse:
    """A directory with one `<table>.parquet` file or subdirectory per table.

    Attributes:
        cutoff: sessions starting strictly after this time count as recent. None includes all.
        min_sessions: minimum number of recent session rows for a user to count as active.
        batch_bytes: approximate input size of each streaming micro-batch.
        lookup_dir: directory where `rows_near` caches bucketed copies of large tables.
    """

    spark: SparkSession
    folder: str
    cutoff: datetime | None = datetime(2023, 1, 4)
    min_sessions: int = 8
    batch_bytes: int = 64 * 2**30
    lookup_dir: str | None = None
    _columns_at: dict[str, list[str]] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Return `source` if it is a Warehouse, or create one for that path with default settings."""
        return (
            source if isinstance(source, cls) else cls(spark, str(source).rstrip("/"))
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(self.spark, self._path(name))

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return filesystem.stored_bytes(self.spark, self._path(name))

    def is_small(self, name: str) -> bool:
        """Return whether a table's size is within the broadcast join threshold."""
        return buckets.is_small(self.spark, self._path(name))

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns present in a table's files, or an empty list if it does not exist."""
        path = self._path(name)
        if path not in self._columns_at:
            if not self.has_table(name):
                log.warning(
                    "There is no table %s; what needs its columns is left out.", path
                )
                self._columns_at[path] = []
            elif self.stored_bytes(name):
                self._columns_at[path] = self.spark.read.parquet(path).columns
        return self._columns_at.get(path, list(schemas.TABLES[name]))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        Missing columns are null, and a missing detail table yields an empty DataFrame.
        """
        schema_ddl = schemas.to_ddl(schemas.TABLES[name])
        if name in DETAIL_TABLES and not self.has_table(name):
            log.warning("There is no table %s; its columns are null.", self._path(name))
            return create_local_df(self.spark, [], schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(self._path(name))

    def rows_near(
        self, name: str, key: str, keys: DataFrame, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return a superset of the table's rows matching `keys` on `key`.

        The first selective lookup on a large table writes a bucketed copy to `lookup_dir`. Later
        lookups reuse that copy and prune row groups. A new copy is written if the table grows.
        """
        df = self.table(name).select(*columns)
        if self.lookup_dir is None or self.is_small(name):
            return df
        if (bucket_filter := buckets.build_bucket_filter(keys, key)) is None:
            return df
        path = f"{self.lookup_dir}/{name}_by_{key}_{self.stored_bytes(name)}"
        if not filesystem.is_write_complete(self.spark, path):
            buckets.write_bucketed(df, key, path, spread_by=spark_partition_id())
        bucketed = self.spark.read.schema(
            f"{df.schema.toDDL()}, {buckets.BUCKET_COLUMN} int"
        ).parquet(path)
        return bucketed.where(bucket_filter).drop(buckets.BUCKET_COLUMN)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[name]))
        # The file source requires a directory or glob; the braces let it read a single file too.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            glob_pattern
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


# The input to every job: a directory path or a Warehouse with custom settings.
Source = str | Warehouse
