"""Exactly-once appends on plain Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perkwise.sources import filesystem, schemas
from perkwise.sources.sinks import create_local_df, write_table


@dataclass(frozen=True, eq=False)
class BatchTable:
    """A table partitioned by batch ID, so that a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: schemas.Schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and return a DataFrame that reads it back."""
        return write_table(df.selectExpr(*self.schema), f"{self.path}/batch={batch_id}")

    @property
    def last_batch(self) -> int:
        """The highest appended batch ID, or 0 if there are no batches."""
        partition_dirs = filesystem.list_child_names(self.spark, self.path)
        return max(
            (int(name.removeprefix("batch=")) for name in partition_dirs), default=0
        )

    def read(self) -> DataFrame:
        """Read all batches without the `batch` column."""
        return self.with_batches().drop("batch")

    def with_batches(self) -> DataFrame:
        """Read all batches with the `batch` column, which supports partition pruning."""
        schema_ddl = schemas.to_ddl({**self.schema, "batch": "int"})
        if not filesystem.exists(self.spark, self.path):
            return create_local_df(self.spark, [], schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(self.path)
