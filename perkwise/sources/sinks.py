"""Output writers and their matching readers. All writes overwrite existing output."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# RFC 4180 with a header, and no trimming of values.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet and read it back to avoid recomputing it downstream."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write `frame` as CSV, with timestamps as `yyyy-MM-dd HH:mm:ss` plus any fractional seconds."""
    timestamp_cols = [name for name, dtype in frame.dtypes if dtype == "timestamp_ntz"]
    formatted = frame.withColumns(
        {name: col(name).cast("string") for name in timestamp_cols}
    )
    formatted.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read numeric output from `write_csv`, failing on a header mismatch or malformed record."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.schema(schema).options(**CSV_DIALECT, **strict_options).csv(path)


def write_json_document(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small object, such as a model or a set of thresholds, as a single line of JSON."""
    create_local_df(spark, [[json.dumps(document)]], "value string").write.mode(
        "overwrite"
    ).text(path)


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read and deserialize a document written by `write_json_document`."""
    [row] = spark.read.text(path).collect()
    return json.loads(row.value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model metrics or calendar names, without a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
