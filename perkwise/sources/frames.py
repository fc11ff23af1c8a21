"""Conform external session-level DataFrames to the schema the feature builders expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkwise.sources import schemas
from perkwise.sources.exports import parse_column

# Substrings that identify these columns when an external system names them differently.
_NAME_HINTS = {
    "cancellation": ("cancel",),
    "destination": ("dest", "to_city", "arrival_city"),
}


def conform(df: DataFrame, user_key: str = "user_id") -> DataFrame:
    """Align the column names and types of `df` with the base table schema.

    `user_key` is renamed to `user_id`, and strings are parsed with the CSV export rules. ID columns
    keep their type, and columns outside the base schema are left unchanged.
    """
    if user_key != "user_id":
        df = df.drop("user_id").withColumnRenamed(user_key, "user_id")
    for name, hints in _NAME_HINTS.items():
        matches = [
            column
            for column in df.columns
            if any(hint in column.lower() for hint in hints)
        ]
        if matches and name not in matches:
            df = df.withColumn(name, F.col(matches[0]))

    casts = {}
    for name, dtype in df.dtypes:
        target_type = schemas.BASE.get(name, dtype)
        if dtype == target_type or name.endswith("_id"):
            continue
        col = F.col(name)
        casts[name] = (
            parse_column(name, col) if dtype == "string" else col.try_cast(target_type)
        )
    return df.withColumns(casts)
