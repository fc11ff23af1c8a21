"""Strict parsing of strings into typed values. Malformed input becomes null.

Spark's built-in casts trim whitespace and accept values such as `yes`, `1d` or `2024-1-5`, so the
format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from perkwise.functions.numbers import finite

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER = r"[+-]?\d++(?:\.0)?"

# Regex for the accepted string format of each data type.
_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_TIME}",
}
_MIXED_TIMESTAMP = rf"{_DATE}(?:[ T]{_TIME}(?:\.\d{{1,6}})?)?"


def parse(text: Column, dtype: str) -> Column:
    """Parse a string column as the Spark type `dtype`.

    Booleans are `true` or `false`, case-insensitive. Integers may end in `.0` and must fit their
    type. Doubles must be finite. Dates use `yyyy-MM-dd` and timestamps `yyyy-MM-dd HH:mm:ss`; both
    require a valid calendar date.
    """
    if dtype == "string":
        return text
    validated = _null_unless_matches(text, _TYPE_PATTERNS[dtype])
    if dtype in ("int", "bigint"):
        return substring_index(validated, ".", 1).try_cast(dtype)
    return (
        finite(validated.try_cast(dtype))
        if dtype == "double"
        else validated.try_cast(dtype)
    )


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse a timestamp, allowing a `T` separator, up to six fractional digits, or a date only."""
    return _null_unless_matches(text, _MIXED_TIMESTAMP).try_cast("timestamp_ntz")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)
