"""Exploratory reports. Each transforms session-level rows into the data for one chart.

The input can be the base table or a loaded export.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame


class Report(Protocol):
    """A callable that takes session-level rows and declares its required input `columns`."""

    __name__: str
    columns: tuple[str, ...]

    def __call__(self, sessions: DataFrame, **options) -> DataFrame: ...


def requires_columns(*columns: str) -> Callable[[Callable[..., DataFrame]], Report]:
    """Declare a report's input columns so that only the tables containing them are joined."""

    def decorator(report):
        report.columns = columns
        return report

    return decorator
