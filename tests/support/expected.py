"""Helpers that run the reference SQL in DuckDB and compare Spark results against it."""

import math

import duckdb
import pytest

from perkwise import definitions
from perkwise.sources import schemas


class ExpectedResults:
    """Compute expected results by running the reference SQL on a folder of Parquet tables."""

    def __init__(self, folder):
        self._folder = folder
        self._database = duckdb.connect()
        for table in schemas.TABLES:
            self.add_view(table)

    def add_view(self, table):
        """Register a Parquet table from the folder as a view with the same name."""
        path = f"{self._folder}/{table}.parquet"
        self._database.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
        )

    def query(self, sql):
        """Run a SQL query and return the result as an Arrow table."""
        return self._database.cursor().sql(sql).to_arrow_table()

    def table(self, name):
        """Run the named statement and return the result as an Arrow table."""
        return self.query(definitions.statement(name))

    def users(self, name):
        """Run a per-user statement and return a pandas DataFrame indexed and sorted by user_id."""
        return index_by_user(self.table(name).to_pandas())


def index_by_user(df):
    """Index and sort a pandas DataFrame by user_id, which must be unique."""
    return df.set_index("user_id", verify_integrity=True).sort_index()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match within float tolerance, ignoring row and column order."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if str(field.type) != "double"
    ]

    def sort_rows(table):
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if values_differ(row[name], expected_row[name])
        }
        if diffs:
            pytest.fail(f"(actual, expected): {diffs} in the row {row}")


def values_differ(actual, expected):
    """Return whether two values differ beyond float tolerance, treating NaNs as equal."""
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return not (
            both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
        )
    return actual != expected
