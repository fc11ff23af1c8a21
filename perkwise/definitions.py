"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each output has one file in the `sql` directory next to its job, and the tests validate the job
against that query. Within a file, `$name` expands to the full query of another output.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_sql_definition(name: str) -> bool:
    """Return whether the named output has a SQL definition."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the fully expanded query for an output, over views named after the stored tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: statement(match[1]), template)
