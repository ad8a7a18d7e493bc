"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

The queries are in the `sql` directory next to each job's code and favour clarity over speed.
Tests compare job output against them. A `{{name}}` placeholder inlines another query as a
subquery. Timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a reference query called `name` exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the reference query `name`, recursively expanding its subquery placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
