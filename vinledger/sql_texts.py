"""Reference SQL for validating query results on another engine.

Each package keeps its statements in its `sql` folder, written for DuckDB over views named
after the input tables. A `{{name}}` placeholder references another statement.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_subqueries(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )


def load_sql(name: str) -> str:
    """Load the SQL statement `name` with its placeholders expanded."""
    return expand_subqueries(_FILES[name].read_text(encoding="utf-8"))


def has_sql(name: str) -> bool:
    """Return whether a SQL statement exists for `name`."""
    return name in _FILES
