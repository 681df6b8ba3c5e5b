"""Reference queries that define each job's expected output in plain DuckDB SQL, ignoring scale.

Tests compare job output against these queries. Each is stored in a ``sql`` directory next to the jobs
and reads the landed tables by name. In a query, ``$name`` expands to ``name.sql`` in parentheses.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all reference queries and their shared fragments."""
    return set(_find_sql_files())


def definition(name: str) -> str:
    """Return a self-contained SQL query with its ``$name`` references expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{definition(match[1])})", sql)
