"""Reference queries in plain DuckDB SQL for validating results, written for clarity rather than scale.

Each package keeps its statements in ``sql/<name>.sql``. ``@include(name)`` inserts shared CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    """Return the names of all SQL statements and shared fragments."""
    return set(_find_sql_files())


def expand_includes(sql: str) -> str:
    """Recursively expand the ``@include`` directives in ``sql``."""
    return re.sub(r"@include\((\w+)\)", lambda match: load_sql(match[1]), sql)


def load_sql(name: str) -> str:
    """Load the named SQL statement, which expects views named after the input tables."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8").strip())
