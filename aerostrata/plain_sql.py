"""Plain SQL reference implementations of the jobs, used as a specification and independent check.

Each `sql/<name>.sql` file next to a job contains one DuckDB query. It can read the raw tables and
reference the other queries by name as if they were tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all queries with a SQL definition."""
    return list(_load_definitions())


def _resolve_dependencies(query: str, resolved: list[str]) -> list[str]:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if name in _load_definitions() and name not in resolved:
            _resolve_dependencies(_load_definitions()[name], resolved).append(name)
    return resolved


def inline_dependencies(query: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in _resolve_dependencies(query, [])
    ]
    with_clause = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM (\n{query})"


def build_statement(name: str) -> str:
    """Build a self-contained statement that computes the named query from the raw tables."""
    return inline_dependencies(_load_definitions()[name])
