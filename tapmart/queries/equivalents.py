"""Equivalent DuckDB SQL for the queries, used as documentation and as the reference implementation in tests.

The statements are stored in ``sql/`` and reference the input tables by name. A statement can declare
dependencies on others in its first line, for example ``-- uses: int_trips_enriched``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent. Approximate queries and trained models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined as CTEs."""
    statements = _resolve_dependencies(name)
    main_sql = statements.pop(name)
    if not statements:
        return main_sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{sql})" for dependency, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_sql})"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Load the statement and its transitive dependencies in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    statements: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            statements |= _resolve_dependencies(dependency.strip())
    return statements | {name: sql}
