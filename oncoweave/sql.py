"""Reference SQL queries that define each job's expected output.

A ``<job>.sql`` file next to the job's code defines its result with default arguments. Queries use
the DuckDB dialect and read from views named after the study tables. Jobs never run these queries;
tests compare job output against them. A file starting with ``-- uses: a, b`` may select from
``a.sql`` and ``b.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Load statement ``name`` as a self-contained query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8").strip()
    dependencies = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            dependencies |= _resolve_dependencies(dependency.strip())
    return dependencies | {name: sql}
