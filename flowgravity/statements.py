"""Reference SQL for the job outputs, in the DuckDB dialect.

The statements live next to the jobs, in ``plans/sql`` and ``streaming/sql``. They favour clarity over
performance, which makes them an independent check of the Spark plans. Each statement declares its
dependencies on ``-- uses:`` lines.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDERS = ("plans", "streaming")
_USES_PREFIX = "-- uses:"


def _read_sql(name: str) -> str:
    for folder in _SQL_FOLDERS:
        file = files(__package__) / folder / "sql" / f"{name}.sql"
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is named {name!r}")


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Return the statement and its transitive dependencies in topological order."""
    if name not in resolved:
        sql = _read_sql(name)
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    _collect_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved


def build_query(name: str) -> str:
    """Build a self-contained query over the source tables for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
