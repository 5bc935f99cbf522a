"""Reference SQL statements for validating job results on another engine.

Each package stores them in its `sql` directory. They use the DuckDB dialect and query views named
after the raw tables. A first line `-- uses: a, b` declares dependencies on other statements.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_statement_names() -> list[str]:
    """List the names that `get_statement` accepts."""
    return list(_load_sql_files())


def get_statement(name: str) -> str:
    """Return the SQL for the statement `name`, with its dependencies inlined."""
    return expand_dependencies(_load_sql_files()[name])


def expand_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    first_line = sql.lstrip().partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return []
    direct_deps = [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    ]
