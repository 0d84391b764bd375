"""Reference implementations of the named queries in DuckDB SQL.

The statements favor readability over performance, and the tests compare every query against its reference statement.
A statement declares the SQL files it depends on in a ``-- uses:`` line.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined, ready to run against the input tables."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(query: str) -> str:
    """Prepend a query's dependencies as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies, each listed after the statements it depends on."""
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE)
        for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql_file(name)), name)
    ]
