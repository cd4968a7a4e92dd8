"""Reference SQL statements that define the expected query results, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They document the results, and the tests validate the Spark
jobs against them. A ``-- uses: a, b`` line declares a statement's dependencies on other statements.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load a statement with its dependencies, ready to run against views of the raw exports."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in dependencies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(body, dependencies)
                dependencies[name] = body
