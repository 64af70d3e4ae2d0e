"""Reference SQL definitions of job outputs.

Each package's ``sql`` directory holds one query per output, written for clarity rather than scale. The queries
run in DuckDB over views named after the raw tables, and the tests compare each job's output with its reference
query. A query declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def get_definition_sql(name: str) -> str:
    """Return the SQL for the named definition, including its dependencies."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in dependencies:
                    body = _SQL_FILES[name].read_text()
                    collect_dependencies(body)
                    dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
