"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to its job. It implements the same logic as simply as
possible, without regard for scale, and tests compare the job's output against it. A `-- uses: a, b` line
includes other definitions as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the staging and archive tables."""
    return with_dependencies(_SQL_FILES[name].read_text("utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the definitions a statement depends on as CTEs."""
    dependency_lines = re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not dependency_lines:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{get_definition_sql(name)})"
        for line in dependency_lines
        for name in line.split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
