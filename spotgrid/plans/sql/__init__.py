"""DuckDB reference queries that define each job's expected output.

The queries read views named after the input tables. They favor readability over scalability (a full
grid per request, all zone pairs), which makes them an independent check of the Spark plans.

``<job>.sql`` contains one ``SELECT``. It may reference any file in this directory or in ``shared``
as a table, and :func:`load_statement` prepends those dependencies as common table expressions.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Return a job's complete SQL statement, with its dependencies included as CTEs."""
    paths = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        query = paths[table].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(query):
            if dependency in paths and dependency not in ctes:
                add_cte(dependency)
        ctes[table] = f"{table} AS (\n{query})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
