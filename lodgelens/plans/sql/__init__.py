"""DuckDB reference queries that define the expected job outputs for the tests.

Each file contains one query, which can reference raw tables and other queries by name.
The queries are written to be easy to verify on small datasets and are not tuned for performance.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_definitions() -> dict[str, str]:
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_definitions())


def steps(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, in topological order."""
    sql = _load_definitions()[name]
    dependencies = {}
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if table in _load_definitions():
            dependencies |= steps(table)
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a single statement for `name` that uses CTEs and depends only on the raw tables."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in steps(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
