"""Reference queries in DuckDB SQL, loaded from the ``.sql`` files next to the jobs.

They are written for clarity rather than scale, and the tests validate the Spark jobs against them. A query
selects from the input tables, or from another query's result by using that query's file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _load_sql_statements()


def resolve_sql_dependencies(name: str, statement: str | None = None) -> dict[str, str]:
    """Return ``statement`` (by default the query ``name``) and its transitive dependencies in topological order."""
    statement = statement or _load_sql_statements()[name]
    dependencies = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if has_sql(source):
            dependencies |= resolve_sql_dependencies(source)
    return dependencies | {name: statement}


def build_standalone_sql(name: str, statement: str | None = None) -> str:
    """Build a query for ``name`` that needs only the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_sql_dependencies(name, statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
