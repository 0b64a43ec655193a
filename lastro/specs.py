"""Reference SQL queries that specify each job's expected output, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder, one file per result. They are written for clarity
rather than scale; the tests validate the Spark jobs against them.

A query may reference another by name, as if it were a table. The name ``landed_X`` refers to X
evaluated over the union of Bronze and the rows from the landing files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from lastro.schemas import ENTITIES

_TABLE_NAME = re.compile(r"(?<=FROM |JOIN )\w+")


@cache
def _load_statements() -> dict[str, str]:
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
    bronze_unions = {
        f"bronze_{entity.name}": f"SELECT * FROM bronze_{entity.name}\n"
        f"UNION ALL BY NAME SELECT * EXCLUDE (arquivo, posicao) FROM ingest_{entity.name}\n"
        for entity in ENTITIES
    }

    def add_landed_prefix(sql: str) -> str:
        return _TABLE_NAME.sub(
            lambda m: f"landed_{m[0]}" if m[0] in queries | bronze_unions else m[0], sql
        )

    landed_queries = {
        name: add_landed_prefix(sql) for name, sql in queries.items()
    } | bronze_unions
    return queries | {f"landed_{name}": sql for name, sql in landed_queries.items()}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the query's transitive dependencies in topological order."""
    direct_deps = [
        name for name in _TABLE_NAME.findall(sql) if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline the query's dependencies as CTEs so that it requires only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_spec_sql(name: str) -> str:
    return inline_dependencies(_load_statements()[name])
