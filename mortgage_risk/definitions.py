"""Reference queries, in DuckDB SQL, that define the expected output of the jobs.

Each deterministic job has a file of the same name in the ``sql`` directory next to its code. The
queries are written for clarity and share no code with the Spark jobs; the tests compare the two.
A query can reference another by using its name as a table.
"""

from __future__ import annotations

import re
from pathlib import Path

from mortgage_risk.sources.landing import RAW_TAPES

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REF_PATTERN = re.compile(r"(?:FROM|JOIN)\s+(\w+)")
# Queries that run against raw tapes filtered to the rows that arrived by their deadline.
_ON_TIME_QUERIES = ("close_tie_out", "monthly_report_pack")


def list_query_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add a query and its transitive dependencies to ``resolved``, in topological order."""
    if name in _SQL_FILES and name not in resolved:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for table in _TABLE_REF_PATTERN.findall(sql):
            _collect_dependencies(table, resolved)
        resolved[name] = sql
    return resolved


def _build_cte_query(queries: dict[str, str], source: str) -> str:
    ctes = (f"{name} AS MATERIALIZED (\n{sql})" for name, sql in queries.items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {source}"


def build_query(name: str) -> str:
    """Build a self-contained query that reads only the input tables."""
    query = _build_cte_query(_collect_dependencies(name, {}), name)
    if name not in _ON_TIME_QUERIES:
        return query
    tape_overrides = {tape: f"FROM on_time_{tape}" for tape in RAW_TAPES}
    on_time_ctes = {}
    for tape in RAW_TAPES:
        _collect_dependencies(f"on_time_{tape}", on_time_ctes)
    return _build_cte_query(
        on_time_ctes, f"({_build_cte_query(tape_overrides, f'({query})')})"
    )
