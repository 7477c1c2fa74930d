"""Builders for SQL literals, conditional expressions and map lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

LiteralValue = str | int | float | bool | date | Mapping | None

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal. Floats become doubles and mappings become maps."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, date):
        return f"DATE '{date.isoformat(value)}'"
    if isinstance(value, Mapping):
        return f"map({literals(part for entry in value.items() for part in entry)})"
    return str(value).upper()


def literals(values: Iterable[LiteralValue]) -> str:
    """Render values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``values`` is empty."""
    in_list = literals(values)
    return f"({expression} IN ({in_list}))" if in_list else "FALSE"


def case_when(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in rules
    )
    return f"CASE {branches} ELSE {otherwise} END"


def map_lookup(mapping: Mapping, *keys: str, result_type: str = "DOUBLE") -> str:
    """Look up a value in a small mapping, nested one level per key. Missing keys return null."""
    lookup_expr = literal(mapping or None)
    for key in keys if mapping else ():
        lookup_expr = f"try_element_at({lookup_expr}, CAST({key} AS STRING))"
    return f"try_cast({lookup_expr} AS {result_type})"
