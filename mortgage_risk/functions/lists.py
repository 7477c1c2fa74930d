"""Per-row aggregates over the nested array columns of the source-system tables.

``value_expr`` and ``where`` are SQL expressions that refer to the array element as ``entry``.
Nulls are ignored, and a null or empty array returns null.
"""

from __future__ import annotations


def _masked_values(array_expr: str, value_expr: str, where: str) -> str:
    return f"transform({array_expr}, entry -> IF({where}, {value_expr}, NULL))"


def list_max(array_expr: str, value_expr: str, where: str = "TRUE") -> str:
    """Return the maximum of ``value_expr`` over the elements that match ``where``."""
    return f"array_max({_masked_values(array_expr, value_expr, where)})"


def list_sum(
    array_expr: str, value_expr: str, where: str = "TRUE", as_type: str = "DOUBLE"
) -> str:
    """Return the sum of ``value_expr`` over the elements that match ``where``."""
    merge_fn = f"(so_far, term) -> try_cast(coalesce(so_far + term, so_far, term) AS {as_type})"
    return f"aggregate({_masked_values(array_expr, value_expr, where)}, CAST(NULL AS {as_type}), {merge_fn})"


def list_min_by(array_expr: str, *order: str) -> str:
    """Return the first element by ``order``, nulls last, breaking ties by array position."""
    sort_keys = ", ".join(f"({key}) IS NULL, {key}" for key in order)
    keyed_array = f"transform({array_expr}, (entry, place) -> struct({sort_keys}, place, entry AS entry))"
    return f"array_min({keyed_array}).entry"
