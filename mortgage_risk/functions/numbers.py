"""Numeric expressions that return null, rather than an error or infinity, when undefined."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import pairwise
from math import gcd

from mortgage_risk.functions.sql import LiteralValue, literals

# Wide enough for any amount on a tape.
EXACT_DECIMAL_TYPE = "DECIMAL(28,12)"


def finite_or_null(value: str) -> str:
    """Replace infinity and NaN with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def exact(value: str) -> str:
    """Cast a number to decimal so that floating-point error cannot affect comparisons."""
    return f"try_cast({value} AS {EXACT_DECIMAL_TYPE})"


def round_half_up(value: str, decimals: int) -> str:
    """Round a double half up, first removing floating-point error that could mask an exact tie."""
    return f"round(round({value}, {decimals + 8}), {decimals})"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return f"try_divide(100 * ({numerator}), {denominator})"


def total(value: str, where: str = "TRUE") -> str:
    """Sum ``value`` over the rows that match ``where``, returning 0 if there are none."""
    return f"coalesce(sum(IF({where}, {value}, NULL)), 0)"


def stable_sum(amount: str) -> str:
    """Sum and round off floating-point error, so offsetting amounts net to zero in any order."""
    return f"round(sum({amount}), 7)"


def weighted_average(value: str, weight: str) -> str:
    """Compute the weighted mean. Rows with a null value still add their weight to the divisor."""
    return f"try_divide(sum(({value}) * ({weight})), sum({weight}))"


def bucketize(value: str, edges: Sequence[int], labels: Sequence[LiteralValue]) -> str:
    """Map a value to its bucket label. Lower edges are inclusive, and null stays null.

    The edges are integers, so the label comes from an evenly spaced lookup table. This keeps the
    generated code short: with a ``CASE`` branch per bucket, codegen for the model produces a
    method that is too large for the JVM to compile.
    """
    step = gcd(*edges) or 1
    low, high = edges[0] - step, edges[-1]
    lookup_table = [
        labels[bisect_right(edges, start)] for start in range(low, high + 1, step)
    ]
    index_expr = (
        f"(floor(least(greatest({value}, {low}D), {high}D)) - {low}) DIV {step}"
    )
    return f"nvl2({value}, array({literals(lookup_table)})[{index_expr}], NULL)"


def bucketize_by_range(value: str, edges: Sequence[int]) -> str:
    """Bucketize a value with range labels such as ``<40``, ``40-50`` and ``>=50``."""
    inner_labels = [f"{low}-{high}" for low, high in pairwise(edges)]
    return bucketize(value, edges, [f"<{edges[0]}", *inner_labels, f">={edges[-1]}"])


def bucketize_by_number(value: str, edges: Sequence[int]) -> str:
    """Map a value to its 1-based bucket number."""
    return bucketize(value, edges, range(1, len(edges) + 2))
