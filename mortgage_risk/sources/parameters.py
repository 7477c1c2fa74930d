"""Model coefficients, lookup grids and code lists.

These are configuration: a few hundred entries that do not grow with the loan book. They are read
once and inlined into the query plan as literals, which avoids about twenty joins per tape row.
The table's other parameter sets, such as borrower lists, do grow, so they are joined as DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from mortgage_risk.functions.sql import is_in, literal

CONFIGURATION = (
    "arrears_floor",
    "collateral_index",
    "esma_code",
    "ff_baseline",
    "foreclosure_discount",
    "income_adjustment",
    "io_adjustment",
    "pd_factor",
    "portfolio",
    "province",
)


class ParameterEntry(NamedTuple):
    """One row of the parameter table; ``key2`` is empty in sets with a single key."""

    parameter_set: str
    key1: str
    key2: str
    num_value: float | None
    text_value: str | None


class ModelParameters:
    """Looks up parameter sets by name. Null and non-finite numbers are treated as missing."""

    def __init__(self, entries: Iterable[ParameterEntry]):
        self._entries = sorted(entries, key=lambda entry: entry[:3])

    @classmethod
    def read(cls, parameters_df: DataFrame) -> ModelParameters:
        """Collect the configuration sets from the parameter table."""
        config_df = parameters_df.filter(
            is_in("parameter_set", CONFIGURATION)
        ).selectExpr(*ParameterEntry._fields)
        return cls(ParameterEntry(*row) for row in config_df.collect())

    def grid(self, parameter_set: str) -> dict[str, dict[str, float]]:
        """Return the numeric values of a two-key set as ``{key1: {key2: value}}``."""
        grid: dict[str, dict[str, float]] = {}
        for name, key1, key2, value, _ in self._entries:
            if name == parameter_set and value is not None and math.isfinite(value):
                grid.setdefault(key1, {})[key2] = value
        return grid

    def numbers(self, parameter_set: str) -> dict[str, float]:
        """Return the numeric values of a single-key set."""
        return {
            key: row[""] for key, row in self.grid(parameter_set).items() if "" in row
        }

    def codes(self, field: str) -> dict[str, int]:
        """Map each four-letter ESMA code of a field to its numeric ECB code."""
        code_map = self.grid("esma_code").get(field, {})
        return {esma_code: round(ecb_code) for esma_code, ecb_code in code_map.items()}

    def texts(self, parameter_set: str) -> dict[str, str | None]:
        """Map each key of a set to its text value."""
        return {
            e.key1: e.text_value
            for e in self._entries
            if e.parameter_set == parameter_set
        }

    def constant(self, parameter_set: str, key: str) -> str:
        """Return a numeric parameter as a SQL expression, which is null if it is missing."""
        return f"double({literal(self.numbers(parameter_set).get(key))})"
