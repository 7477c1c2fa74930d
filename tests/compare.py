"""Helpers for comparing Spark results with each other and with the reference SQL."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mortgage_risk.definitions import build_query
from mortgage_risk.sources.schemas import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(job_name: str, data_dir: str | Path) -> pa.Table:
    """Run a job's reference SQL on ``data_dir`` and return the expected result."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(build_query(job_name)))


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 4) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a floating-point tolerance for summation order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""

    def get_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    def rows(table: pa.Table) -> Iterable[Sequence]:
        return zip(*(column.to_pylist() for column in table.columns))

    assert get_schema(actual) == get_schema(expected)
    assert_rows_equal(rows(actual), rows(expected))
