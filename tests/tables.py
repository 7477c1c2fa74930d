"""Helpers for building small test input tables."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mortgage_risk.sources.schemas import SCHEMAS

STATIC_TABLES = ("macro_scenarios", "model_parameters")


def make_arrow_table(ddl_or_table: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings; columns omitted from a mapping are null.

    ``ddl_or_table`` is either a DDL schema string or the name of an input table.
    """
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(ddl_or_table, ddl_or_table))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl_or_table: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from the same inputs as ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(ddl_or_table, rows), SCHEMAS.get(ddl_or_table, ddl_or_table)
    )


def write_inputs(output_dir: Path, tables: Mapping[str, list], static_dir: str) -> str:
    """Write every input table to ``output_dir`` as Parquet and return the directory path.

    Tables missing from ``tables`` are copied from ``static_dir`` if static, otherwise left empty.
    """
    for name in SCHEMAS:
        target = output_dir / f"{name}.parquet"
        if name in STATIC_TABLES and name not in tables:
            shutil.copyfile(Path(static_dir) / target.name, target)
        else:
            pq.write_table(make_arrow_table(name, tables.get(name, ())), target)
    return str(output_dir)
