"""Store maintenance jobs: version (edition) history, time travel reads and cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import MonthFilter
from mortgage_risk.sources.store import Store


def store_editions(spark: SparkSession, store_dir: str) -> DataFrame:
    """List a store's editions with their publication time, author and tables."""
    schema = "edition INT, published_at TIMESTAMP, author STRING, tables ARRAY<STRING>"
    return spark.createDataFrame(Store(spark, store_dir).editions(), schema)


def stored_table(
    spark: SparkSession,
    store_dir: str,
    name: str,
    edition: int | None = None,
    periods: MonthFilter = None,
) -> DataFrame:
    """Read a table, or selected periods of it, as of ``edition`` (the latest by default)."""
    return Store(spark, store_dir).as_of(edition).read(name, periods, stamps=True)


def table_folders(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Compact any amendments into a table and list its plain Parquet folders for external readers."""
    store = Store(spark, store_dir)
    store.fold(name)
    return spark.createDataFrame(zip(store.folders(name)), "folder STRING")


def superseded_folders(spark: SparkSession, store_dir: str, edition: int) -> DataFrame:
    """List the folders that can be deleted once editions before ``edition`` are no longer read."""
    return spark.createDataFrame(
        zip(Store(spark, store_dir).superseded(edition)), "folder STRING"
    )
