"""Helpers for selecting loads from a table of full snapshots.

A load is the set of rows that share a load timestamp. The latest timestamp is computed over the
whole table, not per key, so a row missing from a load is never backfilled from an older one. Loads
may contain duplicates; callers that count rows deduplicate after selecting their columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions.sql import literal


def latest_load(df: DataFrame, stamp: str = "etl_updated") -> DataFrame:
    """Return the rows with the maximum ``stamp``. The subquery's result is pushed into the scan."""
    return df.filter(F.col(stamp) == df.selectExpr(f"max({stamp})").scalar())


def load_of_day(df: DataFrame, load_date: date) -> DataFrame:
    """Return the latest load on a date, which supersedes any partial loads earlier that day."""
    return latest_load(df.filter(f"CAST(etl_updated AS DATE) = {literal(load_date)}"))


def select_latest_daily_loads(df: DataFrame) -> DataFrame:
    """Return the latest load of each day, with a ``load_date`` column added."""
    latest_timestamps_df = df.groupBy(
        F.expr("CAST(etl_updated AS DATE) AS load_date")
    ).agg(F.expr("max(etl_updated) AS etl_updated"))
    # Safe to broadcast: one row per calendar day, regardless of table size.
    return df.join(F.broadcast(latest_timestamps_df), "etl_updated")
