"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.sources.scratch import materialize

MAX_CONCURRENT_JOBS = 12

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run tasks in a thread pool, so one job's stragglers do not leave the cluster idle.

    Returns the results in order. Waits for all tasks to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    tasks = (partial(materialize, df, compression="zstd") for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *tasks)
