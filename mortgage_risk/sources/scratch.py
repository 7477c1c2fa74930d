"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.sources.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Step = Callable[[DataFrame], DataFrame]

# Scratch directories created by this thread during the current step.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/mortgage-risk-{uuid.uuid4().hex}"
    HadoopPath(spark, path).create_temporary_folder()
    _step_folders.get([]).append(path)
    return path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame and read it back, so that several branches of a plan can reuse it.

    The copy is Parquet on shared storage, so it survives executor loss, each branch benefits from
    column pruning, and the optimizer has accurate size statistics.
    """
    return _materialize_to_parquet(
        create_scratch_dir(rows.sparkSession), rows, compression
    )


def materialize_steps(rows: DataFrame, steps: Iterable[Step]) -> Iterator[DataFrame]:
    """Apply steps sequentially, materializing and yielding each result.

    After each step, the previous result and the step's intermediate results are deleted. Only the
    latest result stays readable, and storage use does not grow with the number of steps.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = create_scratch_dir(spark)
        with _scratch_scope(spark):
            rows = _materialize_to_parquet(folder, step(rows))
        if previous_folder:
            HadoopPath(spark, previous_folder).discard_temporary_folder()
        previous_folder = folder
        yield rows


def iterate(rows: DataFrame, step: Step) -> Iterator[DataFrame]:
    """Apply the same step indefinitely using ``materialize_steps``."""
    return materialize_steps(rows, repeat(step))


@contextmanager
def _scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    folders = []
    token = _step_folders.set(folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in folders:
            HadoopPath(spark, folder).discard_temporary_folder()


def _materialize_to_parquet(
    folder: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
