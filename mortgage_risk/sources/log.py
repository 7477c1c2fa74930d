"""A commit log of small, numbered JSON files, used for lock-free optimistic concurrency control."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from mortgage_risk.sources.files import HadoopPath


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this writer's changes were committed."""


class CommitLog:
    """An append-only log of immutable entries, versioned from 1 and written with put-if-absent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def last(self) -> int:
        """Return the latest version, or 0. Uses exponential search to avoid a directory listing."""
        latest, step = self._seen, 1
        while self._file(latest + step).exists():
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if self._file(latest + step).exists():
                latest += step
        self._seen = latest
        return latest

    def read(self, version: int) -> dict:
        """Read the entry for a version. Version 0 is empty."""
        return json.loads(self._file(version).read_text()) if version else {}

    def create(self, version: int, entry: dict) -> None:
        """Write an entry. ``version`` must follow the latest version this writer has seen."""
        try:
            self._file(version).create_text(json.dumps(entry))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another run is writing to {self._folder}"
            ) from None

    def _file(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{version:08}.json")
