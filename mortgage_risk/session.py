"""SparkSession configuration tuned for the jobs, which also run on any other session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

WIDE_ROW_SETTINGS = {
    # The JVM does not JIT-compile longer methods, so such stages fall back to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use a shuffled hash join when the lookup's partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# The model widens rows many times over after the shuffle and then sorts them, so partitions of the
# default 64 MB would spill.
_WIDE_ROW_OVERRIDES = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Each Arrow batch is held twice off-heap and again in the Python worker. The default limit is
# 64 MB, which a task's documents easily reach.
_LONG_TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tape rows are compute-heavy per byte, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One model run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has an entry per tranche, so use RocksDB to keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per session and group of settings: the number of active contexts and the keys set temporarily.
_OverrideKey = tuple[SparkSession, frozenset[str]]
_override_ref_counts: Counter[_OverrideKey] = Counter()
_applied_conf_keys: dict[_OverrideKey, list[str]] = {}
_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("mortgage_risk")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def wide_row_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply any wide-row settings the session leaves unset, until the last active context exits."""
    return _temporary_conf(spark, _WIDE_ROW_OVERRIDES)


def long_text_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small Arrow batches within the context, unless the session already sets a batch size.

    Rows are never truncated: a row larger than the batch limit is sent whole.
    """
    return _temporary_conf(spark, _LONG_TEXT_SETTINGS)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    override_key = spark, frozenset(settings)
    with _lock:
        if not _override_ref_counts[override_key]:
            _applied_conf_keys[override_key] = [
                key for key in settings if spark.conf.get(key, None) is None
            ]
            for key in _applied_conf_keys[override_key]:
                spark.conf.set(key, settings[key])
        _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[override_key] -= 1
            if not _override_ref_counts[override_key]:
                del _override_ref_counts[override_key]
                for key in _applied_conf_keys.pop(override_key):
                    spark.conf.unset(key)
