"""Exactly-once sinks for micro-batches.

Each batch is written to its own partition, so a replay after a failure overwrites that partition
instead of creating duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mortgage_risk.keys import MONTH
from mortgage_risk.operators.relational import derive_columns, first_row_per_key
from mortgage_risk.sources.store import BATCH, Store


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of batch rows, partitioned by month to allow partition pruning."""

    store: Store
    name: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows read back from storage."""
        self.store.write_batch(self.name, df, batch_id, MONTH)
        return self.store.read(self.name).filter(f"{BATCH} = {batch_id}").drop(BATCH)

    def entries(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.store.read(self.name).drop(BATCH)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    A batch writes only the keys it changes. Every ``snapshot_every`` batches a full snapshot is
    written and reads start from there, so read and write costs do not grow with the batch count.
    """

    store: Store
    name: str
    keys: Sequence[str]
    snapshot_every: int = 10

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self.store.has(self.name)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            updates_df = derive_columns(df, **{BATCH: str(batch_id)})
            df = self._newest(self._batches_before(batch_id).unionByName(updates_df))
        self.store.write_batch(self.name, df, batch_id)

    def before(self, batch_id: int, incoming_df: DataFrame) -> DataFrame:
        """Return the pre-batch rows for the incoming keys, ignoring earlier attempts at this batch."""
        keys_df = incoming_df.select(*self.keys).distinct()
        return self._newest(
            self._batches_before(batch_id).join(keys_df, keys_df.columns, "left_semi")
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key across all batches."""
        return self._newest(self._since_snapshot(max(self.store.batches(self.name))))

    def _since_snapshot(self, batch_id: int) -> DataFrame:
        """Read from the last snapshot before ``batch_id`` onward; that snapshot is always complete."""
        snapshot_id = (batch_id - 1) // self.snapshot_every * self.snapshot_every
        return self.store.read(self.name).filter(f"{BATCH} >= {snapshot_id}")

    def _batches_before(self, batch_id: int) -> DataFrame:
        return self._since_snapshot(batch_id).filter(f"{BATCH} < {batch_id}")

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(df, self.keys, f"{BATCH} DESC").drop(BATCH)


def process_available_batches(
    stream_df: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Process all data that arrived since the last run and return the updated table.

    Offsets and state are checkpointed alongside the table, so they are moved and resumed together.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", table.store.path(f"_checkpoints/{table.name}"))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not table.exists():
        # No data has arrived yet, so process an empty batch to create the table.
        process_batch(table.store.spark.range(0).to(stream_df.schema.toNullable()), -1)
    return table.current()
