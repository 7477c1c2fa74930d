"""Table metadata stored in the manifest, and the merge-on-read logic that uses it."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mortgage_risk.operators.relational import first_row_per_key

HISTORY = "history"
SNAPSHOT = "snapshot"
STREAM = "stream"
EXPORT = "export"
# Placeholder partition value for tables that the manifest does not track per partition.
UNPARTITIONED = ""

_AMENDMENT_SCHEMA = "amendment BIGINT, withdrawn BOOLEAN"

PartitionWrites = Mapping[str, Sequence[str]]


class ChangeSet(NamedTuple):
    """A table diff. Deleting the ``old`` rows and inserting the ``new`` rows applies it."""

    old: DataFrame
    new: DataFrame


@dataclass(frozen=True)
class Table:
    """Table metadata: the layout and, for each partition, the writes that contain its rows.

    A write is an immutable directory. ``amendments`` are later writes that upsert or delete
    individual rows of a partition by ``key``. ``amended`` counts all amendments made so far.
    """

    schema: dict
    layout: str
    partition: str | None
    owner: str | None
    parts: PartitionWrites = field(default_factory=dict)
    amendments: PartitionWrites = field(default_factory=dict)
    key: Sequence[str] = ()
    amended: int = 0

    def without(self, partitions: Iterable) -> Table:
        """Return a copy with the given partitions removed."""
        dropped = set(map(str, partitions))

        def exclude_dropped(writes: PartitionWrites) -> PartitionWrites:
            return {
                partition: ids
                for partition, ids in writes.items()
                if partition not in dropped
            }

        return replace(
            self,
            parts=exclude_dropped(self.parts),
            amendments=exclude_dropped(self.amendments),
        )

    def with_parts(self, new_writes: PartitionWrites) -> Table:
        """Return a copy with the given partitions overwritten."""
        remaining = self.without(new_writes)
        return replace(remaining, parts={**remaining.parts, **new_writes})

    def with_rows(self, new_writes: PartitionWrites) -> Table:
        """Return a copy with the given writes appended to their partitions."""
        return replace(self, parts=_merge_writes(self.parts, new_writes))

    def with_amendment(
        self, new_writes: PartitionWrites, key_cols: Sequence[str]
    ) -> Table:
        """Return a copy with the given writes recorded as an amendment."""
        return replace(
            self,
            parts={**dict.fromkeys(new_writes, ()), **self.parts},
            amendments=_merge_writes(self.amendments, new_writes),
            key=key_cols,
            amended=self.amended + 1,
        )

    def is_scattered(self, partition: str, max_writes: int) -> bool:
        """Return whether a partition is fragmented across more than ``max_writes`` writes."""
        return (
            max(len(self.parts[partition]), 1) + len(self.amendments.get(partition, ()))
            > max_writes
        )

    def folders(
        self, path: str, writes: PartitionWrites, partitions: Iterable[str]
    ) -> list[str]:
        """List the partitions' base or amendment directories under the table's ``path``."""
        return [
            (
                f"{path}/{write_id}"
                if partition == UNPARTITIONED
                else f"{path}/{write_id}/{self.partition}={partition}"
            )
            for partition in partitions
            for write_id in writes.get(partition, ())
        ]

    def rows(
        self, spark: SparkSession, path: str, partitions: Collection[str]
    ) -> DataFrame:
        """Read partitions with their amendments merged in. Only amended partitions need a join."""
        amended = set(partitions) & set(self.amendments)
        unamended_df = self._scan(spark, path, self.parts, set(partitions) - amended)
        if not amended:
            return unamended_df
        changes_df = self._scan(
            spark, path, self.amendments, amended, _AMENDMENT_SCHEMA
        )
        unchanged_df = self._scan(spark, path, self.parts, amended).join(
            changes_df, list(self.key), "anti"
        )
        return unamended_df.unionByName(unchanged_df).unionByName(
            self._in_force(changes_df)
        )

    def amendments_since(self, previous: Table, partition: str) -> list[str] | None:
        """List a partition's amendment writes since ``previous``, or None if it was rewritten."""
        old_ids, new_ids = (
            list(table.amendments.get(partition, ())) for table in (previous, self)
        )
        base_unchanged = list(previous.parts.get(partition, ())) == list(
            self.parts.get(partition, ())
        )
        return (
            new_ids[len(old_ids) :]
            if base_unchanged and new_ids[: len(old_ids)] == old_ids
            else None
        )

    def changed_since(
        self,
        previous: Table,
        spark: SparkSession,
        path: str,
        partitions: Collection[str],
    ) -> ChangeSet:
        """Return the changes to the given partitions since a ``previous`` version of the table.

        Unchanged partitions are not read. A partition that was only amended contributes just the
        amended rows, while a rewritten partition contributes all its rows.
        """
        amendment_ids = {
            partition: self.amendments_since(previous, partition)
            for partition in partitions
        }
        rewritten = [
            partition for partition, ids in amendment_ids.items() if ids is None
        ]
        amended = {partition: ids for partition, ids in amendment_ids.items() if ids}
        old_df, new_df = (
            table.rows(spark, path, rewritten) for table in (previous, self)
        )
        if not amended:
            return ChangeSet(old_df, new_df)
        changes_df = self._scan(spark, path, amended, amended, _AMENDMENT_SCHEMA)
        replaced_df = previous.rows(spark, path, amended).join(
            changes_df, list(self.key), "semi"
        )
        return ChangeSet(
            old_df.unionByName(replaced_df),
            new_df.unionByName(self._in_force(changes_df)),
        )

    def _scan(
        self,
        spark: SparkSession,
        path: str,
        writes: PartitionWrites,
        partitions: Iterable[str],
        extra_ddl: str = "",
    ) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if extra_ddl:
            schema = StructType([*schema, *StructType.fromDDL(extra_ddl)])
        folders = self.folders(path, writes, sorted(partitions))
        options = (
            {"basePath": path, "ignoreInvalidPartitionPaths": True} if folders else {}
        )
        return spark.read.schema(schema).options(**options).parquet(*folders).to(schema)

    def _in_force(self, changes_df: DataFrame) -> DataFrame:
        latest_df = first_row_per_key(changes_df, self.key, "amendment DESC")
        return latest_df.filter("NOT withdrawn").drop("amendment", "withdrawn")


def _merge_writes(
    writes: PartitionWrites, new_writes: PartitionWrites
) -> PartitionWrites:
    return {
        **writes,
        **{
            partition: [*writes.get(partition, ()), *ids]
            for partition, ids in new_writes.items()
        },
    }
