"""A versioned store of Parquet tables with atomic commits, so any job can safely fail or be rerun.

Every write goes to a new directory and becomes visible once a new version (``edition``) of the
store's manifest references it. Data files are never moved, overwritten or deleted, so a commit
writes one small file regardless of table size, and every earlier version remains readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from copy import copy
from dataclasses import asdict, replace
from datetime import UTC, date, datetime
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from mortgage_risk.functions.months import MonthFilter, in_months
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH
from mortgage_risk.operators.relational import select_columns
from mortgage_risk.session import wide_row_conf
from mortgage_risk.sources.files import HadoopPath
from mortgage_risk.sources.log import ConcurrentWriteError, CommitLog
from mortgage_risk.sources.scratch import create_scratch_dir
from mortgage_risk.sources.tables import (
    EXPORT,
    HISTORY,
    SNAPSHOT,
    STREAM,
    UNPARTITIONED,
    ChangeSet,
    Table,
    PartitionWrites,
)

BATCH = "batch_id"
# Partition column of tables that are hash-partitioned by key. It is dropped on read.
BUCKET = "key_bucket"
AUDIT_COLUMNS = ("loaded_at", "loaded_by")
# A partition is compacted once appends or amendments take it above this number of writes.
MAX_WRITES = 16
# Enough shuffle partitions that months rarely collide; AQE coalesces and splits them by size.
_WRITE_BUCKETS = 256
# History files are sorted by this column, so filters on it can skip most Parquet pages.
_SORT_COLUMN = "loan_identifier"
_WRITE_DIR_PREFIX = "write-"
_CODEC = "zstd"
_TABLE, _NOTE, _STAMP = "table/", "note/", "stamp"


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as month or bucket."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Collect the sorted distinct months, which are always few enough to fit on the driver."""
    return collect_distinct_values(df, MONTH)


def _repartition_for_write(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Rebalance so that a small partition becomes one file and a large one spans many tasks."""
    return df.hint("rebalance", _WRITE_BUCKETS, partition_col) if partition_col else df


class Store:
    """Versioned tables under one root directory, with audit columns for load time and author.

    The manifest records each table's schema, layout and owner, so even an empty history table is
    readable. Writes with a different layout are rejected, so a snapshot cannot overwrite a history
    table. Writes to a table committed by another owner, such as the close, are also rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        author: str | None = None,
        loaded_at: datetime | None = None,
        owner: str | None = None,
    ):
        """Open the store at ``root``, or a temporary one that is deleted on application exit."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self.author = author or spark.sparkContext.sparkUser()
        self.loaded_at = loaded_at or datetime.now(UTC)
        self.owner = owner
        self._log = CommitLog(spark, self.path("_editions"))
        self._published = lru_cache(4)(self._log.read)
        self._pinned: int | None = None

    @property
    def edition(self) -> int:
        """The version being read: the latest, unless pinned. An empty store is at version 0."""
        return self._log.last() if self._pinned is None else self._pinned

    def as_of(self, version: int | None = None) -> Store:
        """Return a view pinned to a version (default: current), isolated from later commits."""
        if version is not None and not 0 <= version <= self._log.last():
            raise ValueError(f"{self.root} has no edition {version}")
        pinned = copy(self)
        pinned._pinned = self.edition if version is None else version
        return pinned

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft that is committed as a single version if the block succeeds."""
        draft = Draft(self, self.owner)
        yield draft
        draft.publish()

    def path(self, name: str) -> str:
        """Return the directory that holds all versions of a table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return _TABLE + name in self._manifest()

    def tables(self) -> list[str]:
        """List all table names."""
        return sorted(
            key[len(_TABLE) :] for key in self._manifest() if key.startswith(_TABLE)
        )

    def note(self, name: str) -> Any:
        """Return a metadata value stored in the manifest, or None if it is not set."""
        return self._manifest().get(_NOTE + name)

    def parts(self, name: str) -> list[str]:
        """List the partition values of a history table."""
        return sorted(self._table(name).parts) if self.has(name) else []

    def periods(self, name: str) -> list[date]:
        """List the partition values of a history table as dates."""
        return [date.fromisoformat(partition) for partition in self.parts(name)]

    def batches(self, name: str) -> list[int]:
        """List the IDs of the micro-batches written to a table."""
        return sorted(map(int, self._partition_values(name)))

    def read(
        self, name: str, partitions: Collection | None = None, stamps: bool = False
    ) -> DataFrame:
        """Read a table, by default without audit columns. Lists files only for ``partitions``."""
        table = self._table(name)
        if partitions is not None and table.layout != HISTORY:
            raise ValueError(f"{name} is a {table.layout}, which is read whole")
        selected = (
            table.parts
            if partitions is None
            else [str(partition) for partition in partitions]
        )
        df = table.rows(self.spark, self.path(name), selected)
        return df.drop(BUCKET, *(() if stamps else AUDIT_COLUMNS))

    def changed_since(
        self, version: int, name: str, partitions: Collection | None = None
    ) -> ChangeSet:
        """Return the rows written to a history table after a version, and those they replaced."""
        previous, table = self._then_and_now(version, name)
        selected = (
            {*previous.parts, *table.parts}
            if partitions is None
            else set(map(str, partitions))
        )
        change_set = table.changed_since(
            previous, self.spark, self.path(name), selected
        )
        return ChangeSet(*(df.drop(BUCKET, *AUDIT_COLUMNS) for df in change_set))

    def rewritten_since(self, version: int, name: str, period: date) -> bool:
        """Return whether a period was rewritten after a version, rather than only amended."""
        previous, table = self._then_and_now(version, name)
        return table.amendments_since(previous, str(period)) is None

    def folders(self, name: str, partitions: Collection | None = None) -> list[str]:
        """List a table's directories for external readers. Amended partitions need ``fold`` first."""
        table = self._table(name)
        selected = sorted(table.parts if partitions is None else map(str, partitions))
        if not table.amendments.keys().isdisjoint(selected):
            raise ValueError(f"the files of {name} have been amended")
        return table.folders(self.path(name), table.parts, selected)

    def editions(self) -> list[tuple[int, datetime, str, list[str]]]:
        """Return the commit history as (version, timestamp, author, changed tables) tuples."""
        commits, previous = [], {}
        for version in range(1, self.edition + 1):
            manifest = self._published(version)
            changed_keys = sorted(
                key for key in manifest if manifest[key] != previous.get(key)
            )
            tables = [
                key[len(_TABLE) :] for key in changed_keys if key.startswith(_TABLE)
            ]
            committed_at, author = manifest[_STAMP]
            commits.append(
                (version, datetime.fromisoformat(committed_at), author, tables)
            )
            previous = manifest
        return commits

    def in_use(self) -> set[str]:
        """Return all data directories referenced by this version."""
        return {
            folder
            for name, table in ((name, self._table(name)) for name in self.tables())
            for partition_writes in (table.parts, table.amendments)
            for folder in table.folders(
                self.path(name), partition_writes, partition_writes
            )
        }

    def superseded(self, version: int) -> list[str]:
        """List directories referenced only before ``version``, for a retention policy to delete."""
        earlier_folders = (self.as_of(v).in_use() for v in range(version))
        return sorted(set().union(*earlier_folders) - self.as_of(version).in_use())

    def replace(
        self, name: str, df: DataFrame, partition_col: str | None = None
    ) -> None:
        """Overwrite a snapshot table, optionally partitioning it by a column."""
        audited_df = self._stamped(df)
        with self.transaction() as draft:
            table = draft._declared(name, audited_df.schema, SNAPSHOT, partition_col)
            write_id = _generate_write_id()
            writer = _repartition_for_write(audited_df, partition_col).write
            writer.parquet(
                self.path(f"{name}/{write_id}"),
                partitionBy=partition_col,
                compression=_CODEC,
            )
            draft._put(name, table.with_parts({UNPARTITIONED: [write_id]}))

    def write_history(
        self,
        name: str,
        df: DataFrame,
        periods: MonthFilter = None,
        period: str = MONTH,
        stamps: bool = True,
        gather: bool = True,
    ) -> None:
        """Overwrite selected partitions of a history table and leave the others untouched.

        Only ``periods`` are written, and any of them with no rows in ``df`` is emptied. If it is
        None, the periods present in ``df`` are overwritten. ``gather=False`` skips the shuffle, so
        each task writes one file per period, which suits tables as large as the loan book.
        """
        df = (self._stamped(df) if stamps else df).filter(in_months(periods, period))
        with self.transaction() as draft:
            table = draft._declared(name, df.schema, HISTORY, period)
            empty_partitions = dict.fromkeys(map(str, periods or ()), ())
            new_writes = draft._write(name, df, period, gather)
            draft._put(name, table.with_parts(empty_partitions | new_writes))

    def append(self, name: str, df: DataFrame, partition_col: str) -> DataFrame:
        """Append rows to a history table and return them, read back from storage."""
        audited_df = self._stamped(df)
        with self.transaction() as draft:
            table = draft._declared(name, audited_df.schema, HISTORY, partition_col)
            new_writes = draft._write(name, audited_df, partition_col)
            draft._put(name, table.with_rows(new_writes))
            draft.fold(name, MAX_WRITES)
        return self._read_back(name, df.schema, partition_col, new_writes)

    def amend(
        self, name: str, old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Replace the stored rows ``old_df`` with ``new_df`` and return the rows that changed.

        Only the differences are written (merge-on-read). The key must be non-null and unique
        within a period. A key missing from ``new_df`` gets a tombstone, flagged ``withdrawn``.
        """
        with self.transaction() as draft:
            table = draft._owned(name)
            key_cols, schema = [*key_cols, table.partition], draft.read(name, ()).schema
            before_df, after_df = (
                select_columns(df.to(schema), *key_cols, **{alias: "struct(*)"})
                for alias, df in (("old_row", old_df), ("new_row", new_df))
            )
            diff_df = select_columns(
                before_df.join(after_df, key_cols, "full").filter(
                    "old_row IS DISTINCT FROM new_row"
                ),
                fields="coalesce(new_row, old_row)",
                withdrawn="new_row IS NULL",
            )
            changes_df = select_columns(
                diff_df, "fields.*", "withdrawn", amendment=f"{table.amended}L"
            )
            new_writes = draft._write(name, self._stamped(changes_df), table.partition)
            if new_writes:
                draft._put(name, table.with_amendment(new_writes, key_cols))
                draft.fold(name, MAX_WRITES)
        return self._read_back(
            name, changes_df.drop("amendment").schema, table.partition, new_writes
        )

    def fold(self, name: str, max_writes: int = 1) -> None:
        """Compact the partitions of a history table that span more than ``max_writes`` writes."""
        with self.transaction() as draft:
            table = draft._table(name)
            if fragmented := [
                p for p in table.parts if table.is_scattered(p, max_writes)
            ]:
                df = table.rows(self.spark, self.path(name), fragmented)
                new_writes = draft._write(name, df, table.partition)
                draft._put(
                    name, table.with_parts(dict.fromkeys(fragmented, ()) | new_writes)
                )

    def drop_periods(self, name: str, periods: Collection) -> None:
        """Drop partitions from a history table. Their files are retained for earlier versions."""
        with self.transaction() as draft:
            if draft.has(name):
                draft._put(name, draft._owned(name).without(periods))

    def write_batch(
        self, name: str, df: DataFrame, batch_id: int, partition_col: str | None = None
    ) -> None:
        """Write one micro-batch to its own directory, overwriting any earlier attempt.

        The stream's checkpoint determines which batches are committed, so batches are written in
        place and are not versioned.
        """
        audited_df = self._stamped(df)
        schema = StructType([*audited_df.schema, StructField(BATCH, LongType())])
        with self.transaction() as draft:
            table = draft._declared(name, schema, STREAM, partition_col)
            folder = self.path(f"{name}/{BATCH}={batch_id}")
            _repartition_for_write(audited_df, partition_col).write.parquet(
                folder, "overwrite", partition_col
            )
            if not table.parts:
                draft._put(name, table.with_parts({UNPARTITIONED: [""]}))

    def export_text(
        self, name: str, lines_df: DataFrame, partition_col: str | None = None
    ) -> None:
        """Overwrite a single-column text export, preserving Spark partitioning and row order."""
        with self.transaction() as draft:
            table = draft._declared(name, lines_df.schema, EXPORT, partition_col)
            write_id = _generate_write_id()
            lines_df.write.save(
                self.path(f"{name}/{write_id}"), "text", partitionBy=partition_col
            )
            draft._put(name, table.with_parts({UNPARTITIONED: [write_id]}))

    def _manifest(self) -> Mapping[str, Any]:
        return self._published(self.edition)

    def _table(self, name: str) -> Table:
        metadata = self._manifest().get(_TABLE + name)
        if metadata is None:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        return Table(**metadata)

    def _then_and_now(self, version: int, name: str) -> tuple[Table, Table]:
        table = self._table(name)
        if table.layout != HISTORY:
            raise ValueError(f"{name} is a {table.layout}, which is read whole")
        metadata = self._published(self.as_of(version).edition).get(_TABLE + name)
        return Table(**metadata) if metadata else table.without(table.parts), table

    def _read_back(
        self, name: str, schema: StructType, partition_col: str, writes: PartitionWrites
    ) -> DataFrame:
        table = Table(
            schema.toNullable().jsonValue(), HISTORY, partition_col, self.owner, writes
        )
        return table.rows(self.spark, self.path(name), writes)

    def _partition_values(self, folder: str) -> list[str]:
        names = HadoopPath(self.spark, self.path(folder)).names()
        return [name.split("=")[1] for name in names if "=" in name]

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"TIMESTAMP_NTZ '{self.loaded_at:%Y-%m-%d %H:%M:%S.%f}' AS loaded_at",
            f"{literal(self.author)} AS loaded_by",
        )


class Draft(Store):
    """An open transaction: a pinned store version plus ``changes`` that are hidden until commit."""

    def __init__(
        self, store: Store, owner: str | None, changes: Mapping[str, Any] | None = None
    ):
        vars(self).update(vars(store.as_of()))
        self.owner = owner
        self.changes = dict(changes or {})

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield this draft, so that nested writes are committed with the enclosing transaction."""
        yield self

    def set_note(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value to commit with this draft. None deletes it."""
        self.changes[_NOTE + name] = value

    def conflicts(self, version: int | None = None) -> list[str]:
        """List this draft's keys that other commits changed, up to a version (default: latest)."""
        latest_manifest = self._published(
            self._log.last() if version is None else version
        )
        base_manifest = self._published(self.edition)
        return [
            key
            for key in self.changes
            if latest_manifest.get(key) != base_manifest.get(key)
        ]

    def publish(self) -> None:
        """Commit all changes atomically on top of any concurrent commits, or none on a conflict."""
        while self.changes:
            latest_version = self._log.last()
            if conflicting_keys := self.conflicts(latest_version):
                raise ConcurrentWriteError(
                    f"another run has changed {', '.join(conflicting_keys)}"
                )
            commit_info = {_STAMP: [datetime.now(UTC).isoformat(), self.author]}
            with suppress(ConcurrentWriteError):
                self._log.create(
                    latest_version + 1,
                    self._changed(self._published(latest_version)) | commit_info,
                )
                self._pinned, self.changes = latest_version + 1, {}

    def _manifest(self) -> Mapping[str, Any]:
        return self._changed(self._published(self.edition))

    def _changed(self, manifest: Mapping[str, Any]) -> dict[str, Any]:
        merged = {**manifest, **self.changes}
        return {key: value for key, value in merged.items() if value is not None}

    def _put(self, name: str, table: Table) -> None:
        self.changes[_TABLE + name] = asdict(table)

    def _owned(self, name: str) -> Table:
        table = self._table(name)
        if table.owner not in (None, self.owner):
            raise PermissionError(f"{name} belongs to the {table.owner} in {self.root}")
        return replace(table, owner=self.owner)

    def _declared(
        self, name: str, schema: StructType, layout: str, partition_col: str | None
    ) -> Table:
        """Get or create a table's metadata, validating ownership, layout and schema for a write."""
        schema_json = schema.toNullable().jsonValue()
        if not self.has(name):
            entries = HadoopPath(self.spark, self.path(name)).names()
            if not all(
                entry.startswith((_WRITE_DIR_PREFIX, f"{BATCH}=")) for entry in entries
            ):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not a table of this store"
                )
            return Table(schema_json, layout, partition_col, self.owner)
        table = self._owned(name)
        if (table.layout, table.partition) != (layout, partition_col):
            partition_suffix = f" by {table.partition}" if table.partition else ""
            raise ValueError(
                f"{name} is stored in another layout: a {table.layout}{partition_suffix}"
            )
        stored_schema = StructType.fromJson(table.schema)
        if layout != SNAPSHOT and stored_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{name} is stored with another schema than {schema.simpleString()}"
            )
        return replace(table, schema=schema_json)

    def _write(
        self, name: str, df: DataFrame, partition_col: str, gather: bool = True
    ) -> PartitionWrites:
        """Write rows to a new directory and map each partition written to the new write ID."""
        df = _repartition_for_write(df, partition_col) if gather else df
        write_id = _generate_write_id()
        if _SORT_COLUMN in df.columns:
            df = df.sortWithinPartitions(partition_col, _SORT_COLUMN)
        with wide_row_conf(df.sparkSession):
            folder = self.path(f"{name}/{write_id}")
            df.write.parquet(folder, partitionBy=partition_col, compression=_CODEC)
        return {
            partition: [write_id]
            for partition in self._partition_values(f"{name}/{write_id}")
        }


def _generate_write_id() -> str:
    return (
        f"{_WRITE_DIR_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )
