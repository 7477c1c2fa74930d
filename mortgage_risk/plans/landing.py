"""Ingest delivered files and tape rows into the input tables that the load jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import DEADLINE_DAYS
from mortgage_risk.operators import arrivals, extracts
from mortgage_risk.operators.relational import (
    conform_to_schema,
    join_lookup,
    select_columns,
    aggregate_by,
    first_row_per_key,
    union_all,
)
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.sources.files import HadoopPath
from mortgage_risk.sources.landing import (
    DELIVERY,
    MANIFEST,
    RAW_TAPES,
    landing_table_name,
)
from mortgage_risk.sources.schemas import SCHEMAS
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Store, collect_distinct_values


def land_batch(landing_store: Store, batch: Mapping[str, DataFrame]) -> None:
    """Append a batch of raw rows, keyed by tape name, to the landing tables.

    Rows are stored unchanged and partitioned by portfolio and month, however late they arrive.
    Rows without a parseable month go to a separate partition. Rows are deduplicated on
    ``etl_row``, so batches may overlap, be replayed or arrive out of order. Deduplication reads
    only that column, and only from the partitions the batch touches. The rows and the manifest of
    row counts are committed atomically.
    """
    if unknown_tapes := set(batch).difference(RAW_TAPES):
        raise ValueError(
            f"{', '.join(sorted(unknown_tapes))}: the tapes are {', '.join(RAW_TAPES)}"
        )

    def append_new_rows(draft: Store, tape_name: str) -> DataFrame:
        raw_df = conform_to_schema(
            batch.get(tape_name, draft.spark.range(0)),
            SCHEMAS[tape_name],
            fill=tape_name not in batch,
        )
        keyed_df = arrivals.with_delivery(raw_df, tape_name)
        new_df = first_row_per_key(keyed_df, ["etl_row"], "etl_updated")
        if draft.parts(landing_table_name(tape_name)):
            existing_df = draft.read(
                landing_table_name(tape_name),
                collect_distinct_values(keyed_df, DELIVERY),
            )
            new_df = new_df.join(existing_df, "etl_row", "left_anti")
        appended_df = draft.append(
            landing_table_name(tape_name),
            new_df.select(*raw_df.columns, DELIVERY),
            DELIVERY,
        )
        return arrivals.manifest(
            arrivals.with_delivery(appended_df, tape_name), tape_name, DEADLINE_DAYS
        )

    with landing_store.transaction() as draft:
        new_manifests = run_concurrently(
            draft.spark,
            *(partial(append_new_rows, draft, tape_name) for tape_name in RAW_TAPES),
        )
        existing_manifests = [draft.read(MANIFEST)] if draft.has(MANIFEST) else []
        draft.replace(
            MANIFEST,
            arrivals.combined(union_all([*new_manifests, *existing_manifests])),
        )


def tape_delivery_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Ingest a folder's raw tapes by portfolio and month, and return the manifest of all deliveries.

    The folder is treated as one batch and need not contain all three tapes. If the tapes are
    landed alongside the other input tables, jobs reading that folder scan only the partitions for
    their own months.
    """
    landing_store = Store(spark, landing_dir)
    paths = {tape_name: f"{data_dir}/{tape_name}.parquet" for tape_name in RAW_TAPES}
    batch = {
        tape_name: spark.read.schema(SCHEMAS[tape_name]).parquet(path)
        for tape_name, path in paths.items()
        if HadoopPath(spark, path).exists()
    }
    if not batch:
        raise FileNotFoundError(f"{data_dir} holds no tape")
    land_batch(landing_store, batch)
    return landing_store.read(MANIFEST).drop(DELIVERY)


def read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files under a folder as the ``source_lines`` table, without decoding them.

    Large files are split into blocks and read in parallel. Each line number is the line's position
    within its block plus the line count of the file's preceding blocks.
    """
    text_df = spark.read.text(
        data_dir, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines = materialize(
        select_columns(
            text_df,
            file_path="url_decode(replace(_metadata.file_path, '+', '%2B'))",
            block="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            raw_line="binary(value)",
        )
    )
    block_key = ("file_path", "block")
    offsets = select_columns(
        aggregate_by(lines, block_key, size="count(*)", first_place="min(place)"),
        *block_key,
        shift="sum(size) OVER (PARTITION BY file_path ORDER BY block) - size - first_place + 1",
    )
    numbered_lines = join_lookup(lines, offsets, block_key).selectExpr(
        "*", "place + shift AS line_no"
    )
    return conform_to_schema(numbered_lines, SCHEMAS["source_lines"])


def read_insurance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a workbook exported as one CSV file per sheet into the ``insurance_sheets`` table."""
    return extracts.build_sheet_rows(read_source_lines(spark, data_dir))
