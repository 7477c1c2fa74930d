"""Tests for batch ingestion of the raw tapes and the monthly close triggered by their arrival."""

from __future__ import annotations

import random
import shutil
from datetime import date, datetime

import pytest

from mortgage_risk import plans, streaming
from mortgage_risk.functions.months import month_end
from mortgage_risk.plans.landing import land_batch
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.landing import RAW_TAPES
from mortgage_risk.sources.store import Draft
from tests.closes import list_data_files
from tests.compare import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.tables import make_arrow_table, make_df


def test_landing_handles_overlapping_duplicate_and_out_of_order_batches(
    spark, awkward_tables, awkward_dir, store
):
    for seed, tapes in ((0, RAW_TAPES[:1]), (1, RAW_TAPES), (1, RAW_TAPES[1:])):
        samples = {
            tape: random.Random(seed).sample(awkward_tables[tape], 500)
            for tape in tapes
        }
        land_batch(
            store, {tape: make_df(spark, tape, rows) for tape, rows in samples.items()}
        )
    manifest = plans.tape_delivery_landing(spark, awkward_dir, store.root)
    assert_tables_equal(
        manifest.toArrow(), run_reference_sql("tape_delivery_landing", awkward_dir)
    )
    for tape in RAW_TAPES:
        unique_rows = {row["etl_row"]: row for row in awkward_tables[tape]}.values()
        assert_tables_equal(
            InputReader(spark, store.root).table(tape).toArrow(),
            make_arrow_table(tape, unique_rows),
        )


def test_late_rows_land_in_month_partition_and_invalid_dates_in_undated(spark, store):
    # Synthetic rows, some deliberately malformed.
    first_batch = [
        (1, datetime(2026, 6, 14, 23), "31-05-2026"),
        (2, datetime(2026, 7, 2), "30.06.2026"),
    ]
    second_batch = [(3, datetime(2026, 6, 15), "31/05/2026")]
    second_batch += [
        (n, datetime(2026, 9, 1), raw_date)
        for n, raw_date in ((4, "30-05-2026"), (5, None))
    ]
    land_batch(store, {"ecb_tape": make_df(spark, "ecb_tape", first_batch)})
    files_before = list_data_files(store, "landed_*")
    land_batch(store, {"ecb_tape": make_df(spark, "ecb_tape", second_batch)})

    new_files = list_data_files(store, "landed_*") - files_before
    assert {file.parent.name for file in new_files} == {
        "delivery=A_2026_05",
        "delivery=undated",
    }
    assert_rows_equal(
        store.read("delivery_manifest").select(
            "pool_cut_off_date", "row_count", "late_rows"
        ),
        [(date(2026, 5, 31), 2, 1), (date(2026, 6, 30), 1, 0), (None, 2, 0)],
    )
    with pytest.raises(ValueError, match="bo_loans: the tapes are"):
        land_batch(store, {"bo_loans": spark.range(1)})


def test_streams_read_only_committed_batches(
    spark, awkward_tables, awkward_dir, store, tmp_path, monkeypatch
):
    def land_tables(tables: dict[str, list]) -> None:
        land_batch(
            store, {tape: make_df(spark, tape, rows) for tape, rows in tables.items()}
        )

    def run_stream(name: str):
        return getattr(streaming, name)(spark, store.root, str(tmp_path / name))

    def fail_publish(draft: Draft) -> None:
        raise OSError("storage is down")

    land_tables({"esma_loans": awkward_tables["esma_loans"][::3]})
    matches = run_stream("stream_delivery_match").collect()
    assert matches and all(row.loan_only and not row.matched for row in matches)

    uncommitted_rows = [
        {**row, "etl_row": 10**7 + i, "loan_identifier": f"stray-{i}"}
        for i, row in enumerate(awkward_tables["ecb_tape"][:50])
    ]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Draft, "publish", fail_publish)
        land_tables({"ecb_tape": uncommitted_rows})
    land_tables({tape: awkward_tables[tape] for tape in RAW_TAPES})
    for name in (
        "stream_tape_positions",
        "stream_delivery_match",
        "stream_arrears_spells",
    ):
        assert_tables_equal(
            run_stream(name).toArrow(), run_reference_sql(name, awkward_dir)
        )

    store.fold("landed_esma_loans")
    name = "stream_delivery_match"
    assert_tables_equal(
        run_stream(name).toArrow(), run_reference_sql(name, awkward_dir)
    )
