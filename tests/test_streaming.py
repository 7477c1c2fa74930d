"""Tests that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mortgage_risk import streaming
from mortgage_risk.streaming import monitors
from mortgage_risk.streaming.sinks import KeyedTable
from tests.awkward_book import LOAD_TIMES, MONTHS
from tests.compare import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.tables import make_arrow_table, make_df

STREAMS = {
    "stream_tape_positions": ["ecb_tape"],
    "stream_delivery_match": ["esma_loans", "esma_collateral"],
    "stream_arrears_spells": ["esma_loans"],
    "stream_collateral_history": ["mo_collateral"],
}


def write_to_inbox(inbox: Path, table: str, rows: list) -> None:
    folder = inbox / f"{table}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_duplicates_and_crash(
    spark, awkward_tables, awkward_dir, store, tmp_path, monkeypatch, name
):
    def run_stream():
        return getattr(streaming, name)(
            spark, str(tmp_path), store.root, files_per_batch=1
        )

    for table in STREAMS[name]:
        (tmp_path / f"{table}.parquet").mkdir()
    assert run_stream().isEmpty()

    write_to_inbox(tmp_path, STREAMS[name][-1], awkward_tables[STREAMS[name][-1]][::3])
    assert not run_stream().isEmpty()

    for table in STREAMS[name]:
        write_to_inbox(tmp_path, table, awkward_tables[table][::2])
        write_to_inbox(tmp_path, table, awkward_tables[table][1::2])
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            run_stream()
    assert_tables_equal(run_stream().toArrow(), run_reference_sql(name, awkward_dir))


def test_corrections_split_and_retract_alerts(spark, store, tmp_path):
    def ingest_arrears(row_offset: int, arrears_by_month: dict[int, str]):
        path_template = "inbound/book_b/esma_rrel_monthly_pool471_{:%Y_%m}.csv"
        rows = [
            {
                "etl_row": row_offset + month,
                "etl_updated": LOAD_TIMES[0],
                "etl_source_file": path_template.format(MONTHS[month]),
                "loan_identifier": "t",
                "arrears_balance": amount,
            }
            for month, amount in arrears_by_month.items()
        ]
        write_to_inbox(tmp_path, "esma_loans", rows)
        return streaming.stream_arrears_spells(spark, str(tmp_path), store.root)

    assert_rows_equal(
        ingest_arrears(100, dict.fromkeys(range(5), "5")),
        [("t", MONTHS[0], MONTHS[4], 5, 5.0, True)],
    )
    assert_rows_equal(
        ingest_arrears(200, {2: "0"}),
        [
            ("t", MONTHS[0], MONTHS[1], 2, 5.0, False),
            ("t", MONTHS[3], MONTHS[4], 2, 5.0, True),
        ],
    )
    assert_rows_equal(ingest_arrears(300, {0: "ND5", 4: "4.99"}), [])


def test_late_snapshot_splits_version_and_unchanged_snapshot_writes_nothing(
    spark, store, tmp_path
):
    def ingest_snapshot(load_index: int, market_value: int):
        write_to_inbox(
            tmp_path,
            "mo_collateral",
            [(1, 1, 1, LOAD_TIMES[load_index], Decimal(market_value))],
        )
        history_df = streaming.stream_collateral_history(
            spark, str(tmp_path), store.root
        )
        return history_df.select("version", "marketvalue", "valid_from", "valid_to")

    ingest_snapshot(0, 100)
    assert_rows_equal(ingest_snapshot(2, 100), [(1, 100, LOAD_TIMES[0], None)])
    assert store.read("collateral_history").count() == 1
    assert_rows_equal(
        ingest_snapshot(1, 120),
        [
            (1, 100, LOAD_TIMES[0], LOAD_TIMES[1]),
            (2, 120, LOAD_TIMES[1], LOAD_TIMES[2]),
            (3, 100, LOAD_TIMES[2], None),
        ],
    )


def test_single_key_batch_recomputes_only_that_key(spark, store, tmp_path, monkeypatch):
    write_to_inbox(
        tmp_path,
        "mo_collateral",
        [(loan, 1, 1, LOAD_TIMES[1], Decimal(100)) for loan in range(50)],
    )
    streaming.stream_collateral_history(spark, str(tmp_path), store.root)
    recomputed_keys = []
    original_value_versions = monitors.value_versions

    def spy_value_versions(observations_df):
        recomputed_keys.extend(row.loannumber for row in observations_df.collect())
        return original_value_versions(observations_df)

    monkeypatch.setattr(monitors, "value_versions", spy_value_versions)
    write_to_inbox(tmp_path, "mo_collateral", [(7, 1, 1, LOAD_TIMES[0], Decimal(90))])
    assert (
        streaming.stream_collateral_history(spark, str(tmp_path), store.root).count()
        == 51
    )
    assert recomputed_keys == [7, 7]
    assert (
        len(
            list(
                Path(store.root).glob("observed_values/batch_id=*/pool_cut_off_date=*")
            )
        )
        == 2
    )


def test_snapshots_contain_all_keys_and_replay_is_idempotent(spark, store):
    table = KeyedTable(store, "t", ["key"], snapshot_every=3)
    expected = {}
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        change = {batch_id % 5: batch_id}
        table.upsert(make_df(spark, "key INT, value INT", change.items()), batch_id)
        expected.update(change)
        assert_rows_equal(table.current(), expected.items())
    row_counts = dict(store.read("t").groupBy("batch_id").count().collect())
    assert row_counts == {0: 1, 1: 1, 2: 1, 3: 4, 4: 1, 5: 1, 6: 5, 7: 1}
