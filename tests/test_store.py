"""Tests that stored tables can be rewritten without duplicating or losing rows."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from mortgage_risk import plans
from mortgage_risk.functions.sql import is_in
from mortgage_risk.operators.relational import build_key_filter
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.sources.files import HadoopPath
from mortgage_risk.sources.journal import RunJournal
from mortgage_risk.sources.log import ConcurrentWriteError, CommitLog
from mortgage_risk.sources.scratch import iterate, materialize, shared_folder
from mortgage_risk.sources.store import Store
from tests.compare import assert_rows_equal, plan_of
from tests.tables import make_df

TABLE_SCHEMA = "pool_cut_off_date DATE, key STRING, amount INT"
MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)


@pytest.fixture
def history(spark, store):
    store.write_history(
        "t",
        make_df(spark, TABLE_SCHEMA, [(MAY, "a", 1), (JUNE, "a", 2), (JUNE, "b", 3)]),
    )
    return store


def test_rerun_overwrites_only_target_partition(spark, history):
    history.write_history(
        "t", make_df(spark, TABLE_SCHEMA, [(MAY, "x", 0), (JUNE, "a", 9)]), [JUNE]
    )
    assert_rows_equal(history.read("t"), [(MAY, "a", 1), (JUNE, "a", 9)])


def test_partitions_absent_from_input_are_preserved(spark, history):
    history.write_history("t", make_df(spark, TABLE_SCHEMA, [(JULY, "a", 4)]))
    assert history.periods("t") == [MAY, JUNE, JULY]
    assert history.read("t").count() == 4


@pytest.mark.parametrize("rows", [[], [(MAY, "a", 1)]])
def test_target_partition_without_input_rows_is_cleared(spark, history, rows):
    history.write_history(
        "t", materialize(make_df(spark, TABLE_SCHEMA, rows)), [MAY, JUNE]
    )
    assert_rows_equal(history.read("t"), rows)


def test_failed_write_leaves_partition_unchanged(spark, history):
    df = materialize(make_df(spark, TABLE_SCHEMA, [(JUNE, "a", 1)]))
    failing_df = df.selectExpr(
        "pool_cut_off_date", "key", "int(raise_error('lost')) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        history.write_history("t", failing_df, [JUNE])
    assert history.read("t").count() == 3


def amend(store, rows: list[tuple], *keys: str):
    existing_df = store.read("t").filter(is_in("key", keys))
    return store.amend(
        "t", existing_df, make_df(store.spark, TABLE_SCHEMA, rows), ["key"]
    )


def test_amend_upserts_and_deletes_without_rewriting_files(history):
    original_files = set(history.read("t").inputFiles())
    changes_df = amend(
        history, [(MAY, "a", 1), (JUNE, "a", None), (JULY, "c", 5)], "a", "b", "c"
    )
    assert_rows_equal(
        changes_df,
        [(JUNE, "a", None, False), (JUNE, "b", 3, True), (JULY, "c", 5, False)],
    )
    assert_rows_equal(
        history.read("t"), [(MAY, "a", 1), (JUNE, "a", None), (JULY, "c", 5)]
    )
    assert original_files < set(history.read("t").inputFiles())
    assert "Join" not in plan_of(history.read("t", [MAY]))

    amend(history, [(JUNE, "b", 4)], "b", "c")
    assert_rows_equal(
        history.read("t", [JUNE, JULY]), [(JUNE, "a", None), (JUNE, "b", 4)]
    )
    version = history.edition
    assert (
        amend(history, [(JUNE, "b", 4)], "b").isEmpty() and history.edition == version
    )


def test_changes_since_any_version_rebuild_current_state_and_skip_unchanged_partitions(
    spark, history
):
    amend(history, [(JUNE, "b", 4), (JULY, "c", 5)], "b")
    amend(history, [(JUNE, "d", 6)], "b")
    history.write_history(
        "t", make_df(spark, TABLE_SCHEMA, [(JULY, "c", 5), (JULY, "e", 7)])
    )
    current_rows = history.read("t").collect()
    for version in range(history.edition + 1):
        version_rows = set(
            history.as_of(version).read("t").collect() if version else ()
        )
        removed, added = (df.collect() for df in history.changed_since(version, "t"))
        assert version_rows.issuperset(removed)
        assert_rows_equal([*version_rows.difference(removed), *added], current_rows)

    removed, added = history.changed_since(1, "t")
    assert_rows_equal(removed, [(JUNE, "b", 3)])
    assert not any(str(MAY) in file for file in removed.union(added).inputFiles())
    assert [history.rewritten_since(1, "t", month) for month in (JUNE, JULY)] == [
        False,
        True,
    ]


def test_small_key_lookup_avoids_full_partition_scan(spark, store):
    def count_scanned_rows(rows) -> int:
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    permuted_id_expr = "string(id * 7919 % 300000) AS loan_identifier"
    month_df = spark.range(300_000).selectExpr(
        f"DATE '{MAY}' AS pool_cut_off_date", permuted_id_expr
    )
    store.write_history("t", materialize(month_df), [MAY])
    keys_df = make_df(
        spark, "loan_identifier STRING", [("123456",), ("123457",), (None,)] * 2
    )
    in_list_df, joined_df = (
        build_key_filter(keys_df, "loan_identifier", n)(store.read("t")) for n in (2, 1)
    )
    for df in (in_list_df, joined_df):
        assert_rows_equal(df, [(MAY, "123456"), (MAY, "123457")])
    assert count_scanned_rows(in_list_df) < 30_000


def test_frequently_amended_partition_is_compacted(history, monkeypatch):
    monkeypatch.setattr("mortgage_risk.sources.store.MAX_WRITES", 2)
    for amount, expected_file_count in ((7, 2), (8, 1)):
        amend(history, [(JUNE, "b", amount)], "b")
        assert_rows_equal(
            history.read("t", [JUNE]), [(JUNE, "a", 2), (JUNE, "b", amount)]
        )
        assert len(history.read("t", [JUNE]).inputFiles()) == expected_file_count


def test_snapshot_survives_failed_write_and_all_versions_remain_readable(spark, store):
    store.replace("u", spark.range(2))
    original_df = store.read("u")
    with pytest.raises(Exception, match="lost"):
        store.replace(
            "u", spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert store.read("u").count() == 2
    store.replace("u", spark.range(5))
    assert (original_df.count(), store.read("u").count()) == (2, 5)

    assert plans.stored_table(spark, store.root, "u", edition=1).count() == 2
    versions_df = plans.store_editions(spark, store.root).drop("published_at")
    assert_rows_equal(versions_df, [(1, "tester", ["u"]), (2, "tester", ["u"])])
    assert_rows_equal(
        plans.superseded_folders(spark, store.root, 2), zip(store.as_of(1).folders("u"))
    )
    assert store.superseded(1) == []
    with pytest.raises(ValueError, match="no edition 3"):
        store.as_of(3)
    with pytest.raises(ValueError, match="read whole"):
        store.read("u", [MAY])


def test_write_conflict_rejects_entire_transaction(spark, history):
    concurrent_store = Store(spark, history.root)
    with pytest.raises(
        ConcurrentWriteError, match="table/t"
    ), history.transaction() as txn:
        txn.write_history("t", make_df(spark, TABLE_SCHEMA, [(MAY, "second", 0)]))
        txn.replace("u", spark.range(1))
        concurrent_store.write_history(
            "t", make_df(spark, TABLE_SCHEMA, [(MAY, "first", 0)])
        )
    assert_rows_equal(history.read("t", [MAY]), [(MAY, "first", 0)])
    assert history.tables() == ["t"]

    with history.transaction() as txn:
        txn.replace("u", spark.range(1))
        concurrent_store.replace("v", spark.range(1))
    assert history.tables() == ["t", "u", "v"]


def test_exactly_one_concurrent_writer_commits_each_log_entry(spark, tmp_path):
    def try_commit(entry_number: int, writer_id: int) -> bool:
        with suppress(ConcurrentWriteError):
            CommitLog(spark, str(tmp_path)).create(entry_number, {"writer": writer_id})
            return True
        return False

    for entry_number in range(1, 12):
        committed = run_concurrently(
            spark,
            *(partial(try_commit, entry_number, writer_id) for writer_id in range(6)),
        )
        log = CommitLog(spark, str(tmp_path))
        assert (sum(committed), log.last(), log.read(entry_number)) == (
            1,
            entry_number,
            {"writer": committed.index(True)},
        )
    assert len(list(tmp_path.iterdir())) == 11


def test_rows_include_audit_columns(history):
    audit_df = (
        history.read("t", stamps=True).select("loaded_at", "loaded_by").distinct()
    )
    assert_rows_equal(audit_df, [(history.loaded_at.replace(tzinfo=None), "tester")])


def test_history_folders_are_readable_as_plain_parquet(spark, history):
    assert spark.read.parquet(*history.folders("t", [MAY])).count() == 1
    amend(history, [(JUNE, "b", 4)], "b")
    with pytest.raises(ValueError, match="amended"):
        history.folders("t")
    folders = [
        row.folder for row in plans.table_folders(spark, history.root, "t").collect()
    ]
    amounts = [
        sorted(pq.read_table(folder)["amount"].to_pylist()) for folder in folders
    ]
    assert amounts == [[1], [2, 4]]


def test_history_table_rejects_schema_mismatch(spark, history):
    with pytest.raises(ValueError, match="another schema"):
        history.write_history(
            "t", make_df(spark, "pool_cut_off_date DATE, key INT", [(MAY, 1)])
        )


def test_history_table_rejects_snapshot_overwrite_and_partition_column_change(
    spark, history
):
    df = make_df(spark, TABLE_SCHEMA, [(JULY, "a", 4)])
    for write in (
        lambda: history.replace("t", df),
        lambda: history.replace("t", df, "pool_cut_off_date"),
        lambda: history.write_history("t", df, period="key"),
        lambda: history.append("t", df, "key"),
    ):
        with pytest.raises(
            ValueError, match="another layout: a history by pool_cut_off_date"
        ):
            write()
    assert history.read("t").count() == 3


def run(store, months, rows, stop_after=None, meanwhile=lambda: None):
    def write_snapshot(txn):
        meanwhile()
        txn.replace("u", txn.read("t", months))

    def write_history(txn):
        txn.write_history("t", make_df(store.spark, TABLE_SCHEMA, rows), months)

    RunJournal(store, "job").run(
        months, {"history": write_history, "snapshot": write_snapshot}, stop_after
    )


@pytest.mark.parametrize("written", [False, True], ids=["before", "after"])
@pytest.mark.parametrize(
    "entry", range(4), ids=["start", "history", "snapshot", "publication"]
)
def test_run_failing_at_any_stage_is_atomic_and_completes_on_retry(
    spark, store, monkeypatch, entry, written
):
    old_rows = [(MAY, "a", 1), (JUNE, "a", 2)]
    new_rows = [(JULY, "a", 9)]
    run(store, [MAY, JUNE], old_rows)
    original_create_text = HadoopPath.create_text
    entry_counter = count()

    def create_text_or_fail(path, text):
        should_fail = next(entry_counter) == entry
        if written or not should_fail:
            original_create_text(path, text)
        if should_fail:
            raise OSError("stopped")

    def assert_visible_state(published: bool):
        reader = Store(spark, store.root)
        assert_rows_equal(
            reader.read("t"), [old_rows[0], *new_rows] if published else old_rows
        )
        assert_rows_equal(reader.read("u"), new_rows if published else old_rows)
        assert (
            list(RunJournal(reader, "job").editions())
            == [MAY, JUNE, JULY][: 2 + published]
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopPath, "create_text", create_text_or_fail)
        run(store, [JUNE, JULY], new_rows)
    assert_visible_state(published=written and entry == 3)
    run(store, [JUNE, JULY], new_rows)
    assert_visible_state(published=True)
    assert_rows_equal(store.as_of(1).read("t"), old_rows)
    with pytest.raises(PermissionError, match="belongs to the job"):
        store.write_history("t", make_df(spark, TABLE_SCHEMA, [(MAY, "a", 0)]))


def test_only_one_of_two_concurrent_runs_publishes(spark, store):
    second_run = partial(
        run, Store(spark, store.root), [MAY, JUNE], [(JUNE, "second", 2)]
    )
    with pytest.raises(ConcurrentWriteError, match="another run"):
        run(
            store,
            [MAY],
            [(MAY, "first", 1)],
            meanwhile=partial(second_run, stop_after="history"),
        )
    assert store.tables() == []
    second_run()
    assert_rows_equal(store.read("t"), [(JUNE, "second", 2)])


def test_stopped_run_restarts_if_its_tables_changed(spark, store):
    run(store, [JUNE], [(JUNE, "stale", 1)], stop_after="history")
    store.write_history("t", make_df(spark, TABLE_SCHEMA, [(MAY, "a", 1)]))
    run(store, [JUNE], [(JUNE, "fresh", 2)])
    assert_rows_equal(store.read("t"), [(MAY, "a", 1), (JUNE, "fresh", 2)])


def test_unmanaged_folder_is_not_overwritten(spark, store):
    unmanaged_file = Path(store.path("notes")) / "keep.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        store.replace("notes", spark.range(1))
    assert unmanaged_file.read_text() == "keep"


def test_iterate_deletes_only_its_own_intermediate_results(spark, tmp_path):
    input_df = materialize(spark.range(3))
    iterations = iterate(input_df, lambda rows: rows.selectExpr("id * 2 AS id"))
    first_iteration_files = next(iterations).inputFiles()
    assert_rows_equal(next(iterations), [(0,), (4,), (8,)])
    assert first_iteration_files and not any(
        HadoopPath(spark, path).exists() for path in first_iteration_files
    )
    HadoopPath(spark, str(tmp_path)).discard_temporary_folder()
    assert input_df.count() == 3 and tmp_path.exists()


def make_stub_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, {}))


def test_write_without_repartition_produces_one_sorted_file_per_task(spark, store):
    month_expr = f"IF(id % 2 = 0, DATE '{MAY}', DATE '{JUNE}') AS pool_cut_off_date"
    df = spark.range(30, numPartitions=3).selectExpr(
        month_expr, "string(99 - id) AS loan_identifier"
    )
    store.write_history("t", df, gather=False)
    assert_rows_equal(store.read("t"), df.collect())
    arrow_tables = [
        pq.read_table(file)
        for file in Path(*store.folders("t", [MAY])).glob("*.parquet")
    ]
    ids_per_file = [table["loan_identifier"].to_pylist() for table in arrow_tables]
    assert len(ids_per_file) == 3 and all(ids == sorted(ids) for ids in ids_per_file)
