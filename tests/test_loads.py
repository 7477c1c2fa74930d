"""Tests for the outputs that load and export jobs persist in addition to the rows they return."""

from __future__ import annotations

import json
import random
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mortgage_risk import plans
from mortgage_risk.plans.audits import DOSSIER_TABLES
from mortgage_risk.plans.loads import merge_forbearance_changes
from mortgage_risk.plans.policy import MONTHLY_CONTROLS
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.store import Store
from tests.awkward_book import LOAD_TIMES, MONTHS
from tests.compare import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.tables import make_arrow_table, make_df


def make_source_lines(files: dict[str, list[bytes]]) -> dict[str, list]:
    numbered_lines = [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]
    return {"source_lines": numbered_lines}


def read_exported_records(store, name: str) -> list[dict]:
    texts = (part.read_text() for part in Path(*store.folders(name)).glob("part-*"))
    return [
        json.loads(line, parse_float=Decimal)
        for text in texts
        for line in text.splitlines()
    ]


def test_invalid_tape_rows_are_quarantined_with_reason(spark, inputs_from, store):
    # Synthetic rows, deliberately malformed.
    fields = [
        ("31-05-2026;KVA;t;b", "t", "b"),
        ("30-05-2026", "t", "b"),
        ("31-05-2026", "ND,5", "b"),
        ("31.05.2026", "t", ""),
        ("31/05/2026", "t", "b"),
    ]
    rows = [(i, datetime(2026, 6, 5), *row) for i, row in enumerate(fields)]
    plans.ecb_tape_load(spark, inputs_from({"ecb_tape": rows * 2}), store.root)
    assert_rows_equal(
        store.read("ecb_tape_rejects").select("etl_row", "reason"),
        [
            (0, "unreadable cut-off date"),
            (1, "cut-off date is not a month-end"),
            (2, "missing loan identifier"),
            (3, "missing borrower identifier"),
        ],
    )


def test_forbearance_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, awkward_dir, store
):
    changes = list(awkward_tables["forbearance_changes"])
    random.Random(0).shuffle(changes)
    for batch in (changes[:50], changes[40:], [], changes[:50]):
        merge_forbearance_changes(make_df(spark, "forbearance_changes", batch), store)
    register = store.read("forbearance_register").toArrow()
    assert_tables_equal(
        register, run_reference_sql("forbearance_register_merge", awkward_dir)
    )


def test_single_record_update_reads_and_writes_one_bucket(
    spark, awkward_tables, inputs_from, store, tmp_path
):
    changes = awkward_tables["forbearance_changes"]
    merge_forbearance_changes(
        make_df(spark, "forbearance_changes", changes), store, buckets=8
    )
    original = next(
        row for row in changes if row["loan_identifier"] and row["pool_cut_off_date"]
    )
    update = {
        **original,
        "change_id": 10**6,
        "changed_at": datetime(2030, 1, 1),
        "reason": "edited",
    }
    batch_df = make_df(spark, "forbearance_changes", [update])
    [bucket] = batch_df.selectExpr(
        "pmod(xxhash64(pool_cut_off_date, loan_identifier), 8)"
    ).first()

    def ignore_other_buckets(_, names: list[str]) -> list[str]:
        return [
            name
            for name in names
            if "key_bucket=" in name and name != f"key_bucket={bucket}"
        ]

    pruned_store = Store(
        spark,
        shutil.copytree(store.root, tmp_path / "alone", ignore=ignore_other_buckets),
    )
    files_before = set(Path(pruned_store.root).rglob("*.parquet"))
    merge_forbearance_changes(batch_df, pruned_store)
    new_files = set(Path(pruned_store.root).rglob("*.parquet")) - files_before
    assert [file.parent.name for file in (*files_before, *new_files)] == [
        f"key_bucket={bucket}"
    ] * 4

    shutil.copytree(store.root, pruned_store.root, dirs_exist_ok=True)
    full_input_dir = inputs_from({"forbearance_changes": [*changes, update]})
    register = pruned_store.read("forbearance_register").toArrow()
    assert_tables_equal(
        register, run_reference_sql("forbearance_register_merge", full_input_dir)
    )


def test_growing_register_doubles_bucket_count_without_losing_changes(
    spark, awkward_tables, awkward_dir, store
):
    changes = awkward_tables["forbearance_changes"]
    log_table = "forbearance_change_log"
    bucket_limit = 5
    batches = {"first": changes[::4], "second": changes, "third": changes}
    row_counts, bucket_counts = [], []
    for author, batch in batches.items():
        batch_df = make_df(spark, "forbearance_changes", batch)
        author_store = Store(spark, store.root, author)
        merge_forbearance_changes(
            batch_df, author_store, buckets=1, bucket_changes=bucket_limit
        )
        row_counts.append(store.read(log_table).count())
        bucket_counts.append(store.note(log_table))
        assert (
            bucket_counts[-1] * bucket_limit / 2
            < row_counts[-1]
            <= bucket_counts[-1] * bucket_limit
        )
        assert store.parts(log_table) == store.parts("forbearance_register")

    assert 1 < bucket_counts[0] < bucket_counts[1] == bucket_counts[2]
    author_counts_df = store.read(log_table, stamps=True).groupBy("loaded_by").count()
    assert_rows_equal(
        author_counts_df,
        [("first", row_counts[0]), ("second", row_counts[1] - row_counts[0])],
    )
    assert store.as_of(1).read(log_table).count() == row_counts[0]
    register = store.read("forbearance_register").toArrow()
    assert_tables_equal(
        register, run_reference_sql("forbearance_register_merge", awkward_dir)
    )


@pytest.fixture(scope="module")
def extract_dir(inputs_from):
    # Synthetic extracts, some deliberately malformed.
    files = {
        "a/people_20260831.csv": [b"id;name", "1;Zoë".encode(), b"2;x;extra", b""],
        "b/people_20260930.csv": [b"name;id;ID;a.b", "Née; 3 ;4".encode("latin-1")],
        "b/../odd name.csv": [b"n", *(str(i).encode() for i in range(12))],
        "b/blank_20260930.csv": [b""],
    }
    return inputs_from(make_source_lines(files))


def test_each_extract_loads_into_one_table_aligned_by_header(spark, extract_dir, store):
    plans.source_file_load(spark, extract_dir, store.root)
    stored_df = plans.stored_extract(spark, store.root, "people")
    people_df = stored_df.drop("file_path", "line_no", "file_date")
    assert people_df.columns == ["id", "name", "ID_3", "a.b"]
    assert_rows_equal(people_df, [("1", "Zoë", None, None), ("3", "Née", "4", None)])
    extracts_path = Path(*store.folders("extracts"))
    assert len(list(extracts_path.glob("table_name=extract_odd_name_csv-*"))) == 1
    assert_rows_equal(
        store.read("source_file_problems").select("line_no", "problem"),
        [(3, "more fields than the header"), (None, "no header line")],
    )


def test_job_count_does_not_grow_with_number_of_irregularly_named_files(
    spark, inputs_from, store
):
    def count_load_jobs(num_files: int) -> int:
        files = {f"in/note {i}.txt": [b"n", b"%d" % i] for i in range(num_files)}
        sc = spark.sparkContext
        job_group = f"load of {num_files}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        plans.source_file_load(spark, inputs_from(make_source_lines(files)), store.root)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Allow some slack: adaptive query execution may add or skip a broadcast job.
    assert count_load_jobs(3) + 2 >= count_load_jobs(2000) > 0
    loaded_rows = pq.read_table(*store.folders("extracts"), columns=["cells"])[
        "cells"
    ].to_pylist()
    assert sorted(int(dict(cells)["n"]) for cells in loaded_rows) == list(range(2000))


def test_catalog_contains_samples_and_errors(spark, extract_dir, store):
    plans.source_file_catalog(spark, extract_dir, store.root)
    entries = {
        entry["file_path"]: entry
        for entry in read_exported_records(store, "source_file_catalog")
    }
    assert entries["b/../odd name.csv"]["sample"] == [[str(i)] for i in range(10)]
    assert entries["b/blank_20260930.csv"]["error"] == "no header line"


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    lines = [b"n;name", b"", *(f"{i};Zoë".encode("latin-1") for i in range(1000))]
    path = tmp_path / "first batch" / "a+b_20260930.csv"
    path.parent.mkdir()
    path.write_bytes(b"\r\n".join(lines))
    rows = plans.read_source_lines(session, str(tmp_path)).orderBy("line_no").collect()
    assert [(row.line_no, bytes(row.raw_line)) for row in rows] == list(
        enumerate(lines, start=1)
    )
    assert rows[0].file_path.endswith("/first batch/a+b_20260930.csv")


def test_dossier_round_trips_source_records(spark, awkward_tables, awkward_dir, store):
    def to_canonical_json(record: dict) -> str:
        def serialize_value(value) -> str:
            if isinstance(value, datetime):
                return value.isoformat(timespec="microseconds")
            return str(value)

        return json.dumps(record, sort_keys=True, default=serialize_value)

    sections = plans.loan_dossier(spark, awkward_dir, store.root).collect()
    documents = {
        entry.pop("loannumber"): entry
        for entry in read_exported_records(store, "loan_dossier")
    }
    requested_loans = {
        dict(record["field"]).get("loannumber")
        for record in run_reference_sql("extract_records", awkward_dir).to_pylist()
        if record["base_name"] == "audit_request"
    }
    assert set(documents) == requested_loans - {None}
    assert len(sections) == len(documents) * len(DOSSIER_TABLES)
    assert {section.record_count > 0 for section in sections} == {True, False}
    for loan, table, record_count, records_json in sections:
        expected = {
            to_canonical_json(row)
            for row in make_arrow_table(table, awkward_tables[table]).to_pylist()
            if str(row[DOSSIER_TABLES[table]]) == loan
            and row["etl_updated"] == LOAD_TIMES[0]
        }
        assert sorted(map(to_canonical_json, documents[loan][table])) == sorted(
            expected
        )
        assert json.loads(records_json, parse_float=Decimal) == documents[loan][table]
        assert record_count == len(expected)


def test_skewed_loan_export_is_split_across_tasks(spark, inputs_from, store):
    rng = random.Random(0)
    collateral_rows = [
        {
            "loannumber": loan,
            "etl_updated": LOAD_TIMES[0],
            "buildtype": rng.randbytes(500).hex(),
        }
        for loan in (*[7] * 3000, 8, 8, 9)
    ]
    request = make_source_lines(
        {"in/audit_request_20260731.csv": [b"loannumber", b"7", b"8", b"unknown"]}
    )
    data_dir = inputs_from({"mo_collateral": collateral_rows, **request})
    plans.export_loan_dossiers(spark, data_dir, store.root, line_bytes=100_000)

    files = sorted(
        Path(*store.folders("large_loan_dossier")).glob("loannumber=7/part-*")
    )
    large_doc = json.loads("".join(file.read_text() for file in files))
    assert (
        max(file.stat().st_size for file in files)
        < sum(f.stat().st_size for f in files) / 3
    )
    documents = {
        doc.pop("loannumber"): doc
        for doc in [large_doc, *read_exported_records(store, "loan_dossier")]
    }
    assert list(documents.pop("unknown").values()) == [[]] * 4 and set(documents) == {
        "7",
        "8",
    }
    for loan, document in documents.items():
        expected = [
            row["buildtype"]
            for row in collateral_rows
            if row["loannumber"] == int(loan)
        ]
        assert sorted(
            row["buildtype"] for row in document.pop("mo_collateral")
        ) == sorted(expected)
        assert document == {"bo_loans": [], "bo_tranches": [], "mo_applications": []}


def test_controls_run_on_selected_months_and_clear_resolved_findings(
    spark, awkward_tables, awkward_dir, inputs_from, store
):
    scorecard = plans.policy_control_run(spark, awkward_dir, store.root, MONTHS[-1:])
    reference_rows = run_reference_sql("policy_control_run", awkward_dir).to_pylist()
    assert_rows_equal(
        scorecard,
        [r.values() for r in reference_rows if r["pool_cut_off_date"] == MONTHS[-1]],
    )
    assert all(set(store.periods(name)) <= {MONTHS[-1]} for name in MONTHLY_CONTROLS)
    assert not store.read("collateral_country_control").isEmpty()
    assert_rows_equal(
        store.read("first_valuation_control").select("breach").distinct(), [(True,)]
    )

    corrected_rows = [
        {**row, "country": "NL"} for row in awkward_tables["mo_collateral"]
    ]
    corrected_dir = inputs_from({**awkward_tables, "mo_collateral": corrected_rows})
    plans.policy_control_run(spark, corrected_dir, store.root)
    assert store.read("collateral_country_control").isEmpty()


def test_reloading_non_contiguous_months_uses_stored_months_for_lookback(
    spark, awkward_dir, store
):
    plans.esma_tape_load(spark, awkward_dir, store.root)
    reloaded_df = plans.esma_tape_load(
        spark, awkward_dir, store.root, [MONTHS[3], MONTHS[8], MONTHS[9]]
    )
    assert_tables_equal(
        reloaded_df.toArrow(), run_reference_sql("esma_tape_load", awkward_dir)
    )


def test_macro_archive_keeps_all_countries_without_duplicates_after_rerun(
    spark, sample_dir, store
):
    plans.macro_input_load(spark, sample_dir, store.root)
    plans.macro_input_load(spark, sample_dir, store.root, MONTHS[-1:])
    source_df = InputReader(spark, sample_dir).table("macro_scenarios").distinct()
    archive_df = store.read("macro_archive")
    assert (
        archive_df.count() == source_df.count()
        and source_df.subtract(archive_df).isEmpty()
    )


def test_loan_tape_export_writes_matching_totals(spark, awkward_dir, store):
    tape_df = plans.loan_tape_export(spark, awkward_dir, store.root, MONTHS[-2:-1])
    totals_df = store.read("loan_tape_totals")
    assert store.periods("loan_tape") == MONTHS[-1:]
    assert_rows_equal(
        totals_df,
        tape_df.groupBy("report_date", "portfolio").sum("ead", "ecl").collect(),
    )


def test_applications_report_skips_month_with_missing_collateral(
    spark, awkward_tables, inputs_from
):
    latest_month = f"{MONTHS[-1]:%Y_%m}"
    earlier_rows = [
        r
        for r in awkward_tables["esma_collateral"]
        if latest_month not in r["etl_source_file"]
    ]
    data_dir = inputs_from({**awkward_tables, "esma_collateral": earlier_rows})
    report = plans.new_applications_report(spark, data_dir).toArrow()
    assert report["booked_balance"].null_count < report.num_rows
    assert_tables_equal(report, run_reference_sql("new_applications_report", data_dir))
