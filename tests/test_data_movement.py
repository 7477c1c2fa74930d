"""Tests for the jobs' shuffle behaviour, column pruning and storage compression."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from mortgage_risk import plans
from mortgage_risk.operators import esma, exposures, reports, tie_out
from mortgage_risk.plans.book import ModelRun
from mortgage_risk.plans.deliveries import read_joined_deliveries_b, tape_a, tape_b
from mortgage_risk.plans.parallel import materialize_concurrently
from mortgage_risk.sources.inputs import InputReader
from tests.compare import assert_rows_equal, assert_tables_equal, plan_of


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_model_shuffles_once_before_adding_derived_columns(unbroadcast, awkward_dir):
    plan = plan_of(ModelRun.at(unbroadcast, awkward_dir).compared, "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    wide_inputs = [
        columns for columns in exchange_inputs if "original_loan_to_value" in columns
    ]
    assert len(wide_inputs) == 1 and "annual_ff" not in wide_inputs[0]


def test_borrower_totals_are_correct_when_tranche_changes_borrower(unbroadcast):
    tranches_df = unbroadcast.range(48).selectExpr(
        "string(id % 8) AS loan_identifier",
        "IF(id < 24, 'A', 'B') AS portfolio",
        "last_day(make_date(2026, 1 + int(id / 8) % 3, 1)) AS pool_cut_off_date",
        "string(id % 3) AS borrower_identifier",
        "id % 5 = 0 AS bridge",
        *(
            f"sqrt(id) AS {name}"
            for name in (
                "balance",
                "current_valuation_amount",
                "redemption",
                "interest",
            )
        ),
        "1D AS payment_due",
    )
    holdings_df = tranches_df.select(
        "loan_identifier", "borrower_identifier"
    ).distinct()
    result_df = exposures.with_borrower_totals(tranches_df, holdings=holdings_df)
    assert_rows_equal(result_df, exposures.with_borrower_totals(tranches_df).collect())


def get_compression_codecs(df) -> set[str]:
    footers = (pq.read_metadata(path.removeprefix("file:")) for path in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_stored_tables_are_compressed_with_zstd(spark, store):
    df = spark.range(9).selectExpr("id", "DATE '2026-01-31' AS pool_cut_off_date")
    store.write_history("history", df)
    store.replace("snapshot", df)
    assert (
        get_compression_codecs(store.read("history"))
        == get_compression_codecs(store.read("snapshot"))
        == {"ZSTD"}
    )


def test_tie_out_uses_hash_aggregation_and_compacts_all_but_findings(unbroadcast):
    def make_layer(ids_expr: str):
        return unbroadcast.range(1).selectExpr(
            f"explode({ids_expr}) AS loan_identifier",
            "'A' AS portfolio",
            "DATE '2026-01-31' AS pool_cut_off_date",
            "2D AS balance",
        )

    tape_df = make_layer("sequence(1, 100)")
    layers = {
        "tape": tape_df,
        "risk": make_layer("sequence(3, 101)"),
        "ecl": make_layer("sequence(3, 101)"),
    }
    exclusions_df = tape_df.selectExpr(
        "*", "IF(loan_identifier = 1, 'repaid', NULL) AS left_out"
    )
    steps_df = tie_out.build_tranche_steps(layers, {"tape": exclusions_df})
    assert not re.search(r"SortAggregate.*balance", plan_of(steps_df))
    compacted_df = tie_out.compact_steps(steps_df)
    assert compacted_df.count() == 6
    assert_rows_equal(
        tie_out.summarise_layers(compacted_df),
        tie_out.summarise_layers(steps_df).collect(),
    )
    findings_df = tie_out.get_findings(compacted_df).select(
        "loan_identifier", "reason", "is_break"
    )
    assert_rows_equal(
        findings_df, [(1, "repaid", False), (2, "lost", True), (101, "added", True)]
    )


@pytest.fixture(scope="module")
def booked(unbroadcast):
    return unbroadcast.range(12, numPartitions=3).selectExpr(
        "string(id) AS loan_identifier",
        "string(id % 5) AS borrower_identifier",
        "IF(id < 12, 'B', 'A') AS portfolio",
        "IF(id < 12, DATE '2026-01-31', NULL) AS pool_cut_off_date",
        "date_add(pool_cut_off_date, 28) AS report_date",
        "1 AS stage",
        *(
            f"double(id) AS {name}"
            for name in ("ead", "onbalance_ead", "offbalance_ead", "ecl", "ecl_on")
        ),
    )


def test_materialized_layers_are_compressed_with_zstd(booked):
    assert get_compression_codecs(*materialize_concurrently(booked)) == {"ZSTD"}


@pytest.mark.parametrize("tape", [tape_a, tape_b])
@pytest.mark.parametrize("field", ["primary_income", "valuation_amount"])
def test_tape_columns_are_cast_before_shuffle(unbroadcast, awkward_dir, tape, field):
    plan = plan_of(tape(InputReader(unbroadcast, awkward_dir)).select(field))
    assert plan.index("Exchange hashpartitioning") < plan.index(f"RLIKE({field}")


def test_casting_before_join_matches_casting_after_join(spark, awkward_dir):
    inputs = InputReader(spark, awkward_dir)
    cast_after_join_df = esma.convert_b(
        read_joined_deliveries_b(inputs), inputs.parameters
    )
    assert_tables_equal(tape_b(inputs).toArrow(), cast_after_join_df.toArrow())


def test_close_totals_do_not_shuffle_sums_by_borrower(booked):
    plan = plan_of(reports.compute_close_totals(booked))
    borrower_aggregates = re.findall(
        r"HashAggregate\(keys=.*borrower_identifier#\d+\].*", plan
    )
    assert borrower_aggregates and not any(
        "sum(" in aggregate for aggregate in borrower_aggregates
    )


class ModelRowsReached(Exception):
    """Raised to stop a job before it materializes the model output; ``args`` holds the columns."""


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (plans.expected_credit_loss, "borrower_balance"),
        (plans.key_risk_indicators, "borrower_balance"),
        (plans.insurance_stage_impact, "borrower_balance"),
        (plans.ecl_movement, "borrower_balance"),
        (plans.ifrs9_staging, "lgd_weighted"),
        (plans.provision_drivers, "borrower_balance"),
    ],
)
def test_job_prunes_unused_model_columns_before_materializing(
    spark, awkward_dir, monkeypatch, job, unread
):
    def fake_materialize(df, **_):
        if "lifetime_pd" in df.columns:
            raise ModelRowsReached(*df.columns)
        return df

    monkeypatch.setattr("mortgage_risk.plans.book.materialize", fake_materialize)
    with pytest.raises(ModelRowsReached) as exc_info:
        job(spark, awkward_dir)
    assert unread not in exc_info.value.args
