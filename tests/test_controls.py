"""Tests for each control, using hand-computed cases at and just beyond its threshold."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from mortgage_risk.operators import controls, esma
from tests.compare import assert_rows_equal
from tests.tables import make_df

JUNE, JULY = date(2026, 6, 30), date(2026, 7, 31)
EARLIER = datetime(2026, 5, 31)
LATER = datetime(2026, 6, 30)
TAPE_SCHEMA = f"{esma.TAPE_B_SCHEMA}, delivered_balance DOUBLE, loss_on_sale STRING"
ID_COLUMNS = (
    "loan_identifier",
    "loan_number",
    "borrower_identifier",
    "property_identifier",
)


@pytest.fixture
def tape(spark):
    """Return a factory for tape DataFrames whose ID columns default to the row index."""

    def build(*rows):
        default_ids = (dict.fromkeys(ID_COLUMNS, str(i)) for i in range(len(rows)))
        records = (
            {"pool_cut_off_date": JUNE, **ids, **row}
            for ids, row in zip(default_ids, rows)
        )
        return make_df(spark, TAPE_SCHEMA, records)

    return build


@pytest.fixture
def source(spark):
    """Return a factory for source-system DataFrames whose key columns default to the row index."""

    def build(table_name, *rows):
        key_columns = ("nr_lnng", "loannumber", "collateralindexnumber")
        records = (
            {**dict.fromkeys(key_columns, i), **row} for i, row in enumerate(rows)
        )
        return make_df(
            spark, table_name, ({"etl_updated": LATER, **row} for row in records)
        )

    return build


def make_collateral_fields(collateral_id, value, valuation_method=None):
    return {"collaterals": [(collateral_id, Decimal(value), valuation_method)]}


def test_valuation_reports(tape, source):
    report_codes = ["Y", None, "y", "N", "N", "WOZ Beschikking", "WOZ Beschikking"]
    rows = [{"isavailablevaluationreport": code} for code in report_codes]
    rows[4]["buildtype"] = "new"
    findings_df = controls.check_valuation_reports(
        tape(*[{}] * 7),
        source("mo_collateral", *rows),
        source("bo_loans", {"nr_lnng": 5}),
    )
    assert dict(findings_df.select("loan_identifier", "finding").collect()) == {
        "1": "invalid_code",
        "2": "invalid_code",
        "3": "no_construction_data",
        "6": "unknown_loan",
    }


def test_valuation_types(tape, source):
    loans_df = source(
        "bo_loans",
        make_collateral_fields(0, 1, "Geen"),
        make_collateral_fields(1, 1),
        make_collateral_fields(2, 1, "Model"),
    )
    findings_df = controls.check_valuation_types(tape({}, {}, {}), loans_df)
    assert_rows_equal(findings_df, [(JUNE, "2", "2", "Model", 1)])


def test_interest_only_limit_is_half_of_rounded_up_valuation(tape, source):
    bullet_loans = [(50_000, 360), (50_000.01, 360), (90_000, 30)]
    rows = [
        {"payment_type": 6, "original_balance": balance, "loan_term": term}
        for balance, term in bullet_loans
    ]
    valuation = dict.fromkeys(
        ("marketvalue", "appliedmarketvalue"), Decimal("99999.10")
    )
    findings_df = controls.check_interest_only_limit(
        tape(*rows), source("mo_collateral", *[valuation] * 3)
    )
    assert_rows_equal(
        findings_df,
        [(JUNE, grain, "1", 50_000.01, 100_000.0) for grain in ("borrower", "loan")],
    )


def test_98_percent_ltv_limits_are_inclusive(tape, source):
    base_row = {"payment_type": 6, "valuation_amount": 100_010}
    tape_df = tape(
        {**base_row, "original_balance": 98_009.80},
        {**base_row, "original_balance": 98_009.81},
    )
    assert_rows_equal(
        controls.check_bullet_loan_limit(tape_df),
        [(JUNE, "1", "1", 98_009.81, 100_010.0)],
    )

    first_valuations = [
        {**make_collateral_fields(n, 100_010), "nr_lnng": n, "etl_updated": EARLIER}
        for n in (0, 1)
    ]
    loans_df = source(
        "bo_loans",
        make_collateral_fields(0, 1),
        make_collateral_fields(1, 900_000),
        *first_valuations,
    )
    result_df = controls.check_first_valuation_limit(tape_df, loans_df).select(
        "breach", "earliest_valuation"
    )
    assert set(result_df.collect()) == {(False, None), (True, 100_010)}

    bridge_collateral = {
        "marketvalue": Decimal(100_010),
        "collateralstatus": "BridgingCollateral",
    }
    applications = [
        {"tranches": [{"creditamount": text}]} for text in ("98009,80", "98009,81")
    ]
    findings_df = controls.check_bridge_credit_limit(
        tape_df,
        source("mo_collateral", bridge_collateral, bridge_collateral),
        source("mo_applications", *applications),
    )
    assert_rows_equal(findings_df, [(JUNE, "1", "1", 98_009.81, 100_010)])


def test_consumer_share_limit_is_half_of_valuation(tape, source):
    amounts = [Decimal(text) for text in ("500.00", "500.01", "900.00")]
    loans_df = source(
        "bo_loans",
        *(
            {**make_collateral_fields(0, 1000), "bedr_cnsmptf": amount}
            for amount in amounts
        ),
    )
    purposes = [
        {"purpose": text} for text in ("Consumptive", "Consumptive", "Purchase")
    ]
    findings_df = controls.check_consumer_share_limit(
        tape({}, {}, {}), loans_df, source("mo_applications", *purposes)
    )
    assert_rows_equal(findings_df, [(JUNE, 1, 1000, amounts[1])])


def test_nationalities(spark, tape):
    person_rows = [
        (JUNE, "0", "US"),
        (JUNE, "1", "us"),
        (JUNE, "2", "ch"),
        (date(2026, 1, 1), "3", "US"),
    ]
    persons_df = make_df(
        spark, "file_date DATE, nr_pers STRING, kd_ntnltt STRING", person_rows
    )
    tape_df = tape(
        {"loan_origination_date": JUNE}, *[{"loan_origination_date": JULY}] * 3
    )
    assert_rows_equal(
        controls.check_nationalities(tape_df, persons_df, JUNE), [(JUNE, JULY, 1)]
    )


def test_foreign_collateral(tape, source):
    collateral_df = source("mo_collateral", {"country": "NL"}, {"country": "BE"}, {})
    assert_rows_equal(
        controls.check_foreign_collateral(tape({}, {}, {}), collateral_df),
        [(JUNE, "1", "BE", "1")],
    )


def test_negative_balances(tape):
    balances = [(0, 10), (-10, 0), (-0.01, -0.01)]
    tape_df = tape(
        *(
            {"current_balance": net, "delivered_balance": gross}
            for net, gross in balances
        )
    )
    findings_df = controls.check_negative_balances(tape_df).select(
        "loan_identifier", "caused_by_deposit"
    )
    assert_rows_equal(findings_df, [("1", True), ("2", False)])


def test_losses_on_sale(tape):
    cases = [("ND5", 120), ("0.00", 121), ("0.0", None), (None, 0)]
    tape_df = tape(
        *({"loss_on_sale": loss, "number_months_in_arrears": n} for loss, n in cases)
    )
    expected = [
        (JUNE, "1", "0.00", 121, False, True),
        (JUNE, "2", "0.0", None, True, False),
    ]
    assert_rows_equal(controls.check_losses_on_sale(tape_df), expected)


def test_bridge_flags(tape, source):
    tape_df = tape({"loan_term": 30}, {"loan_term": 31}, {"loan_identifier": "7101"})
    bridge_tranches_df = source(
        "bo_tranches", {"nr_lnng": 7, "nr_lnngdl": 101, "aantl_mnd_rntevst": 30}
    )
    expected = [
        (JUNE, "0", "0", 30, True, False),
        (JUNE, "7101", "2", None, False, True),
    ]
    assert_rows_equal(
        controls.check_bridge_flags(tape_df, bridge_tranches_df), expected
    )


def test_duplicate_keys(tape, source):
    findings_df = controls.find_duplicate_keys(
        tape({}, {"borrower_identifier": "0"}, {}),
        source(
            "bo_loans",
            {"collaterals": [(5, None, None)] * 2},
            make_collateral_fields(5, 1),
        ),
        source("mo_collateral", {}, {}, {"loannumber": 1}),
    )
    expected_keys = {
        "borrower_properties": "0",
        "duplicate_links": "0/5",
        "loan_collaterals": "1",
    }
    assert_rows_equal(findings_df, [(*entry, 2) for entry in expected_keys.items()])


def test_code_profile(spark):
    raw_df = make_df(
        spark,
        "etl_row BIGINT, purpose STRING",
        [(1, "1"), (1, "1"), (2, "1"), (3, None)],
    )
    profile_df = controls.profile_codes(raw_df, "t", {"purpose": "code = '1'"})
    assert_rows_equal(
        profile_df, [("t", "purpose", "1", 2, True), ("t", "purpose", None, 1, False)]
    )


def test_scorecard(tape):
    tape_df = tape({"loan_term": 3}, {"loan_term": 4}, {"pool_cut_off_date": JULY})
    scorecard_df = controls.build_scorecard(
        tape_df, [("terms", tape_df.filter("loan_term > 0"), "loan_term")]
    )
    assert_rows_equal(
        scorecard_df, [(JUNE, "terms", 7, 2, False), (JULY, "terms", 0, 1, True)]
    )
