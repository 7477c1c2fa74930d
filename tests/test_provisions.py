"""Tests for staging, expected credit loss (ECL) and ECL movement, using hand-calculated cases."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest

from mortgage_risk.operators import ecl, staging
from mortgage_risk.portfolios import PORTFOLIOS
from tests.compare import assert_rows_equal
from tests.tables import make_df

RECOGNISED_SCHEMA = """
    portfolio STRING, pool_cut_off_date DATE, loan_identifier STRING, borrower_identifier STRING,
    balance DOUBLE, rate DOUBLE, remaining_term INT, payment_type INT, pd DOUBLE, grade INT,
    lgd_weighted DOUBLE, lifetime_pd DOUBLE, initial_lifetime_pd DOUBLE, mpd INT,
    arrears_balance DOUBLE, account_status INT, number_months_in_arrears INT,
    forbearance_flag STRING, uninsured BOOLEAN
"""
DEFAULT_TRANCHE = {
    "portfolio": "B",
    "pool_cut_off_date": date(2026, 6, 30),
    "borrower_identifier": "b",
    "balance": 100_000,
    "rate": 4,
    "remaining_term": 10,
    "pd": 1.1,
    "lgd_weighted": 20,
}


def make_tranches_df(spark, *overrides: dict):
    rows = [
        {**DEFAULT_TRANCHE, "loan_identifier": f"{i:04}", **override}
        for i, override in enumerate(overrides)
    ]
    return make_df(spark, RECOGNISED_SCHEMA, rows)


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("loan_identifier").collect()]


def test_lifetime_loss_by_repayment_type(spark):
    df = make_tranches_df(
        spark, *({"payment_type": payment_type} for payment_type in (1, 2, 6, 3))
    )
    ecl_df = ecl.with_expected_credit_loss(df.selectExpr("*", "2 AS stage"), PORTFOLIOS)
    assert column(ecl_df, "ecl") == pytest.approx(
        [1053.03, 1048.31, 1905.93, None], abs=0.005
    )


def test_lifetime_loss_equals_sum_of_term_structure(spark):
    param_grid = {
        "payment_type": (1, 2, 6, None),
        "remaining_term": (None, -2, 0, 1, 36, 45),
        "rate": (None, -100, -1.1, 0, 4),
        "balance": (-500, 100_000),
        "pd": (None, 0, 1.1, 100),
    }
    cases = [dict(zip(param_grid, values)) for values in product(*param_grid.values())]
    staged_df = make_tranches_df(spark, *cases).selectExpr("*", "2 AS stage")
    assert_rows_equal(
        ecl.with_expected_credit_loss(staged_df, PORTFOLIOS).select(
            "loan_identifier", "ecl"
        ),
        ecl.build_term_structure(staged_df)
        .groupBy("loan_identifier")
        .sum("loss")
        .collect(),
    )


@pytest.mark.parametrize(("portfolio", "pulled_loss"), [("A", None), ("B", 20_000)])
def test_default_propagates_to_other_tranches_of_borrower(
    spark, portfolio, pulled_loss
):
    overrides = [{"pd": 100}, {}, {"borrower_identifier": "other"}, {"rate": None}]
    df = make_tranches_df(
        spark, *({"portfolio": portfolio, **override} for override in overrides)
    )
    ecl_df = ecl.with_expected_credit_loss(staging.with_stages(df), PORTFOLIOS)
    assert column(ecl_df, "stage") == [3, 3, 1]
    assert column(ecl_df, "ecl") == pytest.approx([20_000, pulled_loss, 220])


def test_borrower_stage_reason_is_first_reason_of_worst_stage(spark):
    df = make_tranches_df(spark, {}, {"uninsured": True, "grade": 15}, {"grade": 15})
    staged_df = staging.with_revised_stages(df)
    assert column(staged_df, "own_reason")[:2] == ["Stage 1", "Insurance not provided"]
    assert column(staged_df, "stage_reason") == ["High Rating class"] * 3


@pytest.fixture
def half_year(spark):
    dates = [date(2025, 12, 31), date(2026, 3, 31), date(2026, 6, 30)]
    schema = """portfolio STRING, loan_identifier STRING, report_date DATE, ecl_on DOUBLE,
        onbalance_ead DOUBLE"""
    rows = [
        ("B", "t", report_date, amount)
        for report_date, amount in zip(dates, (100, 180, 60))
    ]
    return (
        make_df(spark, schema, [*rows, ("B", "sold", dates[0], 100)]),
        dates[0],
        dates[-1],
    )
