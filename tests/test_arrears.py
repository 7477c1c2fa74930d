"""Tests for the monthly arrears list."""

from __future__ import annotations

import random
from datetime import date

import pytest

from mortgage_risk.functions.months import in_months, month_end
from mortgage_risk.operators import arrears
from mortgage_risk.operators.exposures import MODEL_TAPE
from mortgage_risk.portfolios import PORTFOLIOS, B
from tests.compare import assert_rows_equal
from tests.tables import make_df

MONTHS = [month_end(date(2025, 1, 1), offset) for offset in range(20)]


def history(
    portfolio: str, amounts: list, tranche_id: str = "t", **overrides
) -> list[dict]:
    """Build monthly rows for one tranche from its arrears amounts; None skips a month."""
    base_row = {
        "portfolio": portfolio,
        "loan_identifier": tranche_id,
        "borrower_identifier": "b",
        "account_status": 2,
        "current_balance": 100_000,
        **overrides,
    }
    return [
        {**base_row, "pool_cut_off_date": month, "arrears_balance": amount}
        for month, amount in zip(MONTHS, amounts)
        if amount is not None
    ]


def get_monthly_values(arrears_df, column: str, num_months: int) -> list:
    values_by_month = {
        row.pool_cut_off_date: row[column] for row in arrears_df.collect()
    }
    return [values_by_month.get(month) for month in MONTHS[:num_months]]


@pytest.mark.parametrize(
    ("portfolio", "amounts", "buckets"),
    [
        ("A", [100, 200, 300, 400, 1500, 400, 0, 100], "1 2 3 >3 default >3 - 1"),
        ("B", [100, 200, 949, 950, None, 950], "1 2 3 default - 1"),
        ("A", [5, 6, 5, 4.99, 5], "- 1 2 - -"),
        ("B", [5, 6, 5, 4.99, 5], "1 2 3 - 1"),
    ],
)
def test_assigns_arrears_buckets(spark, portfolio, amounts, buckets):
    arrears_df = arrears.build_arrears_list(
        make_df(spark, MODEL_TAPE, history(portfolio, amounts)), PORTFOLIOS
    )
    assert [
        bucket or "-"
        for bucket in get_monthly_values(arrears_df, "bucket", len(amounts))
    ] == buckets.split()


def test_default_persists_despite_performing_status_while_in_arrears(spark):
    rows = history("B", [2000, 2000, 2000, 10, 5, 10])
    for row in rows[3:]:
        row["account_status"] = 1
    arrears_df = arrears.build_arrears_list(
        make_df(spark, MODEL_TAPE, rows), PORTFOLIOS
    )
    assert get_monthly_values(arrears_df, "bucket", 6) == [
        "1",
        "2",
        "default",
        "default",
        "5",
        "6",
    ]


def test_arrears_are_allocated_in_portfolio_a_and_summed_in_portfolio_b(spark):
    rows = [
        row
        for portfolio in "AB"
        for tranche_id in "tu"
        for row in history(portfolio, [1000], tranche_id)
    ]
    arrears_df = arrears.build_arrears_list(
        make_df(spark, MODEL_TAPE, rows), PORTFOLIOS
    )
    assert_rows_equal(
        arrears_df.select(
            "portfolio", "own_arrears", "total_arrears", "ratio"
        ).distinct(),
        [("A", 500.0, 1000.0, 0.5), ("B", 1000.0, 2000.0, 0.5)],
    )


@pytest.mark.parametrize("stored_months", [3, 11])
def test_incremental_build_matches_full_recompute(spark, stored_months):
    choice = random.Random(stored_months).choice
    amounts = [None, 0, 5, 5, 9, 9, *[2000] * 5]
    rows = [
        {
            **row,
            "account_status": choice([1, 2, 2, 3]),
            "borrower_identifier": choice(tranche_id * 9 + "z"),
        }
        for tranche_id in "abcdefghijklmnopqrst"
        for row in history(choice("AB"), [choice(amounts) for _ in MONTHS], tranche_id)
    ]
    tape_df = make_df(spark, MODEL_TAPE, rows)
    full_df = arrears.build_arrears_list(tape_df, PORTFOLIOS)
    is_new_month = in_months(MONTHS[stored_months:])
    state_df = full_df.filter(in_months([MONTHS[stored_months - 1]]))
    incremental_df = arrears.build_arrears_list(
        tape_df.filter(is_new_month), PORTFOLIOS, state_df
    )
    assert_rows_equal(incremental_df, full_df.filter(is_new_month).collect())


def test_probation_lasts_twelve_months_after_last_arrears(spark):
    tape_df = make_df(spark, MODEL_TAPE, history("B", [2000] * 3 + [0] * 14))
    buckets = get_monthly_values(
        arrears.build_arrears_list_with_probation(tape_df, [B]), "bucket", 17
    )
    assert buckets == ["1", "2", "default", *["probation"] * 12, None, None]


def test_new_arrears_end_probation_and_restart_streak(spark):
    tape_df = make_df(spark, MODEL_TAPE, history("B", [2000, 2000, 2000, 0, 50, 0]))
    assert get_monthly_values(
        arrears.build_arrears_list_with_probation(tape_df, [B]), "streak", 6
    ) == [1, 2, 3, 0, 1, None]
