"""Hand-calculated tests for reports, audit analyses and macro inputs, with synthetic parameters."""

from __future__ import annotations

import math
from datetime import date

import pytest

from mortgage_risk.functions.months import month_end
from mortgage_risk.operators import audit, esma, macro, reports
from mortgage_risk.operators.arrears import ARREARS_LIST_SCHEMA
from mortgage_risk.portfolios import PORTFOLIOS
from mortgage_risk.sources.parameters import ParameterEntry, ModelParameters
from tests.compare import assert_rows_equal
from tests.tables import make_df

MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)
PARAMETER_VALUES = {
    "portfolio": {"required_equity": 0.1},
    "pd_factor": {"constant": 0.5, "d_ur": 1.0, "d_ir": -2.0},
    "collateral_index": {"constant": 0.0, "d_hpi": 1.0, "d_gdp": 0.1},
}
PARAMETERS = ModelParameters(
    ParameterEntry(name, key, "", value, None)
    for name, values in PARAMETER_VALUES.items()
    for key, value in values.items()
)


@pytest.fixture(scope="module")
def book(spark):
    """Return three tranches for two borrowers, with both the model and the feed columns."""
    return spark.sql("""
        SELECT *, 'B' portfolio, DATE '2026-06-30' report_date, report_date pool_cut_off_date,
            balance onbalance_ead, undrawn offbalance_ead, balance + undrawn ead, ecl ecl_on,
            balance / 2 rwa, ecl one_year_loss, 2D dscr, 10D lgd, 4.28D current_interest_rate,
            DATE '2031-01-01' interest_revision_date_1
        FROM VALUES
            ('t', 'x', 'NHG', FALSE, 1, 6000D, 1000D, 6D, 95D, 9000D, 3000D, 1D),
            ('u', 'x', 'Non-NHG', TRUE, 2, 3000D, 0D, 24D, 80D, 9000D, 3000D, 4D),
            ('v', 'y', 'Non-NHG', FALSE, 3, 1000D, 0D, 80D, 100D, 1000D, 0D, 100D)
        AS tranches(loan_identifier, borrower_identifier, segment, bridge, stage, balance, undrawn,
            ecl, current_loan_to_value, borrower_balance, income, pd)""")


def make_arrears_list(spark, *entries):
    """Build an arrears list from (month, tranche, borrower, bucket), each 10 overdue on 1000."""
    rows = [
        ("B", month, tranche, borrower, "NHG", bucket, 2, 1, month, 10, 10, 1, 1000)
        for month, tranche, borrower, bucket in entries
    ]
    return make_df(spark, ARREARS_LIST_SCHEMA, rows)


def test_feed_reports(book):
    indicators = (
        11_000.0,
        110.0,
        1000.0,
        7000.0,
        1000.0,
        1.0,
        100 / 11,
        700 / 11,
        100 / 11,
    )
    assert_rows_equal(reports.key_risk_indicators(book), [(JUNE, *indicators)])
    assert_rows_equal(reports.volume_development(book), [("B", JUNE, 11.0, 3.0, 1.0)])
    assert_rows_equal(reports.loan_to_income(book), [(JUNE, "B", 30 / 11, 3.0)])
    assert_rows_equal(reports.ecl_coverage(book), [(JUNE, 10_000.0, 110.0, 1.1)])
    assert_rows_equal(
        reports.exposure_by_risk_class(book).select(
            "risk_class", "description", "exposure_k"
        ),
        [(0, "NHG", 7.0), (4, "ltv<90", 3.0), (6, "ltv>=100", 1.0)],
    )


def test_totals_by_stage(book):
    stages_df = reports.ecl_by_stage(book).filter("portfolio = 'all'")
    assert_rows_equal(
        stages_df.select("stage_group", "tranches", "coverage_pct"),
        [
            ("1", 1, 0.1),
            ("2", 1, 0.8),
            ("3", 1, 8.0),
            ("1&2", 2, 1 / 3),
            ("total", 3, 1.1),
        ],
    )
    stage_1_df = book.filter("stage = 1").selectExpr("*", "'why' AS stage_reason")
    totals = (JUNE, "B", 1, 1, 1, 0, 6000.0, 1000.0, 6.0, 6 / 70)
    assert_rows_equal(reports.compute_close_totals(stage_1_df), [totals])
    assert_rows_equal(
        reports.summarise_stage_reasons(stage_1_df),
        [(JUNE, "B", 1, "why", 1, 7000.0, 6.0)],
    )


def test_quarterly_summary_includes_portfolio_stats(spark, book):
    stats_df = reports.portfolio_stats(book, PARAMETERS, PORTFOLIOS)
    returns_df = reports.portfolio_returns(stats_df, PARAMETERS, PORTFOLIOS).filter(
        "segment = 'total'"
    )
    assert_rows_equal(
        returns_df, [("B", JUNE, "total", 10_000.0, 80.0, 4.0, 1.1, 500.0, 58.0)]
    )

    defaults_df = make_arrears_list(
        spark, (JUNE, "v", "y", "default"), (JUNE, "repaid", "z", "default")
    )
    arrears_df = reports.arrears_stats(defaults_df, book)
    metrics = (2, 2000.0, 20.0, 50.0, 5.0)
    assert_rows_equal(
        arrears_df,
        [("B", JUNE, "default", segment, *metrics) for segment in ("NHG", "total")],
    )

    sections = (
        reports.volume_development,
        reports.ecl_by_stage,
        reports.loan_to_income,
    )
    summary_df = reports.build_quarterly_summary(
        *(section(book) for section in sections), stats_df, arrears_df
    )
    volumes = (11.0, 3.0, 1.0, 1.0, 0.11)
    assert_rows_equal(
        summary_df, [(JUNE, "B", *volumes, 30 / 11, 2, 91.0, 2.0, 10.0, 80.0, 2)]
    )


def test_largest_borrowers_and_percentiles(book):
    assert_rows_equal(
        reports.largest_borrowers(book, 1), [("B", JUNE, 1, "x", 2, 9000.0, 90.0)]
    )
    percentiles_df = reports.compute_ltv_percentiles(
        book.filter("segment = 'Non-NHG'"), (50, 99), 1000
    )
    assert_rows_equal(
        percentiles_df.select("percentile", "ltv"), [(50, 80.0), (99, 100.0)]
    )


def test_management_stage_escalates_at_sixty_days_past_due(spark):
    schema = """stage INT, dpd INT, payment_type INT, ff DOUBLE, balance DOUBLE, undrawn DOUBLE,
        annual_ff DOUBLE, pd_ttc DOUBLE, pd_pit DOUBLE"""
    df = make_df(spark, schema, [(2, 59, 6, 5, 9, 1), (2, 60), (1, 90), (3, 0)])
    tape_rows = reports.with_loan_tape_fields(df).collect()
    expected_stages = ["ordinary", "intensified mgmnt", "ordinary", "problem loan"]
    assert [row.management_stage for row in tape_rows] == expected_stages
    assert (tape_rows[0].repayment_type, tape_rows[0].ff, tape_rows[0].commitment) == (
        "bullet",
        0.05,
        10,
    )


def test_purchase_summary(spark):
    quotes = [
        ("t", "b", "2026-06-30", "110", "100", "0", "80", "0,01", "0.1", "1"),
        ("u", "b", "2026-06-30", "310", "300", "5", "90", "0,03", "0.2", "3"),
        ("v", "c", "30-06-2026", "999"),
    ]
    purchases_df = make_df(
        spark, ", ".join(f"{name} STRING" for name in audit.PURCHASE_FIELDS), quotes
    )
    schema = """loan_identifier STRING, borrower_identifier STRING, pool_cut_off_date DATE,
        deposit_amount STRING"""
    summary_df = audit.summarise_purchases(
        purchases_df, make_df(spark, schema, [("t", "b", JUNE, "40")])
    )
    assert_rows_equal(
        summary_df,
        [(JUNE, 2, 1, 2, 420.0, 400.0, 5.0, 40.0, 360.0, 85.0, 2.0, 15.0, 1.0)],
    )


def test_default_lookback_window_is_exactly_three_years(spark):
    start = date(2023, 6, 30)
    arrears_df = make_arrears_list(
        spark,
        *((start, tranche, "b", "default") for tranche in "tu"),
        (JULY, "v", "c", "1"),
    )
    tape_df = make_df(
        spark,
        esma.TAPE_B_SCHEMA,
        [(month,) for month in (date(2023, 5, 31), JUNE, JULY)],
    )
    expected_counts = [(date(2023, 5, 31), 0), (JUNE, 1), (JULY, 0)]
    assert_rows_equal(
        audit.count_recent_defaulters(arrears_df, tape_df, 3), expected_counts
    )
    assert_rows_equal(
        audit.count_borrowers_by_bucket(arrears_df, start, JUNE), [("default", 1)]
    )


def test_audit_views_for_single_tranche(spark):
    ids = {"borrower_identifier": "b", "loan_number": "7", "property_identifier": "1"}
    base_row = {
        **ids,
        "portfolio": "B",
        "loan_origination_date": MAY,
        "original_balance": 9,
    }
    rows = [
        {
            **base_row,
            "loan_identifier": "t",
            "pool_cut_off_date": month,
            "account_status": status,
        }
        for month, status in ((MAY, 2), (JUNE, 3), (JULY, 3))
    ]
    tape_df = make_df(
        spark, f"{esma.TAPE_B_SCHEMA}, portfolio STRING", [*rows, (MAY, "u", "c")]
    )
    arrears_df = make_arrears_list(
        spark, (MAY, "u", "c", "1"), (JUNE, "t", "b", "2"), (JULY, "t", "b", "default")
    )
    assert_rows_equal(
        audit.first_defaults(tape_df, MAY, JUNE), [("b", "t", JUNE, True)]
    )
    assert_rows_equal(
        audit.filter_originated_since(tape_df, MAY).distinct(),
        [("B", "t", "b", MAY, 9.0)],
    )

    requests_df = make_df(
        spark, "loannumber STRING, nr_pers STRING", [("7", None), (None, "b")]
    )
    history_df = audit.get_requested_histories(tape_df, arrears_df, requests_df).select(
        "months_back", "bucket"
    )
    assert_rows_equal(history_df, [(0, "default"), (1, "2"), (2, None)])

    main_collateral = {
        "collateralindexnumber": 1,
        "ismaincollateral": "T",
        "energylabel": "A++",
    }
    outcomes_df = audit.count_outcomes_by_energy_label(
        tape_df, arrears_df, make_df(spark, "mo_collateral", [main_collateral]), MAY
    )
    assert_rows_equal(outcomes_df, [("A", 1, 0, 1, 1), (None, 1, 0, 0, 0)])


def make_vintage(spark, series, month_offsets):
    """Build the June scenario vintage; each series is a function of the month offset from May."""
    rows = [
        {
            "tnc_country": "NLD",
            "scenario_date": JUNE,
            "reference_date": month_end(MAY, offset),
        }
        | {name: value_fn(offset) for name, value_fn in series.items()}
        for offset in month_offsets
    ]
    return make_df(spark, "macro_scenarios", rows)


def test_yearly_changes_and_macro_factors(spark):
    forecast_col = "real_gdp_growth_rate_fcst_q"
    series = {
        "unemployment_rate_hist_q": lambda offset: 4 + offset / 24,
        "mortgage_interest_rate_hist_m": lambda offset: 3 + offset / 48,
        "nominal_rhpi_hist_q": lambda offset: {-13: 100, -1: 110}.get(offset, 1),
        "real_gdp_growth_rate_hist_q": lambda offset: 1,
        forecast_col: lambda offset: offset / 4,
        f"{forecast_col}_scen_down": lambda offset: -offset / 4,
    }
    changes_df = macro.compute_yearly_changes(
        make_vintage(spark, series, range(-14, 14))
    )
    assert_rows_equal(
        changes_df, [(JUNE, MAY, 0.5, 0.25, 0.0953, 2.0, -4.0, None, None)]
    )
    factors = (math.exp(0.5), math.exp(0.2953), math.exp(-0.3047), None, None)
    assert_rows_equal(macro.compute_factors(changes_df, PARAMETERS), [(MAY, *factors)])


def test_alert_thresholds_are_inclusive_monthly_and_exclusive_quarterly(spark):
    series = {
        "unemployment_rate_hist_m": lambda offset: 5 if offset == -2 else 4.99,
        "unemployment_rate_hist_q": lambda offset: 5.01 if offset == 2 else 5,
        "inflation_rate_hist_q": lambda offset: 6 if offset < 0 else 2,
    }
    alerts_df = macro.evaluate_alerts(make_vintage(spark, series, range(-2, 3)))
    assert_rows_equal(
        alerts_df.selectExpr("rule_set", "month(reference_date)", "flag"),
        [
            ("monthly", 3, "unemployment"),
            ("monthly", 4, "inflation"),
            ("monthly", 5, "pass"),
            ("monthly", 6, "pass"),
            ("quarterly", 7, "unemployment"),
        ],
    )
