"""Tests for the feeds and the conversion of ESMA deliveries, using hand-computed cases."""

from __future__ import annotations

from datetime import date

from mortgage_risk.operators import esma, feeds
from mortgage_risk.portfolios import PORTFOLIOS
from mortgage_risk.sources.parameters import ParameterEntry, ModelParameters
from tests.compare import assert_rows_equal
from tests.tables import make_df

APRIL = date(2026, 4, 30)
MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)
FILE_A = "202606_esma_tape_901.csv"
FILE_B = "inbound/book_b/esma_rrel_monthly_pool471_2026_06.csv"
CODE_PARAMETERS = ModelParameters(
    [ParameterEntry("esma_code", "payment_type", "BLLT", 6.0, None)]
)
PROVISIONS_SCHEMA = """pool_cut_off_date DATE, mpd INT, ead DOUBLE, undrawn DOUBLE, pd DOUBLE, lgd DOUBLE,
    initial_pd DOUBLE, ecl DOUBLE, grade INT, date_of_loan_maturity DATE"""


def test_finance_fields(spark):
    provisions_df = make_df(
        spark,
        PROVISIONS_SCHEMA,
        [(MAY, 3, 900, 1000, 2, 20), (MAY, 12, -5, 1000, 2, 20)],
    )
    assert_rows_equal(
        feeds.with_finance_fields(provisions_df).select(
            "report_date", "dpd", "pd", "lgd", "ecl_off"
        ),
        [(JUNE, 91, 0.02, 0.2, 4.0), (JUNE, 365, 0.02, 0.05, 1.0)],
    )


def reported(spark, rows):
    finance_df = make_df(
        spark, f"{feeds.FINANCE_FEED_SCHEMA}, pool_identifier STRING", rows
    )
    return feeds.with_regulatory_fields(finance_df, PORTFOLIOS)


def test_past_due_code_upper_bounds_are_inclusive(spark):
    days_past_due = (0, 30, 31, 90, 91, 180, 181, 365, 366, 730, 731)
    expected_codes = "3295 3295 5032 5032 2792 2792 2785 2785 3280 3280 3282".split()
    feed_df = reported(spark, [{"dpd": n} for n in days_past_due])
    assert_rows_equal(
        feed_df.select("dpd", "tpdfi"), zip(days_past_due, expected_codes)
    )


def test_regulatory_fields(spark):
    base_row = {"pool_identifier": "471", "pd": 0.003, "rating": 6, "ecl_on": 7}
    rows = [
        {**base_row, "portfolio": "A", "stage": 1, "initial_pd": 0.003, "ecl_off": 1},
        {**base_row, "portfolio": "B", "stage": 2, "initial_pd": 1},
        {**base_row, "portfolio": "B", "stage": 3, "pool_identifier": "472"},
    ]
    columns = (
        "legal_entity",
        "country",
        "pd",
        "rating",
        "initial_rating",
        "ecl",
        "risgr",
        "ausfl",
    )
    assert_rows_equal(
        reported(spark, rows).select(*columns),
        [
            ("parent", "EU", 0.003, 6, 6, 8.0, "A", "N"),
            ("subsidiary", "NLD", 0.003, 6, 17, 7.0, "B", "N"),
            ("parent", "EU", 1.0, 18, 18, 7.0, "C", "J"),
        ],
    )


def test_default_date_is_set_as_of_report_date_only_for_tranches_on_arrears_list(spark):
    key_schema = "portfolio STRING, loan_identifier STRING, pool_cut_off_date DATE"
    buckets = {APRIL: "1", MAY: "2", JUNE: "default", JULY: "default"}
    arrears_rows = [("B", "t", month, "b", bucket) for month, bucket in buckets.items()]
    arrears_df = make_df(
        spark, f"{key_schema}, borrower_identifier STRING, bucket STRING", arrears_rows
    )
    cases = [
        ("t", APRIL, 3, None, date(2026, 2, 28)),
        ("t", MAY, 3, JUNE, JUNE),
        ("t", JULY, 2, None, None),
        ("sibling", JUNE, 3, None, APRIL),
    ]
    feed_rows = [
        ("B", tranche_id, month, month, stage, 61)
        for tranche_id, month, stage, _, _ in cases
    ]
    feed_df = make_df(
        spark, f"{key_schema}, calc_date DATE, stage INT, dpd INT", feed_rows
    )
    result_df = feeds.with_default_dates(feed_df, feeds.default_dates(arrears_df))
    assert_rows_equal(
        result_df.select("loan_identifier", "calc_date", "stage", "dxnpe", "dxaud"),
        cases,
    )


def make_filed_rows(spark, table_name, source_file, rows):
    base_row = {
        "etl_source_file": source_file,
        "borrower_identifier": "b",
        "property_identifier": "p",
        "pool_additional_date": "2020-01-01",
    }
    records = [
        {**base_row, "etl_row": i, "loan_identifier": str(i), **row}
        for i, row in enumerate(rows)
    ]
    return esma.filed_rows(make_df(spark, table_name, records))


def assemble_loans_with_collateral(spark, source_file, rows):
    join_inputs = (
        make_filed_rows(spark, table_name, source_file, rows)
        for table_name in ("esma_loans", "esma_collateral")
    )
    return esma.join_loans_to_first_property(*join_inputs)


def test_latest_loan_record_joins_to_its_properties_in_same_pool(spark):
    loans = [
        {"loan_identifier": "t", "purpose": text} for text in ("first", "corrected")
    ]
    properties = [
        {"loan_identifier": "t", "property_identifier": property_id}
        for property_id in "qp"
    ]
    properties += [
        {"loan_identifier": "t", "property_identifier": "ND5"},
        {**properties[0], "etl_source_file": FILE_B.replace("471", "472")},
    ]
    join_inputs = make_filed_rows(spark, "esma_loans", FILE_B, loans)
    join_inputs = join_inputs, make_filed_rows(
        spark, "esma_collateral", FILE_B, properties
    )
    columns = ("pool_cut_off_date", "pool_identifier", "purpose", "property_identifier")
    expected = [(JUNE, "471", "corrected", property_id) for property_id in "pq"]
    assert_rows_equal(
        esma.join_loans_to_collateral(*join_inputs).select(*columns), expected
    )
    assert_rows_equal(
        esma.join_loans_to_first_property(*join_inputs).select(*columns), expected[:1]
    )


def test_portfolio_b_maps_codes_and_nets_deposits(spark):
    fixed_rate_loan = {
        "interest_rate_type": "FXRL",
        "current_interest_rate": "3.5",
        "payment_type": "BLLT",
    }
    rows = [
        {**fixed_rate_loan, "current_balance": "0.30", "deposit_amount": "0.10"},
        {"interest_rate_type": "FLIF", "current_interest_rate_margin": "1.2"},
        {"pool_additional_date": "ND5"},
    ]
    tape_df = esma.convert_b(
        assemble_loans_with_collateral(spark, FILE_B, rows), CODE_PARAMETERS
    ).selectExpr(
        "payment_type",
        "repayment_method",
        "current_balance",
        "current_interest_rate_margin",
    )
    assert set(tape_df.collect()) == {(6, 1, 0.2, 3.5), (None, 2, None, 1.2)}


def test_portfolio_a_converts_days_to_30_day_months_when_arrears_exceed_five(spark):
    cases = [("44", "5.01", 1), ("45", "5.01", 2), ("14", "900", 0), ("90", "5", None)]
    base_row = {"current_loan_to_value": "0.57", "loan_origination_date": "02-03-2020"}
    rows = [
        {**base_row, "number_months_in_arrears": days, "arrears_balance": amount}
        for days, amount, _ in cases
    ]
    tape_df = esma.convert_a(
        assemble_loans_with_collateral(spark, FILE_A, rows), CODE_PARAMETERS
    )
    assert set(
        tape_df.select(
            "loan_identifier", "number_months_in_arrears", *base_row
        ).collect()
    ) == {(str(i), case[2], 57.0, date(2020, 3, 2)) for i, case in enumerate(cases)}


def test_lagged_arrears_skip_missing_months(spark):
    schema = "loan_identifier STRING, pool_cut_off_date DATE, arrears_balance DOUBLE"
    history_df = make_df(
        spark, schema, [("t", date(2026, 1, 31), 9), ("t", APRIL, 1), ("t", MAY, 2)]
    )
    new_df = make_df(spark, schema, [("t", JULY, 4)])
    lagged_df = esma.with_lagged_arrears(
        new_df, esma.get_arrears_lookback(history_df, [JULY])
    )
    assert_rows_equal(lagged_df, [("t", JULY, 4.0, 2.0, 1.0)])
