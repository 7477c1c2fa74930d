"""Risk model tests against hand-calculated results. All parameters are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from mortgage_risk.operators.exposures import MODEL_TAPE
from mortgage_risk.operators.macro import fill_series
from mortgage_risk.operators.monitoring import compute_version_drift
from mortgage_risk.plans.book import ModelRun
from mortgage_risk.portfolios import PORTFOLIOS, SCENARIO_PORTFOLIOS
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from tests.compare import plan_of
from tests.tables import make_df

MAY, JUNE = date(2026, 5, 31), date(2026, 6, 30)

PARAMETERS = [
    ("ff_baseline", "90-95", "1", 0.05),
    ("ff_baseline", "90-95", "5", 0.05),
    ("income_adjustment", "1", "", 1.0),
    ("arrears_floor", "0", "", 0.0),
    ("arrears_floor", "1", "", 0.2),
    ("portfolio", "cure_rate", "", 0.3),
    ("foreclosure_discount", "sale_adjustment", "", 0.25),
    ("foreclosure_discount", "variable_cost", "", 0.05),
    ("forced_default", "forced", ""),
]
FACTORS_SCHEMA = """reference_date DATE, pd_factor DOUBLE,
    index_base DOUBLE, index_down DOUBLE, index_neu DOUBLE, index_up DOUBLE"""

DEFAULT_TRANCHE = {
    "pool_cut_off_date": JUNE,
    "segment": "Non-NHG",
    "account_status": 1,
    "arrears_balance": 0,
    "borrowers_employment_status": 1,
    "loan_term": 360,
    "payment_type": 1,
    "income": 100_000,
    "original_balance": 200_000,
    "current_balance": 200_000,
    "undrawn": 0,
    "current_interest_rate": 4,
    "current_loan_to_value": 91,
    "current_valuation_amount": 220_000,
    "property_type": 1,
    "construction_year": 1970,
}
TRANCHE_OVERRIDES = {
    "plain": {},
    "forced": {},
    "guaranteed": {"segment": "NHG"},
    "term of 28": {"loan_term": 28},
    "odd employment": {"borrowers_employment_status": 7},
    "no macro month": {"pool_cut_off_date": date(2020, 1, 31)},
    "status only": {"account_status": 3},
    "off the scale": {
        "account_status": 3,
        "arrears_balance": 1,
        "pool_cut_off_date": date(2020, 1, 31),
    },
    "off the grids": {
        "borrowers_employment_status": 7,
        "arrears_balance": 1,
        "date_last_current": date(2026, 3, 31),
    },
    "behind": {
        "account_status": 2,
        "arrears_balance": 4001,
        "borrower_identifier": "family",
    },
    "sibling": {"borrower_identifier": "family"},
}


@pytest.fixture(scope="module")
def editions(spark):
    """Return base and scenario model results for the same tranches in both portfolios."""
    rows = [
        {
            **DEFAULT_TRANCHE,
            "portfolio": portfolio,
            "loan_identifier": name,
            "borrower_identifier": name,
            **overrides,
        }
        for portfolio in "AB"
        for name, overrides in TRANCHE_OVERRIDES.items()
    ]
    inputs = InputReader(spark, "unused").with_tables(
        model_parameters=make_df(spark, "model_parameters", PARAMETERS),
        mo_collateral=make_df(
            spark, "mo_collateral", [(1, 1, 1, datetime(2026, 6, 30))]
        ),
    )

    def run_model(portfolios):
        model_run = ModelRun(
            inputs, portfolios, stored_tape=make_df(spark, MODEL_TAPE, rows)
        )
        model_run.macro_factors = make_df(
            spark, FACTORS_SCHEMA, [(JUNE, 1.1, 1, 0.5, 1, 2), (MAY, 2.2, 1, 1, 1, 1)]
        )
        return materialize(model_run.risk)

    return run_model(PORTFOLIOS), run_model(SCENARIO_PORTFOLIOS)


@pytest.fixture(scope="module")
def base(editions):
    return {(row.portfolio, row.loan_identifier): row for row in editions[0].collect()}


@pytest.fixture(scope="module")
def scenario(editions):
    return {(row.portfolio, row.loan_identifier): row for row in editions[1].collect()}


def test_probability_of_default(base):
    row = base["A", "plain"]
    assert (row.energy_label, row.grade, row.pd) == ("D", 8, 1.10)
    assert (row.ff, row.annual_ff, row.pd_ttc, row.pd_pit) == pytest.approx(
        (5.34, 0.780916, 1.115594, 1.227153), abs=1e-6
    )


def test_portfolio_b_uses_previous_month_macro_factors(base):
    assert base["B", "plain"].pd_pit == pytest.approx(2 * base["A", "plain"].pd_pit)


def test_loss_given_default(base):
    row = base["A", "plain"]
    assert (row.recovery, row.lgd, row.one_year_loss) == pytest.approx(
        (148_302, 18.0943, 398.0746)
    )
    assert base["A", "guaranteed"].recovery == 180_000


def test_scenario_lgd_is_floored_before_weighting(base):
    row = base["A", "plain"]
    assert (row.lgd_down, row.lgd_up) == pytest.approx((44.04715, 5))
    assert row.lgd_weighted == pytest.approx(
        0.0225 * 44.04715 + 0.955 * 18.0943 + 0.0225 * 5
    )


def test_missing_macro_month_yields_null_rating_and_unsecured_lgd(base):
    row = base["A", "no macro month"]
    assert (row.pd, row.grade, row.lgd) == (None, None, pytest.approx(70))


def test_forced_default_rules_differ_by_portfolio(base):
    defaulted_keys = {key for key, row in base.items() if row.pd == 100}
    assert defaulted_keys == {("A", "behind"), ("A", "off the scale"), ("B", "forced")}


@pytest.mark.parametrize(
    ("tranche", "column", "in_base", "in_edition"),
    [
        (("A", "off the grids"), "grade", None, 8),
        (("A", "term of 28"), "bridge", False, False),
        (("B", "term of 28"), "bridge", True, False),
        (("B", "sibling"), "mpd", 1, None),
        (("B", "sibling"), "arrears_ratio", 0, None),
        (("B", "behind"), "mpd", 1, 1),
        (("B", "status only"), "status", 1, 3),
        (("B", "odd employment"), "grade", 10, 18),
        (("B", "off the scale"), "grade", None, 18),
        (("B", "off the scale"), "scenario_loss", None, None),
        (("B", "plain"), "dscr", None, pytest.approx(14.666667)),
    ],
)
def test_base_and_scenario_model_differences(
    base, scenario, tranche, column, in_base, in_edition
):
    assert (base[tranche][column], scenario[tranche][column]) == (in_base, in_edition)


def test_version_drift_counts_differing_tranches(editions, base, scenario):
    drift_df = compute_version_drift(*editions).filter(
        f"portfolio = 'B' AND pool_cut_off_date = '{JUNE}'"
    )
    keys = [
        key
        for key, row in base.items()
        if key[0] == "B" and row.pool_cut_off_date == JUNE
    ]
    row = drift_df.first()
    assert (
        row.grade_differs
        == sum(base[key].grade != scenario[key].grade for key in keys)
        > 0
    )
    assert row.loss_drift == pytest.approx(
        sum(scenario[key].scenario_loss - base[key].scenario_loss for key in keys)
    )


def test_missing_values_are_filled_with_latest_value_in_vintage(spark):
    values = [None, 2, float("nan"), 5, None]
    rows = [
        ("NLD", JUNE, date(2026, month, 1), value)
        for month, value in enumerate(values, 1)
    ]
    filled_df = fill_series(make_df(spark, "macro_scenarios", rows * 2)).orderBy(
        "reference_date"
    )
    assert [row.real_gdp_growth_rate_hist_q for row in filled_df.collect()] == [
        5,
        2,
        5,
        5,
        5,
    ]


def test_forced_default_scales_to_large_borrower_lists(spark):
    forced_borrowers_df = spark.range(200_000).selectExpr(
        "'forced_default'",
        "concat('borrower-', id)",
        "''",
        "double(NULL)",
        "string(NULL)",
    )
    inputs = InputReader(spark, "unused").with_tables(
        model_parameters=materialize(
            make_df(spark, "model_parameters", PARAMETERS).union(forced_borrowers_df)
        ),
        mo_collateral=make_df(
            spark, "mo_collateral", [(1, 1, 1, datetime(2026, 6, 30))]
        ),
    )
    rows = [
        {
            **DEFAULT_TRANCHE,
            "portfolio": "B",
            "loan_identifier": loan_id,
            "borrower_identifier": f"borrower-{loan_id}",
        }
        for loan_id in ("199999", "200000")
    ]
    model_run = ModelRun(
        inputs, stored_tape=materialize(make_df(spark, MODEL_TAPE, rows))
    )
    default_flags_df = model_run.frequencies.selectExpr(
        "loan_identifier", "annual_ff = 100"
    )
    assert dict(default_flags_df.collect()) == {"199999": True, "200000": False}
    assert "borrower-" not in plan_of(default_flags_df, "formatted")
    assert inputs.parameters.texts("forced_default") == {}
