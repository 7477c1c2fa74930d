"""Expected credit loss (ECL): 12-month in stage 1, lifetime in stage 2, 100% PD in stage 3."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions.numbers import finite_or_null
from mortgage_risk.functions.sql import case_when
from mortgage_risk.keys import MONTH
from mortgage_risk.operators.relational import derive_columns, select_columns
from mortgage_risk.portfolios import Portfolios, portfolio_case_expr

# Zero-based index of the last year in the lifetime projection.
HORIZON_YEARS = 36

EXPECTED_CREDIT_LOSS_SCHEMA = """
    portfolio STRING, pool_cut_off_date DATE, loan_identifier STRING, borrower_identifier STRING,
    stage INT, ead DOUBLE, pd DOUBLE, lgd DOUBLE, ecl DOUBLE
"""

# Projected exposure in year ``period``. To match the model calibration, the annuity formula
# compounds a monthly rate over a term in years.
_LINEAR_EXPOSURE = "greatest(0, balance * (1 - try_divide(period, remaining_term)))"
_GROWTH_TO_MATURITY = "IF(stage = 2, pow(1 + rate / 1200, remaining_term) - 1, NULL)"
_ANNUITY_EXPOSURE = """balance * (1 - try_divide(
    IF(period < remaining_term, pow(1 + rate / 1200, period) - 1, growth), growth))"""
_PROJECTED_EXPOSURE = case_when(
    [
        ("payment_type = 2 OR payment_type = 1 AND rate = 0", _LINEAR_EXPOSURE),
        ("payment_type = 1", f"IF(period = 0, balance, {_ANNUITY_EXPOSURE})"),
        ("payment_type = 6", "IF(period <= remaining_term, balance, 0)"),
    ]
)


def build_term_structure(
    staged_df: DataFrame, lgd_col: str = "lgd_weighted"
) -> DataFrame:
    """Break down lifetime ECL into one row per stage 2 tranche and projection year."""
    stage_2_df = derive_columns(
        staged_df.filter("stage = 2"), growth=_GROWTH_TO_MATURITY
    )
    periods_df = stage_2_df.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_YEARS})) AS period"
    )
    term_structure_df = select_columns(
        periods_df,
        "portfolio",
        MONTH,
        "loan_identifier",
        "period",
        marginal_pd="pd / 100 * pow(1 - pd / 100, period)",
        ead=_PROJECTED_EXPOSURE,
        discount="pow(1 + rate / 100, -period)",
        loss=f"marginal_pd * {lgd_col} / 100 * ead * discount",
    )
    return derive_columns(
        term_structure_df,
        **{name: finite_or_null(name) for name in ("ead", "discount", "loss")},
    )


def _lifetime_exposure_expr() -> str:
    """Return SQL that sums exposure * survival probability * discount factor over all years.

    The sum is an array aggregate evaluated from the last year backwards (Horner's rule), which
    avoids an explode and a shuffle. Like ``sum``, it skips undefined years and returns null if
    every year is undefined.
    """
    discounted_acc = "try_divide(later * (100 - pd), 100 + rate)"
    payoff_year = "IF(balance > 0 AND remaining_term > 0, remaining_term, NULL)"
    periods = f"sequence(least({payoff_year}, {HORIZON_YEARS}), 0, -1)"
    sum_expr = f"""aggregate({periods}, 0D,
        (later, period) -> coalesce(nanvl({_PROJECTED_EXPOSURE}, 0D), 0) + coalesce({discounted_acc}, 0))"""
    return f"IF(payment_type IN (1, 2, 6) AND rate IS NOT NULL, {sum_expr}, NULL)"


def with_expected_credit_loss(
    staged_df: DataFrame, portfolios: Portfolios, lgd_col: str = "lgd_weighted"
) -> DataFrame:
    """Add ``ead`` and ``ecl``, and set ``lgd`` to the ``lgd_col`` value used in the calculation."""
    stage_3_condition = portfolio_case_expr(
        portfolios,
        lambda p: (
            "pd = 100 AND remaining_term > 0" if p.prices_own_defaults_only else "TRUE"
        ),
    )
    ecl_expr = case_when(
        [
            ("stage = 1", f"pd / 100 * {lgd_col} / 100 * balance"),
            ("stage = 2", f"pd / 100 * {lgd_col} / 100 * {_lifetime_exposure_expr()}"),
            (stage_3_condition, f"{lgd_col} / 100 * balance"),
        ]
    )
    with_growth_df = derive_columns(staged_df, growth=_GROWTH_TO_MATURITY)
    return derive_columns(
        with_growth_df, ead="balance", lgd=lgd_col, ecl=ecl_expr
    ).drop("growth")
