"""Per-portfolio configuration.

All portfolios share one risk model. Every difference between portfolios or model variants is a
field here. Operators turn these fields into ``CASE`` expressions on the ``portfolio`` column so
that all portfolios run in a single query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from mortgage_risk.functions.sql import case_when, literal


@dataclass(frozen=True)
class Portfolio:
    """The tape conventions and model settings of one portfolio."""

    name: str

    # The tape's balance still includes the undrawn deposit.
    gross_balance: bool
    # Exclude tranches that are redeemed or have no status from the exposures.
    drops_redeemed: bool
    # Every tape row repeats the borrower-level arrears instead of giving tranche-level arrears.
    arrears_per_borrower: bool
    # The tape includes property attributes; otherwise energy labels come from the mid office.
    property_on_tape: bool
    # A tranche that moves to another borrower starts a new history.
    history_per_borrower: bool

    # Maximum term of a bridge loan, in months.
    bridge_months: int
    # Number of months by which the macro factors lag the cut-off date.
    macro_lag: int
    # Source of the months-past-due value.
    past_due: Literal["tape_dates", "borrower_streak", "tranche_streak"]
    # Treat a tranche without arrears as performing, regardless of its reported status.
    no_arrears_performs: bool
    # Fallback employment factor for when the grid has no match.
    fallback_employment: float | None
    # Cap foreclosure frequency at 100 percent; a null frequency also becomes 100 percent.
    caps_frequency: bool
    # Annualise from the baseline alone when the foreclosure frequency is null.
    falls_back_to_baseline: bool
    # Trigger that puts a tranche in default regardless of the grids.
    forced_default: Literal["arrears", "borrower_list"]
    # How default status affects a PD that falls outside the master scale.
    default_status: Literal["ignored", "grades", "grades_and_prices"]
    # Source of the debt-service coverage ratio.
    coverage: Literal["tape", "payments", "dti"]
    # Stage 3 is priced only for tranches that are in default themselves and have not matured.
    prices_own_defaults_only: bool

    # Portfolio statistics include positive balances only.
    reports_positive_only: bool
    # Annual cost as a percentage of the balance; if None, it is read from the model parameters.
    cost_pct: float | None
    # Pools booked in the subsidiary instead of the parent.
    subsidiary_pools: tuple[str, ...] = ()


A = Portfolio(
    name="A",
    gross_balance=True,
    drops_redeemed=True,
    arrears_per_borrower=True,
    property_on_tape=True,
    history_per_borrower=True,
    bridge_months=24,
    macro_lag=0,
    past_due="tape_dates",
    no_arrears_performs=True,
    fallback_employment=None,
    caps_frequency=False,
    falls_back_to_baseline=False,
    forced_default="arrears",
    default_status="grades_and_prices",
    coverage="tape",
    prices_own_defaults_only=True,
    reports_positive_only=True,
    cost_pct=None,
)

B = Portfolio(
    name="B",
    gross_balance=False,
    drops_redeemed=False,
    arrears_per_borrower=False,
    property_on_tape=False,
    history_per_borrower=False,
    bridge_months=30,
    macro_lag=1,
    past_due="borrower_streak",
    no_arrears_performs=True,
    fallback_employment=1.0,
    caps_frequency=True,
    falls_back_to_baseline=False,
    forced_default="borrower_list",
    default_status="ignored",
    coverage="payments",
    prices_own_defaults_only=False,
    reports_positive_only=False,
    cost_pct=0.28,
    subsidiary_pools=("471",),
)

Portfolios = Sequence[Portfolio]

PORTFOLIOS = (A, B)

# The separately maintained scenario variants of the model, as overrides of the base settings.
SCENARIO_PORTFOLIOS = (
    replace(A, falls_back_to_baseline=True),
    replace(
        B,
        bridge_months=24,
        past_due="tranche_streak",
        no_arrears_performs=False,
        fallback_employment=None,
        default_status="grades",
        coverage="dti",
    ),
)


def portfolio_case_expr(
    portfolios: Portfolios, build_expr: Callable[[Portfolio], str]
) -> str:
    """Return SQL that evaluates the result of ``build_expr`` for each row's portfolio."""
    exprs = {portfolio.name: build_expr(portfolio) for portfolio in portfolios}
    if len(set(exprs.values())) == 1:
        return f"({exprs.popitem()[1]})"
    return case_when(
        (f"portfolio = {literal(name)}", sql) for name, sql in exprs.items()
    )


def portfolio_setting_expr(portfolios: Portfolios, field: str) -> str:
    """Return SQL for the value of a ``Portfolio`` field for each row's portfolio."""
    return portfolio_case_expr(
        portfolios, lambda portfolio: literal(getattr(portfolio, field))
    )
