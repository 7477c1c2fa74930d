"""Build exposures from canonical tapes, with the borrower-level aggregates the model needs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mortgage_risk.functions.months import (
    calendar_months_between,
    calendar_years_between,
)
from mortgage_risk.functions.numbers import (
    bucketize_by_range,
    bucketize_by_number,
    percent,
    stable_sum,
)
from mortgage_risk.functions.sql import case_when
from mortgage_risk.keys import (
    BORROWER_KEY,
    BORROWER_MONTH_KEY,
    MONTH,
    TRANCHE_MONTH_KEY,
)
from mortgage_risk.operators.relational import (
    conform_to_schema,
    derive_columns,
    join_preserving_partitioning,
    join_lookup,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.portfolios import (
    Portfolios,
    portfolio_case_expr,
    portfolio_setting_expr,
)

# Guarantee provider code of the national mortgage guarantee (NHG).
NHG_PROVIDER = 7

# Lower bounds of the risk grid bands.
LTV_EDGES = (40, 50, 60, 65, 70, 75, 80, 85, 90, 95, 100, 105, 110)
ORIGINAL_LTV_EDGES = (50, 60, 70, 80, 90)
TERM_EDGES = (5, 10, 15, 20, 25)
LTV_CLASS_EDGES = (65, 85, 95)
DTI_EDGES = (20, 30, 40, 50)
RESET_EDGES = (96, 144, 204, 300)

# Input schema of the model, common to all tape templates.
MODEL_TAPE = """
    portfolio STRING, pool_cut_off_date DATE, loan_identifier STRING, borrower_identifier STRING,
    pool_identifier STRING, segment STRING, account_status INT, number_months_in_arrears INT,
    borrowers_employment_status INT, loan_term INT, payment_type INT, income DOUBLE,
    original_balance DOUBLE, current_balance DOUBLE, undrawn DOUBLE, arrears_balance DOUBLE,
    payment_due DOUBLE, current_interest_rate DOUBLE, original_loan_to_value DOUBLE,
    current_loan_to_value DOUBLE, current_valuation_amount DOUBLE, date_of_loan_maturity DATE,
    interest_revision_date_1 DATE, geographic_region_list STRING, property_type INT,
    construction_year INT, debt_service_coverage_ratio DOUBLE, date_last_current DATE,
    date_last_in_arrears DATE
"""


def enrich_tape(tape: DataFrame, portfolio: str) -> DataFrame:
    """Add the portfolio, segment, household income and undrawn amount to a canonical tape."""
    return derive_columns(
        tape,
        portfolio=f"'{portfolio}'",
        segment=f"IF(type_of_guarantee_provider = {NHG_PROVIDER}, 'NHG', 'Non-NHG')",
        income="primary_income + coalesce(secondary_income, 0)",
        undrawn="coalesce(retained_amount, 0)",
    )


def union_tapes(tapes: Mapping[str, DataFrame], schema: str = MODEL_TAPE) -> DataFrame:
    """Enrich each portfolio's canonical tape, conform it to ``schema`` and union the results."""
    return union_all(
        conform_to_schema(enrich_tape(tape, name), schema, fill=True)
        for name, tape in tapes.items()
    )


def net_balance_expr(portfolios: Portfolios) -> str:
    """Return SQL for a tape row's balance net of the undrawn deposit."""
    return f"current_balance - IF({portfolio_setting_expr(portfolios, 'gross_balance')}, undrawn, 0)"


def exclusion_reason_expr(portfolios: Portfolios) -> str:
    """Return SQL for the reason ``build_live_tranches`` excludes a row, or null if it is kept."""
    drops_redeemed = portfolio_setting_expr(portfolios, "drops_redeemed")
    return case_when(
        [
            ("current_balance IS NULL", "'the balance is unreadable'"),
            ("current_balance = 0", "'nothing is outstanding'"),
            (f"{drops_redeemed} AND account_status = 4", "'it is redeemed'"),
            (
                f"{drops_redeemed} AND account_status IS NULL",
                "'the status is unreadable'",
            ),
        ]
    )


def build_live_tranches(tape: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Filter to tranches with an outstanding balance and add the row-level derived columns.

    Under the guarantee, the lender retains the risk on 10% of the original balance. To match the
    model calibration, interest is charged on the net balance with the undrawn amount subtracted
    a second time.
    """
    is_live = portfolio_case_expr(
        portfolios, lambda p: "account_status <> 4" if p.drops_redeemed else "TRUE"
    )
    drawn_balance = "(balance - undrawn)"
    monthly_rate = "(current_interest_rate / 1200)"
    principal_payment = f"greatest(0, payment_due - {drawn_balance} * {monthly_rate})"
    return derive_columns(
        tape.filter(f"current_balance <> 0 AND {is_live}"),
        balance=net_balance_expr(portfolios),
        bridge=f"coalesce(loan_term <= {portfolio_setting_expr(portfolios, 'bridge_months')}, FALSE)",
        remaining_term=calendar_years_between(MONTH, "date_of_loan_maturity"),
        guarantee="IF(segment = 'NHG', greatest(0, current_balance - 0.1 * original_balance), 0)",
        rwa="""IF(segment = 'NHG', 0.075 * balance,
            0.35 * balance + 0.4 * greatest(0, balance - 0.8 * current_valuation_amount))""",
        interest=f"({drawn_balance} + {principal_payment}) * {monthly_rate}",
        redemption="IF(bridge, 0, try_divide(original_balance, loan_term))",
    )


def compute_borrower_totals(
    tranches: DataFrame, streaks: DataFrame | None = None
) -> DataFrame:
    """Aggregate per borrower and month, adding the longest arrears streak if given ``streaks``."""
    agg_exprs = {
        "borrower_balance": stable_sum("balance"),
        "borrower_bridge_balance": "sum(IF(bridge, balance, 0))",
        "borrower_valuation": "sum(current_valuation_amount)",
        "borrower_debt_service": "sum(redemption) + sum(interest)",
        "borrower_payment": "sum(payment_due)",
    }
    input_df = tranches
    if streaks is not None:
        input_df = union_all([tranches, streaks.select(*BORROWER_MONTH_KEY, "streak")])
        agg_exprs["borrower_streak"] = "coalesce(max(streak), 0)"
    return aggregate_by(input_df, BORROWER_MONTH_KEY, **agg_exprs)


def with_borrower_totals(
    tranches: DataFrame,
    totals: DataFrame | None = None,
    holdings: DataFrame | None = None,
) -> DataFrame:
    """Join monthly borrower ``totals`` to the tranches, computing them from the input by default.

    If ``holdings`` (distinct tranche-borrower pairs) is given, the totals are first re-keyed by
    tranche. This avoids shuffling wide rows that are already partitioned by tranche.
    """
    totals = compute_borrower_totals(tranches) if totals is None else totals
    if holdings is None:
        return join_lookup(tranches, totals, BORROWER_MONTH_KEY)
    totals_by_tranche = join_lookup(holdings, totals, ["borrower_identifier"], "inner")
    return join_preserving_partitioning(
        tranches, totals_by_tranche, "loan_identifier", (MONTH, *BORROWER_KEY)
    )


def with_leverage(exposures: DataFrame) -> DataFrame:
    """Add the borrower's debt as a multiple of yearly income, with and without bridge loans."""
    return derive_columns(
        exposures,
        debt_ratio="try_divide(borrower_balance, income)",
        debt_ratio_without_bridge="try_divide(borrower_balance - borrower_bridge_balance, income)",
    )


def with_own_arrears(exposures: DataFrame, arrears: DataFrame) -> DataFrame:
    """Add the tranche-level streak and ratio from ``arrears``, for ``past_due="tranche_streak"``."""
    tranche_arrears = select_columns(
        arrears, *TRANCHE_MONTH_KEY, tranche_streak="streak", listed_ratio="ratio"
    )
    return join_preserving_partitioning(
        exposures, tranche_arrears, "loan_identifier", (MONTH, "portfolio")
    )


def with_past_due(exposures: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Add the ``status``, months past due (``mpd``) and ``arrears_ratio`` that the model uses."""
    months_overdue = calendar_months_between(
        "date_last_current", f"coalesce(date_last_in_arrears, {MONTH})"
    )
    mpd_exprs = {
        "tape_dates": f"IF(arrears_balance = 0, 0, coalesce({months_overdue}, 0))",
        "borrower_streak": "borrower_streak",
        "tranche_streak": "tranche_streak",
    }
    ratio_expr = percent("arrears_balance", "borrower_balance")
    is_performing = f"arrears_balance = 0 AND {portfolio_setting_expr(portfolios, 'no_arrears_performs')}"
    return derive_columns(
        exposures,
        status=f"IF({is_performing}, 1, account_status)",
        mpd=portfolio_case_expr(portfolios, lambda p: mpd_exprs[p.past_due]),
        arrears_ratio=portfolio_case_expr(
            portfolios,
            lambda p: "listed_ratio" if p.past_due == "tranche_streak" else ratio_expr,
        ),
    )


def with_affordability(exposures: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Add the borrower's monthly debt service, debt-to-income (DTI) and coverage (DSCR) ratios.

    Bridge loans have zero debt service because they are repaid from a sale, not from income.
    """
    dscr_exprs = {
        "tape": "debt_service_coverage_ratio",
        "payments": "IF(bridge, 0, try_divide(income / 12, borrower_payment))",
        "dti": "dti",
    }
    return derive_columns(
        exposures,
        debt_service="IF(bridge, 0, borrower_debt_service)",
        dti="IF(bridge OR balance = 0, 0, try_divide(1200 * debt_service, income))",
        dscr=portfolio_case_expr(portfolios, lambda p: dscr_exprs[p.coverage]),
    )


def with_risk_bands(exposures: DataFrame) -> DataFrame:
    """Bucket exposures into the risk grid bands. A null DTI falls in the worst class."""
    return derive_columns(
        exposures,
        ltv_band=bucketize_by_range("current_loan_to_value", LTV_EDGES),
        original_ltv_band=bucketize_by_range(
            "original_loan_to_value", ORIGINAL_LTV_EDGES
        ),
        term_band=bucketize_by_range("remaining_term", TERM_EDGES),
        ltv_class=bucketize_by_number("current_loan_to_value", LTV_CLASS_EDGES),
        dti_class=case_when(
            [("loan_term IS NULL", "NULL"), ("bridge", "0")],
            f"coalesce({bucketize_by_number('dti', DTI_EDGES)}, {len(DTI_EDGES) + 1})",
        ),
        months_to_revision=calendar_months_between(MONTH, "interest_revision_date_1"),
        reset_class=bucketize_by_number("months_to_revision", RESET_EDGES),
    )
