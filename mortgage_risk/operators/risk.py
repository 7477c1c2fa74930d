"""The risk model: foreclosure frequency, probability of default and loss given default.

All calculations are row-level; scenarios are stored as columns, not as extra rows. PD and LGD are
percentages. ``greatest`` and ``least`` skip nulls, so a missing input yields the floor value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions.months import shift_month_end
from mortgage_risk.functions.rating import DEFAULT_GRADE, pd_to_grade, grade_to_pd
from mortgage_risk.functions.sql import case_when, literal, map_lookup
from mortgage_risk.keys import MONTH
from mortgage_risk.operators.arrears import (
    DEFAULT_RATIO_THRESHOLD,
    DEFAULT_STREAK_THRESHOLD,
    ARREARS_MATERIALITY_THRESHOLD,
)
from mortgage_risk.operators.macro import SCENARIO_WEIGHTS
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
)
from mortgage_risk.portfolios import (
    Portfolios,
    portfolio_case_expr,
    portfolio_setting_expr,
)
from mortgage_risk.sources.parameters import ModelParameters

# The parameter grids give a seven-year frequency; this exponent converts it to an annual one.
ANNUALISING_EXPONENT = 0.1428571
# Percentage points added to the foreclosure frequency for an energy label worse than B.
ENERGY_ADD_ON = 0.34
# Multiplier applied to the value of a property with an energy label worse than C.
ENERGY_HAIRCUT = 0.963
# Foreclosure frequency floor, as a fraction, beyond the last month of the arrears grid.
LONG_ARREARS_MONTHS = 4
LONG_ARREARS_FLOOR = 0.55
LGD_FLOOR = 5


def with_forced_defaults(exposures: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Set ``put_in_default`` on the exposures of the borrowers listed in ``key1``."""
    forced_defaults = select_columns(
        borrowers, borrower_identifier="key1", put_in_default="TRUE"
    )
    return join_lookup(exposures, forced_defaults, ["borrower_identifier"])


def with_foreclosure_frequency(
    exposures: DataFrame, parameters: ModelParameters, portfolios: Portfolios
) -> DataFrame:
    """Add lifetime (``ff``) and annual (``annual_ff``) foreclosure frequency and their factors."""
    baseline = map_lookup(parameters.grid("ff_baseline"), "ltv_band", "dti_class")
    interest_only_factor = map_lookup(
        parameters.grid("io_adjustment"), "original_ltv_band", "term_band"
    )
    employment_factor = map_lookup(
        parameters.numbers("income_adjustment"),
        "coalesce(borrowers_employment_status, 10)",
    )
    in_default = f"mpd >= {DEFAULT_STREAK_THRESHOLD} AND arrears_ratio >= {DEFAULT_RATIO_THRESHOLD}"
    long_overdue = f"mpd > {LONG_ARREARS_MONTHS}"
    floor = case_when(
        [
            (f"status IN (2, 3) AND {in_default}", "1"),
            (
                f"{long_overdue} AND arrears_balance > {ARREARS_MATERIALITY_THRESHOLD}",
                str(LONG_ARREARS_FLOOR),
            ),
            (
                f"{long_overdue} AND arrears_balance < {ARREARS_MATERIALITY_THRESHOLD}",
                "0",
            ),
        ],
        map_lookup(parameters.numbers("arrears_floor"), "mpd"),
    )
    frequency = f"""100 * greatest(base * io * employment, ff_floor)
        + IF(energy_label IN ('A', 'B'), 0, {literal(ENERGY_ADD_ON)})"""
    forced_default_conditions = {
        "arrears": "status IN (2, 3) AND arrears_ratio > 1",
        "borrower_list": "put_in_default",
    }
    is_forced_default = portfolio_case_expr(
        portfolios, lambda p: forced_default_conditions[p.forced_default]
    )
    lifetime_ff = portfolio_case_expr(
        portfolios,
        lambda p: "coalesce(ff, 100 * base)" if p.falls_back_to_baseline else "ff",
    )
    return derive_columns(
        exposures,
        base=f"IF(bridge, 0, {baseline})",
        io=f"IF(bridge OR payment_type <> 6, 1, {interest_only_factor})",
        employment=f"coalesce({employment_factor}, {portfolio_setting_expr(portfolios, 'fallback_employment')})",
        ff_floor=floor,
        ff=f"least({frequency}, IF({portfolio_setting_expr(portfolios, 'caps_frequency')}, 100, NULL))",
        annual_ff=f"""IF({lifetime_ff} >= 100 OR {is_forced_default}, 100,
            100 * (1 - pow(1 - {lifetime_ff} / 100, {ANNUALISING_EXPONENT})))""",
    )


def with_macro_factors(
    exposures: DataFrame, factors: DataFrame, portfolios: Portfolios
) -> DataFrame:
    """Join the PD factor and collateral indices, applying each portfolio's macro lag."""
    macro_month = shift_month_end(
        MONTH, f"-{portfolio_setting_expr(portfolios, 'macro_lag')}"
    )
    # The factors have one row per calendar month, so they are small enough to broadcast.
    return exposures.join(
        F.broadcast(factors), F.expr(f"reference_date = {macro_month}"), "left"
    )


def with_probability_of_default(
    exposures: DataFrame, parameters: ModelParameters, portfolios: Portfolios
) -> DataFrame:
    """Add through-the-cycle and point-in-time PD, and the rating scale's ``grade`` and ``pd``."""
    cure_rate = parameters.constant("portfolio", "cure_rate")
    has_default_status = portfolio_case_expr(
        portfolios, lambda p: "FALSE" if p.default_status == "ignored" else "status = 3"
    )
    return derive_columns(
        exposures,
        pd_ttc=f"IF(annual_ff = 100, 100, try_divide(annual_ff, 1 - {cure_rate}))",
        pd_pit="IF(annual_ff = 100, 100, pd_ttc * pd_factor)",
        grade=pd_to_grade(
            "pd_pit",
            f"IF(annual_ff = 100 OR {has_default_status}, {DEFAULT_GRADE}, NULL)",
        ),
        pd=grade_to_pd("grade"),
    )


def _recovery_expr(index_column: str, parameters: ModelParameters) -> str:
    """Return SQL for recovery: the greater of the guarantee and indexed collateral net of costs."""
    sale_adjustment = parameters.constant("foreclosure_discount", "sale_adjustment")
    variable_cost = parameters.constant("foreclosure_discount", "variable_cost")
    haircut = f"IF(energy_label IN ('A', 'B', 'C'), 1, {literal(ENERGY_HAIRCUT)})"
    return f"greatest(guarantee, {index_column} * collateral * {haircut} * (1 - {sale_adjustment} - {variable_cost}))"


def _lgd_expr(recovery: str, parameters: ModelParameters) -> str:
    cure_rate = parameters.constant("portfolio", "cure_rate")
    shortfall = f"greatest(0, 1 - try_divide({recovery}, balance))"
    return (
        f"IF(bridge, 0, greatest({LGD_FLOOR}, 100 * (1 - {cure_rate}) * {shortfall}))"
    )


def with_loss_given_default(
    exposures: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Allocate each borrower's collateral pro rata by balance; add ``lgd`` and one-year loss."""
    return derive_columns(
        exposures,
        collateral="try_divide(balance, borrower_balance) * borrower_valuation",
        recovery=_recovery_expr("index_base", parameters),
        lgd=_lgd_expr("recovery", parameters),
        one_year_loss="pd / 100 * lgd / 100 * balance",
        performance_trigger="""
            (1 - pow(0.997, least(7, greatest(0, remaining_term)))) * original_balance""",
        province=map_lookup(
            parameters.texts("province"), "geographic_region_list", result_type="STRING"
        ),
    )


def with_scenarios(
    exposures: DataFrame,
    parameters: ModelParameters,
    portfolios: Portfolios,
    weights: Mapping[str, float] = SCENARIO_WEIGHTS,
) -> DataFrame:
    """Add the floored LGD per scenario, the weighted LGD and the resulting ``scenario_loss``.

    Scenarios differ only in GDP, which affects collateral values but not PD.
    """
    scenario_lgds = {
        f"lgd_{name}": _lgd_expr(
            _recovery_expr(f"index_{name}", parameters), parameters
        )
        for name in weights
    }
    model_pd = "IF(pd < 100 OR annual_ff = 100, pd, NULL)"
    effective_pd = portfolio_case_expr(
        portfolios, lambda p: model_pd if p.default_status == "grades" else "pd"
    )
    return derive_columns(
        exposures,
        **scenario_lgds,
        lgd_weighted=" + ".join(
            f"{literal(weights[name])} * lgd_{name}" for name in weights
        ),
        scenario_loss=f"{effective_pd} / 100 * lgd_weighted / 100 * balance",
    )
