"""Model drivers and monitoring alerts derived from macroeconomic vintages.

A vintage (``scenario_date``) has one row per reference month (``reference_date``), so window
partitions in this module contain at most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mortgage_risk.functions.numbers import finite_or_null
from mortgage_risk.functions.sql import case_when, literal
from mortgage_risk.operators.relational import derive_columns, select_columns, union_all
from mortgage_risk.sources.parameters import ModelParameters

HOME_COUNTRY = "NLD"

# Probability weight of each economic scenario.
SCENARIO_WEIGHTS = {"down": 0.0225, "neu": 0.955, "up": 0.0225}

_KEY_COLUMNS = ("tnc_country", "scenario_date", "reference_date")
_FORECAST_COLUMN = "real_gdp_growth_rate_fcst_q"
_SERIES_COLUMNS = (
    "real_gdp_growth_rate_hist_q",
    "inflation_rate_hist_q",
    "unemployment_rate_hist_q",
    "nominal_rhpi_hist_q",
    "mortgage_interest_rate_hist_m",
    _FORECAST_COLUMN,
    *(f"{_FORECAST_COLUMN}_scen_{scenario}" for scenario in SCENARIO_WEIGHTS),
)
_PARTITION_BY_VINTAGE = "PARTITION BY tnc_country, scenario_date"


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds, in percent or percentage points."""

    unemployment: float = 5.0
    unemployment_change: float = 5.0
    inflation: float = 6.0
    monthly_rate_rise: float = 3.0
    quarterly_rate_rise: float = 2.5


def _shift_expr(series: str, offset: int) -> str:
    """Build a ``lead`` (positive ``offset``) or ``lag`` (negative) expression within a vintage."""
    window_function = (
        f"lead({series}, {offset})" if offset > 0 else f"lag({series}, {-offset})"
    )
    return f"{window_function} OVER ({_PARTITION_BY_VINTAGE} ORDER BY reference_date)"


def _clean_monthly_series(macro: DataFrame) -> DataFrame:
    """Replace NaN with null, repartition for the vintage windows and deduplicate by month."""
    nan_to_null_exprs = {
        name: f"nanvl({name}, NULL)"
        for name in macro.columns
        if name not in _KEY_COLUMNS
    }
    return (
        select_columns(macro, *_KEY_COLUMNS, **nan_to_null_exprs)
        .repartition(*_KEY_COLUMNS[:2])
        .dropDuplicates(list(_KEY_COLUMNS))
    )


def fill_series(macro: DataFrame) -> DataFrame:
    """Fill nulls with the series' latest non-null value in the vintage, even if dated later."""

    def fill_expr(series: str) -> str:
        latest_value = f"max_by({series}, nvl2({series}, reference_date, NULL)) OVER ({_PARTITION_BY_VINTAGE})"
        return f"coalesce({series}, {latest_value})"

    return select_columns(
        _clean_monthly_series(macro),
        *_KEY_COLUMNS,
        **{series: fill_expr(series) for series in _SERIES_COLUMNS},
    )


def compute_yearly_changes(macro: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Compute twelve-month changes for each month-end vintage, as of the previous month-end."""

    def yoy_change_expr(series: str) -> str:
        return f"{series} - {_shift_expr(series, -12)}"

    def gdp_change_expr(forecast_column: str) -> str:
        return f"round({_shift_expr(forecast_column, 12)} - real_gdp_growth_rate_hist_q, 4)"

    vintages = macro.filter(
        f"tnc_country = {literal(country)} AND scenario_date = last_day(scenario_date)"
    )
    hpi_column = "nominal_rhpi_hist_q"
    changes = select_columns(
        fill_series(vintages),
        "scenario_date",
        "reference_date",
        d_ur=yoy_change_expr("unemployment_rate_hist_q"),
        d_ir=yoy_change_expr("mortgage_interest_rate_hist_m"),
        d_hpi=finite_or_null(
            f"round(ln(try_divide({_shift_expr(hpi_column, -1)}, {_shift_expr(hpi_column, -13)})), 4)"
        ),
        d_gdp=gdp_change_expr(_FORECAST_COLUMN),
        **{
            f"d_gdp_{name}": gdp_change_expr(f"{_FORECAST_COLUMN}_scen_{name}")
            for name in SCENARIO_WEIGHTS
        },
    )
    return changes.filter("reference_date = last_day(add_months(scenario_date, -1))")


def compute_factors(changes: DataFrame, parameters: ModelParameters) -> DataFrame:
    """Compute the log-linear PD factor and collateral index, with at most one row per month."""

    def log_linear_expr(model: str, drivers: Mapping[str, str]) -> str:
        terms = [
            f"{parameters.constant(model, key)} * {column}"
            for key, column in drivers.items()
        ]
        return f"exp({parameters.constant(model, 'constant')} + {' + '.join(terms)})"

    def collateral_index_expr(gdp_column: str) -> str:
        return log_linear_expr(
            "collateral_index", {"d_hpi": "d_hpi", "d_gdp": gdp_column}
        )

    return select_columns(
        changes,
        "reference_date",
        pd_factor=log_linear_expr("pd_factor", {"d_ur": "d_ur", "d_ir": "d_ir"}),
        index_base=collateral_index_expr("d_gdp"),
        **{
            f"index_{name}": collateral_index_expr(f"d_gdp_{name}")
            for name in SCENARIO_WEIGHTS
        },
    )


def evaluate_alerts(
    macro: DataFrame, limits: AlertLimits = AlertLimits(), country: str = HOME_COUNTRY
) -> DataFrame:
    """Check each vintage against the alert thresholds.

    The monthly rules report every published month. The quarterly rules report only breaches and
    sharp falls in unemployment, including in forecast months.
    """

    def change_expr(series: str, periods: int) -> str:
        return f"round({series} - {_shift_expr(series, -periods)}, 4)"

    indicators = derive_columns(
        _clean_monthly_series(macro.filter(f"tnc_country = {literal(country)}")),
        monthly_rise=change_expr("mortgage_interest_rate_hist_m", 12),
        quarterly_rise=change_expr("mortgage_interest_rate_hist_m", 4),
        unemployment_rise=change_expr("unemployment_rate_hist_q", 4),
    )

    def apply_rule_set(
        name: str, rules: list[tuple[str, str]], output_filter: str
    ) -> DataFrame:
        flagged = derive_columns(indicators, flag=case_when(rules, "'pass'")).filter(
            output_filter
        )
        return flagged.selectExpr(
            f"'{name}' AS rule_set",
            *_KEY_COLUMNS[1:],
            f"{name}_rise AS rate_change",
            "flag",
        )

    monthly_alerts = apply_rule_set(
        "monthly",
        [
            (f"unemployment_rate_hist_m >= {limits.unemployment}", "'unemployment'"),
            (f"inflation_rate_hist_q >= {limits.inflation}", "'inflation'"),
            (f"monthly_rise >= {limits.monthly_rate_rise}", "'rate'"),
        ],
        """reference_date <= scenario_date
           AND coalesce(unemployment_rate_hist_m, mortgage_interest_rate_hist_m) IS NOT NULL""",
    )
    quarterly_alerts = apply_rule_set(
        "quarterly",
        [
            (f"unemployment_rate_hist_q > {limits.unemployment}", "'unemployment'"),
            (f"unemployment_rise > {limits.unemployment_change}", "'unemployment'"),
            (f"quarterly_rise > {limits.quarterly_rate_rise}", "'rate'"),
            (f"inflation_rate_hist_q > {limits.inflation}", "'inflation'"),
        ],
        f"flag <> 'pass' OR abs(unemployment_rise) > {limits.unemployment_change}",
    )
    return union_all([monthly_alerts, quarterly_alerts])
