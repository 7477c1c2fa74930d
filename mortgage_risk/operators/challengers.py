"""Challenger models, fitted to the data as benchmarks for the fixed grids and tables.

All are fitted by least squares on sums aggregated in Spark, in one or a few passes. There is no
sampling or random seed, so training is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions.months import month_index
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH
from mortgage_risk.operators.arrears import ARREARS_MATERIALITY_THRESHOLD
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
    first_row_per_key,
    union_all,
)

OUTCOME_WINDOW_MONTHS = 6
ENERGY_LABELS = "ABCDEFG"

_CASE_COLUMNS = (
    MONTH,
    "loan_identifier",
    "fell_behind",
    "behind_recently",
    "arrears_balance",
    "debt_to_income",
    "original_loan_to_value",
    "current_loan_to_value",
    "borrowers_employment_status",
    "payment_type",
)

# Light L2 regularisation keeps the normal equations solvable when a feature is constant.
_RIDGE_PENALTY = 1e-3
# Relative to the regressors' scale; variation below this is treated as floating-point noise.
_SINGULARITY_TOLERANCE = 1e-12


def _scaled_feature_exprs(
    value: str, lower_bound: float, upper_bound: float
) -> list[str]:
    """Return SQL for the clipped, min-max scaled value (0.5 if null) and its null indicator."""
    scaled = f"(least(greatest({value}, {lower_bound}), {upper_bound}) - {lower_bound}) / {upper_bound - lower_bound}"
    return [f"nvl2({value}, {scaled}, 0.5)", f"{value} IS NULL"]


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    values = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


_ARREARS_FEATURES = (
    *_scaled_feature_exprs("debt_to_income", 0, 10),
    *_scaled_feature_exprs("original_loan_to_value", 20, 130),
    *_scaled_feature_exprs("current_loan_to_value", 20, 130),
    *(f"borrowers_employment_status = {code}" for code in (4, 5, 6, 8)),
    "payment_type = 6",
    "arrears_balance > 0",
    "behind_recently",
)

_ENERGY_LABEL_FEATURES = (
    "constructionyear IS NULL",
    # Building standards tightened in steps, so fit a separate slope for each 20-year period.
    *(
        _scaled_feature_exprs("constructionyear", year, year + 20)[0]
        for year in range(1900, 2040, 20)
    ),
    *_scaled_feature_exprs("ln(marketvalue)", 11, 14.5),
    *(
        f"typeofrealestate RLIKE '(?i){property_type}'"
        for property_type in ("apartment", "terraced", "detached")
    ),
)


def build_arrears_dataset(tape: DataFrame) -> DataFrame:
    """Return performing tranche-months, labelled ``fell_behind`` if in arrears within six months."""
    is_in_arrears = f"coalesce(account_status IS NOT NULL AND arrears_balance >= {ARREARS_MATERIALITY_THRESHOLD}, FALSE)"

    def any_in_window_expr(frame: str, condition: str) -> str:
        window = (
            f"PARTITION BY loan_identifier ORDER BY month_number RANGE BETWEEN {frame}"
        )
        return f"coalesce(any({condition}) OVER ({window}), FALSE)"

    outstanding = tape.filter("current_balance > 0")
    tranche_months = derive_columns(
        outstanding, listed=is_in_arrears, month_number=month_index(MONTH)
    )
    dataset = derive_columns(
        tranche_months,
        fell_behind=any_in_window_expr(
            f"1 FOLLOWING AND {OUTCOME_WINDOW_MONTHS} FOLLOWING",
            "listed AND account_status IN (2, 3)",
        ),
        behind_recently=any_in_window_expr(
            f"{OUTCOME_WINDOW_MONTHS} PRECEDING AND 1 PRECEDING", "listed"
        ),
    )
    return dataset.filter("NOT listed").selectExpr(*_CASE_COLUMNS)


def fit_arrears_model(
    dataset: DataFrame, cutoff_month: date
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on the observations up to and including ``cutoff_month``.

    One pseudo-observation with null features is added per class, so the odds stay finite when
    either class is absent.
    """
    observed = dataset.filter(f"{MONTH} <= {literal(cutoff_month)}")
    pseudo_observations = dataset.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id = 1 AS fell_behind"
    )
    training = derive_columns(
        union_all([observed, pseudo_observations]), label="double(fell_behind)"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    return regression.fit(_with_feature_vector(training, _ARREARS_FEATURES))


def score_arrears(
    dataset: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Predict each row's probability of arrears, rounded so summation order does not affect it."""
    scored = model.transform(_with_feature_vector(dataset, _ARREARS_FEATURES))
    return select_columns(
        scored, "loan_identifier", "fell_behind", score="round(prediction, 6)"
    )


def build_energy_label_dataset(collateral: DataFrame) -> DataFrame:
    """Return one row per property, with its energy label if valid and a 20% holdout flag."""
    latest_collateral = first_row_per_key(
        collateral, ["collateralindexnumber"], "applicationindexnumber DESC, loannumber"
    )
    return select_columns(
        latest_collateral,
        "collateralindexnumber",
        "constructionyear",
        "marketvalue",
        "typeofrealestate",
        known_label=rf"IF(energylabel RLIKE r'^(A\++|[{ENERGY_LABELS}])\z', left(energylabel, 1), NULL)",
        held_out="collateralindexnumber % 5 = 0",
    )


def predict_energy_labels(properties: DataFrame) -> DataFrame:
    """Predict each property's label. Labels are ordinal, so their rank is regressed and rounded."""
    df = _with_feature_vector(properties, _ENERGY_LABEL_FEATURES)
    training = derive_columns(
        df.filter("known_label IS NOT NULL AND NOT held_out"),
        label=f"double(instr('{ENERGY_LABELS}', known_label))",
    )
    predicted_label = "string(NULL)"
    if not training.isEmpty():
        df = (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(training)
            .transform(df)
        )
        rank = f"least(greatest(round(prediction), 1), {len(ENERGY_LABELS)})"
        predicted_label = f"substr('{ENERGY_LABELS}', int({rank}), 1)"
    return select_columns(
        df,
        "collateralindexnumber",
        "known_label",
        "held_out",
        predicted_label=predicted_label,
    )


def compute_arrears_inflow(tape: DataFrame, streaks: DataFrame) -> DataFrame:
    """Compute the share of outstanding tranches entering arrears in each month after the first."""
    monthly_inflow = aggregate_by(
        union_all(
            [tape.select(MONTH, "current_balance"), streaks.select(MONTH, "streak")]
        ),
        [MONTH],
        inflow="try_divide(count_if(streak = 1), count_if(current_balance > 0))",
    )
    return monthly_inflow.filter(
        F.col(MONTH) > tape.selectExpr(f"min({MONTH})").scalar()
    )


def fit_pd_factor(inflow: DataFrame, macro_changes: DataFrame) -> DataFrame:
    """Regress log inflow on the changes in unemployment and mortgage rate, in closed form."""
    observations = inflow.join(
        macro_changes, F.expr(f"scenario_date = {MONTH}")
    ).filter("inflow > 0 AND d_ur IS NOT NULL AND d_ir IS NOT NULL")

    def slope_expr(regressor: str, other_regressor: str) -> str:
        determinant = "var_pop(d_ur) * var_pop(d_ir) - pow(covar_pop(d_ur, d_ir), 2)"
        numerator = f"""var_pop({other_regressor}) * covar_pop({regressor}, ln(inflow))
            - covar_pop(d_ur, d_ir) * covar_pop({other_regressor}, ln(inflow))"""
        tolerance = f"{_SINGULARITY_TOLERANCE} * avg(d_ur * d_ur) * avg(d_ir * d_ir)"
        return f"IF({determinant} > {tolerance}, ({numerator}) / ({determinant}), NULL)"

    unemployment_slope = slope_expr("d_ur", "d_ir")
    rate_slope = slope_expr("d_ir", "d_ur")
    coefficients = aggregate_by(
        observations,
        (),
        months="count(*)",
        constant=f"avg(ln(inflow)) - {unemployment_slope} * avg(d_ur) - {rate_slope} * avg(d_ir)",
        d_ur=unemployment_slope,
        d_ir=rate_slope,
    )
    terms = coefficients.unpivot(
        "months", ["constant", "d_ur", "d_ir"], "term", "coefficient"
    )
    return terms.select("term", "coefficient", "months")
