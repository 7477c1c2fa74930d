"""Standalone jobs for each risk model layer, computed from the raw deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.keys import MONTH
from mortgage_risk.operators import arrears, exposures, macro, monitoring
from mortgage_risk.operators.macro import SCENARIO_WEIGHTS
from mortgage_risk.plans.book import ModelRun
from mortgage_risk.plans.deliveries import materialize_arrears_tape
from mortgage_risk.portfolios import SCENARIO_PORTFOLIOS, A, B, Portfolio
from mortgage_risk.sources.inputs import InputReader

# Key columns, which come first in every layer.
LAYER_KEY = ("portfolio", MONTH, "loan_identifier")

# Layers persisted by a close, mapped to the columns they select from the full model output.
RISK_LAYERS = {
    "probability_of_default": (*LAYER_KEY, "pd_ttc", "pd_pit", "grade", "pd"),
    "loss_given_default": (
        *LAYER_KEY,
        "collateral",
        "recovery",
        "lgd",
        "one_year_loss",
        "performance_trigger",
        "province",
    ),
    "scenario_risk": (
        *LAYER_KEY,
        "grade",
        "pd",
        *(f"lgd_{scenario}" for scenario in SCENARIO_WEIGHTS),
        "lgd_weighted",
        "scenario_loss AS one_year_loss",
    ),
}


def macro_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each country and vintage's macroeconomic series with its latest value."""
    return macro.fill_series(InputReader(spark, data_dir).table("macro_scenarios"))


def macro_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each scenario's PD factor and collateral index from macroeconomic changes."""
    return ModelRun.at(spark, data_dir).macro_factors


def active_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the active tranches, with net balance, borrower total, guarantee and risk weight."""
    model_run = ModelRun.at(spark, data_dir)
    active_df = exposures.build_live_tranches(model_run.tape, model_run.portfolios)
    return exposures.with_borrower_totals(active_df).selectExpr(
        *LAYER_KEY,
        "borrower_identifier",
        "pool_identifier",
        "segment",
        "bridge",
        "balance",
        "undrawn",
        "income",
        "borrower_balance",
        "guarantee",
        "rwa",
        "remaining_term",
        "account_status",
        "number_months_in_arrears",
        "borrowers_employment_status",
        "loan_term",
        "payment_type",
        "arrears_balance",
        "payment_due",
        "original_balance",
        "current_interest_rate",
        "original_loan_to_value",
        "current_loan_to_value",
        "current_valuation_amount",
        "date_of_loan_maturity",
        "interest_revision_date_1",
    )


def borrower_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borrower's debt to income and collateral, with and without bridge loans."""
    model_run = ModelRun.at(spark, data_dir)
    active_df = exposures.build_live_tranches(model_run.tape, model_run.portfolios)
    return exposures.with_leverage(
        exposures.with_borrower_totals(active_df)
    ).selectExpr(
        *LAYER_KEY,
        "borrower_identifier",
        "borrower_balance",
        "borrower_bridge_balance",
        "borrower_valuation",
        "debt_ratio",
        "debt_ratio_without_bridge",
    )


def _build_arrears_list(
    spark: SparkSession, data_dir: str, portfolio: Portfolio
) -> DataFrame:
    tape = materialize_arrears_tape(InputReader(spark, data_dir), [portfolio])
    return arrears.build_arrears_list(tape, [portfolio]).drop("portfolio")


def arrears_list_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive streaks, buckets and defaults from portfolio A's borrower-level arrears."""
    return _build_arrears_list(spark, data_dir, A)


def arrears_list_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive streaks, buckets and defaults from portfolio B's tranche-level arrears."""
    return _build_arrears_list(spark, data_dir, B)


def arrears_probation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track portfolio B's arrears with twelve months of probation after a default is cured."""
    arrears_df = arrears.build_arrears_list_with_probation(
        materialize_arrears_tape(InputReader(spark, data_dir), [B]), [B]
    )
    return arrears_df.selectExpr(
        MONTH,
        "loan_identifier",
        "borrower_identifier",
        "bucket",
        "streak",
        "last_arrears_date",
    )


def past_due_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure's status, months past due and arrears ratio as used by the model."""
    exposures_df = ModelRun.at(spark, data_dir).exposures
    return exposures_df.selectExpr(*LAYER_KEY, "status", "mpd", "arrears_ratio")


def energy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each exposure's energy label, or impute it from build year and property type."""
    model_run = ModelRun.at(spark, data_dir)
    active_df = exposures.build_live_tranches(model_run.delivered, model_run.portfolios)
    return model_run.labelled(active_df).selectExpr(
        *LAYER_KEY, "energy_label", "imputed"
    )


def affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly interest, redemption, debt service, and the DTI and DSCR ratios."""
    exposures_df = ModelRun.at(spark, data_dir).exposures
    return exposures_df.selectExpr(
        *LAYER_KEY, "interest", "redemption", "debt_service", "dti", "dscr"
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each exposure its loan-to-value, affordability, term and rate-reset bands."""
    return exposures.with_risk_bands(ModelRun.at(spark, data_dir).exposures).selectExpr(
        *LAYER_KEY,
        "ltv_band",
        "original_ltv_band",
        "term_band",
        "ltv_class",
        "dti_class",
        "months_to_revision",
        "reset_class",
    )


def foreclosure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime and annual foreclosure frequency from grids, arrears and energy label."""
    frequencies_df = ModelRun.at(spark, data_dir).frequencies
    return frequencies_df.selectExpr(
        *LAYER_KEY, "base", "io", "employment", "ff_floor", "ff", "annual_ff"
    )


def probability_of_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive through-the-cycle and point-in-time PD and grade it on the master scale."""
    return ModelRun.at(spark, data_dir).risk.selectExpr(
        *RISK_LAYERS["probability_of_default"]
    )


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate collateral to a borrower's tranches and derive recovery, LGD and one-year loss."""
    return ModelRun.at(spark, data_dir).risk.selectExpr(
        *RISK_LAYERS["loss_given_default"]
    )


def scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PD, LGD and one-year loss per scenario (down, neutral, up) and scenario-weighted."""
    return ModelRun.at(spark, data_dir).risk.selectExpr(*RISK_LAYERS["scenario_risk"])


def scenario_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scenario variants of the model and measure their drift from the base model."""
    base_run = ModelRun.at(spark, data_dir)
    variant_run = replace(
        base_run, portfolios=SCENARIO_PORTFOLIOS, stored_tape=base_run.tape
    )
    return monitoring.compute_version_drift(base_run.risk, variant_run.risk)


def model_input_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exposures with a missing grid entry, label, valuation or macro factor."""
    return monitoring.count_missing_inputs(ModelRun.at(spark, data_dir).risk)
