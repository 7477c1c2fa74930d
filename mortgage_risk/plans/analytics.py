"""Analytics jobs outside the monthly close: connected borrowers, roll rates, challenger models."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import in_months, month_end
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH
from mortgage_risk.operators import (
    arrears,
    challengers,
    connections,
    esma,
    macro,
    monitoring,
)
from mortgage_risk.plans.book import ModelRun
from mortgage_risk.plans.deliveries import (
    materialize_arrears_tape,
    read_esma_deliveries,
    tape_b,
)
from mortgage_risk.plans.parallel import materialize_concurrently
from mortgage_risk.portfolios import B
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Store


def connected_borrowers(
    spark: SparkSession, data_dir: str, month: date = date(2026, 9, 30)
) -> DataFrame:
    """Group portfolio B's borrowers into connected components by shared property, with totals."""
    inputs = InputReader(spark, data_dir)
    loan_collateral = esma.join_loans_to_collateral(
        *read_esma_deliveries(inputs, B.name)
    )
    borrower_properties = loan_collateral.select(
        "borrower_identifier", "property_identifier"
    ).distinct()
    balances = tape_b(inputs, [month]).select("borrower_identifier", "current_balance")
    return connections.build_borrower_groups(
        *materialize_concurrently(borrower_properties, balances)
    )


def roll_rate_projection(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Estimate monthly roll rates between arrears buckets and project them, as a check on PD."""
    tape = materialize_arrears_tape(InputReader(spark, data_dir), [B])
    transitions = monitoring.count_monthly_transitions(
        tape, arrears.build_arrears_list(tape, [B])
    )
    return monitoring.project_transitions(transitions, horizon)


def pd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grade's one-year PD with the defaults observed over the next twelve months."""
    model_run = ModelRun.at(spark, data_dir)
    return monitoring.backtest_defaults(
        model_run.risk, model_run.tape, model_run.arrears
    )


def approx_borrower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct borrowers per pool from the raw deliveries."""
    loans = InputReader(spark, data_dir).table("esma_loans")
    return monitoring.estimate_distinct_borrowers(esma.parse_file_metadata(loans))


def learned_arrears_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = date(2026, 3, 31),
) -> DataFrame:
    """Score one month's performing tranches on their probability of falling into arrears.

    The model is trained only on rows whose six-month outcome was known by that month. It is then
    saved and reloaded, so the scores come from the persisted model.
    """
    store = Store(spark, output_dir)
    training_cutoff = month_end(month, -challengers.OUTCOME_WINDOW_MONTHS)
    dataset = challengers.build_arrears_dataset(tape_b(InputReader(spark, data_dir)))
    month_filter = f"{MONTH} <= {literal(training_cutoff)} OR {in_months([month])}"
    dataset = materialize(dataset.filter(month_filter))
    # Save each fitted model to its own directory so that earlier scores remain reproducible.
    model_path = store.path(f"arrears_model/{store.loaded_at:%Y%m%dT%H%M%S%f}")
    challengers.fit_arrears_model(dataset, training_cutoff).save(model_path)
    model = GeneralizedLinearRegressionModel.load(model_path)
    return challengers.score_arrears(dataset.filter(in_months([month])), model)


def learned_macro_pd_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the coefficients of the PD factor from the observed inflow into arrears."""
    inputs = InputReader(spark, data_dir)
    tape = materialize_arrears_tape(inputs, [B])
    inflow = challengers.compute_arrears_inflow(
        tape, arrears.compute_tranche_streaks(tape)
    )
    return challengers.fit_pd_factor(
        inflow, macro.compute_yearly_changes(inputs.table("macro_scenarios"))
    )


def learned_energy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict energy labels from property data, as a challenger to the fixed imputation table."""
    collateral = InputReader(spark, data_dir).latest_load("mo_collateral")
    return challengers.predict_energy_labels(
        materialize(challengers.build_energy_label_dataset(collateral))
    )
