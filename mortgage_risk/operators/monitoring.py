"""Model monitoring: backtests, roll rates, missing inputs and drift between model versions."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mortgage_risk.functions.months import shift_month_end
from mortgage_risk.functions.numbers import percent, total
from mortgage_risk.functions.parsing import is_esma_id_present
from mortgage_risk.functions.rating import DEFAULT_GRADE
from mortgage_risk.keys import MONTH, TRANCHE_KEY, TRANCHE_MONTH_KEY
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
)

# 2 ** 14 HyperLogLog registers give a standard error below one percent.
_SKETCH_BITS = 14


def backtest_defaults(
    ratings: DataFrame, tape: DataFrame, arrears: DataFrame
) -> DataFrame:
    """Compare expected and observed defaults over the next twelve months, per month and grade.

    A tranche is in default if its account status or its arrears bucket says so. Tranches already
    in default are excluded. A default still counts if the tranche later cures or leaves the tape.
    """
    status_defaults = tape.filter("account_status = 3").select(*TRANCHE_MONTH_KEY)
    arrears_defaults = arrears.filter("bucket = 'default'").select(*TRANCHE_MONTH_KEY)
    default_months = aggregate_by(
        status_defaults.union(arrears_defaults),
        TRANCHE_KEY,
        defaulted=f"collect_set({MONTH})",
    )
    horizon_end = shift_month_end(MONTH, 12)
    outcomes = derive_columns(
        ratings.filter(f"grade < {DEFAULT_GRADE}").join(
            default_months, list(TRANCHE_KEY), "left"
        ),
        next_default=f"array_min(filter(defaulted, month -> month >= {MONTH}))",
    )
    cohorts = aggregate_by(
        outcomes.filter(f"next_default IS DISTINCT FROM {MONTH}"),
        ("portfolio", MONTH, "grade"),
        tranches="count(*)",
        pd="max(pd)",
        defaults=f"count_if(next_default <= {horizon_end})",
    )
    return derive_columns(
        cohorts.join(
            aggregate_by(tape, ["portfolio"], latest=f"max({MONTH})"), "portfolio"
        ),
        expected_defaults="tranches * pd / 100",
        observed_pct="100 * defaults / tranches",
        complete=f"{horizon_end} <= latest",
    ).drop("latest")


def count_monthly_transitions(tape: DataFrame, arrears: DataFrame) -> DataFrame:
    """Count tranche state transitions between consecutive tape months."""
    join_keys = ["loan_identifier", MONTH]
    states = derive_columns(
        tape.filter("current_balance > 0").join(
            arrears.select(*join_keys, "bucket"), join_keys, "left"
        ),
        from_state="coalesce(bucket, 'performing')",
        next_month=shift_month_end(MONTH, 1),
    )
    window = f"OVER (PARTITION BY loan_identifier ORDER BY {MONTH})"
    to_state = (
        f"IF(lead({MONTH}) {window} = next_month, lead(from_state) {window}, 'closed')"
    )
    transitions = derive_columns(states, to_state=to_state)
    monthly_counts = aggregate_by(
        transitions, ("from_state", "to_state", "next_month"), moves="count(*)"
    )
    observed_counts = monthly_counts.join(
        select_columns(tape, next_month=MONTH).distinct(), "next_month", "left_semi"
    )
    return aggregate_by(observed_counts, ("from_state", "to_state"), moves="sum(moves)")


def project_transitions(transition_counts: DataFrame, months: int) -> DataFrame:
    """Project state transition probabilities for horizons of 1 to ``months`` months.

    States with no outgoing transitions are absorbing. States are arrears buckets, so the matrix
    has a few dozen cells regardless of portfolio size.
    """
    counts = {
        (row.from_state, row.to_state): row.moves for row in transition_counts.collect()
    }
    states = sorted({state for pair in counts for state in pair})
    state_pairs = list(product(states, repeat=2))
    count_matrix = np.reshape(
        [counts.get(pair, 0) for pair in state_pairs], (len(states), len(states))
    )
    row_totals = count_matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        count_matrix, row_totals, out=np.eye(len(states)), where=row_totals > 0
    )
    schema = pa.schema(
        {
            "from_state": pa.string(),
            "to_state": pa.string(),
            "horizon": pa.int32(),
            "probability": pa.float64(),
        }
    )
    rows = [
        dict(zip(schema.names, (*pair, horizon, probability)))
        for horizon in range(1, months + 1)
        for pair, probability in zip(
            state_pairs, np.linalg.matrix_power(transition_matrix, horizon).flat
        )
    ]
    return transition_counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    )


def estimate_distinct_borrowers(dated_loans: DataFrame) -> DataFrame:
    """Count delivered rows and estimate distinct borrowers with HyperLogLog, per pool and month.

    The cumulative count merges the monthly sketches instead of rescanning the rows.
    """
    pool_keys = ("portfolio", "pool_identifier")
    valid_loans = dated_loans.filter(is_esma_id_present("borrower_identifier"))
    monthly_sketches = aggregate_by(
        valid_loans.selectExpr(
            "etl_row", *pool_keys, MONTH, "borrower_identifier"
        ).distinct(),
        (*pool_keys, MONTH),
        delivered_rows="count(*)",
        sketch=f"hll_sketch_agg(borrower_identifier, {_SKETCH_BITS})",
    )
    cumulative_sketch = f"hll_union_agg(sketch) OVER (PARTITION BY {', '.join(pool_keys)} ORDER BY {MONTH})"
    return select_columns(
        monthly_sketches,
        *pool_keys,
        MONTH,
        "delivered_rows",
        borrowers="hll_sketch_estimate(sketch)",
        borrowers_to_date=f"hll_sketch_estimate({cumulative_sketch})",
    )


def count_missing_inputs(risk: DataFrame) -> DataFrame:
    """Count exposures per month that lack a model input and so use a floor or are unrated."""
    return aggregate_by(
        risk,
        ("portfolio", MONTH),
        tranches="count(*)",
        no_baseline="count_if(base IS NULL)",
        no_interest_only_factor="count_if(io IS NULL)",
        no_employment_factor="count_if(employment IS NULL)",
        no_arrears_floor="count_if(ff_floor IS NULL)",
        no_energy_label="count_if(energy_label IS NULL)",
        no_collateral="count_if(collateral IS NULL)",
        no_macro_factor="count_if(pd_factor IS NULL)",
        unrated="count_if(pd IS NULL)",
        unrated_balance=total("balance", where="pd IS NULL"),
    )


def compute_version_drift(base: DataFrame, variant: DataFrame) -> DataFrame:
    """Compare two model versions per month, counting mismatched tranches and the loss drift."""
    compared_columns = (
        "status",
        "mpd",
        "bridge",
        "grade",
        "lgd_weighted",
        "scenario_loss",
    )
    prefixed_variant = select_columns(
        variant,
        *TRANCHE_MONTH_KEY,
        **{f"their_{name}": name for name in compared_columns},
    )
    drift = aggregate_by(
        base.selectExpr(*TRANCHE_MONTH_KEY, *compared_columns).join(
            prefixed_variant, list(TRANCHE_MONTH_KEY)
        ),
        ("portfolio", MONTH),
        tranches="count(*)",
        status_differs="count_if(status IS DISTINCT FROM their_status)",
        past_due_differs="count_if(mpd <> coalesce(their_mpd, 0))",
        bridge_differs="count_if(bridge <> their_bridge)",
        grade_differs="count_if(grade IS DISTINCT FROM their_grade)",
        lgd_differs="count_if(abs(lgd_weighted - their_lgd_weighted) > 1e-9)",
        base_loss=total("scenario_loss"),
        variant_loss=total("their_scenario_loss"),
    )
    return derive_columns(
        drift,
        loss_drift="variant_loss - base_loss",
        loss_drift_pct=percent("loss_drift", "base_loss"),
    )
