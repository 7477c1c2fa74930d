"""IFRS 9 staging, based on significant increase in credit risk since initial recognition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions.numbers import finite_or_null
from mortgage_risk.functions.sql import case_when, literals
from mortgage_risk.keys import BORROWER_MONTH_KEY, MONTH, TRANCHE_KEY, TRANCHE_MONTH_KEY
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    aggregate_by,
    union_all,
)
from mortgage_risk.portfolios import Portfolios, portfolio_case_expr
from mortgage_risk.sources.scratch import materialize

_ARREARS_TRIGGER = "mpd >= 2 AND arrears_balance > 0 AND pd < 100"
_LIFETIME_TRIGGER = "lifetime_pd > 3 * initial_lifetime_pd"
_GRADE_TRIGGER = "grade IN (15, 16, 17)"

# The revised rules as (stage, reason, condition); the first matching rule applies.
REVISED_STAGING_RULES = (
    (3, "PD 1 or account arrear", "pd = 100 OR account_status = 3"),
    (3, "Forbearance - Non-performing", "forbearance_flag = 'Default'"),
    (2, "Forbearance - Performing", "forbearance_flag IN ('Performing', 'Probation')"),
    (2, "Insurance not provided", "uninsured"),
    (
        2,
        "PD change 200% (Arrears >= 2 months)",
        f"{_ARREARS_TRIGGER} AND number_months_in_arrears >= 2",
    ),
    (2, "PD change 200% (Methodological change)", _ARREARS_TRIGGER),
    (2, "Lifetime PD 3 times initial", _LIFETIME_TRIGGER),
    (2, "High Rating class", _GRADE_TRIGGER),
    (1, "Stage 1", "TRUE"),
)


def _lifetime_pd_expr(pd: str) -> str:
    return f"IF({pd} = 0, 0, {finite_or_null(f'100 * (1 - pow(1 - {pd} / 100, remaining_term))')})"


def first_rows(history: DataFrame) -> DataFrame:
    """Return the history rows that set an initial PD or rate; later months need only these."""
    first_month_columns = ("first_month", "first_rate_month")
    return history.filter(f"{MONTH} IN ({', '.join(first_month_columns)})").select(
        *TRANCHE_MONTH_KEY,
        "borrower_identifier",
        "pd",
        "current_interest_rate",
        *first_month_columns,
    )


def with_initial_recognition(
    risk: DataFrame, portfolios: Portfolios, history: DataFrame | None = None
) -> DataFrame:
    """Add each tranche's first month, initial PD, imputed ``rate`` and both lifetime PDs.

    ``history`` is this function's stored output for earlier months, or its ``first_rows``.
    """
    df = derive_columns(risk, _new="TRUE")
    if history is not None:
        df = union_all([df, first_rows(history)])

    borrower_key = portfolio_case_expr(
        portfolios, lambda p: "borrower_identifier" if p.history_per_borrower else "''"
    )
    history_partition = f"PARTITION BY {', '.join(TRANCHE_KEY)}, _holder"
    ordered_frame = f"ORDER BY {MONTH} ROWS UNBOUNDED PRECEDING"
    running_window = f"OVER ({history_partition}, borrower_identifier {ordered_frame})"
    # Apply the finer-grained window first so that the other window can reuse its sort.
    df = derive_columns(
        derive_columns(df, _holder=borrower_key),
        rate=f"coalesce(current_interest_rate, first(current_interest_rate, TRUE) {running_window})",
        first_rate_month=f"min(nvl2(current_interest_rate, {MONTH}, NULL)) {running_window}",
    )
    df = derive_columns(
        df,
        first_month=f"min({MONTH}) OVER ({history_partition})",
        initial_pd=f"min_by(pd, {MONTH}) OVER ({history_partition})",
    )
    return derive_columns(
        df.filter("_new").drop("_new", "_holder"),
        initial_lifetime_pd=_lifetime_pd_expr("initial_pd"),
        lifetime_pd=_lifetime_pd_expr("pd"),
    )


def with_stages(tranches: DataFrame) -> DataFrame:
    """Stage the tranches that have a rate, assigning each its borrower's worst ``own_stage``."""
    risk_increased = f"({_ARREARS_TRIGGER}) OR {_LIFETIME_TRIGGER} OR {_GRADE_TRIGGER}"
    df = derive_columns(
        tranches.filter("rate IS NOT NULL"),
        own_stage=case_when([("pd = 100", "3"), (risk_increased, "2")], "1"),
    )
    # Most borrowers are entirely in stage 1 and need no lookup row. Materialize the rest so that
    # the planner knows the lookup's size before it shuffles the wide rows.
    worst_stages = aggregate_by(
        df.filter("own_stage > 1"), BORROWER_MONTH_KEY, stage="max(own_stage)"
    )
    return derive_columns(
        join_lookup(df, materialize(worst_stages), BORROWER_MONTH_KEY),
        stage="coalesce(stage, 1)",
    )


def with_revised_stages(flagged_tranches: DataFrame) -> DataFrame:
    """Add the stage and reason under the revised rules. The input must have the register flags.

    Each borrower gets their worst stage, with ties broken alphabetically by reason. Outcomes are
    indexed in that order, so the borrower's outcome is the minimum index across their tranches.
    """
    outcomes = sorted(REVISED_STAGING_RULES, key=lambda rule: (-rule[0], rule[1]))
    stages = f"array({literals(stage for stage, _, _ in outcomes)})"
    reasons = f"array({literals(reason for _, reason, _ in outcomes)})"
    df = derive_columns(
        flagged_tranches,
        own_outcome=case_when(
            (rule[2], str(outcomes.index(rule))) for rule in REVISED_STAGING_RULES
        ),
    )
    worst_outcomes = aggregate_by(
        df.filter(f"own_outcome < {len(outcomes) - 1}"),
        BORROWER_MONTH_KEY,
        outcome="min(own_outcome)",
    )
    return derive_columns(
        join_lookup(df, worst_outcomes, BORROWER_MONTH_KEY),
        own_stage=f"{stages}[own_outcome]",
        own_reason=f"{reasons}[own_outcome]",
        stage=f"{stages}[least(outcome, own_outcome)]",
        stage_reason=f"{reasons}[least(outcome, own_outcome)]",
    ).drop("outcome", "own_outcome")
