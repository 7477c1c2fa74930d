"""Build the arrears list: delinquent tranches, consecutive months in arrears and default status.

Each month's list depends on the previous month. The recurrence is solved with window functions
partitioned by tranche, so any number of months takes one pass, and only rows in arrears are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions.months import (
    month_index,
    calendar_months_between,
    shift_month_end,
)
from mortgage_risk.functions.numbers import percent, stable_sum
from mortgage_risk.functions.sql import case_when
from mortgage_risk.keys import BORROWER_MONTH_KEY, MONTH, TRANCHE_KEY, TRANCHE_MONTH_KEY
from mortgage_risk.operators.relational import (
    conform_to_schema,
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.portfolios import Portfolios, portfolio_setting_expr

# Minimum arrears, in euros, for a tranche to appear on the arrears list.
ARREARS_MATERIALITY_THRESHOLD = 5
# Minimum arrears for default, as a percentage of the borrower's balance (0.95 rounds to 1%).
DEFAULT_RATIO_THRESHOLD = 0.95
# Minimum consecutive months in arrears before a tranche can be in default.
DEFAULT_STREAK_THRESHOLD = 3
PROBATION_MONTHS = 12

# Tape columns required to build the arrears list.
TAPE_COLUMNS = (
    *TRANCHE_MONTH_KEY,
    "borrower_identifier",
    "segment",
    "account_status",
    "current_balance",
    "arrears_balance",
)

ARREARS_LIST_SCHEMA = """
    portfolio STRING, pool_cut_off_date DATE, loan_identifier STRING, borrower_identifier STRING,
    segment STRING, bucket STRING, account_status INT, streak INT, first_date DATE,
    own_arrears DOUBLE, total_arrears DOUBLE, ratio DOUBLE, current_balance DOUBLE,
    borrower_balance DOUBLE
"""

_TRANCHE_IN_ARREARS = (
    f"account_status IS NOT NULL AND own_arrears >= {ARREARS_MATERIALITY_THRESHOLD}"
)
_HAS_MATERIAL_TOTAL_ARREARS = f"total_arrears > {ARREARS_MATERIALITY_THRESHOLD}"
_PARTITION_BY_TRANCHE = f"PARTITION BY {', '.join(TRANCHE_KEY)}"


def _default_test_applies_expr(status: str, streak: str) -> str:
    """Return the SQL condition under which this month's ratio overrides the prior default flag."""
    return f"{status} IN (2, 3) AND {streak} >= {DEFAULT_STREAK_THRESHOLD}"


def _arrears_bucket_expr(is_default: str, status: str, streak: str) -> str:
    exceeds_threshold = f"{_default_test_applies_expr(status, streak)} AND {streak} > {DEFAULT_STREAK_THRESHOLD}"
    rules = [
        (is_default, "'default'"),
        (exceeds_threshold, f"'>{DEFAULT_STREAK_THRESHOLD}'"),
    ]
    return case_when(rules, f"string({streak})")


def _with_arrears_amounts(
    tape: DataFrame, portfolios: Portfolios, candidates: DataFrame
) -> DataFrame:
    """Return the outstanding ``candidates`` with tranche-level and borrower-level arrears."""
    is_outstanding = "current_balance > 0"
    borrower_totals = aggregate_by(
        tape.filter(is_outstanding),
        BORROWER_MONTH_KEY,
        tranches="count(*)",
        borrower_arrears=stable_sum("arrears_balance"),
        borrower_balance=stable_sum("current_balance"),
    )
    is_per_borrower = portfolio_setting_expr(portfolios, "arrears_per_borrower")
    return derive_columns(
        join_lookup(
            candidates.filter(is_outstanding),
            borrower_totals,
            BORROWER_MONTH_KEY,
            "inner",
        ),
        own_arrears=f"IF({is_per_borrower}, arrears_balance / tranches, arrears_balance)",
        total_arrears=f"IF({is_per_borrower}, arrears_balance, borrower_arrears)",
        ratio=percent("arrears_balance", "borrower_balance"),
    )


def build_arrears_list(
    tape: DataFrame, portfolios: Portfolios, previous_arrears: DataFrame | None = None
) -> DataFrame:
    """Return one row per tranche and month in arrears, with its streak, first date and bucket.

    ``previous_arrears`` is the stored list for the months immediately before those on ``tape``.
    Its rows initialise each run with their stored streak and default flag, so an incremental
    load gives the same result as a full recomputation.
    """
    candidates = tape.filter(f"arrears_balance >= {ARREARS_MATERIALITY_THRESHOLD}")
    delinquent = _with_arrears_amounts(tape, portfolios, candidates).filter(
        _TRANCHE_IN_ARREARS
    )
    df = conform_to_schema(delinquent, ARREARS_LIST_SCHEMA, fill=True)
    if previous_arrears is not None:
        df = union_all([df, previous_arrears])

    tranche_window = f"OVER ({_PARTITION_BY_TRANCHE} ORDER BY {MONTH})"
    is_same_history = f"""(NOT {portfolio_setting_expr(portfolios, "history_per_borrower")}
        OR lag(borrower_identifier) {tranche_window} = borrower_identifier)"""
    df = derive_columns(
        df,
        stored="streak IS NOT NULL",
        follows=f"lag({MONTH}) {tranche_window} = {shift_month_end(MONTH, -1)} AND {is_same_history}",
    )
    df = derive_columns(
        df, run=f"max(IF(follows AND NOT stored, NULL, {MONTH})) {tranche_window}"
    )

    run_window = f"OVER ({_PARTITION_BY_TRANCHE}, run ORDER BY {MONTH})"
    df = derive_columns(
        df,
        since=f"min(IF(stored, first_date, IF({_HAS_MATERIAL_TOTAL_ARREARS}, {MONTH}, NULL))) {run_window}",
    )
    # When arrears are reported per borrower, an amount equal to the threshold cannot start a run.
    df = df.filter(
        f"since IS NOT NULL OR NOT {portfolio_setting_expr(portfolios, 'arrears_per_borrower')}"
    )
    df = derive_columns(
        df, streak=f"sum(coalesce(streak, 1)) {run_window}", first_date="since"
    )

    # Forward-fill the default flag through months in which it is null.
    default_flag = case_when(
        [
            ("stored", "bucket = 'default'"),
            (
                _default_test_applies_expr("account_status", "streak"),
                f"ratio >= {DEFAULT_RATIO_THRESHOLD}",
            ),
            (_HAS_MATERIAL_TOTAL_ARREARS, "NULL"),
        ],
        "FALSE",
    )
    is_default = f"last({default_flag}, TRUE) {run_window}"
    df = derive_columns(
        df, bucket=_arrears_bucket_expr(is_default, "account_status", "streak")
    )
    return conform_to_schema(df.filter("NOT stored"), ARREARS_LIST_SCHEMA)


def compute_tranche_streaks(tape: DataFrame) -> DataFrame:
    """Compute only the arrears streaks, for tapes that report arrears per tranche.

    These need no borrower totals, so the risk model does not have to wait for the arrears list.
    """
    delinquent = derive_columns(tape, own_arrears="arrears_balance").filter(
        f"current_balance > 0 AND {_TRANCHE_IN_ARREARS}"
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    runs = derive_columns(
        delinquent,
        run=f"{month_index(MONTH)} - row_number() OVER ({_PARTITION_BY_TRANCHE} ORDER BY {MONTH})",
    )
    streak = f"row_number() OVER ({_PARTITION_BY_TRANCHE}, run ORDER BY {MONTH})"
    return select_columns(
        runs, *TRANCHE_MONTH_KEY, "borrower_identifier", streak=streak
    )


def _next_state_expr(previous_state: str, current_row: str) -> str:
    """Return the SQL for a tranche's next state, given the previous month's (nullable) state."""
    streak = f"coalesce({previous_state}.streak, 0) + 1"
    status = f"{current_row}.account_status"
    is_default = f"""IF({_default_test_applies_expr(status, streak)}, {current_row}.ratio >= {DEFAULT_RATIO_THRESHOLD},
        {previous_state}.bucket = 'default' AND {current_row}.total_arrears > {ARREARS_MATERIALITY_THRESHOLD})"""
    is_cured = f"{previous_state}.bucket IN ('default', 'probation') AND {current_row}.total_arrears = 0"
    months_since_arrears = calendar_months_between(
        f"{previous_state}.last_arrears_date", f"{current_row}.{MONTH}"
    )

    def state_expr(bucket: str, streak_months: str, last_arrears_date: str) -> str:
        return f"""struct({current_row}.{MONTH} AS {MONTH},
            {current_row}.borrower_identifier AS borrower_identifier,
            {bucket} AS bucket, {streak_months} AS streak, {last_arrears_date} AS last_arrears_date)"""

    arrears_state = state_expr(
        _arrears_bucket_expr(is_default, status, streak),
        streak,
        f"{current_row}.{MONTH}",
    )
    return case_when(
        [
            (f"{is_cured} AND {months_since_arrears} > {PROBATION_MONTHS}", "NULL"),
            (
                is_cured,
                state_expr("'probation'", "0", f"{previous_state}.last_arrears_date"),
            ),
            (f"{current_row}.behind", arrears_state),
        ]
    )


def build_arrears_list_with_probation(
    tape: DataFrame, portfolios: Portfolios
) -> DataFrame:
    """Build the arrears list with a twelve-month probation period for cured defaults.

    Probation feeds back into the streak, so each tranche's months are folded in order. Only
    tranches that were ever in arrears are processed, each as one row holding an array of months.
    """
    ever_delinquent = tape.filter(
        f"arrears_balance >= {ARREARS_MATERIALITY_THRESHOLD}"
    ).select(*TRANCHE_KEY)
    tranche_months = _with_arrears_amounts(
        tape, portfolios, tape.join(ever_delinquent, list(TRANCHE_KEY), "left_semi")
    )
    month_struct = f"""struct({MONTH}, borrower_identifier, account_status, total_arrears, ratio,
        {_TRANCHE_IN_ARREARS} AS behind)"""
    histories = aggregate_by(
        tranche_months, TRANCHE_KEY, months=f"sort_array(collect_list({month_struct}))"
    )

    empty_states = f"""CAST(array() AS ARRAY<STRUCT<{MONTH}: DATE, borrower_identifier: STRING,
        bucket: STRING, streak: INT, last_arrears_date: DATE>>)"""
    latest_state = "try_element_at(states, -1)"
    previous_state = f"IF({latest_state}.{MONTH} = {shift_month_end(f'now.{MONTH}', -1)}, {latest_state}, NULL)"
    next_state = f"transform(array({previous_state}), previous -> {_next_state_expr('previous', 'now')})"
    states = f"aggregate(months, {empty_states}, (states, now) -> concat(states, {next_state}))"
    return histories.selectExpr(*TRANCHE_KEY, f"inline({states})").filter(
        "bucket IS NOT NULL"
    )
