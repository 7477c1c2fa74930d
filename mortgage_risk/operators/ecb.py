"""Validate and parse loan tapes delivered in the ECB template."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions import parsing
from mortgage_risk.functions.months import MonthFilter, in_months, may_contain_month
from mortgage_risk.functions.sql import case_when
from mortgage_risk.keys import MONTH
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    first_row_per_key,
)
from mortgage_risk.sources import schemas

_DATE_SEPARATORS = "-./"
# Parses the cut-off date (reporting month) of a raw row.
CUT_OFF_DATE_EXPR = parsing.day_first_date(MONTH, _DATE_SEPARATORS)

_ID_COLUMNS = ("loan_identifier", "borrower_identifier")
_COLUMN_PARSERS = (
    (schemas.ECB_TEXT_FIELDS, parsing.ecb_text),
    (schemas.ECB_INTEGER_FIELDS, parsing.whole_number),
    (schemas.ECB_NUMERIC_FIELDS, parsing.number),
    (schemas.ECB_YEAR_MONTH_FIELDS, parsing.year_month),
    (schemas.ECB_DATE_FIELDS, parsing.iso_date),
)


def _rejection_reason_expr(month_expr: str) -> str:
    """Return SQL for the reason a raw row fails key validation, or null if it is valid."""
    return case_when(
        [
            (f"{month_expr} IS NULL", "'unreadable cut-off date'"),
            (
                f"{month_expr} <> last_day({month_expr})",
                "'cut-off date is not a month-end'",
            ),
            (
                f"{parsing.ecb_text('loan_identifier')} IS NULL",
                "'missing loan identifier'",
            ),
            (
                f"{parsing.ecb_text('borrower_identifier')} IS NULL",
                "'missing borrower identifier'",
            ),
        ]
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the distinct raw rows with invalid keys, adding ``reason`` and ``arrival_month``."""
    validated_df = derive_columns(
        raw_df,
        reason=_rejection_reason_expr(CUT_OFF_DATE_EXPR),
        arrival_month="last_day(etl_updated)",
    )
    return validated_df.filter("reason IS NOT NULL").distinct()


def cut_off_prefilter_expr(months: MonthFilter) -> str:
    """Return a coarse month predicate on raw rows that can be pushed down to the scan."""
    return may_contain_month(MONTH, months, *(f"%m{sep}%Y" for sep in _DATE_SEPARATORS))


def get_valid_rows(raw_df: DataFrame, months: MonthFilter = None) -> DataFrame:
    """Return the raw rows with valid keys. Only the cut-off date is parsed."""
    is_month_end = f"day(date_add({MONTH}, 1)) = 1"
    has_valid_keys = " AND ".join(
        [
            is_month_end,
            *(f"{parsing.ecb_text(name)} IS NOT NULL" for name in _ID_COLUMNS),
        ]
    )
    prefiltered_df = raw_df.filter(cut_off_prefilter_expr(months))
    return derive_columns(prefiltered_df, pool_cut_off_date=CUT_OFF_DATE_EXPR).filter(
        f"{has_valid_keys} AND {in_months(months)}"
    )


def build_canonical_tape(raw_df: DataFrame, months: MonthFilter = None) -> DataFrame:
    """Build the canonical tape from the latest record per tranche and month.

    Only records with a positive current balance or retained amount are kept.
    """
    field_exprs = {
        name: parse(name) for names, parse in _COLUMN_PARSERS for name in names
    }
    field_exprs.update({name: name for name in _ID_COLUMNS})
    for balance_col in ("original_balance", "current_balance"):
        field_exprs[balance_col] = (
            f"coalesce({field_exprs[balance_col]}, IF({balance_col} RLIKE '[A-Za-z]', 0, NULL))"
        )
    field_exprs["date_last_current"] = f"last_day({field_exprs['date_last_current']})"
    field_exprs["number_months_in_arrears"] = (
        f"IF({field_exprs['arrears_balance']} <= 5, NULL, {field_exprs['number_months_in_arrears']})"
    )
    # Parse before deduplicating: the raw strings are twice as much data to sort and shuffle.
    typed_df = select_columns(
        get_valid_rows(raw_df, months), "etl_row", MONTH, **field_exprs
    )
    latest_df = first_row_per_key(
        typed_df, ("loan_identifier", MONTH), "etl_row DESC"
    ).drop("etl_row")
    return latest_df.filter("current_balance > 0 OR retained_amount > 0")
