"""Convert deliveries in the ESMA template to the canonical tape.

Loans and collateral arrive as separate files. The portfolio, month and pool of a row are only
available from its file name.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from mortgage_risk.functions import parsing
from mortgage_risk.functions.months import MonthFilter, in_months, may_contain_month
from mortgage_risk.functions.numbers import EXACT_DECIMAL_TYPE, exact
from mortgage_risk.functions.sql import case_when, is_in, literal, map_lookup
from mortgage_risk.keys import MONTH, TRANCHE_MONTH_KEY
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    first_row_per_key,
    top_n_per_key,
    union_all,
)
from mortgage_risk.sources import schemas
from mortgage_risk.sources.parameters import ModelParameters

# Fixed rate types use the full interest rate as the margin; floating types report it separately.
FIXED_RATE_TYPES = ("FXRL", "FXPR", "FLCF")
FLOATING_RATE_TYPES = ("FLIF", "FINX", "CAPP", "FLFL", "FLCA")


class _FileNameExprs(NamedTuple):
    """SQL expressions that validate a source file name and parse its portfolio, pool and month."""

    readable: str
    portfolio: str
    pool: str
    month: str


def _build_file_name_exprs(
    portfolio: str, condition: str, pool_at: int, month_at: int, separator: str
) -> _FileNameExprs:
    return _FileNameExprs(
        readable=f"{condition} AND {parsing.has_month_at('etl_source_file', month_at, separator)}",
        portfolio=literal(portfolio),
        pool=f"substr(etl_source_file, {pool_at}, 3)",
        month=parsing.parse_month_end_at("etl_source_file", month_at, separator),
    )


# File names that start with six digits belong to portfolio A; all others belong to portfolio B.
_HAS_SIX_DIGIT_PREFIX = "etl_source_file RLIKE '^[0-9]{6}'"
_FILE_NAME_EXPRS_BY_PORTFOLIO = {
    "A": _build_file_name_exprs(
        "A", _HAS_SIX_DIGIT_PREFIX, pool_at=18, month_at=1, separator=""
    ),
    "B": _build_file_name_exprs(
        "B", f"NOT {_HAS_SIX_DIGIT_PREFIX}", pool_at=38, month_at=42, separator="_"
    ),
}
_COMBINED_FILE_NAME_EXPRS = _FileNameExprs(
    *(
        f"IF({_HAS_SIX_DIGIT_PREFIX}, {a}, {b})"
        for a, b in zip(*_FILE_NAME_EXPRS_BY_PORTFOLIO.values())
    )
)

FILE_PORTFOLIO_EXPR = _COMBINED_FILE_NAME_EXPRS.portfolio
# Reporting month of a raw row, or null if its file name cannot be parsed.
FILE_MONTH_EXPR = (
    f"IF({_COMBINED_FILE_NAME_EXPRS.readable}, {_COMBINED_FILE_NAME_EXPRS.month}, NULL)"
)

_TAPE_FIELDS_SCHEMA = """
    borrowers_employment_status INT, purpose INT, payment_type INT,
    principal_payment_frequency INT, interest_rate_type INT, account_status INT,
    occupancy_type INT, property_type INT, original_valuation_type INT, current_valuation_type INT,
    type_of_guarantee_provider INT, repayment_method INT, loan_term INT,
    interest_rate_reset_interval INT, number_months_in_arrears INT, primary_income DOUBLE,
    secondary_income DOUBLE, original_balance DOUBLE, current_balance DOUBLE,
    retained_amount DOUBLE, payment_due DOUBLE, debt_to_income DOUBLE,
    current_interest_rate DOUBLE, current_interest_rate_margin DOUBLE,
    original_loan_to_value DOUBLE, valuation_amount DOUBLE, current_loan_to_value DOUBLE,
    current_valuation_amount DOUBLE, arrears_balance DOUBLE, arrears_1_month_ago DOUBLE,
    arrears_2_months_ago DOUBLE, loan_origination_date DATE, date_of_loan_maturity DATE,
    interest_revision_date_1 DATE, valuation_date DATE
"""
_TAPE_KEYS_SCHEMA = """
    pool_cut_off_date DATE, loan_identifier STRING, borrower_identifier STRING,
    pool_identifier STRING, property_identifier STRING
"""
TAPE_A_SCHEMA = f"{_TAPE_KEYS_SCHEMA}, {_TAPE_FIELDS_SCHEMA}"
TAPE_B_SCHEMA = f"{_TAPE_KEYS_SCHEMA}, loan_number STRING, {_TAPE_FIELDS_SCHEMA}"

# A tranche is included in the tape only once it has been added to a pool.
_IS_POOLED = f"NOT {parsing.is_esma_no_data('pool_additional_date')}"

_ID_COLUMNS = (
    "loan_identifier",
    "borrower_identifier",
    "pool_identifier",
    "property_identifier",
)
_INTEGER_COLUMNS = (
    "loan_term",
    "interest_rate_reset_interval",
    "number_months_in_arrears",
)
_NUMERIC_COLUMNS = (
    "primary_income",
    "secondary_income",
    "original_balance",
    "payment_due",
    "debt_to_income",
    "current_interest_rate",
    "original_loan_to_value",
    "valuation_amount",
    "current_loan_to_value",
    "current_valuation_amount",
    "arrears_balance",
)
_DATE_COLUMNS = (
    "loan_origination_date",
    "date_of_loan_maturity",
    "interest_revision_date_1",
    "valuation_date",
)


def parse_file_metadata(
    raw_df: DataFrame, portfolio: str | None = None, months: MonthFilter = None
) -> DataFrame:
    """Add the portfolio, month and pool from the file name, dropping rows with an invalid name."""
    file_name_exprs = (
        _FILE_NAME_EXPRS_BY_PORTFOLIO[portfolio]
        if portfolio
        else _COMBINED_FILE_NAME_EXPRS
    )
    prefiltered_df = raw_df.filter(
        may_contain_month("etl_source_file", months, "%Y%m", "%Y_%m")
    )
    parsed_df = derive_columns(
        prefiltered_df.filter(file_name_exprs.readable),
        portfolio=file_name_exprs.portfolio,
        pool_cut_off_date=file_name_exprs.month,
        pool_identifier=file_name_exprs.pool,
    )
    return parsed_df.filter(in_months(months))


def filed_rows(
    raw_df: DataFrame, portfolio: str | None = None, months: MonthFilter = None
) -> DataFrame:
    """Apply ``parse_file_metadata`` to the rows that have a loan identifier."""
    return parse_file_metadata(
        raw_df.filter(parsing.is_esma_id_present("loan_identifier")), portfolio, months
    )


def _deduplicate_loans(loans: DataFrame) -> DataFrame:
    valid_df = loans.filter(parsing.is_esma_id_present("borrower_identifier"))
    latest_df = first_row_per_key(valid_df, TRANCHE_MONTH_KEY, "etl_row DESC")
    return latest_df.drop("etl_row", "etl_updated", "etl_source_file")


def _filter_collateral_with_id(collateral: DataFrame) -> DataFrame:
    return collateral.filter(parsing.is_esma_id_present("property_identifier"))


def join_loans_to_collateral(loans: DataFrame, collateral: DataFrame) -> DataFrame:
    """Join loans to collateral, returning one row per tranche, month and property.

    Both inputs come from ``filed_rows``. The loan and collateral fields remain strings.
    """
    join_keys = (*TRANCHE_MONTH_KEY, "pool_identifier")
    properties = first_row_per_key(
        _filter_collateral_with_id(collateral),
        (*join_keys, "property_identifier"),
        "etl_row DESC",
    )
    return join_lookup(
        properties, _deduplicate_loans(loans), join_keys, "inner"
    ).selectExpr(
        "portfolio",
        MONTH,
        "loan_identifier",
        "property_identifier",
        "pool_identifier",
        *schemas.ESMA_LOAN_FIELDS,
        *schemas.ESMA_COLLATERAL_FIELDS,
    )


def join_loans_to_first_property(loans: DataFrame, collateral: DataFrame) -> DataFrame:
    """Join each tranche to its lowest property ID, returning one row per tranche and month.

    Pool equality is written as a range predicate to keep it out of the join key. The join can
    then reuse the partitioning from deduplication, so the wide loan rows are shuffled only once.
    """
    first_properties = first_row_per_key(
        _filter_collateral_with_id(collateral),
        (*TRANCHE_MONTH_KEY, "pool_identifier"),
        "property_identifier, etl_row DESC",
    ).withColumnRenamed("pool_identifier", "collateral_pool")
    joined_df = _deduplicate_loans(loans).join(
        first_properties, list(TRANCHE_MONTH_KEY)
    )
    return joined_df.filter(
        "pool_identifier >= collateral_pool AND pool_identifier <= collateral_pool"
    )


def _net_of_deposit_expr(balance_expr: str) -> str:
    """Return SQL for the balance minus the deposit, using decimals to keep cents exact."""
    return f"double({balance_expr} - coalesce({parsing.number('deposit_amount', EXACT_DECIMAL_TYPE)}, 0))"


def _common_field_exprs(
    parameters: ModelParameters, parse_date: Callable[[str], str]
) -> dict[str, str]:
    """Return the conversion expressions shared by both portfolios, keyed by canonical column."""
    rate = parsing.number("current_interest_rate")
    margin = parsing.number("current_interest_rate_margin")
    return {
        **{
            name: map_lookup(parameters.codes(name), name, result_type="INT")
            for name in (*schemas.ESMA_LOAN_CODES, *schemas.ESMA_COLLATERAL_CODES)
        },
        **{name: parsing.whole_number(name) for name in _INTEGER_COLUMNS},
        **{name: parsing.number(name) for name in _NUMERIC_COLUMNS},
        **{name: parse_date(name) for name in _DATE_COLUMNS},
        "repayment_method": "IF(payment_type = 'BLLT', 1, 2)",
        "retained_amount": parsing.number("deposit_amount"),
        "current_balance": _net_of_deposit_expr(
            parsing.number("current_balance", EXACT_DECIMAL_TYPE)
        ),
        "current_interest_rate_margin": case_when(
            [
                (is_in("interest_rate_type", FIXED_RATE_TYPES), f"coalesce({rate}, 0)"),
                (is_in("interest_rate_type", FLOATING_RATE_TYPES), margin),
            ]
        ),
    }


def _field_exprs_b(parameters: ModelParameters) -> dict[str, str]:
    return {
        **_common_field_exprs(parameters, parsing.iso_date),
        "loan_number": "left(loan_identifier, 7)",
        "delivered_balance": parsing.number("current_balance"),
    }


def standardise_b(joined_df: DataFrame, parameters: ModelParameters) -> DataFrame:
    """Parse portfolio B's joined rows, map ESMA codes to ECB codes and net off the deposit.

    All rows are kept regardless of ``pooled``, and ``loss_on_sale`` is passed through unchanged.
    """
    return select_columns(
        joined_df,
        MONTH,
        *_ID_COLUMNS,
        "loss_on_sale",
        pooled=_IS_POOLED,
        **_field_exprs_b(parameters),
    )


def convert_b(joined_df: DataFrame, parameters: ModelParameters) -> DataFrame:
    """Apply ``standardise_b`` and keep only the pooled tranches."""
    return (
        standardise_b(joined_df, parameters)
        .filter("pooled")
        .drop("pooled", "loss_on_sale")
    )


def convert_deliveries_b(
    loans: DataFrame, collateral: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Join and convert portfolio B's deliveries, parsing each side before the shuffle.

    Equivalent to ``join_loans_to_first_property`` followed by ``convert_b``.
    """
    field_exprs = _field_exprs_b(parameters)
    collateral_exprs = {
        name: field_exprs[name] for name in schemas.ESMA_COLLATERAL_FIELDS
    }
    loan_exprs = {
        name: expr for name, expr in field_exprs.items() if name not in collateral_exprs
    }
    common_cols = (*TRANCHE_MONTH_KEY, "pool_identifier", "etl_row")
    joined_df = join_loans_to_first_property(
        select_columns(
            loans, *common_cols, "borrower_identifier", pooled=_IS_POOLED, **loan_exprs
        ),
        select_columns(
            collateral, *common_cols, "property_identifier", **collateral_exprs
        ),
    )
    return joined_df.filter("pooled").select(MONTH, *_ID_COLUMNS, *field_exprs)


def convert_a(joined_df: DataFrame, parameters: ModelParameters) -> DataFrame:
    """As ``convert_b``, for a servicer that sends day-first dates, fractions and days past due."""
    field_exprs = _common_field_exprs(parameters, parsing.day_first_date)

    def parse_balance(name: str, data_type: str) -> str:
        return (
            f"IF({parsing.is_esma_no_data(name)}, 0, {parsing.number(name, data_type)})"
        )

    for ltv_col in ("original_loan_to_value", "current_loan_to_value"):
        field_exprs[ltv_col] = (
            f"double(100 * {parsing.number(ltv_col, EXACT_DECIMAL_TYPE)})"
        )
    field_exprs["original_balance"] = parse_balance("original_balance", "DOUBLE")
    field_exprs["current_balance"] = _net_of_deposit_expr(
        parse_balance("current_balance", EXACT_DECIMAL_TYPE)
    )
    field_exprs["retained_amount"] = f"nullif({field_exprs['retained_amount']}, 0)"
    months_in_arrears = f"int(round({field_exprs['number_months_in_arrears']} / 30))"
    field_exprs["number_months_in_arrears"] = (
        f"IF({field_exprs['arrears_balance']} <= 5, NULL, {months_in_arrears})"
    )
    return select_columns(
        joined_df.filter(_IS_POOLED), MONTH, *_ID_COLUMNS, **field_exprs
    )


def with_ecb_meanings(converted_df: DataFrame) -> DataFrame:
    """Restate converted rows to ECB feed conventions: gross balances and borrower-level arrears."""
    borrower_keys = ("borrower_identifier", MONTH)
    borrower_arrears = aggregate_by(
        converted_df, borrower_keys, borrower_arrears=f"sum({exact('arrears_balance')})"
    )
    gross_balance = (
        f"{exact('current_balance')} + coalesce({exact('retained_amount')}, 0)"
    )
    restated_df = derive_columns(
        join_lookup(converted_df, borrower_arrears, borrower_keys),
        current_balance=f"double({gross_balance})",
        arrears_balance="double(borrower_arrears)",
    )
    return restated_df.filter("current_balance > 0 OR retained_amount > 0").drop(
        "borrower_arrears"
    )


def last_arrears(tape: DataFrame) -> DataFrame:
    """Return each tranche's two latest arrears rows, the only lookback that later months need."""
    arrears = tape.select("loan_identifier", MONTH, "arrears_balance")
    return top_n_per_key(arrears, ["loan_identifier"], f"{MONTH} DESC", 2, "back").drop(
        "back"
    )


def get_arrears_lookback(stored_tape: DataFrame, months: Collection[date]) -> DataFrame:
    """Return the stored rows needed to compute lagged arrears for ``months``.

    These are each tranche's two latest rows before the first month, plus any rows in the gaps
    between the given months.
    """
    arrears = stored_tape.select("loan_identifier", MONTH, "arrears_balance")
    first_month = literal(min(months))
    last_month = literal(max(months))
    gap_rows = arrears.filter(
        f"{MONTH} BETWEEN {first_month} AND {last_month} AND NOT {in_months(months)}"
    )
    return last_arrears(arrears.filter(f"{MONTH} < {first_month}")).union(gap_rows)


def with_lagged_arrears(tape: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add the arrears of each tranche's two previous rows, even if months are missing in between.

    For an incremental run, pass the result of ``get_arrears_lookback`` as ``history``.
    """
    combined_df = derive_columns(tape, _new="TRUE")
    if history is not None:
        combined_df = union_all([combined_df, history])
    window = f"OVER (PARTITION BY loan_identifier ORDER BY {MONTH})"
    lagged_df = derive_columns(
        combined_df,
        arrears_1_month_ago=f"lag(arrears_balance, 1) {window}",
        arrears_2_months_ago=f"lag(arrears_balance, 2) {window}",
    )
    return lagged_df.filter("_new").drop("_new")
