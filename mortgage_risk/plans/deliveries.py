"""Shared readers that return the delivered tapes and registers as cleaned DataFrames."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from mortgage_risk.functions.months import (
    DEADLINE_DAYS,
    MonthFilter,
    in_months,
    is_late,
)
from mortgage_risk.keys import MONTH
from mortgage_risk.operators import arrears, ecb, esma, exposures, registers
from mortgage_risk.operators.relational import union_all
from mortgage_risk.portfolios import Portfolios
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.landing import RAW_TAPES
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import collect_distinct_months


def read_esma_deliveries(
    inputs: InputReader, portfolio: str | None, months: MonthFilter = None
) -> list[DataFrame]:
    """Read the ESMA loan and collateral rows for one portfolio, or for all if it is None."""
    raw_dfs = (
        inputs.table(name, months, portfolio)
        for name in ("esma_loans", "esma_collateral")
    )
    return [esma.filed_rows(raw_df, portfolio, months) for raw_df in raw_dfs]


def tape_a(inputs: InputReader, months: MonthFilter = None) -> DataFrame:
    """Return portfolio A's canonical tape."""
    return ecb.build_canonical_tape(inputs.table("ecb_tape", months), months)


def read_joined_deliveries_b(
    inputs: InputReader, months: MonthFilter = None
) -> DataFrame:
    """Read portfolio B's deliveries as strings, with one row per tranche and month."""
    return esma.join_loans_to_first_property(*read_esma_deliveries(inputs, "B", months))


def tape_b(inputs: InputReader, months: MonthFilter = None) -> DataFrame:
    """Return portfolio B's canonical tape, without the lagged arrears columns."""
    return esma.convert_deliveries_b(
        *read_esma_deliveries(inputs, "B", months), inputs.parameters
    )


TAPE_READERS = {"A": tape_a, "B": tape_b}


def list_delivered_months(
    inputs: InputReader, months: MonthFilter = None
) -> list[date]:
    """List the month-ends with a tape from either portfolio, optionally limited to ``months``."""
    tape_names = ("ecb_tape", "esma_loans")
    if inputs.landing and inputs.overrides.keys().isdisjoint(tape_names):
        return [
            month
            for month in inputs.landing.months(*tape_names)
            if months is None or month in months
        ]
    ecb_cut_offs = (
        inputs.table("ecb_tape")
        .filter(ecb.cut_off_prefilter_expr(months))
        .select(MONTH)
        .distinct()
    )
    esma_files = inputs.table("esma_loans").select("etl_source_file").distinct()
    esma_months = esma.parse_file_metadata(esma_files, months=months).select(MONTH)
    months_df = esma_months.union(ecb_cut_offs.selectExpr(ecb.CUT_OFF_DATE_EXPR))
    return collect_distinct_months(
        months_df.filter(f"{MONTH} = last_day({MONTH}) AND {in_months(months)}")
    )


def exclude_late_arrivals(
    inputs: InputReader, deadline_days: int = DEADLINE_DAYS
) -> InputReader:
    """Return a reader that excludes tape rows that arrived after their month's deadline."""

    def read_on_time_rows(tape_name: str) -> DataFrame:
        month_expr = (
            ecb.CUT_OFF_DATE_EXPR if tape_name == "ecb_tape" else esma.FILE_MONTH_EXPR
        )
        return inputs.table(tape_name).filter(
            f"NOT {is_late('etl_updated', month_expr, deadline_days)}"
        )

    return inputs.with_tables(
        **{tape_name: read_on_time_rows(tape_name) for tape_name in RAW_TAPES}
    )


def materialize_arrears_tape(
    inputs: InputReader,
    portfolios: Portfolios,
    *extra_columns: str,
    months: MonthFilter = None,
) -> DataFrame:
    """Materialize the tape columns required by the arrears list, plus any ``extra_columns``."""
    columns = dict.fromkeys((*arrears.TAPE_COLUMNS, *extra_columns))
    tapes = (
        exposures.enrich_tape(TAPE_READERS[p.name](inputs, months), p.name)
        for p in portfolios
    )
    return materialize(union_all(tape.selectExpr(*columns) for tape in tapes))


def insurance_register(inputs: InputReader) -> DataFrame:
    """Return the register of building insurance checks."""
    return registers.insurance_register(inputs.table("insurance_sheets"))


def forbearance_register(inputs: InputReader) -> DataFrame:
    """Return the forbearance register with all delivered changes applied."""
    return registers.forbearance_register(inputs.table("forbearance_changes"))
