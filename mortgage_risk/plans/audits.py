"""Jobs that answer audit requests. Default dates cover the current audit period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.keys import MONTH
from mortgage_risk.operators import audit, exposures
from mortgage_risk.operators.arrears import build_arrears_list
from mortgage_risk.operators.extracts import read_extract
from mortgage_risk.operators.relational import union_all
from mortgage_risk.plans.deliveries import (
    TAPE_READERS,
    materialize_arrears_tape,
    read_joined_deliveries_b,
    tape_b,
)
from mortgage_risk.portfolios import PORTFOLIOS, B
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Store

DOSSIER_DATE = date(2026, 7, 31)
# Source tables for a loan dossier, mapped to their loan number column.
DOSSIER_TABLES = {
    "bo_loans": "nr_lnng",
    "bo_tranches": "nr_lnng",
    "mo_applications": "loannumber",
    "mo_collateral": "loannumber",
}


def _read_audit_requests(inputs: InputReader) -> DataFrame:
    return read_extract(
        inputs.table("source_lines"), "audit_request", ("loannumber", "nr_pers")
    )


def purchase_pool_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month's purchased loans: balances, deposits and the seller's quoted risk."""
    inputs = InputReader(spark, data_dir)
    purchases = read_extract(
        inputs.table("source_lines"), "loan_purchases", audit.PURCHASE_FIELDS
    )
    return audit.summarise_purchases(purchases, read_joined_deliveries_b(inputs))


def new_originations(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2026, 8, 31),
    since: date = date(2026, 1, 1),
) -> DataFrame:
    """List the recently originated tranches on a month's tape, with their commitment."""
    inputs = InputReader(spark, data_dir)
    return union_all(
        audit.filter_originated_since(
            exposures.enrich_tape(read_tape(inputs, [month]), portfolio), since
        )
        for portfolio, read_tape in TAPE_READERS.items()
    )


def arrears_bucket_history(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 10, 31),
    end: date = date(2026, 9, 30),
) -> DataFrame:
    """Count the borrowers who were ever in each arrears bucket, across both portfolios."""
    tape = materialize_arrears_tape(InputReader(spark, data_dir), PORTFOLIOS)
    return audit.count_borrowers_by_bucket(
        build_arrears_list(tape, PORTFOLIOS), start, end
    )


def default_lookback(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Count, per month, the portfolio B borrowers in default during the lookback window."""
    tape = materialize_arrears_tape(InputReader(spark, data_dir), [B])
    return audit.count_recent_defaulters(build_arrears_list(tape, [B]), tape, years)


def new_defaults(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 6, 25),
    end: date = date(2026, 9, 15),
) -> DataFrame:
    """Return each portfolio B tranche's first reported default date, flagging those in the period."""
    return audit.first_defaults(tape_b(InputReader(spark, data_dir)), start, end)


def arrears_by_energy_label(
    spark: SparkSession, data_dir: str, month: date = date(2025, 5, 31)
) -> DataFrame:
    """Count subsequent arrears per energy label for one month's cohort of portfolio B tranches."""
    inputs = InputReader(spark, data_dir)
    tape = materialize_arrears_tape(inputs, [B], "property_identifier")
    collateral = inputs.latest_load("mo_collateral")
    return audit.count_outcomes_by_energy_label(
        tape, build_arrears_list(tape, [B]), collateral, month
    )


def audit_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly history of every requested loan and borrower."""
    inputs = InputReader(spark, data_dir)
    tape = materialize_arrears_tape(
        inputs, [B], "loan_number", *audit.HISTORY_AMOUNT_COLUMNS
    )
    return audit.get_requested_histories(
        tape, build_arrears_list(tape, [B]), _read_audit_requests(inputs)
    )


def export_loan_dossiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = DOSSIER_DATE,
    line_bytes: int = 8 << 20,
) -> DataFrame:
    """Export the source system records of each requested loan and return one row per record.

    Each loan's JSON document is written as one line of ``loan_dossier``. A document larger than
    ``line_bytes`` is instead split across the files of a ``large_loan_dossier`` partition;
    concatenate them in file name order to rebuild it. Multiple tasks write these files, so no
    loan has to fit in a single task's memory.
    """
    inputs = InputReader(spark, data_dir)
    snapshots = {
        table: (inputs.load_of_day(table, day), key)
        for table, key in DOSSIER_TABLES.items()
    }
    records = materialize(
        audit.build_dossier_records(
            materialize(_read_audit_requests(inputs)), snapshots
        )
    )
    fragments = materialize(audit.build_dossier_fragments(records, line_bytes))
    with Store(spark, output_dir).transaction() as draft:
        draft.export_text("loan_dossier", audit.assemble_small_dossiers(fragments))
        draft.export_text(
            "large_loan_dossier", audit.assemble_large_dossiers(fragments), "loannumber"
        )
    return records


def loan_dossier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = DOSSIER_DATE,
) -> DataFrame:
    """Export a JSON document per requested loan, and return its records as an array per table."""
    return audit.build_dossier_sections(
        export_loan_dossiers(spark, data_dir, output_dir, day)
    )


def tape_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of portfolio B's tape rows per month, for manual inspection."""
    tape = tape_b(InputReader(spark, data_dir))
    projected_df = tape.selectExpr(
        MONTH, "loan_identifier", "borrower_identifier", "current_balance"
    )
    return audit.sample_by_month(materialize(projected_df), size, seed)
