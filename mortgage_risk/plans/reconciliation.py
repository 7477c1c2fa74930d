"""Views of portfolio B's source systems, and reconciliation of the delivered tapes against them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.keys import MONTH
from mortgage_risk.operators import esma, reconcile, source_systems
from mortgage_risk.operators.extracts import read_extract
from mortgage_risk.operators.relational import conform_to_schema, select_columns
from mortgage_risk.plans.deliveries import read_esma_deliveries, tape_a, tape_b
from mortgage_risk.plans.parallel import materialize_concurrently
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.snapshots import select_latest_daily_loads
from mortgage_risk.sources.store import collect_distinct_months

# Default month-end to reconcile.
RECONCILED_MONTH = date(2026, 8, 31)


def _read_tape_month(spark: SparkSession, data_dir: str, month: date) -> DataFrame:
    return tape_b(InputReader(spark, data_dir), [month])


def _read_loads_and_tape(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each day's latest load of back-office tranches and the tape for those dates."""
    inputs = InputReader(spark, data_dir)
    tranches_df = inputs.table("bo_tranches")
    load_dates = collect_distinct_months(
        select_columns(tranches_df, pool_cut_off_date="date(etl_updated)")
    )
    return select_latest_daily_loads(tranches_df), tape_b(inputs, load_dates)


def _get_latest_balances(inputs: InputReader) -> DataFrame:
    """Return balances for the tape's latest non-empty month, converting deliveries newest first."""
    columns = (
        "loan_identifier",
        "borrower_identifier",
        "current_balance",
        "retained_amount",
    )
    source_files_df = inputs.table("esma_loans").select("etl_source_file").distinct()
    for month in reversed(
        collect_distinct_months(esma.parse_file_metadata(source_files_df, "B"))
    ):
        balances_df = materialize(tape_b(inputs, [month]).selectExpr(*columns))
        if not balances_df.isEmpty():
            return balances_df
    return tape_b(inputs, []).selectExpr(*columns)


def tape_from_sources(
    spark: SparkSession, data_dir: str, month: date = RECONCILED_MONTH
) -> DataFrame:
    """Rebuild portfolio B's tape using only back-office and mid-office snapshots."""
    inputs = InputReader(spark, data_dir)
    tape = source_systems.rebuild_tape(
        inputs.load_of_day("bo_tranches", month),
        inputs.load_of_day("bo_loans", month),
        inputs.load_of_day("mo_applications", month),
    )
    return conform_to_schema(tape, source_systems.REBUILT_TAPE_SCHEMA)


def source_arrears_status(
    spark: SparkSession, data_dir: str, month: date = RECONCILED_MONTH
) -> DataFrame:
    """Join the source systems' latest arrears and purpose to the tape's status and purpose."""
    inputs = InputReader(spark, data_dir)
    return source_systems.build_arrears_status(
        inputs.load_of_day("bo_tranches", month),
        inputs.load_of_day("bo_loans", month),
        inputs.load_of_day("mo_applications", month),
        tape_b(inputs, [month]),
    )


def source_reconciliation(
    spark: SparkSession, data_dir: str, month: date = RECONCILED_MONTH
) -> DataFrame:
    """Reconcile the delivered tape with the one rebuilt from the source systems, field by field."""
    return reconcile.field_matches(
        tape_from_sources(spark, data_dir, month),
        _read_tape_month(spark, data_dir, month),
    )


def missing_records(
    spark: SparkSession, data_dir: str, month: date = RECONCILED_MONTH
) -> DataFrame:
    """List the tranches found only in the source systems or only on the delivered tape."""
    return reconcile.missing_records(
        tape_from_sources(spark, data_dir, month),
        _read_tape_month(spark, data_dir, month),
    )


def balance_breaks(
    spark: SparkSession, data_dir: str, month: date = RECONCILED_MONTH
) -> DataFrame:
    """Rank the tranches whose original balance differs between the back office and the tape."""
    tranches_df = InputReader(spark, data_dir).load_of_day("bo_tranches", month)
    return reconcile.balance_breaks(
        tranches_df, _read_tape_month(spark, data_dir, month)
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tranche key coverage between the back office and the tape, in both directions."""
    return reconcile.key_coverage(*_read_loads_and_tape(spark, data_dir))


def key_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched tranche IDs between each back-office load and the tape."""
    return reconcile.key_discrepancies(*_read_loads_and_tape(spark, data_dir))


def feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare portfolio A's legacy ECB feed with its new ESMA feed for the months ESMA covers."""
    inputs = InputReader(spark, data_dir)
    joined_df = esma.join_loans_to_first_property(*read_esma_deliveries(inputs, "A"))
    comparison_columns = (MONTH, "loan_identifier", *reconcile.FEED_FIELDS.values())
    esma_tape = materialize(
        esma.convert_a(joined_df, inputs.parameters).selectExpr(*comparison_columns)
    )
    return reconcile.feed_comparison(
        tape_a(inputs, collect_distinct_months(esma_tape)), esma_tape
    )


def latest_loan_view(
    spark: SparkSession, data_dir: str, pools: Sequence[int] = (471, 472)
) -> DataFrame:
    """Return the current tranches in ``pools`` with their rates, properties and deposits."""
    inputs = InputReader(spark, data_dir)
    return source_systems.get_pooled_tranche_details(
        inputs.latest_load("bo_tranches"), inputs.latest_load("bo_loans"), pools
    )


def credit_register_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all current tranches with the arrears notices sent to the credit register."""
    inputs = InputReader(spark, data_dir)
    return source_systems.get_tranche_notices(
        inputs.latest_load("bo_tranches"), inputs.latest_load("bo_loans")
    )


def deposit_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each loan's construction and sustainability deposits to its first tranche."""
    lines_df = InputReader(spark, data_dir).table("source_lines")
    tranches_df = read_extract(
        lines_df, "pooldownload_lp", source_systems.POOL_TRANCHE_FIELDS
    )
    loans_df = read_extract(
        lines_df, "pooldownload_ln", source_systems.POOL_LOAN_FIELDS
    )
    return source_systems.allocate_deposits(
        *materialize_concurrently(tranches_df, loans_df)
    )


def new_applications_report(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 7, 1),
    end: date = date(2026, 9, 23),
) -> DataFrame:
    """Report recent applications with their new credit, latest status and booked balances."""
    inputs = InputReader(spark, data_dir)
    latest_applications_df = inputs.latest_load("mo_applications")
    new_applications_df = source_systems.get_new_applications(
        latest_applications_df, start, end
    )
    return source_systems.with_booked_balances(
        new_applications_df, _get_latest_balances(inputs)
    )
