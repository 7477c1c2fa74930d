"""Management reports on the mortgage book.

``months`` filters a report to the given calculation months. With ``close_dir``, the report uses
that stored close's results and reads no input tapes or other months; otherwise it runs the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions import parsing
from mortgage_risk.functions.months import MonthFilter, in_months, with_previous_months
from mortgage_risk.keys import REPORT_DATE
from mortgage_risk.operators import (
    esma,
    exposures,
    macro,
    movements,
    reconcile,
    reports,
)
from mortgage_risk.operators.relational import union_all
from mortgage_risk.plans.book import FEED_INPUTS, ModelRun
from mortgage_risk.plans.deliveries import read_esma_deliveries
from mortgage_risk.plans.stored import StoredClose, load_or_compute_book
from mortgage_risk.portfolios import PORTFOLIOS
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.snapshots import latest_load
from mortgage_risk.sources.store import Store


def portfolio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, weighted risk, capital and return on equity per portfolio and segment."""
    run = ModelRun.at(spark, data_dir)
    return reports.portfolio_stats(run.risk, run.inputs.parameters, run.portfolios)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net coupon, capital held and return on equity after expected loss, per segment."""
    run = ModelRun.at(spark, data_dir)
    stats_df = reports.portfolio_stats(run.risk, run.inputs.parameters, run.portfolios)
    return reports.portfolio_returns(stats_df, run.inputs.parameters, run.portfolios)


def key_risk_indicators(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Report the provisioned, non-performing, guaranteed and high-LTV shares of the book."""
    required_columns = (*FEED_INPUTS, "segment", "current_loan_to_value")
    run = load_or_compute_book(
        spark, data_dir, close_dir, months, keep=required_columns
    )
    return reports.key_risk_indicators(run.reported)


def exposure_by_risk_class(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Break down total, bridge and off-balance exposure by guarantee and loan-to-value class."""
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    return reports.exposure_by_risk_class(run.reported)


def volume_development(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Report each portfolio's total, bridge and undrawn exposure by month."""
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    return reports.volume_development(run.reported)


def bridge_and_undrawn(
    spark: SparkSession, data_dir: str, close_dir: str | None = None
) -> DataFrame:
    """Report each portfolio's total, bridge and undrawn exposure at the latest report date.

    With ``close_dir``, only the last month of that stored close is read.
    """
    if close_dir:
        close = StoredClose.of(Store(spark, close_dir))
        return reports.volume_development(
            StoredClose(close.store, close.months[-1:]).reported
        )
    return latest_load(volume_development(spark, data_dir), stamp=REPORT_DATE)


def loan_to_income(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Report the exposure-weighted and maximum loan-to-income ratio per portfolio."""
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    return reports.loan_to_income(run.reported)


def ecl_by_stage(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Summarise exposure, provision and coverage by portfolio and stage, with subtotals."""
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    return reports.ecl_by_stage(run.reported)


def ecl_coverage(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Report the on-balance provision as a share of on-balance exposure, from the finance feed."""
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    return reports.ecl_coverage(run.finance)


def stage_migration(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Report monthly transfers between stages, with the exposure and provision transferred."""
    run = load_or_compute_book(spark, data_dir, close_dir, with_previous_months(months))
    return movements.stage_migration(run.provisions).filter(in_months(months))


def arrears_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report borrowers, principal, arrears and weighted PD and LGD per arrears bucket."""
    run = ModelRun.at(spark, data_dir)
    is_latest_month = reports.latest_month_predicate(
        exposures.build_live_tranches(run.tape, run.portfolios)
    )
    return reports.arrears_stats(run.arrears, run.risk.filter(is_latest_month))


def largest_borrowers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the largest borrowers per portfolio and month, to monitor concentration risk."""
    run = ModelRun.at(spark, data_dir)
    live_df = exposures.build_live_tranches(run.delivered, run.portfolios)
    return reports.largest_borrowers(live_df, count)


def approx_ltv_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate loan-to-value percentiles per segment."""
    run = ModelRun.at(spark, data_dir)
    live_df = exposures.build_live_tranches(run.delivered, run.portfolios)
    return reports.compute_ltv_percentiles(live_df, percentiles, accuracy)


def macro_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which unemployment, inflation or mortgage-rate rises breach their limits."""
    return macro.evaluate_alerts(InputReader(spark, data_dir).table("macro_scenarios"))


def control_totals(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Reconcile row counts and balances across the close's layers to locate exposure differences.

    A stored close is totalled from its persisted layers, which do not include ``assembled``.
    """
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    if close_dir:
        layer_dfs = []
        live_df = run.recognised
        feed_df = run.regulatory
    else:
        deposit_expr = parsing.number("deposit_amount")
        balance_expr = (
            f"{parsing.number('current_balance')} - coalesce({deposit_expr}, 0)"
        )
        assembled_df = esma.join_loans_to_collateral(
            *read_esma_deliveries(run.inputs, None, months)
        )
        layer_dfs = [
            reconcile.layer_totals(
                assembled_df, "assembled", balance_expr, deposit_expr
            )
        ]
        live_df = exposures.build_live_tranches(run.tape, PORTFOLIOS)
        feed_df = run.reported
    layer_dfs += [
        reconcile.layer_totals(
            run.tape, "tape", exposures.net_balance_expr(PORTFOLIOS), "undrawn"
        ),
        reconcile.layer_totals(live_df, "exposures", "balance", "undrawn"),
        reconcile.layer_totals(
            feed_df, "feed", "onbalance_ead", "offbalance_ead", "ecl"
        ),
    ]
    return union_all(layer_dfs).filter(in_months(months))


def pool_totals(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Reconcile the regulatory feed with the delivered balances, per pool and month."""
    run = load_or_compute_book(spark, data_dir, close_dir, months)
    tape_df = run.tape.filter(in_months(months))
    return reconcile.pool_totals(
        tape_df, run.reported, exposures.net_balance_expr(PORTFOLIOS)
    )
