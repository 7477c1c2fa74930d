"""Post-close sign-off and reporting jobs, which read only the stored layers.

Their table names do not collide with those of the close, so they can share its directory. Each
run overwrites only the months it processes and commits all its tables atomically.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import (
    DEADLINE_DAYS,
    MonthFilter,
    in_months,
    month_end,
    report_dates,
    shift_month_end,
    with_previous_months,
)
from mortgage_risk.keys import MONTH, REPORT_DATE
from mortgage_risk.operators import movements, reports, tie_out
from mortgage_risk.operators.relational import derive_columns, union_all
from mortgage_risk.plans.close import closed_on_time
from mortgage_risk.plans.layers import LAYERS, ControlBreak
from mortgage_risk.plans.loads import TAPE_TABLES
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.plans.stored import RISK_MODEL_TABLE, StoredClose
from mortgage_risk.session import wide_row_conf
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Store, collect_distinct_months

# Report sections that need risk model columns as well as feed columns, and the columns they read.
_MODEL_SECTIONS = (
    reports.exposure_by_risk_class,
    reports.volume_development,
    reports.loan_to_income,
)
_SECTION_INPUTS = (
    *(REPORT_DATE, "portfolio", "ead", "offbalance_ead"),
    *("segment", "bridge", "current_loan_to_value", "borrower_balance", "income"),
)


def _build_tranche_steps(close: StoredClose) -> DataFrame:
    def read_layer(table_name: str) -> DataFrame:
        return LAYERS[table_name].rows(close.table(table_name))

    layers = {
        "tape": union_all(map(read_layer, TAPE_TABLES.values())),
        "risk": read_layer("scenario_risk"),
        "ecl": read_layer("expected_credit_loss"),
        "finance": read_layer("finance_feed"),
        "regulatory": read_layer("regulatory_feed"),
    }
    return tie_out.build_tranche_steps(
        layers, {"tape": layers["tape"], "risk": read_layer(RISK_MODEL_TABLE)}
    )


def tie_out_months(
    spark: SparkSession,
    close_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
) -> DataFrame:
    """Reconcile each layer of a stored close to the previous layer by tranche and return totals.

    ``tie_out_findings`` lists intentionally excluded tranches and reconciliation breaks, with the
    reason. ``tie_out_sign_off`` records whether each month is free of breaks and which version of
    the close was checked. Defaults to all closed months.
    """
    close = StoredClose.of(Store(spark, close_dir), months)
    store = Store(spark, output_dir)
    with wide_row_conf(spark):
        steps_df = materialize(tie_out.compact_steps(_build_tranche_steps(close)))
    with store.transaction() as txn:
        write_table = partial(txn.write_history, periods=close.months)
        run_concurrently(
            spark,
            partial(write_table, "tie_out", tie_out.summarise_layers(steps_df)),
            partial(write_table, "tie_out_findings", tie_out.get_findings(steps_df)),
        )
        summary_df = txn.read("tie_out", close.months)
        sign_off_df = derive_columns(
            tie_out.compute_sign_off(summary_df), close_edition=str(close.store.edition)
        )
        write_table("tie_out_sign_off", sign_off_df)
    return summary_df


def sign_off_months(
    spark: SparkSession, close_dir: str, output_dir: str, months: MonthFilter = None
) -> DataFrame:
    """Run ``tie_out_months`` and raise ``ControlBreak`` on any break, blocking downstream jobs."""
    summary_df = tie_out_months(spark, close_dir, output_dir, months)
    if failed_months := collect_distinct_months(summary_df.filter("breaks > 0")):
        raise ControlBreak(
            f"{', '.join(map(str, failed_months))}: see tie_out_findings in {output_dir}"
        )
    return summary_df


def close_tie_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadline_days: int = DEADLINE_DAYS,
) -> DataFrame:
    """Tie out every month of the close in ``output_dir``.

    If no close exists yet, all months are closed first using the rows received by the deadline.
    """
    store = closed_on_time(spark, data_dir, output_dir, deadline_days)
    return tie_out_months(spark, store.root, store.root)


def report_months(
    spark: SparkSession,
    close_dir: str,
    output_dir: str | None = None,
    dates: MonthFilter = None,
) -> DataFrame:
    """Write the provision reports for ``dates`` from a stored close and return their summaries.

    Each report date covers the previous month-end's calculation. Sections are written to the
    ``monthly_<report>`` tables. Defaults to all dates for which the close has a feed.
    """
    if any(report_date != month_end(report_date) for report_date in dates or ()):
        raise ValueError("only month-ends can be reported")
    months = (
        None if dates is None else [month_end(report_date, -1) for report_date in dates]
    )
    close = StoredClose.of(Store(spark, close_dir), months)
    store = Store(spark, output_dir)
    close_with_lookback = StoredClose.of(
        close.store, with_previous_months(close.months)
    )
    migration_df = movements.stage_migration(close_with_lookback.provisions).filter(
        in_months(close.months)
    )
    with wide_row_conf(spark):
        reported_df = materialize(
            close.reported.select(*_SECTION_INPUTS), compression="zstd"
        )
    sections = {
        "ecl_by_stage": reports.ecl_by_stage(close.regulatory),
        "stage_migration": derive_columns(
            migration_df, **{REPORT_DATE: shift_month_end(MONTH, 1)}
        ),
        **{
            build_section.__name__: build_section(reported_df)
            for build_section in _MODEL_SECTIONS
        },
    }
    dates = report_dates(close.months)
    with store.transaction() as txn:
        write_table = partial(txn.write_history, periods=dates, period=REPORT_DATE)
        run_concurrently(
            spark,
            *(
                partial(write_table, f"monthly_{name}", df)
                for name, df in sections.items()
            ),
        )
    summary_sections = ("ecl_by_stage", "loan_to_income", "stage_migration")
    return reports.build_monthly_summary(
        *(txn.read(f"monthly_{name}", dates) for name in summary_sections)
    )


def monthly_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadline_days: int = DEADLINE_DAYS,
) -> DataFrame:
    """Report every month from the close in ``output_dir``, so late-arriving rows have no effect.

    If no close exists yet, all months are closed first using the rows received by the deadline.
    """
    store = closed_on_time(spark, data_dir, output_dir, deadline_days)
    return report_months(spark, store.root, store.root)
