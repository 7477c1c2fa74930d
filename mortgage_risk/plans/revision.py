"""Jobs for the revised staging rules of portfolio B and the cutover to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import MonthFilter, month_end, report_dates
from mortgage_risk.functions.numbers import total
from mortgage_risk.functions.sql import literal, map_lookup
from mortgage_risk.keys import MONTH, REPORT_DATE, TRANCHE_KEY
from mortgage_risk.operators import (
    ecl,
    feeds,
    reconcile,
    registers,
    reports,
    staging,
    submission,
)
from mortgage_risk.operators.relational import derive_columns, aggregate_by, union_all
from mortgage_risk.plans.book import FEED_INPUTS, ModelRun
from mortgage_risk.plans.booking import update_feed_default_dates
from mortgage_risk.plans.close import MonthEndClose
from mortgage_risk.plans.deliveries import (
    list_delivered_months,
    forbearance_register,
    insurance_register,
    tape_b,
)
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.plans.provisions import publish
from mortgage_risk.plans.stored import (
    RISK_MODEL_TABLE,
    StoredClose,
    load_or_compute_book,
    get_close_journal,
    held_by,
    find_affected_pairs,
)
from mortgage_risk.portfolios import B
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.journal import RunJournal
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Draft, Store

# The first month calculated under the revised rules.
SWITCH_MONTH = date(2026, 7, 31)
_OWNER = "revision"
# Metadata entry that maps each month to the version of the close it was forked from.
_SOURCES_PATH = "revision/sources"

# Maps each revised history layer to its table and the expressions for its month and amounts.
_LAYERS = {
    "ecl": ("revised_expected_credit_loss", {"calc_date": MONTH, "provision": "ecl"}),
    "finance": (
        "revised_finance_feed",
        {
            "ead": "onbalance_ead + offbalance_ead",
            "provision": "coalesce(ecl_on, 0) + coalesce(ecl_off, 0)",
        },
    ),
    "regulatory": ("revised_regulatory_feed", {"provision": "ecl"}),
}


def _with_register_flags(df: DataFrame, inputs: InputReader) -> DataFrame:
    with_insurance_df = registers.with_insurance(df, insurance_register(inputs))
    return registers.with_forbearance(with_insurance_df, forbearance_register(inputs))


def _is_revised_expr(month_col: str, since: date) -> str:
    return f"portfolio = {literal(B.name)} AND {month_col} >= {literal(since)}"


def _compute_revised_provisions(
    run: ModelRun | StoredClose, inputs: InputReader, since: date
) -> DataFrame:
    """Compute portfolio B's revised provisions from ``since`` on, with a PD of 100 in stage 3."""
    in_scope_df = run.recognised.filter(_is_revised_expr(MONTH, since))
    staged_df = staging.with_revised_stages(_with_register_flags(in_scope_df, inputs))
    return ecl.with_expected_credit_loss(
        derive_columns(staged_df, pd="IF(stage = 3, 100, pd)"), [B]
    )


def _with_reporting_fields(revised_df: DataFrame) -> DataFrame:
    return feeds.with_regulatory_fields(feeds.with_finance_fields(revised_df), [B])


def register_flags_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the insurance and forbearance flags to each portfolio B tape row."""
    inputs = InputReader(spark, data_dir)
    return _with_register_flags(tape_b(inputs), inputs).selectExpr(
        MONTH,
        "loan_identifier",
        "insurance_date",
        "provided",
        "uninsured",
        "forbearance_month",
        "forbearance_flag",
    )


def ifrs9_staging_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign portfolio B's stages and reasons using default, insurance and forbearance triggers."""
    run = ModelRun.at(spark, data_dir, [B])
    staged_df = staging.with_revised_stages(
        _with_register_flags(run.recognised, run.inputs)
    )
    return staged_df.selectExpr(
        MONTH,
        "loan_identifier",
        "borrower_identifier",
        "own_stage",
        "own_reason",
        "stage",
        "stage_reason",
    )


def _splice_revised_history(
    original_df: DataFrame, month_col: str, since: date, revised_df: DataFrame
) -> DataFrame:
    """Add ``stage_reason`` to a history and replace portfolio B's rows from ``since`` on."""
    is_from_cutover = f"{month_col} >= {literal(since)}"
    retained_df = derive_columns(
        original_df.filter(f"NOT ({_is_revised_expr(month_col, since)})"),
        stage_reason=f"IF({is_from_cutover}, 'Unavailable', NULL)",
    )
    return retained_df.unionByName(revised_df.select(*retained_df.columns))


class RevisedHistories:
    """A fork of a stored close's provision table and both feeds that applies the revised rules.

    Months before ``since`` are copied once. Later months are computed from the close's risk
    history and the two registers, so no tape is read and both portfolios come from the same
    completed months. The close's own tables are never modified. As in the close, writing a month
    updates the previous month's default dates.
    """

    def __init__(self, inputs: InputReader, store: Store, since: date = SWITCH_MONTH):
        self.inputs = inputs
        self.store = store
        self.since = since
        self._journal = RunJournal(store, _OWNER)

    def add(self, month: date) -> None:
        """Add or overwrite one month, backfilling earlier closed months missing from the fork."""
        fork_versions = self._journal.editions()
        close_versions = get_close_journal(self.store).editions()
        self._write(
            [
                *(m for m in close_versions if m < month and m not in fork_versions),
                month,
            ],
            restated={},
        )

    def catch_up(self, through: date = date.max) -> None:
        """Backfill missing closed months and refresh revised months whose close has changed.

        A re-closed month is overwritten in full. In a restated month, only borrowers whose booked
        risk changed are restaged, using the current registers, and updated.
        """
        fork_versions = self._journal.editions()
        pending_months = [
            month
            for month, version in get_close_journal(self.store).editions().items()
            if month <= through
            and (
                month not in fork_versions
                or (month >= self.since and fork_versions[month] < version)
            )
        ]
        source_versions = self.store.note(_SOURCES_PATH) or {}
        stale_versions = {
            month: source_versions[str(month)]
            for month in pending_months
            if str(month) in source_versions
        }
        restated = {
            month: version
            for month, version in stale_versions.items()
            if not self.store.rewritten_since(version, RISK_MODEL_TABLE, month)
        }
        if pending_months or not fork_versions:
            self._write(pending_months, restated)

    def totals(self) -> DataFrame:
        """Total tranches, exposure and provision by layer, portfolio, month, stage and reason."""
        layers_df = union_all(
            derive_columns(self.store.read(table), layer=literal(layer), **columns)
            for layer, (table, columns) in _LAYERS.items()
        )
        return aggregate_by(
            layers_df,
            ("layer", "portfolio", "calc_date", "stage", "stage_reason"),
            tranches="count(*)",
            ead=total("ead"),
            provision=total("provision"),
        )

    def _write(self, months: Sequence[date], restated: Mapping[date, int]) -> None:
        """Write ``months`` atomically. ``restated`` maps months to their last synced version."""
        close = StoredClose.of(self.store, months)
        overwrite_months = [month for month in close.months if month not in restated]

        def write_histories(txn: Draft) -> None:
            if restated:
                self._draft(_narrow_to_amended_borrowers(close.store, restated), txn)
            if overwrite_months or not restated:
                self._draft(replace(close, months=overwrite_months), txn)
            source_versions = dict.fromkeys(map(str, close.months), close.store.edition)
            txn.set_note(
                _SOURCES_PATH, (txn.note(_SOURCES_PATH) or {}) | source_versions
            )

        self._journal.run(close.months, {"histories": write_histories})

    def _draft(self, close: StoredClose, txn: Draft) -> None:
        since, months = self.since, close.months
        revised_df = materialize(_compute_revised_provisions(close, self.inputs, since))
        finance_df = feeds.with_finance_fields(revised_df)
        regulatory_df = feeds.with_regulatory_fields(finance_df, [B])

        def write_table(
            table: str, df: DataFrame, partition_col: str = REPORT_DATE
        ) -> None:
            partitions = months if partition_col == MONTH else report_dates(months)
            if close.only:
                txn.amend(
                    table, close.only(txn.read(table, partitions)), df, TRANCHE_KEY
                )
            else:
                txn.write_history(table, df, partitions, partition_col, gather=False)

        def write_ecl() -> None:
            history_df = _splice_revised_history(
                close.table("expected_credit_loss"), MONTH, since, revised_df
            )
            write_table("revised_expected_credit_loss", history_df, MONTH)

        def write_finance_feed() -> None:
            write_table(
                "revised_finance_feed",
                _splice_revised_history(close.finance, "calc_date", since, finance_df),
            )

        def write_regulatory_feed() -> None:
            table = "revised_regulatory_feed"
            with_dates_df = feeds.with_default_dates(
                regulatory_df, close.table("default_dates")
            )
            history_df = _splice_revised_history(
                close.table("regulatory_feed"), "calc_date", since, with_dates_df
            )
            flags_df = forbearance_register(self.inputs).filter(
                f"{MONTH} >= {literal(since)}"
            )
            write_table(table, registers.with_month_flag(history_df, flags_df))
            other_months = self._journal.editions().keys() - months
            if previous_months := [
                month for month in other_months if month_end(month, 1) in months
            ]:
                update_feed_default_dates(txn, table, previous_months)
            restaged_df = txn.read(table, report_dates(months)).filter(
                _is_revised_expr("calc_date", since)
            )
            publish(
                txn,
                "revised_stage_reasons",
                reports.summarise_stage_reasons(restaged_df),
                months,
            )

        run_concurrently(
            txn.spark, write_ecl, write_finance_feed, write_regulatory_feed
        )


def _narrow_to_amended_borrowers(
    store: Store, restated: Mapping[date, int]
) -> StoredClose:
    """Return the restated months, filtered to borrowers amended since the given versions."""
    months = sorted(restated)
    min_version = min(restated.values())
    changesets = (
        store.changed_since(min_version, t, months)
        for t in (RISK_MODEL_TABLE, "default_dates")
    )
    changed_df = union_all(df for changeset in changesets for df in changeset)
    changed_keys_df = materialize(
        changed_df.select("loan_identifier", "borrower_identifier").distinct()
    )
    return StoredClose(
        store, months, only=held_by(find_affected_pairs(store, changed_keys_df))
    )


def _get_or_create_fork(
    spark: SparkSession, data_dir: str, output_dir: str | None, since: date
) -> RevisedHistories:
    """Return the fork in ``output_dir``, first closing all months if no close exists there."""
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    if not get_close_journal(store).editions():
        MonthEndClose.of_all_months(inputs, store).run()
    return RevisedHistories(inputs, store, since)


def add_revised_month(
    spark: SparkSession,
    data_dir: str,
    close_dir: str,
    month: date,
    since: date = SWITCH_MONTH,
) -> DataFrame:
    """Append one closed month to the revised histories in ``close_dir`` and return their totals."""
    fork = RevisedHistories(
        InputReader(spark, data_dir), Store(spark, close_dir), since
    )
    fork.add(month)
    return fork.totals()


def revised_monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = SWITCH_MONTH,
    runs: int = 3,
) -> DataFrame:
    """Append the first ``runs`` revised months in turn and return the fork's totals after each.

    Uses the close in ``output_dir``, creating it first if it does not exist. A month that has not
    been closed is not added.
    """
    fork = _get_or_create_fork(spark, data_dir, output_dir, since)
    summary_dfs = []
    closed_months = get_close_journal(fork.store).editions()
    for month in (month_end(since, offset) for offset in range(runs)):
        if month in closed_months:
            fork.add(month)
        else:
            fork.catch_up(through=month)
        summary_df = fork.totals().filter(f"calc_date <= {literal(month)}")
        summary_dfs.append(
            materialize(summary_df.selectExpr(f"{literal(month)} closed_through", "*"))
        )
    return union_all(summary_dfs)


def revised_provision_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = SWITCH_MONTH,
) -> DataFrame:
    """Copy the provision histories up to the cutover and extend them under the revised rules.

    Uses the close in ``output_dir``, creating it first if it does not exist. Later runs are
    incremental: they write only newly closed months and update restated borrowers.
    """
    fork = _get_or_create_fork(spark, data_dir, output_dir, since)
    fork.catch_up()
    return fork.store.read("revised_regulatory_feed").selectExpr(
        "report_date",
        "portfolio",
        "loan_identifier",
        "calc_date",
        "borrower_identifier",
        "stage",
        "stage_reason",
        "forbearance_flag",
        "pd",
        "ead",
        "ecl_on",
        "ecl_off",
        "ecl",
    )


def submit_regulatory_feed(
    spark: SparkSession,
    close_dir: str,
    output_dir: str | None = None,
    dates: MonthFilter = None,
) -> DataFrame:
    """Export the revised histories in ``close_dir`` for the given report dates (default: all).

    Each date is a directory of Parquet files with exactly the reporting system's columns, and a
    rerun replaces it. ``regulatory_submission_totals`` records each date's directory and control
    totals. Returns the exported rows with a trailing ``book`` column that identifies their source.
    """
    snapshot = Store(spark, close_dir).as_of()
    available_dates = report_dates(RunJournal(snapshot, _OWNER).editions())
    dates = available_dates if dates is None else sorted(set(dates))
    if missing_dates := [str(day) for day in dates if day not in available_dates]:
        raise ValueError(
            f"{snapshot.root} holds no revised feed of {', '.join(missing_dates)}"
        )
    feed_dfs = (
        snapshot.read(f"revised_{feed}_feed", dates)
        for feed in ("regulatory", "finance")
    )
    submission_df = materialize(submission.build_submission(*feed_dfs))
    table = "regulatory_submission"
    with Store(spark, output_dir).transaction() as txn:
        export_df = derive_columns(
            submission_df.drop("book"), **{REPORT_DATE: "reportdate"}
        )
        txn.write_history(
            table, export_df, dates, REPORT_DATE, stamps=False, gather=False
        )
        partition_dirs = {
            str(day): path for day in dates for path in txn.folders(table, [day])
        }
        aggregations = {
            "tranches": "count(*)",
            "ead": total("ead"),
            "ecl": total("ecl"),
        }
        totals_df = derive_columns(
            aggregate_by(txn.read(table, dates), [REPORT_DATE], **aggregations),
            folder=map_lookup(partition_dirs, REPORT_DATE, result_type="STRING"),
        )
        txn.write_history(f"{table}_totals", totals_df, dates, REPORT_DATE)
    return submission_df


def regulatory_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = SWITCH_MONTH,
) -> DataFrame:
    """Export the full revised regulatory history in the reporting system's schema.

    Uses the close in ``output_dir``, creating and forking it first if necessary.
    """
    fork = _get_or_create_fork(spark, data_dir, output_dir, since)
    fork.catch_up()
    return submit_regulatory_feed(spark, fork.store.root, fork.store.root)


def _get_base_and_revised_provisions(
    spark: SparkSession, data_dir: str, close_dir: str | None, since: date
) -> tuple[DataFrame, DataFrame]:
    """Return the base provisions and portfolio B's revised provisions from ``since`` on."""
    inputs = InputReader(spark, data_dir)
    store = close_dir and Store(spark, close_dir)
    available_months = (
        get_close_journal(store).editions() if store else list_delivered_months(inputs)
    )
    months = [month for month in available_months if month >= since]
    run = load_or_compute_book(spark, data_dir, close_dir, months, portfolios=[B])
    return run.reported, _with_reporting_fields(
        _compute_revised_provisions(run, inputs, since)
    )


def stage_diff(
    spark: SparkSession,
    data_dir: str,
    since: date = SWITCH_MONTH,
    close_dir: str | None = None,
) -> DataFrame:
    """List tranches restaged by the revised rules, with the reason and the provision impact."""
    return reconcile.stage_changes(
        *_get_base_and_revised_provisions(spark, data_dir, close_dir, since)
    )


def stage_reason_summary(
    spark: SparkSession,
    data_dir: str,
    since: date = SWITCH_MONTH,
    close_dir: str | None = None,
) -> DataFrame:
    """Total portfolio B's tranches, exposure and provision by revised stage and stage reason."""
    _, revised_df = _get_base_and_revised_provisions(spark, data_dir, close_dir, since)
    return reports.summarise_stage_reasons(revised_df)


def insurance_stage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the provisions and prospective stage of borrowers without proof of insurance."""
    run = replace(ModelRun.at(spark, data_dir), keep=FEED_INPUTS)
    return registers.uninsured_provisions(insurance_register(run.inputs), run.finance)
