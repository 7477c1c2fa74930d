"""Jobs for IFRS 9 staging, expected credit loss and the downstream feeds.

``months`` restricts a job to the given calculation months. ``close_dir`` points to a stored close.
When it is set, the provision and feed jobs run incrementally from that close without reading
earlier tapes, and the loan tape and roll-forward jobs report its booked results without reading
any tape.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import (
    MonthFilter,
    in_months,
    month_end,
    month_end_range,
    report_dates,
)
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH, REPORT_DATE
from mortgage_risk.operators import (
    ecl,
    esma,
    exposures,
    feeds,
    movements,
    reconcile,
    registers,
    reports,
    staging,
)
from mortgage_risk.operators.relational import (
    conform_to_schema,
    derive_columns,
    aggregate_by,
)
from mortgage_risk.plans.book import (
    FEED_INPUTS,
    PRICING_INPUTS,
    STAGING_INPUTS,
    ModelRun,
)
from mortgage_risk.plans.deliveries import read_esma_deliveries, forbearance_register
from mortgage_risk.plans.model import LAYER_KEY
from mortgage_risk.plans.parallel import materialize_concurrently, run_concurrently
from mortgage_risk.plans.stored import (
    RISK_MODEL_TABLE,
    StoredClose,
    load_or_compute_book,
    compute_incremental_book,
)
from mortgage_risk.portfolios import A
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Store, collect_distinct_months

# Default six-month period for the provision roll-forward.
MOVEMENT_START = date(2025, 12, 31)
MOVEMENT_END = date(2026, 6, 30)

# Tape and model columns that ``provision_drivers`` needs in addition to the provisioning inputs.
_LOAN_TERMS_SCHEMA = "loan_origination_date DATE, interest_rate_reset_interval INT"
_DRIVER_COLUMNS = (
    "loan_origination_date",
    "interest_rate_reset_interval",
    "current_interest_rate",
    "months_to_revision",
    "ltv_class",
    "reset_class",
    "base",
    "io",
    "employment",
    "ff_floor",
    "pd_factor",
    "index_base AS collateral_index",
    "grade AS model_grade",
    "pd / 100 AS model_pd",
)


def publish(
    store: Store,
    table_name: str,
    df: DataFrame,
    months: MonthFilter = None,
    gather: bool = True,
) -> None:
    """Write the given calculation ``months`` to a history table partitioned by report date."""
    store.write_history(
        table_name, df, report_dates(months), REPORT_DATE, gather=gather
    )


def store_provisions(model_run: ModelRun, store: Store) -> None:
    """Write the expected credit loss to a history table partitioned by month."""
    ecl_df = conform_to_schema(model_run.provisions, ecl.EXPECTED_CREDIT_LOSS_SCHEMA)
    store.write_history("expected_credit_loss", ecl_df, model_run.months, gather=False)


def store_finance_feed(model_run: ModelRun, store: Store) -> None:
    """Write the finance feed, partitioned by report date."""
    feed_df = conform_to_schema(model_run.finance, feeds.FINANCE_FEED_SCHEMA)
    publish(store, "finance_feed", feed_df, model_run.months, gather=False)


def store_regulatory_feed(model_run: ModelRun, store: Store) -> None:
    """Write the regulatory feed, partitioned by report date."""
    feed_df = conform_to_schema(model_run.regulatory, feeds.REGULATORY_FEED_SCHEMA)
    publish(store, "regulatory_feed", feed_df, model_run.months, gather=False)


def store_loan_tape(
    source: ModelRun | StoredClose, inputs: InputReader, store: Store
) -> DataFrame:
    """Write the loan tape and its totals by report date, and return the rows written."""
    enriched_df = registers.with_forbearance(
        source.reported, forbearance_register(inputs), REPORT_DATE
    )
    tape = conform_to_schema(
        reports.with_loan_tape_fields(enriched_df), reports.LOAN_TAPE_SCHEMA
    )
    publish(store, "loan_tape", tape, source.months, gather=False)
    written_df = store.read("loan_tape", report_dates(source.months))
    totals_df = aggregate_by(
        written_df, (REPORT_DATE, "portfolio"), ead="sum(ead)", ecl="sum(ecl)"
    )
    publish(store, "loan_tape_totals", totals_df, source.months)
    return written_df


def initial_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tranche's PD at initial recognition, fill in its rate and compare lifetime PDs."""
    return ModelRun.at(spark, data_dir).compared.selectExpr(
        *LAYER_KEY,
        "first_month",
        "rate",
        "initial_pd",
        "pd",
        "initial_lifetime_pd",
        "lifetime_pd",
    )


def ifrs9_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base staging rules and propagate each borrower's worst stage to their tranches."""
    staged_df = replace(ModelRun.at(spark, data_dir), keep=STAGING_INPUTS).staged
    return staged_df.selectExpr(*LAYER_KEY, "borrower_identifier", "own_stage", "stage")


def expected_credit_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Compute and store every tranche's scenario-weighted expected credit loss."""
    store = Store(spark, output_dir)
    model_run = compute_incremental_book(spark, data_dir, close_dir, months)
    store_provisions(replace(model_run, keep=PRICING_INPUTS), store)
    return store.read("expected_credit_loss")


def ecl_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project annual marginal PD, exposure, discount and loss for each stage 2 tranche."""
    return ecl.build_term_structure(ModelRun.at(spark, data_dir).staged)


def ecl_single_scenario(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Compute a benchmark ECL for portfolio A's positive balances using only the base scenario."""
    store = Store(spark, output_dir)
    model_run = compute_incremental_book(spark, data_dir, close_dir, months)
    model_run = replace(model_run, portfolios=[A], carry=["lgd"])
    if model_run.opening:
        # In this job, initial recognition is a tranche's first month with a positive balance. That
        # may be later than in the close, so recompute it from the close's risk history.
        history_filter = (
            f"portfolio = {literal(A.name)} AND {MONTH} < {literal(min(months))}"
        )
        history_df = (
            Store(spark, close_dir)
            .read(RISK_MODEL_TABLE)
            .filter(f"{history_filter} AND balance > 0")
        )
        recognition_df = staging.with_initial_recognition(history_df, [A])
        model_run.opening = model_run.opening._replace(first_rows=recognition_df)
    model_run.risk = model_run.risk.filter("balance > 0")
    ecl_df = ecl.with_expected_credit_loss(model_run.staged, [A], "lgd")
    output_df = conform_to_schema(ecl_df, ecl.EXPECTED_CREDIT_LOSS_SCHEMA).drop(
        "portfolio"
    )
    store.write_history("ecl_single_scenario", output_df, months)
    return store.read("ecl_single_scenario")


def finance_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Publish the provisions to the finance feed, adding off-balance ECL and days past due."""
    store = Store(spark, output_dir)
    store_finance_feed(
        compute_incremental_book(spark, data_dir, close_dir, months), store
    )
    return store.read("finance_feed")


def regulatory_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Publish the regulatory feed with legal entity, ratings, default dates and reporting codes."""
    store = Store(spark, output_dir)
    store_regulatory_feed(
        compute_incremental_book(spark, data_dir, close_dir, months), store
    )
    return store.read("regulatory_feed")


def loan_tape_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Publish the wide loan tape (provisions, risk parameters and forbearance) and its totals."""
    store = Store(spark, output_dir)
    source = load_or_compute_book(
        spark, data_dir, close_dir, months, reports.LOAN_TAPE_INPUTS
    )
    store_loan_tape(source, InputReader(spark, data_dir), store)
    return store.read("loan_tape")


def provision_drivers(
    spark: SparkSession,
    data_dir: str,
    months: MonthFilter = None,
    close_dir: str | None = None,
) -> DataFrame:
    """Return each reported provision with the loan terms and model factors that drive it."""
    model_run = replace(
        compute_incremental_book(spark, data_dir, close_dir, months),
        tape_layout=f"{exposures.MODEL_TAPE}, {_LOAN_TERMS_SCHEMA}",
        keep=(*FEED_INPUTS, "bridge"),
        carry=_DRIVER_COLUMNS,
    )
    drivers_df = derive_columns(
        model_run.reported,
        purpose="IF(bridge, 'Bridging', 'Standard')",
        cure_rate=model_run.inputs.parameters.constant("portfolio", "cure_rate"),
    )
    return conform_to_schema(drivers_df, reports.PROVISION_DRIVERS_SCHEMA)


def esma_cutover_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare portfolio A's provisions from the ECB and ESMA feeds for the months ESMA covers.

    Both runs use the legacy ECB feed for all other months, so arrears streaks and initial PDs
    are preserved across the cutover.
    """
    model_run = ModelRun.at(spark, data_dir, [A])
    joined_df = esma.join_loans_to_first_property(
        *read_esma_deliveries(model_run.inputs, A.name)
    )
    ecb_tape, esma_tape = materialize_concurrently(
        model_run.delivered, esma.convert_a(joined_df, model_run.inputs.parameters)
    )
    months = collect_distinct_months(esma_tape)
    replacement_tape = materialize(
        exposures.union_tapes({A.name: esma.with_ecb_meanings(esma_tape)})
    )
    cutover_tape = ecb_tape.filter(f"NOT {in_months(months)}").union(replacement_tape)

    def compute_provisions(tape: DataFrame) -> DataFrame:
        return replace(model_run, stored_tape=tape, months=months).provisions

    provision_dfs = run_concurrently(
        spark,
        lambda: compute_provisions(ecb_tape),
        lambda: compute_provisions(cutover_tape),
    )
    return reconcile.side_by_side(*provision_dfs)


def _compute_ecl_movement(
    spark: SparkSession, data_dir: str, close_dir: str | None, start: date, end: date
) -> DataFrame:
    months = month_end_range(month_end(start, -1), month_end(end, -1))
    finance_df = load_or_compute_book(
        spark, data_dir, close_dir, months, keep=FEED_INPUTS
    ).finance
    return movements.ecl_movement(finance_df, start, end)


def _store_with_totals(
    store: Store, table_name: str, movement_df: DataFrame
) -> DataFrame:
    with store.transaction() as txn:
        txn.replace(table_name, movement_df)
        txn.replace(
            f"{table_name}_totals", movements.movement_totals(txn.read(table_name))
        )
    return store.read(table_name)


def ecl_movement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = MOVEMENT_START,
    end: date = MOVEMENT_END,
    close_dir: str | None = None,
) -> DataFrame:
    """Split the provision movement into additions and releases, and check that it reconciles."""
    store = Store(spark, output_dir)
    movement_df = _compute_ecl_movement(spark, data_dir, close_dir, start, end)
    movement_df = _store_with_totals(store, "ecl_movement", movement_df)
    unreconciled_count = store.read("ecl_movement_totals").first().unreconciled
    if unreconciled_count:
        raise ArithmeticError(
            f"the provision of {unreconciled_count} tranches does not roll forward"
        )
    return movement_df


def write_off_utilisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = MOVEMENT_START,
    end: date = MOVEMENT_END,
    close_dir: str | None = None,
    write_offs: DataFrame | str | None = None,
) -> DataFrame:
    """Compute the utilised and released provision and uncovered loss for a period's write-offs.

    ``write_offs`` is a DataFrame or Parquet path with columns ``portfolio``, ``loan_identifier``,
    ``booked_on`` and ``write_off``. It defaults to the losses on sale in the deliveries.
    """
    if write_offs is None:
        deliveries = read_esma_deliveries(InputReader(spark, data_dir), portfolio=None)
        write_offs = movements.sale_write_offs(
            esma.join_loans_to_first_property(*deliveries)
        )
    elif isinstance(write_offs, str):
        write_offs = spark.read.parquet(write_offs)
    utilisation_df = movements.with_write_offs(
        _compute_ecl_movement(spark, data_dir, close_dir, start, end),
        conform_to_schema(write_offs, movements.WRITE_OFFS),
        start,
        end,
    )
    return _store_with_totals(
        Store(spark, output_dir), "write_off_utilisation", utilisation_df
    )
