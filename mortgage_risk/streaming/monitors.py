"""Structured Streaming jobs.

Corrections can arrive months late, so there is no watermark and no row is dropped. All results use
order-independent, idempotent aggregates (max, min, set), so batch boundaries and replays cannot
change them. Each job processes the files that arrived since its last run, at most
``files_per_batch`` per micro-batch, writes to ``output_dir`` and returns the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions import parsing
from mortgage_risk.functions.months import in_months, is_late, month_index
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH
from mortgage_risk.operators import ecb, esma
from mortgage_risk.operators.arrears import ARREARS_MATERIALITY_THRESHOLD
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.store import Store, collect_distinct_months
from mortgage_risk.streaming.sinks import (
    BatchLog,
    KeyedTable,
    process_available_batches,
)

_TRANCHE_KEY = ("loan_identifier",)
_DELIVERY_KEY = ("portfolio", MONTH, "pool_identifier")
_COLLATERAL_KEY = ("loannumber", "applicationindexnumber", "collateralindexnumber")
_IN_ARREARS_CONDITION = f"arrears >= {ARREARS_MATERIALITY_THRESHOLD}"


def stream_tape_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest position of each portfolio A tranche as tape rows and corrections arrive."""
    positions_table = KeyedTable(
        Store(spark, output_dir), "tape_positions", _TRANCHE_KEY
    )
    rows = derive_columns(
        ecb.get_valid_rows(
            InputReader(spark, data_dir).stream("ecb_tape", files_per_batch)
        ),
        account_status=parsing.whole_number("account_status"),
        current_balance=parsing.number("current_balance"),
        arrears_balance=parsing.number("arrears_balance"),
    )
    latest_df = aggregate_by(
        rows,
        _TRANCHE_KEY,
        newest=f"""max(struct({MONTH}, etl_row,
            borrower_identifier, account_status, current_balance, arrears_balance))""",
        months_seen=f"bigint(array_size(collect_set({MONTH})))",
    )
    updates_df = latest_df.selectExpr(*_TRANCHE_KEY, "newest.*", "months_seen").drop(
        "etl_row"
    )
    return process_available_batches(
        updates_df, positions_table, positions_table.upsert
    )


def _get_first_arrival_times(rows: DataFrame) -> DataFrame:
    """Return the earliest loan and collateral arrival times for each delivery and tranche."""
    return aggregate_by(
        rows,
        (*_TRANCHE_KEY, *_DELIVERY_KEY),
        loan_at="min(loan_at)",
        collateral_at="min(collateral_at)",
    )


def delivery_counts(arrivals_df: DataFrame) -> DataFrame:
    """Count the matched, loan-only, collateral-only and late matched tranches in each delivery."""
    is_matched = "loan_at IS NOT NULL AND collateral_at IS NOT NULL"
    return aggregate_by(
        _get_first_arrival_times(arrivals_df),
        _DELIVERY_KEY,
        matched=f"count_if({is_matched})",
        loan_only="count_if(collateral_at IS NULL)",
        collateral_only="count_if(loan_at IS NULL)",
        matched_late=f"count_if({is_matched} AND {is_late('greatest(loan_at, collateral_at)', MONTH)})",
    )


def stream_delivery_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reconcile the ESMA loan and collateral streams and report completeness and lateness.

    A stream-stream join would keep every tranche-month in executor state indefinitely. Arrivals are
    logged to Parquet instead, and counts are recomputed only for the months present in a batch.
    """
    reader = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    arrivals_log = BatchLog(store, "delivery_arrivals")
    counts_table = KeyedTable(store, "delivery_counts", _DELIVERY_KEY)

    def read_arrivals(table_name: str, arrival_col: str) -> DataFrame:
        source_df = esma.filed_rows(reader.stream(table_name, files_per_batch))
        return select_columns(
            source_df, *_TRANCHE_KEY, *_DELIVERY_KEY, **{arrival_col: "etl_updated"}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = collect_distinct_months(
            arrivals_log.write(_get_first_arrival_times(batch_df), batch_id)
        )
        counts_table.upsert(
            delivery_counts(arrivals_log.entries().filter(in_months(months))), batch_id
        )

    arrivals_df = union_all(
        [
            read_arrivals("esma_loans", "loan_at"),
            read_arrivals("esma_collateral", "collateral_at"),
        ]
    )
    return process_available_batches(arrivals_df, counts_table, process_batch)


def _get_latest_arrears(rows: DataFrame) -> DataFrame:
    """Return the arrears from the row with the highest ``etl_row`` for each tranche and month."""
    return aggregate_by(
        rows,
        (*_TRANCHE_KEY, MONTH),
        arrears="max_by(arrears, etl_row)",
        etl_row="max(etl_row)",
    )


def compute_arrears_spells(deliveries_df: DataFrame) -> DataFrame:
    """Return each tranche's spells of two or more consecutive months in arrears, possibly none.

    ``evidence`` holds the rows needed to recompute them: the months in arrears and the latest month.
    """
    tranche_partition = "PARTITION BY loan_identifier"
    # Gaps and islands: the month index minus the running arrears count is constant within a run.
    run_id = f"{month_index(MONTH)} - count_if({_IN_ARREARS_CONDITION}) OVER ({tranche_partition} ORDER BY {MONTH})"
    monthly_df = derive_columns(
        _get_latest_arrears(deliveries_df),
        run=f"IF({_IN_ARREARS_CONDITION}, {run_id}, NULL)",
        newest=f"max({MONTH}) OVER ({tranche_partition})",
    )
    runs_df = aggregate_by(
        monthly_df,
        (*_TRANCHE_KEY, "run"),
        spell=f"""IF(count(run) >= 2, struct(
            min({MONTH}) AS first_month, max({MONTH}) AS last_month, int(count(run)) AS months,
            max(arrears) AS peak_arrears, max({MONTH}) = max(newest) AS ongoing), NULL)""",
        evidence=f"""collect_list(
            IF({_IN_ARREARS_CONDITION} OR {MONTH} = newest, struct({MONTH}, arrears, etl_row), NULL))""",
    )
    return aggregate_by(
        runs_df,
        _TRANCHE_KEY,
        spells="collect_list(spell)",
        evidence="flatten(collect_list(evidence))",
    )


def stream_arrears_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise, update and retract alerts for portfolio B tranches two consecutive months in arrears.

    A correction can merge, split or remove spells, so the whole spell list is replaced for every
    tranche in a batch. It is recomputed from the stored ``evidence`` and the log for the batch's months.
    """
    store = Store(spark, output_dir)
    arrears_log = BatchLog(store, "reported_arrears")
    alerts_table = KeyedTable(store, "arrears_alerts", _TRANCHE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = arrears_log.write(_get_latest_arrears(batch_df), batch_id)
        logged_df = arrears_log.entries().filter(
            in_months(collect_distinct_months(incoming_df))
        )
        history_df = logged_df.join(incoming_df, [*_TRANCHE_KEY, MONTH], "left_semi")
        if alerts_table.exists():
            evidence_df = alerts_table.before(batch_id, incoming_df).selectExpr(
                *_TRANCHE_KEY, "inline(evidence)"
            )
            history_df = history_df.unionByName(evidence_df)
        alerts_table.upsert(compute_arrears_spells(history_df), batch_id)

    loans_df = esma.filed_rows(
        InputReader(spark, data_dir).stream("esma_loans", files_per_batch), "B"
    )
    rows = select_columns(
        loans_df,
        *_TRANCHE_KEY,
        MONTH,
        "etl_row",
        arrears=parsing.number("arrears_balance"),
    )
    return process_available_batches(rows, alerts_table, process_batch).selectExpr(
        *_TRANCHE_KEY, "inline(spells)"
    )


def value_versions(observations: DataFrame) -> DataFrame:
    """Return each property's market value versions and validity periods, one version per change."""
    window = f"OVER (PARTITION BY {', '.join(_COLLATERAL_KEY)} ORDER BY valid_from)"
    is_changed = (
        f"row_number() {window} = 1 OR NOT marketvalue <=> lag(marketvalue) {window}"
    )
    versions_df = derive_columns(
        derive_columns(observations, changed=is_changed).filter("changed"),
        version=f"row_number() {window}",
        valid_to=f"lead(valid_from) {window}",
    )
    version_struct = "struct(version, marketvalue, valid_from, valid_to)"
    return aggregate_by(
        versions_df,
        _COLLATERAL_KEY,
        versions=f"sort_array(collect_list({version_struct}))",
    )


def stream_collateral_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of market values from full collateral snapshots.

    Versions that start before a batch's earliest snapshot are retained. The rest are recomputed
    from the snapshots since then, which for an on-time batch means only the batch itself.
    """
    store = Store(spark, output_dir)
    observations_log = BatchLog(store, "observed_values")
    history_table = KeyedTable(store, "collateral_history", _COLLATERAL_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_month_df = derive_columns(
            batch_df.distinct(), **{MONTH: "last_day(valid_from)"}
        )
        incoming_df = observations_log.write(with_month_df, batch_id).drop(MONTH)
        if not history_table.exists():
            history_table.upsert(value_versions(incoming_df), batch_id)
            return
        min_valid_from = literal(
            incoming_df.selectExpr("string(min(valid_from))").first()[0]
        )
        predates_batch = f"valid_from < CAST({min_valid_from} AS TIMESTAMP_NTZ)"
        logged_df = observations_log.entries().filter(
            f"{MONTH} >= date({min_valid_from}) AND NOT {predates_batch}"
        )
        recent_df = logged_df.join(
            incoming_df, list(_COLLATERAL_KEY), "left_semi"
        ).drop(MONTH)
        existing_df = history_table.before(batch_id, incoming_df)
        version_starts_df = existing_df.selectExpr(
            *_COLLATERAL_KEY, "inline(versions)"
        ).select(*incoming_df.columns)
        merged_df = value_versions(
            version_starts_df.filter(predates_batch).unionByName(recent_df)
        )
        history_table.upsert(merged_df.subtract(existing_df), batch_id)

    snapshots_df = InputReader(spark, data_dir).stream("mo_collateral", files_per_batch)
    values_df = select_columns(
        snapshots_df, *_COLLATERAL_KEY, "marketvalue", valid_from="etl_updated"
    )
    return process_available_batches(
        values_df, history_table, process_batch
    ).selectExpr(*_COLLATERAL_KEY, "inline(versions)")
