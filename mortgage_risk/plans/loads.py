"""Jobs that clean delivered data and write it to the store.

Like all jobs that write output, they write to ``output_dir`` or, if it is omitted, to a temporary
folder that exists for the lifetime of the application. ``months`` limits a run to given month-ends.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import MonthFilter
from mortgage_risk.functions.sql import is_in, literal
from mortgage_risk.keys import MONTH, TRANCHE_MONTH_KEY
from mortgage_risk.operators import arrears, ecb, esma, extracts, macro, registers
from mortgage_risk.operators.relational import (
    conform_to_schema,
    derive_columns,
    filter_not_in,
    select_columns,
    first_row_per_key,
    union_all,
)
from mortgage_risk.plans.book import ModelRun
from mortgage_risk.plans.deliveries import read_esma_deliveries, tape_a, tape_b
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.portfolios import B
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import (
    BUCKET,
    AUDIT_COLUMNS,
    Store,
    collect_distinct_values,
)

# Table name of each portfolio's canonical tape.
TAPE_TABLES = {"A": "ecb_tape_load", "B": "esma_tape_load"}
_REJECTS_TABLE = "ecb_tape_rejects"
_CHANGE_LOG = "forbearance_change_log"
_REGISTER = "forbearance_register"
REGISTER_BUCKETS = 32
# Maximum average number of changes per change log bucket, which bounds the rows read per update.
CHANGES_PER_BUCKET = 1_000_000


def store_macro(
    inputs: InputReader, store: Store, vintages: MonthFilter = None
) -> None:
    """Archive the macro vintages for all countries and write each vintage's yearly changes."""
    scenarios = inputs.table("macro_scenarios")
    write_vintages = partial(
        store.write_history, periods=vintages, period="scenario_date"
    )
    run_concurrently(
        inputs.spark,
        lambda: write_vintages("macro_archive", scenarios.distinct()),
        lambda: write_vintages(
            "macro_input_load", macro.compute_yearly_changes(scenarios)
        ),
    )


def store_rejects(arrived: DataFrame, store: Store) -> None:
    """Quarantine raw ECB rows without a valid key, skipping those already in the rejects table.

    These rows may have no parseable month, so they are partitioned by arrival month.
    """
    rejected_df = ecb.get_rejected_rows(arrived)
    if store.has(_REJECTS_TABLE):
        rejected_df = filter_not_in(rejected_df, store.read(_REJECTS_TABLE), "etl_row")
    store.append(_REJECTS_TABLE, rejected_df, "arrival_month")


def store_tape_a(inputs: InputReader, store: Store, months: MonthFilter = None) -> None:
    """Write portfolio A's canonical tape and its rejected rows."""
    raw_df = inputs.table("ecb_tape", months and [*months, None])
    if months and store.has(_REJECTS_TABLE):
        raw_df = raw_df.filter(f"etl_updated >= {literal(min(months).replace(day=1))}")
    run_concurrently(
        inputs.spark,
        lambda: store.write_history(
            TAPE_TABLES["A"], tape_a(inputs, months), months, gather=False
        ),
        partial(store_rejects, raw_df, store),
    )


def build_full_tape_b(
    converted_df: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add lagged arrears to portfolio B's converted rows and conform them to the table schema."""
    return conform_to_schema(
        esma.with_lagged_arrears(converted_df, history), esma.TAPE_B_SCHEMA
    )


def store_tape_b(inputs: InputReader, store: Store, months: MonthFilter = None) -> None:
    """Write portfolio B's canonical tape. Incremental loads read prior arrears from the store."""
    table_name, history = TAPE_TABLES["B"], None
    if months and store.has(table_name):
        history = esma.get_arrears_lookback(store.read(table_name), months)
    store.write_history(
        table_name, build_full_tape_b(tape_b(inputs, months), history), months
    )


def _with_hash_bucket(df: DataFrame, buckets: int) -> DataFrame:
    key_columns = ", ".join(registers.FORBEARANCE_KEY)
    return derive_columns(df, **{BUCKET: f"pmod(xxhash64({key_columns}), {buckets})"})


def merge_forbearance_changes(
    changes: DataFrame,
    store: Store,
    buckets: int = REGISTER_BUCKETS,
    bucket_changes: int = CHANGES_PER_BUCKET,
) -> None:
    """Idempotently merge a batch of changes into the stored forbearance register.

    Changes can arrive out of order, so they are retained in a change log. The log and the register
    are hash-partitioned on the same key, with ``buckets`` as the initial bucket count. A batch
    reads and rebuilds only the buckets for which it has new changes.

    When the average bucket exceeds ``bucket_changes`` changes, the bucket count is doubled in the
    same transaction as the batch. This bounds the cost of an update as the register grows, and all
    rebucketing combined rewrites less than twice the size of the log.
    """
    with store.transaction() as draft:
        buckets = draft.note(_CHANGE_LOG) or buckets
        batch_df = _with_hash_bucket(registers.keyed_changes(changes), buckets)
        if draft.has(_CHANGE_LOG):
            existing_df = draft.read(
                _CHANGE_LOG, collect_distinct_values(batch_df, BUCKET)
            )
            batch_df = batch_df.join(existing_df, "change_id", "left_anti")
        appended_counts = dict(
            draft.append(_CHANGE_LOG, batch_df, BUCKET)
            .groupBy(BUCKET)
            .count()
            .collect()
        )
        changed_buckets, log_size = list(appended_counts), (
            draft.note(f"{_CHANGE_LOG}/size") or 0
        ) + sum(appended_counts.values())
        if log_size > buckets * bucket_changes:
            buckets <<= ((log_size - 1) // (buckets * bucket_changes)).bit_length()
            rebucketed_df = _with_hash_bucket(
                draft.read(_CHANGE_LOG, stamps=True), buckets
            )
            rebucketed_df = rebucketed_df.select(*batch_df.columns, *AUDIT_COLUMNS)
            for table_name in (_CHANGE_LOG, _REGISTER):
                draft.drop_periods(table_name, draft.parts(table_name))
            draft.write_history(_CHANGE_LOG, rebucketed_df, period=BUCKET, stamps=False)
            changed_buckets = draft.parts(_CHANGE_LOG)
        register_df = registers.forbearance_register(
            draft.read(_CHANGE_LOG, changed_buckets)
        )
        draft.write_history(
            _REGISTER, _with_hash_bucket(register_df, buckets), period=BUCKET
        )
        draft.set_note(_CHANGE_LOG, buckets)
        draft.set_note(f"{_CHANGE_LOG}/size", log_size)


def macro_input_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
) -> DataFrame:
    """Archive each macro-economic vintage and derive the yearly changes that drive the model."""
    store = Store(spark, output_dir)
    store_macro(InputReader(spark, data_dir), store, months)
    return store.read("macro_input_load")


def ecb_tape_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
) -> DataFrame:
    """Validate and cast portfolio A's string-typed tape and store it as the canonical tape."""
    store = Store(spark, output_dir)
    store_tape_a(InputReader(spark, data_dir), store, months)
    return store.read(TAPE_TABLES["A"])


def esma_assemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
) -> DataFrame:
    """Join the separately delivered ESMA loan and collateral files and store the raw result."""
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)

    def store_portfolio(portfolio: str) -> DataFrame:
        table_name = f"esma_assemble_{portfolio.lower()}"
        joined_df = esma.join_loans_to_collateral(
            *read_esma_deliveries(inputs, portfolio, months)
        )
        store.write_history(table_name, joined_df, months)
        return store.read(table_name)

    return union_all(
        run_concurrently(
            spark, *(partial(store_portfolio, portfolio) for portfolio in TAPE_TABLES)
        )
    )


def esma_tape_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
) -> DataFrame:
    """Convert portfolio B's ESMA deliveries and store them as the canonical tape."""
    store = Store(spark, output_dir)
    store_tape_b(InputReader(spark, data_dir), store, months)
    return store.read(TAPE_TABLES["B"])


def esma_migration_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild portfolio A's canonical tape from the ESMA deliveries that replace its ECB feed."""
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    store.replace(
        "esma_migration_assembled",
        esma.join_loans_to_collateral(*read_esma_deliveries(inputs, "A")),
        MONTH,
    )
    deduplicated_df = first_row_per_key(
        store.read("esma_migration_assembled"), TRANCHE_MONTH_KEY, "property_identifier"
    )
    tape = esma.with_lagged_arrears(esma.convert_a(deduplicated_df, inputs.parameters))
    store.replace(
        "esma_migration_load", conform_to_schema(tape, esma.TAPE_A_SCHEMA), MONTH
    )
    return store.read("esma_migration_load")


def insurance_register_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the workbook of building insurance checks and store it as a single register."""
    store = Store(spark, output_dir)
    register_df = registers.insurance_register(
        InputReader(spark, data_dir).table("insurance_sheets")
    )
    store.replace(
        "insurance_register",
        conform_to_schema(register_df, registers.INSURANCE_REGISTER),
    )
    return store.read("insurance_register")


def forbearance_register_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = REGISTER_BUCKETS,
) -> DataFrame:
    """Merge the delivered inserts and updates into the stored forbearance register."""
    store = Store(spark, output_dir)
    merge_forbearance_changes(
        InputReader(spark, data_dir).table("forbearance_changes"), store, buckets
    )
    return store.read(_REGISTER)


def forbearance_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the portfolio B tranches eligible for forbearance after two months in arrears."""
    store = Store(spark, output_dir)
    streaks = arrears.compute_tranche_streaks(
        ModelRun.at(spark, data_dir, [B]).delivered
    )
    store.replace("forbearance_candidates", registers.forbearance_candidates(streaks))
    return store.read("forbearance_candidates")


def source_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivered extract into its own table and return all fields in long format.

    A single Spark job writes all tables as partitions of ``extracts``. Each record maps header
    names to values; ``extract_columns`` lists the headers and ``stored_extract`` expands them
    into columns.
    """
    store = Store(spark, output_dir)
    lines = InputReader(spark, data_dir).table("source_lines")
    file_metadata = materialize(
        extracts.with_table_names(extracts.describe_files(lines))
    )
    parsed_lines = materialize(extracts.split_lines(lines, file_metadata))
    run_concurrently(
        spark,
        lambda: store.replace(
            "extracts", extracts.map_fields_by_header(parsed_lines), "table_name"
        ),
        lambda: store.replace(
            "extract_columns", extracts.infer_table_layouts(file_metadata)
        ),
        lambda: store.replace(
            "source_file_problems", extracts.problems(parsed_lines, file_metadata)
        ),
    )
    return extracts.explode_field_values(parsed_lines)


def stored_extract(spark: SparkSession, data_dir: str, base_name: str) -> DataFrame:
    """Read one extract, with a column per header, from the output of ``source_file_load``."""
    store = Store(spark, data_dir)
    columns_df = store.read("extract_columns").filter(
        f"base_name = {literal(base_name)}"
    )
    columns = columns_df.orderBy("position", "name").collect()
    extract_df = store.read("extracts").filter(
        is_in("table_name", {row.table_name for row in columns})
    )
    return extracts.align_columns(
        extract_df, extracts.column_names([row.name for row in columns])
    )


def source_file_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Catalogue the delivered extract files as JSON: table, encoding, columns, types, bad lines."""
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    lines = inputs.table("source_lines")
    file_metadata = materialize(extracts.describe_files(lines))
    target_tables = select_columns(
        inputs.parameter_list("file_table"), base_name="key1", target="text_value"
    )
    catalog = extracts.build_catalog(lines, file_metadata, target_tables)
    store.export_text(
        "source_file_catalog", select_columns(catalog, document="to_json(struct(*))")
    )
    return spark.read.schema(extracts.CATALOG_SCHEMA).json(
        store.folders("source_file_catalog")
    )
