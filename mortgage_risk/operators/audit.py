"""Analyses and data extracts requested by auditors."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions import parsing
from mortgage_risk.functions.months import month_index
from mortgage_risk.functions.numbers import percent
from mortgage_risk.functions.sql import literal, literals
from mortgage_risk.keys import MONTH
from mortgage_risk.operators import energy
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    top_n_per_key,
    union_all,
)

_SECTION_KEY = ("loannumber", "source_table")
# Sort dossier records by hash, which keeps the sort key short regardless of record size.
_RECORD_SORT_KEY = "coalesce(sha2(record, 256), '')"
_PURCHASE_KEY = ("loan_identifier", "borrower_identifier", MONTH)
_PURCHASE_METRICS = (
    "original_balance",
    "net_current_balance",
    "retained_amount",
    "current_loan_to_value",
    "pd",
    "lgd",
    "ecl",
)
PURCHASE_FIELDS = (*_PURCHASE_KEY, *_PURCHASE_METRICS)

# Tape amount columns included in a loan's history.
HISTORY_AMOUNT_COLUMNS = (
    "arrears_balance",
    "original_balance",
    "current_balance",
    "valuation_amount",
    "current_valuation_amount",
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _date_between_expr(column: str, start_date: date, end_date: date) -> str:
    return f"{column} BETWEEN {literal(start_date)} AND {literal(end_date)}"


def summarise_purchases(raw_purchases: DataFrame, paired_tape: DataFrame) -> DataFrame:
    """Aggregate counts, balances, the seller's risk metrics and tape deposits by purchase month."""
    purchases = derive_columns(
        raw_purchases,
        pool_cut_off_date=parsing.iso_date(MONTH),
        **{name: parsing.parse_comma_decimal(name) for name in _PURCHASE_METRICS},
    ).filter(f"{MONTH} IS NOT NULL")
    deposits = select_columns(
        paired_tape, *_PURCHASE_KEY, deposit=parsing.number("deposit_amount")
    )
    return aggregate_by(
        join_lookup(purchases, deposits, _PURCHASE_KEY),
        [MONTH],
        records="count(*)",
        borrowers="count(DISTINCT borrower_identifier)",
        tranches="count(DISTINCT loan_identifier)",
        original_balance="sum(original_balance)",
        net_current_balance="sum(net_current_balance)",
        retained_amount="sum(retained_amount)",
        deposit="sum(deposit)",
        net_less_deposit="sum(net_current_balance - coalesce(deposit, 0))",
        avg_ltv="avg(current_loan_to_value)",
        avg_pd="100 * avg(pd)",
        avg_lgd="100 * avg(lgd)",
        ecl_pct=percent("sum(ecl)", "sum(net_current_balance)"),
    )


def filter_originated_since(tape: DataFrame, start_date: date) -> DataFrame:
    """Return the tranches on one month's tape that were originated on or after ``start_date``."""
    return select_columns(
        tape.filter(f"loan_origination_date >= {literal(start_date)}"),
        "portfolio",
        "loan_identifier",
        "borrower_identifier",
        "loan_origination_date",
        commitment="original_balance",
    )


def count_borrowers_by_bucket(
    arrears: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the distinct borrowers in each arrears bucket over an inclusive date range."""
    return aggregate_by(
        arrears.filter(_date_between_expr(MONTH, start_date, end_date)),
        ["bucket"],
        borrowers="count(DISTINCT borrower_identifier)",
    )


def count_recent_defaulters(
    arrears: DataFrame, tape: DataFrame, lookback_years: int
) -> DataFrame:
    """Count, per tape month, the borrowers in default within the last ``lookback_years``.

    Each default month starts an interval that ends with the lookback period or just before the
    borrower's next default month. A borrower's intervals never overlap, so they can be summed
    instead of running a distinct count for every month.
    """
    defaults = select_columns(
        arrears.filter("bucket = 'default'"),
        "borrower_identifier",
        since=month_index(MONTH),
    ).distinct()
    next_default = "lead(since) OVER (PARTITION BY borrower_identifier ORDER BY since)"
    intervals = aggregate_by(
        derive_columns(
            defaults, until=f"least({next_default} - 1, since + {12 * lookback_years})"
        ),
        ("since", "until"),
        borrowers="count(*)",
    )
    interval_months = intervals.selectExpr(
        "borrowers", "explode(sequence(since, until)) AS month"
    )
    tape_months = derive_columns(
        tape.select(MONTH).distinct(), month=month_index(MONTH)
    )
    return aggregate_by(
        tape_months.join(interval_months, "month", "left"),
        [MONTH],
        borrowers="coalesce(sum(borrowers), 0)",
    )


def first_defaults(tape: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each tranche's first month with default status, flagged if within the date range."""
    default_dates = aggregate_by(
        tape.filter("account_status = 3"),
        ("borrower_identifier", "loan_identifier"),
        default_date=f"min({MONTH})",
    )
    return derive_columns(
        default_dates,
        in_period=_date_between_expr("default_date", start_date, end_date),
    )


def count_outcomes_by_energy_label(
    tape: DataFrame, arrears: DataFrame, collateral: DataFrame, cohort_month: date
) -> DataFrame:
    """Count, per energy label, the cohort's tranches that later became past due or defaulted."""
    labels = select_columns(
        energy.get_main_properties(collateral),
        "energy_label",
        property_identifier="string(collateralindexnumber)",
    )
    outcomes = aggregate_by(
        arrears.filter(f"{MONTH} > {literal(cohort_month)}"),
        ["loan_identifier"],
        defaulted="any(bucket = 'default')",
        due="any(bucket IN ('1', '2', '3', '>3'))",
    )
    cohort = tape.filter(f"{MONTH} = {literal(cohort_month)}")
    cohort_outcomes = cohort.join(outcomes, "loan_identifier", "left")
    return aggregate_by(
        join_lookup(cohort_outcomes, labels.distinct(), ["property_identifier"]),
        ["energy_label"],
        tranches="count(*)",
        became_due="count_if(due AND NOT defaulted)",
        became_default="count_if(defaulted)",
        ever_in_arrears="count_if(due OR defaulted)",
    )


def get_requested_histories(
    tape: DataFrame, arrears: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return monthly tranche histories for the requested loans and borrowers, numbered latest first."""
    loans = select_columns(
        requests, loan_number="loannumber", by_loan="TRUE"
    ).distinct()
    borrowers = select_columns(
        requests, borrower_identifier="nr_pers", by_borrower="TRUE"
    ).distinct()
    flagged = join_lookup(tape, loans, ["loan_number"])
    requested = join_lookup(flagged, borrowers, ["borrower_identifier"]).filter(
        "by_loan OR by_borrower"
    )
    join_keys = ["loan_identifier", MONTH]
    histories = requested.join(arrears.select(*join_keys, "bucket"), join_keys, "left")
    latest_first_window = f"PARTITION BY loan_identifier ORDER BY {MONTH} DESC"
    return histories.selectExpr(
        MONTH,
        "loan_identifier",
        "borrower_identifier",
        f"row_number() OVER ({latest_first_window}) - 1 AS months_back",
        "account_status",
        "bucket",
        *HISTORY_AMOUNT_COLUMNS,
    )


def sample_by_month(tape: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows per month by lowest hash: uniform and independent of row order."""
    order_by = f"xxhash64({seed}, {MONTH}, loan_identifier), loan_identifier"
    # One row per calendar month, so small enough to broadcast.
    monthly_counts = F.broadcast(aggregate_by(tape, [MONTH], population="count(*)"))
    sampled = top_n_per_key(tape, [MONTH], order_by, sample_size, "sample_no").join(
        monthly_counts, MONTH
    )
    return sampled.select(MONTH, "sample_no", "population", *tape.drop(MONTH).columns)


def build_dossier_records(
    requests: DataFrame, sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return the distinct JSON records, plus a null placeholder, per requested loan and table.

    ``sources`` maps each table name to its DataFrame and the name of its loan-number column.
    """
    loans = select_columns(
        requests.filter("loannumber IS NOT NULL"), requested="loannumber"
    ).distinct()

    def serialise_records(table: str, df: DataFrame, key_column: str) -> DataFrame:
        keyed = derive_columns(df, requested=f"string({key_column})")
        return select_columns(
            join_lookup(keyed, loans, ["requested"], "left_semi"),
            "requested",
            source_table=literal(table),
            record=f"to_json(struct({', '.join(df.columns)}), {literal(_JSON_OPTIONS)})",
        )

    placeholders = loans.selectExpr(
        "requested", f"explode(array({literals(sources)})) AS source_table"
    )
    records = union_all(
        [
            placeholders,
            *(serialise_records(table, *source) for table, source in sources.items()),
        ]
    )
    return records.distinct().withColumnRenamed("requested", "loannumber")


def build_dossier_sections(records: DataFrame) -> DataFrame:
    """Collect the records of each loan and table into one JSON array, which must fit in a row."""
    sorted_records = (
        f"sort_array(collect_list(struct({_RECORD_SORT_KEY}, record))).record"
    )
    return aggregate_by(
        records,
        _SECTION_KEY,
        record_count="count(record)",
        records_json=f"concat('[', array_join({sorted_records}, ','), ']')",
    )


def build_dossier_fragments(records: DataFrame, max_line_bytes: int) -> DataFrame:
    """Convert each record into a ``text`` fragment of its loan's JSON document.

    Concatenating a loan's fragments in order of table and ``place`` gives a document with the
    loan number and an array for each source table. ``is_large`` flags documents whose records
    total more than ``max_line_bytes``.
    """
    with_sort_key = derive_columns(records, place=_RECORD_SORT_KEY)
    sections = aggregate_by(
        with_sort_key,
        _SECTION_KEY,
        size="sum(coalesce(octet_length(record), 0))",
        first_place="min(nullif(place, ''))",
        last_place="max(place)",
    )
    loan_window = "OVER (PARTITION BY loannumber)"
    section_bounds = derive_columns(
        sections,
        opens=f"source_table = min(source_table) {loan_window}",
        closes=f"source_table = max(source_table) {loan_window}",
        is_large=f"sum(size) {loan_window} > {max_line_bytes}",
    )
    document_prefix = r"regexp_replace(to_json(struct(loannumber)), r'\}\z', '')"
    section_header = (
        f"""concat(IF(opens, {document_prefix}, ''), ',"', source_table, '":[')"""
    )
    body = (
        f"coalesce(concat(IF(place = first_place, '', ','), record), {section_header})"
    )
    suffix = "IF(place = last_place, IF(closes, ']}', ']'), '')"
    return select_columns(
        join_lookup(with_sort_key, section_bounds, _SECTION_KEY, "inner"),
        *_SECTION_KEY,
        "place",
        "is_large",
        text=f"concat({body}, {suffix})",
    )


def assemble_small_dossiers(fragments: DataFrame) -> DataFrame:
    """Assemble the documents within the line size limit, one document per row."""
    sorted_fragments = (
        "sort_array(collect_list(struct(source_table, place, text))).text"
    )
    small_fragments = fragments.filter("NOT is_large")
    return aggregate_by(
        small_fragments, ["loannumber"], text=f"array_join({sorted_fragments}, '')"
    ).select("text")


def assemble_large_dossiers(fragments: DataFrame) -> DataFrame:
    """Return oversized documents as one fragment per row, globally sorted across partitions."""
    large_fragments = fragments.filter("is_large").orderBy(*_SECTION_KEY, "place")
    return large_fragments.select("loannumber", "text")
