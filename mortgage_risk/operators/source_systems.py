"""Views of the back office (``bo_``), the mid office (``mo_``) and the pool downloads.

Back-office columns keep their Dutch names: ``nr_lnng`` is the loan, ``nr_lnngdl`` the tranche,
``nr_klnt`` the borrower and ``vlgnr_ondrpnd`` the property; ``bedr_`` prefixes an amount and
``dtm_`` a date. Each function expects a single load of its input tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions import parsing
from mortgage_risk.functions.lists import list_min_by, list_max, list_sum
from mortgage_risk.functions.months import shift_month_end
from mortgage_risk.functions.numbers import percent
from mortgage_risk.functions.sql import is_in, literal
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    first_row_per_key,
    union_all,
)

# The loan tape's tranche ID, built from the back-office loan and tranche numbers.
TRANCHE_ID_EXPR = "concat(nr_lnng, nr_lnngdl)"

REBUILT_TAPE_SCHEMA = """
    nr_lnng BIGINT, nr_lnngdl BIGINT, loan_identifier STRING, nr_klnt BIGINT, vlgnr_ondrpnd BIGINT,
    nr_pool INT, lptd_lnngdl INT, aantl_mnd_rntevst INT, wrde_aantl_mnd_achtr INT,
    dtm_ing_lnngdl DATE, dtm_eind_lnngdl DATE, dtm_rnte_herzn DATE, kd_aflswze_oms STRING,
    kd_gar STRING, isemployee STRING, postcode STRING, bedr_hfdsm_lnngdl DECIMAL(18,2),
    bedr_trmn DECIMAL(18,2), perc_akternte DECIMAL(18,2), sldo_achtrstnd DECIMAL(18,2),
    bedr_dept DECIMAL(18,2), bedr_vov DECIMAL(18,2), loantomarketvalue DECIMAL(18,2),
    income DECIMAL(18,2), appliedmarketvalue_total DECIMAL(18,2), balance DECIMAL(18,2),
    dti DOUBLE, ltv DOUBLE
"""

# The back office marks an active payment schedule with an end date in or after this year.
OPEN_SCHEDULE_YEAR = 2050
# Tranche numbers are ranked in blocks of this size, which bounds the rows per window partition.
_RANK_BLOCK_SIZE = 1 << 16

POOL_TRANCHE_FIELDS = ("loannumber", "loanpartnumber", "cut_off_date", "balance")
_DEPOSIT_COLUMNS = ("construction_deposit", "sustainability_deposit")
POOL_LOAN_FIELDS = ("loannumber", "cut_off_date", *_DEPOSIT_COLUMNS, "arrears_amount")


def deduplicate_tranches(tranches: DataFrame) -> DataFrame:
    """Deduplicate a load of ``bo_tranches`` on loan and tranche number."""
    return tranches.dropDuplicates(["nr_lnng", "nr_lnngdl"])


def explode_collateral_links(loans: DataFrame) -> DataFrame:
    """Explode each loan's ``collaterals`` array into one row per element."""
    return loans.selectExpr(
        "nr_lnng", "etl_updated", "bedr_cnsmptf", "inline(collaterals)"
    )


def _get_loan_attributes(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Combine back-office, origination and servicing attributes into one row per loan."""
    latest_property = list_max(
        "collaterals",
        "struct(entry.vlgnr_ondrpnd, entry.bedr_vov)",
        "entry.vlgnr_ondrpnd IS NOT NULL",
    )
    back_office_attrs = select_columns(
        loans,
        "nr_lnng",
        "nr_klnt",
        sldo_achtrstnd="array_max(arrears.sldo_achtrstnd)",
        wrde_aantl_mnd_achtr="array_max(arrears.wrde_aantl_mnd_achtr)",
        bedr_dept=list_sum("deposits", "entry.bedr_dept", as_type="DECIMAL(18,2)"),
        vlgnr_ondrpnd=f"{latest_property}.vlgnr_ondrpnd",
        bedr_vov=f"{latest_property}.bedr_vov",
    )
    origination_attrs = select_columns(
        applications.filter("applicationindexnumber = 1"),
        "loantomarketvalue",
        "isemployee",
        nr_lnng="loannumber",
        income="array_max(testincomes)",
    )
    servicing_attrs = select_columns(
        applications.filter("applicationindexnumber = 2"),
        "appliedmarketvalue_total",
        nr_lnng="loannumber",
        postcode=list_max("searchkeys", "regexp_substr(entry, '[0-9]{4}[A-Za-z]{2}')"),
    )
    # Each column comes from one source, so a single aggregation merges and deduplicates all three.
    all_attrs = union_all([back_office_attrs, origination_attrs, servicing_attrs])
    return aggregate_by(
        all_attrs,
        ["nr_lnng"],
        **{name: f"max({name})" for name in all_attrs.columns[1:]},
    )


def _aggregate_serviced_tranches(
    applications: DataFrame, **aggregations: str
) -> DataFrame:
    """Aggregate the active entries of the servicing application per tranche."""
    servicing_applications = applications.filter("applicationindexnumber = 2")
    return aggregate_by(
        servicing_applications.selectExpr("loannumber", "inline(tranches)").filter(
            "origin <> 'Deactivated'"
        ),
        ("loannumber AS nr_lnng", "originalloanpartnumber AS nr_lnngdl"),
        **aggregations,
    )


def rebuild_tape(
    tranches: DataFrame, loans: DataFrame, applications: DataFrame
) -> DataFrame:
    """Rebuild the loan tape from the source systems, with one row per back-office tranche."""
    first_rate = list_min_by("rates", "entry.dtm_ing_akternte")
    tranche_attrs = derive_columns(
        tranches,
        loan_identifier=TRANCHE_ID_EXPR,
        nr_pool=list_max("pools", "entry.nr_pool", "entry.per_bkng_eind_pool IS NULL"),
        bedr_trmn=list_max(
            "schedules",
            "entry.bedr_trmn",
            f"year(entry.dtm_eind_trmn) >= {OPEN_SCHEDULE_YEAR}",
        ),
        perc_akternte=f"{first_rate}.perc_akternte",
        dtm_rnte_herzn=f"{first_rate}.dtm_rnte_herzn",
    )
    balances = _aggregate_serviced_tranches(
        applications, balance="max(remainingdebtamount_cal)"
    )
    df = tranche_attrs.drop("pools", "schedules", "rates").distinct()
    df = df.join(balances, ["nr_lnng", "nr_lnngdl"], "left")
    return derive_columns(
        join_lookup(df, _get_loan_attributes(loans, applications), ["nr_lnng"]),
        dti="try_divide(double(balance), income)",
        ltv=percent("double(balance)", "appliedmarketvalue_total"),
    )


def _with_loan_columns(
    tranches: DataFrame, loans: DataFrame, *columns: str
) -> DataFrame:
    unique_loans = loans.select("nr_lnng", *columns).dropDuplicates(["nr_lnng"])
    return join_lookup(deduplicate_tranches(tranches), unique_loans, ["nr_lnng"])


def build_arrears_status(
    tranches: DataFrame, loans: DataFrame, applications: DataFrame, tape: DataFrame
) -> DataFrame:
    """Join each back-office tranche's latest arrears and purpose to one month of the tape."""
    latest_arrears = derive_columns(
        loans,
        last_arrears_date="array_max(arrears.per_bkng_ing_achtrstnd)",
        arrears_category="array_max(arrears.kd_catgor_debtr_oms)",
    )
    tranche_ids = select_columns(
        tranches, "nr_lnng", "nr_lnngdl", loan_identifier=TRANCHE_ID_EXPR
    )
    df = _with_loan_columns(
        tranche_ids, latest_arrears, "last_arrears_date", "arrears_category"
    )
    purposes = _aggregate_serviced_tranches(applications, purpose="max(purpose)")
    tape_attrs = select_columns(
        tape,
        "loan_identifier",
        found="TRUE",
        tape_status="account_status",
        tape_purpose="purpose",
    )
    df = df.join(purposes, ["nr_lnng", "nr_lnngdl"], "left")
    return df.join(tape_attrs, "loan_identifier", "left").selectExpr(
        *tranche_ids.columns,
        "last_arrears_date",
        "arrears_category",
        "purpose",
        "found IS NOT NULL AS on_tape",
        "tape_status",
        "tape_purpose",
    )


def get_pooled_tranche_details(
    tranches: DataFrame, loans: DataFrame, pools: Sequence[int]
) -> DataFrame:
    """Return the tranches in the given pools, exploded by rate, property and deposit."""
    matching_pools = f"filter(pools.nr_pool, pool -> {is_in('pool', pools)})"
    df = _with_loan_columns(
        tranches.filter(f"array_size({matching_pools}) > 0"),
        loans,
        "collaterals",
        "deposits",
    )
    for generator in (
        f"explode({matching_pools}) AS nr_pool",
        "inline_outer(rates)",
        "inline_outer(collaterals)",
        "inline_outer(deposits)",
    ):
        df = df.selectExpr("*", generator)
    return df.selectExpr(
        "nr_lnng",
        "nr_lnngdl",
        "nr_pool",
        "bedr_hfdsm_lnngdl",
        "bedr_schldrst_lnngdl",
        "perc_akternte",
        "vlgnr_ondrpnd",
        "bedr_vov",
        "kd_dept_oms",
        "bedr_dept",
    )


def get_tranche_notices(tranches: DataFrame, loans: DataFrame) -> DataFrame:
    """Return every tranche with each arrears notice sent to the credit register for its loan."""
    return _with_loan_columns(tranches, loans, "notices").selectExpr(
        "nr_lnng", "nr_lnngdl", "bedr_hfdsm_lnngdl", "inline_outer(notices)"
    )


def get_new_applications(
    applications: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the period's applications for new credit, with total amount and latest status."""
    is_new = f"""lower(trim(entry.origin)) IS DISTINCT FROM 'existing'
        AND {parsing.iso_date("entry.startdateloanpart")} >= {literal(first_day)}"""
    amount = parsing.number(
        "regexp_replace(replace(entry.creditamount, ',', '.'), '[^0-9.]', '')"
    )
    change_date = parsing.iso_date("entry.changedate")
    df = derive_columns(
        applications,
        applicationdate=parsing.iso_date("applicationdate"),
        credit=list_sum("tranches", f"coalesce({amount}, 0)", is_new),
        latest=list_min_by(
            "statuses", f"-unix_date({change_date})", "-bigint(entry.number)"
        ),
        status_date=parsing.iso_date("latest.changedate"),
    )
    in_period = f"applicationdate BETWEEN {literal(first_day)} AND {literal(last_day)}"
    return select_columns(
        df.filter(f"{in_period} AND credit IS NOT NULL"),
        "loannumber",
        "applicationindexnumber",
        "applicationdate",
        application_type="coalesce(nullif(trim(applicationtype), ''), 'Unknown')",
        credit="credit",
        status="nvl2(status_date, latest.internal, NULL)",
        status_date="status_date",
    ).distinct()


def with_booked_balances(applications: DataFrame, tape: DataFrame) -> DataFrame:
    """Add each application's tranche balance and borrower total from one month of the tape."""
    booked_balances = select_columns(
        tape,
        "loan_identifier",
        "borrower_identifier",
        booked_balance="current_balance + coalesce(retained_amount, 0)",
    )
    borrower_totals = aggregate_by(
        booked_balances, ["borrower_identifier"], borrower_total="sum(booked_balance)"
    )
    with_join_key = derive_columns(
        applications, loan_identifier="concat(loannumber, '10', applicationindexnumber)"
    )
    df = with_join_key.join(booked_balances, "loan_identifier", "left").drop(
        "loan_identifier"
    )
    return join_lookup(df, borrower_totals, ["borrower_identifier"])


def _rank_within_loan(tranches: DataFrame) -> DataFrame:
    """Rank each loan's tranches by part number, in blocks to bound the window partition size."""
    block_key = ("loannumber", "block")
    tranches = derive_columns(
        tranches, block=f"floor(loanpartnumber / {_RANK_BLOCK_SIZE})"
    )
    offsets = select_columns(
        aggregate_by(tranches, block_key, size="count(*)"),
        *block_key,
        before="sum(size) OVER (PARTITION BY loannumber ORDER BY block) - size",
    )
    rank_in_block = (
        "row_number() OVER (PARTITION BY loannumber, block ORDER BY loanpartnumber)"
    )
    ranked = derive_columns(tranches, place=rank_in_block).join(
        offsets.filter("before > 0"), list(block_key), "left"
    )
    return derive_columns(ranked, tranche_rank="int(place + coalesce(before, 0))")


def allocate_deposits(tranche_records: DataFrame, loan_records: DataFrame) -> DataFrame:
    """Allocate each loan's deposits to its first tranche to avoid double counting.

    Uses the last complete month, which is the month before the latest tranche download.
    """

    def parse_and_drop_invalid(records: DataFrame) -> DataFrame:
        parsed = derive_columns(records, cut_off_date=parsing.iso_date("cut_off_date"))
        return parsed.dropna(subset=["loannumber", "cut_off_date"])

    tranches = derive_columns(
        parse_and_drop_invalid(tranche_records),
        loanpartnumber=parsing.whole_number("loanpartnumber"),
    )
    tranches = tranches.dropna(subset=["loanpartnumber"])
    month = tranches.selectExpr(shift_month_end("max(cut_off_date)", -1)).scalar()

    def get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
        month_records = records.filter(F.col("cut_off_date") == month)
        return first_row_per_key(month_records, keys, "file_path DESC, line_no DESC")

    def allocated_deposit_expr(deposit: str) -> str:
        return f"IF(tranche_rank = 1, coalesce({parsing.parse_comma_decimal(deposit)}, 0), 0)"

    loans = get_latest_records(parse_and_drop_invalid(loan_records), "loannumber")
    df = join_lookup(
        _rank_within_loan(get_latest_records(tranches, "loannumber", "loanpartnumber")),
        loans.select("loannumber", *_DEPOSIT_COLUMNS, "arrears_amount"),
        ["loannumber"],
    )
    return select_columns(
        df,
        "loannumber",
        "loanpartnumber",
        "cut_off_date",
        "tranche_rank",
        balance=parsing.parse_comma_decimal("balance"),
        **{deposit: allocated_deposit_expr(deposit) for deposit in _DEPOSIT_COLUMNS},
        arrears_amount=parsing.parse_comma_decimal("arrears_amount"),
    )
