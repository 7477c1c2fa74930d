"""Lending-policy and data quality controls. Each returns its findings on the canonical tape.

Source-system data is evaluated and filtered to candidate violations first, so the tape is joined
to a small, deduplicated table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from mortgage_risk.functions import parsing
from mortgage_risk.functions.lists import list_max
from mortgage_risk.functions.numbers import EXACT_DECIMAL_TYPE, exact, total
from mortgage_risk.functions.sql import case_when, is_in, literal
from mortgage_risk.keys import MONTH
from mortgage_risk.operators.relational import (
    join_lookup,
    select_columns,
    aggregate_by,
    first_row_per_key,
    union_all,
)
from mortgage_risk.operators.source_systems import (
    TRANCHE_ID_EXPR,
    explode_collateral_links,
)
from mortgage_risk.portfolios import B
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.snapshots import latest_load

# Valuation report codes (mid office) and valuation methods (back office) allowed by policy.
ACCEPTED_REPORT_CODES = ("Y", "DesktopTaxation", "N", "WOZ Beschikking")
ALLOWED_VALUATION_TYPES = (
    "Desktoptaxatie",
    "Taxatierapport",
    "Geen",
    "WOZ Beschikking",
)
# EU and EFTA country codes, including both codes for Greece (EL and GR).
EU_EFTA_COUNTRY_CODES = (
    "AT BE BG CH CY CZ DE DK EE EL ES FI FR GR HR HU "
    "IE IS IT LI LT LU LV MT NL NO PL PT RO SE SI SK"
).split()
# Delivered values that mean there was no loss on sale.
NO_LOSS_VALUES = ("ND5", "0", "0.00")

# Policy limits, as fractions of the property's value.
MAX_LOAN_SHARE = 0.98
MAX_INTEREST_ONLY_SHARE = 0.5
MAX_CONSUMER_SHARE = 0.5

_TAPE_KEY = (MONTH, "loan_identifier")
# Tape columns required by the monthly controls.
TAPE_COLUMNS = (
    *_TAPE_KEY,
    "loan_number",
    "borrower_identifier",
    "property_identifier",
    "payment_type",
    "loan_term",
    "loan_origination_date",
    "original_balance",
    "current_balance",
    "retained_amount",
    "delivered_balance",
    "loss_on_sale",
    "number_months_in_arrears",
    "pooled",
)

_IS_BULLET = "payment_type = 6"
_HAS_BRIDGE_TERM = f"loan_term <= {B.bridge_months}"


def check_valuation_reports(
    tape: DataFrame, collateral: DataFrame, all_loans: DataFrame
) -> DataFrame:
    """Return tranches whose property lacks an acceptable valuation report."""
    known_loans = select_columns(
        all_loans, loannumber="nr_lnng", known="TRUE"
    ).distinct()
    report_column = "isavailablevaluationreport"
    lacks_construction_data = (
        "coalesce(constructionplan, constructionsite, buildtype) IS NULL"
    )
    finding = case_when(
        [
            (
                f"{report_column} IS NULL OR NOT {is_in(report_column, ACCEPTED_REPORT_CODES)}",
                "'invalid_code'",
            ),
            (
                f"{report_column} = 'N' AND {lacks_construction_data}",
                "'no_construction_data'",
            ),
            (f"{report_column} = 'WOZ Beschikking'", "'unknown_loan'"),
        ]
    )
    candidates = select_columns(
        collateral,
        "loannumber",
        property_identifier="string(collateralindexnumber)",
        finding=finding,
    ).filter("finding IS NOT NULL")
    # A tax (WOZ) valuation is acceptable if the loan exists in the back office.
    findings = join_lookup(candidates, known_loans, ["loannumber"]).filter(
        "finding <> 'unknown_loan' OR known IS NULL"
    )
    property_findings = findings.select("property_identifier", "finding").distinct()
    flagged = join_lookup(tape, property_findings, ["property_identifier"], "inner")
    return flagged.selectExpr(*_TAPE_KEY, "finding", "property_identifier")


def check_valuation_types(tape: DataFrame, loans: DataFrame) -> DataFrame:
    """Return properties valued by a disallowed method, with the number of tranches they secure."""
    invalid_valuations = select_columns(
        explode_collateral_links(loans).filter(
            f"NOT {is_in('kd_srt_tax_oms', ALLOWED_VALUATION_TYPES)}"
        ),
        property_identifier="string(vlgnr_ondrpnd)",
        valuation_type="kd_srt_tax_oms",
    )
    return aggregate_by(
        join_lookup(
            tape, invalid_valuations.distinct(), ["property_identifier"], "inner"
        ),
        (MONTH, "borrower_identifier", "property_identifier", "valuation_type"),
        tranches="count(*)",
    )


def check_interest_only_limit(tape: DataFrame, collateral: DataFrame) -> DataFrame:
    """Return borrowers and loans whose interest-only debt exceeds half their properties' value."""
    interest_only_debt = total(
        exact("original_balance"), where=f"{_IS_BULLET} AND NOT {_HAS_BRIDGE_TERM}"
    )
    holding_key = ("property_identifier", "borrower_identifier", MONTH)
    debts = materialize(
        aggregate_by(tape, (*holding_key, "loan_number"), debt=interest_only_debt)
    )

    property_values = aggregate_by(
        collateral,
        ["string(collateralindexnumber) AS property_identifier"],
        worth="max(marketvalue)",
    )
    holding_debts = aggregate_by(debts, holding_key, debt="sum(debt)")
    borrower_totals = aggregate_by(
        join_lookup(holding_debts, property_values, ["property_identifier"]),
        ("borrower_identifier AS subject", MONTH),
        grain="'borrower'",
        debt="sum(debt)",
        worth="sum(worth)",
    )

    latest_collateral = first_row_per_key(
        collateral, ["collateralindexnumber"], "applicationindexnumber DESC, loannumber"
    )
    loan_values = aggregate_by(
        latest_collateral,
        ["string(loannumber) AS subject"],
        worth="sum(appliedmarketvalue)",
    )
    loan_debts = aggregate_by(
        debts, ("loan_number AS subject", MONTH), grain="'loan'", debt="sum(debt)"
    )

    exposures = union_all([borrower_totals, loan_debts.join(loan_values, "subject")])
    return select_columns(
        exposures.filter(f"debt > {MAX_INTEREST_ONLY_SHARE} * ceil(worth)"),
        MONTH,
        "grain",
        "subject",
        interest_only="double(debt)",
        valuation="double(ceil(worth))",
    )


def check_bridge_credit_limit(
    tape: DataFrame, collateral: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return tranches of loans whose largest credit exceeds the limit on a bridging property."""
    highest_value_collateral = first_row_per_key(
        collateral.filter("marketvalue IS NOT NULL"),
        ["loannumber"],
        "marketvalue DESC, applicationindexnumber DESC, collateralindexnumber",
    ).filter("collateralstatus = 'BridgingCollateral'")
    max_credit = list_max(
        "tranches.creditamount",
        parsing.parse_comma_decimal("entry", EXACT_DECIMAL_TYPE),
    )
    loan_credits = aggregate_by(
        applications, ["loannumber"], credit=f"max({max_credit})"
    )
    breaches = select_columns(
        highest_value_collateral.join(loan_credits, "loannumber").filter(
            f"credit > {MAX_LOAN_SHARE} * marketvalue"
        ),
        "marketvalue",
        loan_number="string(loannumber)",
        credit="double(credit)",
    )
    flagged = join_lookup(tape, breaches, ["loan_number"], "inner")
    return flagged.selectExpr(
        *_TAPE_KEY, "borrower_identifier", "credit", "marketvalue"
    )


def check_bullet_loan_limit(tape: DataFrame) -> DataFrame:
    """Return bullet tranches whose original balance exceeds the limit on the tape's valuation."""
    limit = f"{MAX_LOAN_SHARE} * {exact('valuation_amount')}"
    return tape.filter(
        f"{_IS_BULLET} AND {exact('original_balance')} > {limit}"
    ).selectExpr(
        *_TAPE_KEY, "borrower_identifier", "original_balance", "valuation_amount"
    )


def check_first_valuation_limit(tape: DataFrame, all_loans: DataFrame) -> DataFrame:
    """Return every tranche, flagged if it breaches the limit on its loan's earliest valuation."""
    order_by = "etl_updated, vlgnr_ondrpnd, bedr_vov"
    valuations = explode_collateral_links(all_loans).filter("bedr_vov IS NOT NULL")
    earliest_by_property = first_row_per_key(
        valuations.drop("nr_lnng"), ["vlgnr_ondrpnd"], order_by
    )
    links = explode_collateral_links(latest_load(all_loans)).select(
        "nr_lnng", "vlgnr_ondrpnd"
    )
    loan_valuations = join_lookup(
        links.distinct(), earliest_by_property, ["vlgnr_ondrpnd"], "inner"
    )
    earliest_by_loan = select_columns(
        first_row_per_key(loan_valuations, ["nr_lnng"], order_by),
        "bedr_vov",
        loan_number="string(nr_lnng)",
    )
    return select_columns(
        join_lookup(tape, earliest_by_loan, ["loan_number"]),
        *_TAPE_KEY,
        "borrower_identifier",
        "original_balance",
        breach=f"coalesce({exact('original_balance')} > {MAX_LOAN_SHARE} * bedr_vov, FALSE)",
        earliest_valuation="IF(breach, bedr_vov, NULL)",
    )


def check_consumer_share_limit(
    tape: DataFrame, loans: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return consumer-purpose loans whose consumer amount exceeds half a property's value."""
    consumer_loans = select_columns(
        applications.filter("purpose = 'Consumptive'"), nr_lnng="loannumber"
    )
    breaches = explode_collateral_links(loans).filter(
        f"bedr_cnsmptf > 0 AND bedr_cnsmptf > {MAX_CONSUMER_SHARE} * bedr_vov"
    )
    findings = select_columns(
        join_lookup(breaches, consumer_loans.distinct(), ["nr_lnng"], "left_semi"),
        "nr_lnng",
        "bedr_vov",
        "bedr_cnsmptf",
        loan_number="string(nr_lnng)",
    )
    flagged = join_lookup(tape, findings.distinct(), ["loan_number"], "inner")
    return flagged.selectExpr(MONTH, "nr_lnng", "bedr_vov", "bedr_cnsmptf").distinct()


def check_nationalities(
    tape: DataFrame, persons: DataFrame, originated_after: date
) -> DataFrame:
    """Count recent borrowers with a non-EU/EFTA nationality in the latest persons extract."""
    non_eu_efta_persons = latest_load(persons, stamp="file_date").filter(
        f"NOT {is_in('upper(kd_ntnltt)', EU_EFTA_COUNTRY_CODES)}"
    )
    flagged = join_lookup(
        tape.filter(f"loan_origination_date > {literal(originated_after)}"),
        select_columns(non_eu_efta_persons, borrower_identifier="nr_pers").distinct(),
        ["borrower_identifier"],
        "left_semi",
    )
    return aggregate_by(
        flagged,
        (MONTH, "loan_origination_date"),
        borrowers="count(DISTINCT borrower_identifier)",
    )


def check_foreign_collateral(
    tape: DataFrame, all_collateral: DataFrame, home_country: str = "NL"
) -> DataFrame:
    """Return tranches whose loan was ever secured on a property outside ``home_country``."""
    foreign_collateral = select_columns(
        all_collateral.filter(f"country <> {literal(home_country)}"),
        "country",
        loan_number="string(loannumber)",
    )
    flagged = join_lookup(tape, foreign_collateral.distinct(), ["loan_number"], "inner")
    return flagged.selectExpr(*_TAPE_KEY, "country", "borrower_identifier")


def check_negative_balances(tape: DataFrame) -> DataFrame:
    """Return tranches with a negative net balance, flagged if netting the deposit caused it."""
    return select_columns(
        tape.filter("current_balance < 0"),
        *_TAPE_KEY,
        "current_balance",
        "retained_amount",
        "delivered_balance",
        caused_by_deposit="delivered_balance >= 0",
    )


def check_losses_on_sale(delivered_tape: DataFrame) -> DataFrame:
    """Return delivered tranches that report a loss on sale, an implausible arrears counter, or both."""
    return select_columns(
        delivered_tape,
        *_TAPE_KEY,
        "loss_on_sale",
        arrears_counter="number_months_in_arrears",
        has_loss=f"coalesce(NOT {is_in('loss_on_sale', NO_LOSS_VALUES)}, FALSE)",
        over_120="coalesce(arrears_counter > 120, FALSE)",
    ).filter("has_loss OR over_120")


def check_bridge_flags(tape: DataFrame, tranches: DataFrame) -> DataFrame:
    """Return tranches identified as bridge loans by tape term or back-office fixed-rate period."""
    bridge_tranches = select_columns(
        tranches.filter(f"aantl_mnd_rntevst = {B.bridge_months}"),
        loan_identifier=TRANCHE_ID_EXPR,
        marked="TRUE",
    )
    return select_columns(
        tape.join(bridge_tranches.distinct(), "loan_identifier", "left"),
        *_TAPE_KEY,
        "borrower_identifier",
        "loan_term",
        by_term=f"coalesce({_HAS_BRIDGE_TERM}, FALSE)",
        by_fixed_period="marked IS NOT NULL",
    ).filter("by_term OR by_fixed_period")


def find_duplicate_keys(
    tape: DataFrame, loans: DataFrame, collateral: DataFrame
) -> DataFrame:
    """Return the duplicate keys that would cause join fan-out, given one month of the tape."""
    checks = {
        "borrower_properties": (
            tape.select("borrower_identifier", "property_identifier").distinct(),
            "borrower_identifier",
        ),
        "duplicate_links": (
            explode_collateral_links(loans.dropDuplicates(["nr_lnng"])),
            "concat(nr_lnng, '/', vlgnr_ondrpnd)",
        ),
        "loan_collaterals": (
            collateral.select(
                "loannumber", "applicationindexnumber", "collateralindexnumber"
            ).distinct(),
            "string(loannumber)",
        ),
    }
    occurrences = union_all(
        select_columns(df, check_name=literal(name), subject=key_expr)
        for name, (df, key_expr) in checks.items()
    )
    counts = aggregate_by(
        occurrences, ("check_name", "subject"), occurrences="count(subject)"
    )
    return counts.filter("occurrences > 1")


def profile_codes(
    raw: DataFrame, table: str, validation_rules: Mapping[str, str]
) -> DataFrame:
    """Count and validate codes in raw fields; ``validation_rules`` maps fields to SQL predicates."""
    deduplicated = raw.select("etl_row", *validation_rules).distinct()
    counts = aggregate_by(
        deduplicated.unpivot([], list(validation_rules), "field", "code"),
        ("field", "code"),
        occurrences="count(*)",
    )
    is_allowed = case_when(
        (f"field = {literal(name)}", predicate)
        for name, predicate in validation_rules.items()
    )
    return counts.selectExpr(
        f"{literal(table)} AS source_table",
        "*",
        f"coalesce({is_allowed}, FALSE) AS allowed",
    )


def build_scorecard(
    tape: DataFrame, findings: Sequence[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Return one row per month and control, from ``(name, findings, row weight)`` tuples."""
    weighted_findings = [
        select_columns(df, MONTH, **{name: weight}) for name, df, weight in findings
    ]
    control_names = [name for name, _, _ in findings]
    monthly_totals = aggregate_by(
        union_all([select_columns(tape, MONTH, on_tape="TRUE"), *weighted_findings]),
        [MONTH],
        tape_rows="count(on_tape)",
        **{name: total(name) for name in control_names},
    )
    by_control = monthly_totals.filter("tape_rows > 0").unpivot(
        [MONTH, "tape_rows"], control_names, "control", "findings"
    )
    return select_columns(
        by_control, MONTH, "control", "findings", "tape_rows", passed="findings = 0"
    )
