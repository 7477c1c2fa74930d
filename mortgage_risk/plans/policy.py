"""Monthly lending policy and data quality controls for portfolio B."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions import parsing
from mortgage_risk.functions.months import MonthFilter, in_months
from mortgage_risk.functions.sql import is_in
from mortgage_risk.operators import controls, esma
from mortgage_risk.operators.extracts import read_extract
from mortgage_risk.operators.relational import union_all
from mortgage_risk.plans.deliveries import read_joined_deliveries_b, tape_b
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.schemas import ESMA_COLLATERAL_CODES, ESMA_LOAN_CODES
from mortgage_risk.sources.scratch import materialize
from mortgage_risk.sources.store import Store, collect_distinct_months

# Nationality is checked for loans originated after this date.
NATIONALITY_RULE_DATE = date(2025, 10, 31)
# Loan purpose codes defined by the ECB template.
ECB_PURPOSE_CODES = tuple(str(code) for code in range(1, 18))


class Control(NamedTuple):
    """Definition of a control that runs against the tape and the input tables.

    ``find`` receives the delivered rows matching the ``scope`` predicate. Each returned row that
    matches the ``finding`` predicate is a finding, weighted by the ``weight`` expression.
    """

    find: Callable[[DataFrame, InputReader], DataFrame]
    scope: str = "pooled"
    finding: str = "TRUE"
    weight: str = "1"


def _check_nationalities(tape: DataFrame, inputs: InputReader) -> DataFrame:
    persons_df = read_extract(
        inputs.table("source_lines"), "consumers", ("nr_pers", "kd_ntnltt")
    )
    return controls.check_nationalities(tape, persons_df, NATIONALITY_RULE_DATE)


MONTHLY_CONTROLS = {
    "valuation_report_control": Control(
        lambda tape, inputs: controls.check_valuation_reports(
            tape, inputs.latest_load("mo_collateral"), inputs.table("bo_loans")
        )
    ),
    "valuation_type_control": Control(
        lambda tape, inputs: controls.check_valuation_types(
            tape, inputs.latest_load("bo_loans")
        )
    ),
    "interest_only_control": Control(
        lambda tape, inputs: controls.check_interest_only_limit(
            tape, inputs.latest_load("mo_collateral")
        )
    ),
    "bridge_ltv_control": Control(
        lambda tape, inputs: controls.check_bridge_credit_limit(
            tape,
            inputs.latest_load("mo_collateral"),
            inputs.latest_load("mo_applications"),
        )
    ),
    "first_valuation_control": Control(
        lambda tape, inputs: controls.check_first_valuation_limit(
            tape, inputs.table("bo_loans")
        ),
        finding="breach",
    ),
    "consumer_share_control": Control(
        lambda tape, inputs: controls.check_consumer_share_limit(
            tape, inputs.latest_load("bo_loans"), inputs.latest_load("mo_applications")
        )
    ),
    "nationality_control": Control(_check_nationalities, weight="borrowers"),
    "collateral_country_control": Control(
        lambda tape, inputs: controls.check_foreign_collateral(
            tape, inputs.table("mo_collateral")
        )
    ),
    "negative_balance_control": Control(
        lambda tape, _: controls.check_negative_balances(tape)
    ),
    "loss_on_sale_control": Control(
        lambda tape, _: controls.check_losses_on_sale(tape), scope="TRUE"
    ),
}


def read_control_rows(inputs: InputReader, months: MonthFilter = None) -> DataFrame:
    """Read portfolio B's standardised deliveries, selecting the columns the controls need."""
    return esma.standardise_b(
        read_joined_deliveries_b(inputs, months), inputs.parameters
    ).select(*controls.TAPE_COLUMNS)


def _run_control(spark: SparkSession, data_dir: str, control_name: str) -> DataFrame:
    inputs = InputReader(spark, data_dir)
    control = MONTHLY_CONTROLS[control_name]
    return control.find(read_control_rows(inputs).filter(control.scope), inputs)


def policy_control_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthFilter = None,
) -> DataFrame:
    """Run all monthly controls, write their findings by month, and return a combined scorecard."""
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    tape = materialize(read_control_rows(inputs, months))

    def run_and_write_control(
        name: str, control: Control
    ) -> tuple[str, DataFrame, str]:
        # Pass the months explicitly to clear stale findings for months that now pass.
        checked_months = (
            collect_distinct_months(tape)
            if months is None and store.has(name)
            else months
        )
        findings_df = control.find(tape.filter(control.scope), inputs).filter(
            control.finding
        )
        store.write_history(name, findings_df, checked_months)
        return name, store.read(name).filter(in_months(months)), control.weight

    results = run_concurrently(
        spark,
        *(partial(run_and_write_control, *entry) for entry in MONTHLY_CONTROLS.items()),
    )
    return controls.build_scorecard(tape.filter("pooled"), results)


def valuation_report_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tranches whose property lacks an acceptable valuation report."""
    return _run_control(spark, data_dir, "valuation_report_control")


def valuation_type_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag properties valued by a method that policy does not allow."""
    return _run_control(spark, data_dir, "valuation_type_control")


def interest_only_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag borrowers and loans whose interest-only debt exceeds half their properties' value."""
    return _run_control(spark, data_dir, "interest_only_control")


def bridge_ltv_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans whose largest credit exceeds 98 percent of a bridging property's value."""
    return _run_control(spark, data_dir, "bridge_ltv_control")


def first_valuation_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tranche's original balance against 98 percent of its loan's first valuation."""
    return _run_control(spark, data_dir, "first_valuation_control")


def consumer_share_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans whose consumer-purpose amount exceeds half a property's value."""
    return _run_control(spark, data_dir, "consumer_share_control")


def nationality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent borrowers from outside the EU and EFTA, by origination date."""
    return _run_control(spark, data_dir, "nationality_control")


def collateral_country_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tranches secured on a property outside the Netherlands."""
    return _run_control(spark, data_dir, "collateral_country_control")


def negative_balance_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tranches with a negative net balance, and show whether the deposit explains it."""
    return _run_control(spark, data_dir, "negative_balance_control")


def loss_on_sale_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tranches that report a loss on sale, an arrears counter above 120, or both."""
    return _run_control(spark, data_dir, "loss_on_sale_control")


def bullet_ltv_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bullet tranches that exceed 98 percent of the valuation on the tape."""
    return controls.check_bullet_loan_limit(tape_b(InputReader(spark, data_dir)))


def bridge_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the back-office bridge loan flags with the short-term loans on the tape."""
    inputs = InputReader(spark, data_dir)
    return controls.check_bridge_flags(
        tape_b(inputs), inputs.latest_load("bo_tranches")
    )


def cardinality_control(
    spark: SparkSession, data_dir: str, month: date = date(2026, 7, 31)
) -> DataFrame:
    """Find duplicate borrower, collateral link and loan keys that would cause join fan-out."""
    inputs = InputReader(spark, data_dir)
    return controls.find_duplicate_keys(
        tape_b(inputs, [month]),
        inputs.latest_load("bo_loans"),
        inputs.latest_load("mo_collateral"),
    )


def code_domain_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coded fields of the raw tapes and flag codes outside the allowed values."""
    inputs = InputReader(spark, data_dir)

    def build_esma_rules(fields: tuple[str, ...]) -> dict[str, str]:
        is_no_data = parsing.is_esma_no_data("code")
        get_allowed_codes = inputs.parameters.codes
        return {
            field: f"{is_no_data} OR {is_in('code', get_allowed_codes(field))}"
            for field in fields
        }

    rules_by_table = {
        "ecb_tape": {
            "purpose": is_in("code", (*ECB_PURPOSE_CODES, *parsing.ECB_NO_DATA))
        },
        "esma_loans": build_esma_rules(ESMA_LOAN_CODES),
        "esma_collateral": build_esma_rules(ESMA_COLLATERAL_CODES),
    }
    return union_all(
        controls.profile_codes(inputs.table(table_name), table_name, rules)
        for table_name, rules in rules_by_table.items()
    )
