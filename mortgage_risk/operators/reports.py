"""Portfolio reports. Each reduces to a few rows per month, using map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions.months import calendar_years_between
from mortgage_risk.functions.numbers import (
    bucketize_by_number,
    percent,
    round_half_up,
    total,
    weighted_average,
)
from mortgage_risk.functions.sql import case_when, literal, literals
from mortgage_risk.keys import BORROWER_MONTH_KEY, MONTH, REPORT_DATE, TRANCHE_KEY
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
    top_n_per_key,
)
from mortgage_risk.portfolios import Portfolios, portfolio_setting_expr
from mortgage_risk.sources.parameters import ModelParameters
from mortgage_risk.sources.scratch import materialize

# Upper bounds on loan-to-value of risk classes 1 to 5; class 0 is guaranteed, class 6 the rest.
RISK_CLASS_EDGES = (60, 70, 80, 90, 100)
HIGH_LTV_THRESHOLD = 80

# Model columns that ``portfolio_stats`` requires in addition to the provisioning inputs.
STATS_INPUTS = (
    "rwa",
    "one_year_loss",
    "dscr",
    "lgd",
    "current_interest_rate",
    "interest_revision_date_1",
)

LOAN_TAPE_SCHEMA = """
    report_date DATE, portfolio STRING, loan_identifier STRING, calc_date DATE,
    borrower_identifier STRING, legal_entity STRING, pool_identifier STRING, segment STRING,
    repayment_type STRING, management_stage STRING, ltv_band STRING, forbearance_flag STRING,
    bridge BOOLEAN, stage INT, rating INT, dpd INT, remaining_term INT, dti_class INT, ead DOUBLE,
    pd DOUBLE, lgd DOUBLE, ecl DOUBLE, commitment DOUBLE, current_loan_to_value DOUBLE, dti DOUBLE,
    dscr DOUBLE, ff DOUBLE, annual_ff DOUBLE, pd_ttc DOUBLE, pd_pit DOUBLE, collateral DOUBLE,
    recovery DOUBLE, base_lgd DOUBLE, forborne_exposure DECIMAL(18,2)
"""
_TAPE_PERCENTAGE_COLUMNS = ("ff", "annual_ff", "pd_ttc", "pd_pit")
# Model columns that ``with_loan_tape_fields`` passes through.
LOAN_TAPE_INPUTS = (
    *_TAPE_PERCENTAGE_COLUMNS,
    "ltv_band",
    "dti_class",
    "dti",
    "dscr",
    "collateral",
    "recovery",
    "lgd AS base_lgd",
)

PROVISION_DRIVERS_SCHEMA = """
    report_date DATE, portfolio STRING, loan_identifier STRING, calc_date DATE,
    borrower_identifier STRING, country STRING, purpose STRING, loan_origination_date DATE,
    current_interest_rate DOUBLE, interest_rate_reset_interval INT, months_to_revision INT,
    arrears_balance DOUBLE, stage INT, onbalance_ead DOUBLE, offbalance_ead DOUBLE, ecl_on DOUBLE,
    ecl_off DOUBLE, initial_pd DOUBLE, ltv_class INT, reset_class INT, base DOUBLE, io DOUBLE,
    employment DOUBLE, ff_floor DOUBLE, cure_rate DOUBLE, pd_factor DOUBLE,
    collateral_index DOUBLE, model_grade INT, model_pd DOUBLE
"""

# Stage transfer types, evaluated in order; the first matching condition applies.
_TRANSFER_CONDITIONS = {
    "entered": "from_stage = 0",
    "exited": "to_stage = 0",
    "worsened": "to_stage > from_stage",
    "improved": "to_stage < from_stage",
    "stayed": "TRUE",
}
_ARREARS_GROUP_KEYS = ("portfolio", MONTH, "bucket", "segment")
_ARREARS_AGGREGATES = {
    "borrowers": "count(DISTINCT borrower_identifier)",
    "principal": "sum(current_balance)",
    "arrears": "sum(own_arrears)",
}
_VOLUME_AGGREGATES = {
    "exposure_k": f"{total('ead')} / 1000",
    "bridge_k": f"{total('ead', where='bridge')} / 1000",
    "off_balance_k": f"{total('offbalance_ead')} / 1000",
}


def _with_total_segment(rows: DataFrame) -> DataFrame:
    """Duplicate each row into a ``total`` segment, so non-additive measures can be rolled up."""
    return derive_columns(rows, segment="explode(array(segment, 'total'))")


def _cost_pct_expr(
    portfolios: Portfolios, parameters: ModelParameters, cost_name: str
) -> str:
    default_cost_pct = f"100 * {parameters.constant('portfolio', cost_name)}"
    return f"coalesce({portfolio_setting_expr(portfolios, 'cost_pct')}, {default_cost_pct})"


def portfolio_stats(
    risk: DataFrame, parameters: ModelParameters, portfolios: Portfolios
) -> DataFrame:
    """Compute size, balance-weighted risk, capital and return on equity per month and segment.

    Return on equity uses the rounded figures, so it can be reproduced from the report.
    """
    in_scope = risk.filter(
        f"balance > 0 OR NOT {portfolio_setting_expr(portfolios, 'reports_positive_only')}"
    )
    rows = _with_total_segment(in_scope)
    keys = ("portfolio", MONTH, "segment")
    # Compute the distinct count separately to avoid shuffling every sum once per borrower.
    borrower_counts = aggregate_by(
        rows, keys, borrowers="count(DISTINCT borrower_identifier)"
    )
    metrics = aggregate_by(
        rows,
        [f"{key} AS _{key}" for key in keys],
        balance="sum(balance)",
        undrawn="sum(undrawn)",
        rwa="sum(rwa)",
        one_year_loss="sum(one_year_loss)",
        bridge_balance="sum(IF(bridge, balance, NULL))",
        largest_exposure="max(borrower_balance)",
        wa_ltv=weighted_average("current_loan_to_value", "balance"),
        wa_dscr=weighted_average("dscr", "balance"),
        wa_coupon=round_half_up(
            weighted_average("current_interest_rate", "balance"), 2
        ),
        wa_lgd=weighted_average("lgd", "balance"),
        wa_reset_years=weighted_average(
            calendar_years_between(MONTH, "interest_revision_date_1"), "balance"
        ),
        wa_pd=weighted_average("pd", "IF(pd < 100, balance, NULL)"),
        rwa_pct=round_half_up(percent("sum(rwa)", "sum(balance)"), 2),
    )
    join_condition = " AND ".join(f"{key} <=> _{key}" for key in keys)
    required_equity = parameters.constant("portfolio", "required_equity")
    cost_pct = _cost_pct_expr(portfolios, parameters, "fixed_cost")
    return derive_columns(
        borrower_counts.join(metrics, F.expr(join_condition)).drop(
            *(f"_{key}" for key in keys)
        ),
        capital_pct=round_half_up(f"rwa_pct * {required_equity}", 2),
        roe_pct=percent(f"wa_coupon - {cost_pct}", "capital_pct"),
    )


def portfolio_returns(
    stats: DataFrame, parameters: ModelParameters, portfolios: Portfolios
) -> DataFrame:
    """Compute required capital and its return after costs and losses from ``portfolio_stats``."""
    cost_pct = _cost_pct_expr(portfolios, parameters, "fixed_cost")
    return select_columns(
        stats,
        "portfolio",
        MONTH,
        "segment",
        "balance",
        "roe_pct",
        net_coupon_pct=f"wa_coupon - {_cost_pct_expr(portfolios, parameters, 'servicing_cost')}",
        loss_pct=percent("one_year_loss", "balance"),
        capital=f"rwa * {parameters.constant('portfolio', 'required_equity')}",
        roe_after_loss_pct=percent(
            f"balance * (wa_coupon - {cost_pct}) / 100 - one_year_loss", "capital"
        ),
    )


def _with_current_risk(
    arrears: DataFrame, current_risk: DataFrame, how: str
) -> DataFrame:
    join_keys = [*TRANCHE_KEY, "borrower_identifier"]
    return _with_total_segment(
        arrears.join(current_risk.select(*join_keys, "pd", "lgd"), join_keys, how)
    )


def arrears_stats(arrears: DataFrame, current_risk: DataFrame) -> DataFrame:
    """Aggregate arrears per month, bucket and segment, with balance-weighted current PD and LGD."""
    return aggregate_by(
        _with_current_risk(arrears, current_risk, "left"),
        _ARREARS_GROUP_KEYS,
        **_ARREARS_AGGREGATES,
        avg_pd=weighted_average("pd", "current_balance"),
        avg_lgd=weighted_average("lgd", "current_balance"),
    )


def compute_arrears_totals(arrears: DataFrame) -> DataFrame:
    """Compute the counts and sums of ``arrears_stats``, which later months do not affect."""
    return aggregate_by(
        _with_total_segment(arrears), _ARREARS_GROUP_KEYS, **_ARREARS_AGGREGATES
    )


def reweight_arrears_stats(
    totals: DataFrame, arrears: DataFrame, current_risk: DataFrame
) -> DataFrame:
    """Rebuild ``arrears_stats`` from stored totals, re-aggregating only active tranches."""
    weighted_sums = aggregate_by(
        _with_current_risk(arrears, current_risk, "inner"),
        _ARREARS_GROUP_KEYS,
        **{name: f"sum({name} * current_balance)" for name in ("pd", "lgd")},
    )
    return select_columns(
        totals.join(weighted_sums, list(_ARREARS_GROUP_KEYS), "left"),
        *totals.columns,
        **{f"avg_{name}": f"try_divide({name}, principal)" for name in ("pd", "lgd")},
    )


def latest_month_predicate(exposures: DataFrame) -> str:
    """Build a predicate for each portfolio's latest month, using literals to prune the scan."""
    latest_months = aggregate_by(
        exposures, ["portfolio"], month=f"max({MONTH})"
    ).collect()
    predicates = [
        f"portfolio = {literal(portfolio)} AND {MONTH} = {literal(month)}"
        for portfolio, month in latest_months
    ]
    return " OR ".join(predicates) or "FALSE"


def compute_close_totals(feed: DataFrame) -> DataFrame:
    """Summarize exposure, provisions and tranches without an ECL by stage for a month-end close."""
    keys = (REPORT_DATE, "portfolio", "stage")
    # Compute the distinct count separately to avoid shuffling every sum once per borrower.
    borrower_counts = aggregate_by(
        feed, keys, borrowers="count(DISTINCT borrower_identifier)"
    )
    metrics = aggregate_by(
        feed,
        [f"{key} AS _{key}" for key in keys],
        tranches="count(*)",
        unpriced="count_if(ecl IS NULL)",
        onbalance_ead="sum(onbalance_ead)",
        offbalance_ead="sum(offbalance_ead)",
        ecl="sum(ecl)",
        coverage_pct=percent("sum(ecl)", "sum(onbalance_ead) + sum(offbalance_ead)"),
    )
    join_condition = " AND ".join(f"{key} <=> _{key}" for key in keys)
    metric_columns = (
        "unpriced",
        "onbalance_ead",
        "offbalance_ead",
        "ecl",
        "coverage_pct",
    )
    return borrower_counts.join(metrics, F.expr(join_condition)).select(
        *keys, "tranches", "borrowers", *metric_columns
    )


def key_risk_indicators(reported: DataFrame) -> DataFrame:
    """Compute the provisioned, non-performing, guaranteed and high-LTV shares per report date."""
    is_high_ltv = f"segment <> 'NHG' AND current_loan_to_value > {HIGH_LTV_THRESHOLD}"
    totals = aggregate_by(
        reported,
        [REPORT_DATE],
        exposure=total("ead"),
        ecl=total("ecl"),
        npl_exposure=total("ead", where="stage = 3"),
        nhg_exposure=total("ead", where="segment = 'NHG'"),
        high_ltv_exposure=total("ead", where=is_high_ltv),
    )
    return derive_columns(
        totals,
        ecl_pct=percent("ecl", "exposure"),
        npl_pct=percent("npl_exposure", "exposure"),
        nhg_pct=percent("nhg_exposure", "exposure"),
        high_ltv_pct=percent("high_ltv_exposure", "exposure"),
    )


def exposure_by_risk_class(reported: DataFrame) -> DataFrame:
    """Sum exposure in thousands by guarantee and LTV class; a null LTV gets the worst class."""
    ltv_bucket = bucketize_by_number("current_loan_to_value", RISK_CLASS_EDGES)
    labels = [
        "NHG",
        *(f"ltv<{edge}" for edge in RISK_CLASS_EDGES),
        f"ltv>={RISK_CLASS_EDGES[-1]}",
    ]
    classified = derive_columns(
        reported,
        risk_class=f"IF(segment = 'NHG', 0, coalesce({ltv_bucket}, {len(labels) - 1}))",
        description=f"array({literals(labels)})[risk_class]",
    )
    return aggregate_by(
        classified,
        (REPORT_DATE, "portfolio", "risk_class", "description"),
        **_VOLUME_AGGREGATES,
    )


def volume_development(reported: DataFrame) -> DataFrame:
    """Sum total, bridge and undrawn exposure in thousands, per portfolio and report date."""
    return aggregate_by(reported, ("portfolio", REPORT_DATE), **_VOLUME_AGGREGATES)


def loan_to_income(reported: DataFrame) -> DataFrame:
    """Compute the exposure-weighted average and maximum ratio of borrower debt to annual income."""
    lti_expr = "try_divide(borrower_balance, income)"
    return aggregate_by(
        reported,
        (REPORT_DATE, "portfolio"),
        avg_lti=weighted_average(lti_expr, "ead"),
        max_lti=f"max({lti_expr})",
    )


def ecl_by_stage(reported: DataFrame) -> DataFrame:
    """Aggregate exposure, provisions and coverage by stage, with subtotals for disclosures."""
    amount_columns = ("ead", "onbalance_ead", "offbalance_ead", "ecl", "ecl_on")
    sum_exprs = {name: f"sum({name})" for name in amount_columns}
    stage_totals = aggregate_by(
        reported, (REPORT_DATE, "portfolio", "stage"), tranches="count(*)", **sum_exprs
    )
    stage_groups = (
        "array_compact(array(string(stage), IF(stage < 3, '1&2', NULL), 'total'))"
    )
    rollup_rows = derive_columns(
        stage_totals, portfolio="explode(array(portfolio, 'all'))"
    )
    return aggregate_by(
        derive_columns(rollup_rows, stage_group=f"explode({stage_groups})"),
        (REPORT_DATE, "portfolio", "stage_group"),
        tranches="sum(tranches)",
        **sum_exprs,
        coverage_pct=percent("sum(ecl_on)", "sum(onbalance_ead)"),
    )


def ecl_coverage(finance_feed: DataFrame) -> DataFrame:
    """Compute the on-balance provision as a percentage of on-balance exposure per report date."""
    return aggregate_by(
        finance_feed,
        [REPORT_DATE],
        onbalance_ead="sum(onbalance_ead)",
        ecl_on="sum(ecl_on)",
        coverage_pct=percent("sum(ecl_on)", "sum(onbalance_ead)"),
    )


def summarise_stage_reasons(revised_provisions: DataFrame) -> DataFrame:
    """Aggregate tranche counts, exposure and provisions by stage and stage reason."""
    return aggregate_by(
        revised_provisions,
        (REPORT_DATE, "portfolio", "stage", "stage_reason"),
        tranches="count(*)",
        ead="sum(ead)",
        ecl="sum(ecl)",
    )


def largest_borrowers(tranches: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` borrowers per portfolio and month, with their balance share."""
    keys = ("portfolio", MONTH)
    balance_expr = "sum(CAST(round(balance, 8) AS DECIMAL(18,2)))"
    borrower_totals = materialize(
        aggregate_by(
            tranches, BORROWER_MONTH_KEY, tranches="count(*)", owed=balance_expr
        )
    )
    top_borrowers = top_n_per_key(
        borrower_totals, keys, "owed DESC, borrower_identifier", limit, "position"
    )
    # Safe to broadcast: one row per portfolio and calendar month.
    portfolio_totals = F.broadcast(
        aggregate_by(borrower_totals, keys, book_total="sum(owed)")
    )
    return select_columns(
        top_borrowers.join(portfolio_totals, list(keys)),
        *keys,
        "position",
        "borrower_identifier",
        "tranches",
        balance="double(owed)",
        share_pct=percent("double(owed)", "double(book_total)"),
    )


def compute_ltv_percentiles(
    tranches: DataFrame, percentiles: Sequence[int], accuracy: int
) -> DataFrame:
    """Estimate LTV percentiles from mergeable sketches, with a rank error of 1 / ``accuracy``."""
    quantiles = literals(percentile / 100 for percentile in percentiles)
    segment_percentiles = aggregate_by(
        tranches.filter("current_loan_to_value IS NOT NULL"),
        ("portfolio", MONTH, "segment"),
        tranches="count(*)",
        ltvs=f"percentile_approx(current_loan_to_value, array({quantiles}), {accuracy})",
    )
    exploded = segment_percentiles.selectExpr(
        "*", f"posexplode(array({literals(percentiles)})) AS (at, percentile)"
    )
    return select_columns(
        exploded,
        "portfolio",
        MONTH,
        "segment",
        "percentile",
        "tranches",
        ltv="ltvs[at]",
    )


def with_loan_tape_fields(reported: DataFrame) -> DataFrame:
    """Add the output loan tape columns and convert model percentages to fractions."""
    return derive_columns(
        reported,
        commitment="balance + undrawn",
        repayment_type="IF(payment_type = 6, 'bullet', 'non-bullet')",
        management_stage=case_when(
            [
                ("stage = 3", "'problem loan'"),
                ("stage = 2 AND dpd >= 60", "'intensified mgmnt'"),
            ],
            "'ordinary'",
        ),
        **{name: f"{name} / 100" for name in _TAPE_PERCENTAGE_COLUMNS},
    )


def build_quarterly_summary(
    volumes: DataFrame,
    stages: DataFrame,
    leverage: DataFrame,
    stats: DataFrame,
    arrears: DataFrame,
) -> DataFrame:
    """Build the quarterly summary from the report's sections, so that the figures reconcile."""
    keys = [REPORT_DATE, "portfolio"]
    provisions = aggregate_by(
        stages,
        keys,
        npl_k=total("ead / 1000", where="stage_group = '3'"),
        ecl_k=total("ecl / 1000", where="stage_group = 'total'"),
    )
    portfolio_totals = select_columns(
        stats.filter("segment = 'total'"),
        "portfolio",
        "borrowers",
        "wa_ltv",
        "wa_pd",
        "wa_lgd",
        "roe_pct",
        report_date=MONTH,
    )
    defaults = select_columns(
        arrears.filter("segment = 'total' AND bucket = 'default'"),
        "portfolio",
        report_date=MONTH,
        default_borrowers="borrowers",
    )
    summary = volumes.filter(f"month({REPORT_DATE}) IN (3, 6, 9, 12)")
    for section in (provisions, leverage.drop("max_lti"), portfolio_totals, defaults):
        summary = summary.join(section, keys, "left")
    return derive_columns(summary, default_borrowers="coalesce(default_borrowers, 0)")


def build_monthly_summary(
    stages: DataFrame, leverage: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Build the monthly summary of provisions and their movements by stage transfer type.

    The opening provision plus the movements of the five transfer types equals ``ecl_on``. These
    columns are null for a portfolio with no data in the previous month.
    """
    keys = [REPORT_DATE, "portfolio"]
    transfer_type_expr = case_when(
        (condition, literal(kind)) for kind, condition in _TRANSFER_CONDITIONS.items()
    )
    ecl_change = "closing_ecl - opening_ecl"
    movements = aggregate_by(
        derive_columns(transfers, kind=transfer_type_expr),
        keys,
        **{
            kind: total("tranches", where=f"kind = '{kind}'")
            for kind in _TRANSFER_CONDITIONS
        },
        opening_ecl="sum(opening_ecl)",
        **{
            f"{kind}_ecl": total(ecl_change, where=f"kind = '{kind}'")
            for kind in _TRANSFER_CONDITIONS
        },
    )
    totals = stages.filter("stage_group = 'total'").select(
        *keys, "tranches", "ead", "ecl", "ecl_on", "coverage_pct"
    )
    return totals.join(leverage, keys).join(movements, keys, "left")
