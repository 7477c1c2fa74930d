"""Finance and regulatory reporting feeds.

Each report date uses the calculation from the previous month-end. From this step onward, PD and LGD
are fractions. Other input columns are passed through, so reports do not need to join back to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions.months import shift_month_end
from mortgage_risk.functions.rating import DEFAULT_GRADE, pd_to_grade
from mortgage_risk.functions.sql import case_when, is_in, literal, literals
from mortgage_risk.keys import (
    BORROWER_KEY,
    MONTH,
    REPORT_DATE,
    TRANCHE_KEY,
    TRANCHE_MONTH_KEY,
)
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.portfolios import Portfolios, portfolio_case_expr

MONTHS_PER_DAY = 0.0329
NEGATIVE_EXPOSURE_LGD = 0.05
# Relative tolerance for floating-point differences caused by summation order.
FLOAT_TOLERANCE = 1e-12

# Regulatory codes for stages 1, 2 and 3.
STAGE_CODES = {
    "risgr": ("A", "B", "C"),
    "ausfl": ("N", "N", "J"),
    "imsfi": ("1808", "1808", "1801"),
    "pfsfi": ("3293", "3293", "3292"),
}
# Regulatory codes for days past due, keyed by inclusive upper bound, plus a code for longer delays.
PAST_DUE_CODES = {30: "3295", 90: "5032", 180: "2792", 365: "2785", 730: "3280"}
LONGEST_PAST_DUE_CODE = "3282"

FINANCE_FEED_SCHEMA = """
    report_date DATE, portfolio STRING, loan_identifier STRING, calc_date DATE,
    borrower_identifier STRING, maturity_date DATE, stage INT, rating INT, dpd INT,
    onbalance_ead DOUBLE, offbalance_ead DOUBLE, initial_pd DOUBLE, pd DOUBLE, lgd DOUBLE,
    ecl_on DOUBLE, ecl_off DOUBLE
"""
REGULATORY_FEED_SCHEMA = """
    report_date DATE, portfolio STRING, loan_identifier STRING, calc_date DATE,
    borrower_identifier STRING, legal_entity STRING, country STRING, stage INT, rating INT,
    initial_rating INT, dpd INT, onbalance_ead DOUBLE, offbalance_ead DOUBLE, ead DOUBLE,
    initial_pd DOUBLE, pd DOUBLE, lgd DOUBLE, ecl_on DOUBLE, ecl_off DOUBLE, ecl DOUBLE,
    risgr STRING, ausfl STRING, imsfi STRING, pfsfi STRING, tpdfi STRING, dxnpe DATE, dxaud DATE
"""


def with_finance_fields(provisions: DataFrame) -> DataFrame:
    """Add the finance feed columns. Undrawn amounts use the one-year PD in every stage."""
    finance_feed = derive_columns(
        provisions,
        report_date=shift_month_end(MONTH, 1),
        calc_date=MONTH,
        maturity_date="date_of_loan_maturity",
        rating="grade",
        dpd=f"int(rint(mpd / {literal(MONTHS_PER_DAY)}))",
        onbalance_ead="ead",
        offbalance_ead="undrawn",
        initial_pd="initial_pd / 100",
        pd="pd / 100",
        lgd=f"IF(ead < 0, {literal(NEGATIVE_EXPOSURE_LGD)}, lgd / 100)",
        ecl_on="ecl",
    )
    return derive_columns(finance_feed, ecl_off="pd * lgd * offbalance_ead")


def with_regulatory_fields(
    finance_feed: DataFrame, portfolios: Portfolios
) -> DataFrame:
    """Add legal entity, ratings and reporting codes; ``ead`` and ``ecl`` include off-balance."""
    is_subsidiary = portfolio_case_expr(
        portfolios, lambda p: is_in("pool_identifier", p.subsidiary_pools)
    )
    needs_default_override = "stage = 3 AND pd < 1"
    fallback_grade = f"nvl2(initial_pd, {DEFAULT_GRADE - 1}, {DEFAULT_GRADE})"
    return derive_columns(
        finance_feed,
        legal_entity=f"IF({is_subsidiary}, 'subsidiary', 'parent')",
        country=f"IF({is_subsidiary}, 'NLD', 'EU')",
        pd=f"IF({needs_default_override}, 1, pd)",
        rating=f"IF({needs_default_override}, {DEFAULT_GRADE}, rating)",
        initial_rating=pd_to_grade("100 * initial_pd", fallback_grade),
        ead="onbalance_ead + offbalance_ead",
        ecl="ecl_on + coalesce(ecl_off, 0)",
        **{
            name: f"elt(stage, {literals(codes)})"
            for name, codes in STAGE_CODES.items()
        },
        tpdfi=case_when(
            (
                (f"dpd <= {days}", literal(code))
                for days, code in PAST_DUE_CODES.items()
            ),
            literal(LONGEST_PAST_DUE_CODE),
        ),
    )


def first_defaults(arrears: DataFrame) -> DataFrame:
    """Return each borrower's first default month, using the arrears table's column names."""
    defaults = arrears.filter("bucket = 'default'")
    return aggregate_by(defaults, (*BORROWER_KEY, "bucket"), **{MONTH: f"min({MONTH})"})


def default_dates(arrears: DataFrame, *other_months: DataFrame) -> DataFrame:
    """Return the borrower's first default month (``dxnpe``) for each tranche in ``arrears``.

    Only defaults on or before the report date count. ``other_months`` holds the arrears of earlier
    and later months, or just their ``first_defaults``.
    """
    first_default_dates = select_columns(
        first_defaults(union_all([arrears, *other_months])), *BORROWER_KEY, dxnpe=MONTH
    )
    defaulted_by_report_date = f"dxnpe <= {shift_month_end(MONTH, 1)}"
    return join_lookup(
        arrears, first_default_dates, BORROWER_KEY, "inner", defaulted_by_report_date
    ).select(*TRANCHE_MONTH_KEY, "dxnpe")


def with_default_dates(feed: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``default_dates`` to stage 3 rows; ``dxaud`` falls back to the first past-due month."""
    return derive_columns(
        feed.join(dates, list(TRANCHE_MONTH_KEY), "left"),
        dxnpe="IF(stage = 3, dxnpe, NULL)",
        dxaud="IF(stage = 3, coalesce(dxnpe, last_day(date_sub(calc_date, dpd))), NULL)",
    )


def _column_changed_expr(column: str, dtype: str) -> str:
    old, new = f"old.{column}", f"new.{column}"
    if dtype != "double":
        return f"{old} IS DISTINCT FROM {new}"
    tolerance = f"{literal(FLOAT_TOLERANCE)} * least(abs({old}), abs({new}))"
    return f"({old} <=> {new} OR abs({old} - {new}) <= {tolerance}) IS NOT TRUE"


def compute_corrections(sent_feed: DataFrame, current_feed: DataFrame) -> DataFrame:
    """Return the change records that turn ``sent_feed`` into ``current_feed``.

    The ``action`` is ``new``, ``amended`` or ``cancelled``. Cancelled rows keep the values that
    were sent, and amended rows list their ``changed_fields``. ``ead_change`` and ``ecl_change``
    include off-balance amounts and treat nulls as zero.
    """

    def delta_expr(*amount_columns: str) -> str:
        return " + ".join(
            f"(nvl(new.{name}, 0) - nvl(old.{name}, 0))" for name in amount_columns
        )

    join_keys = [*TRANCHE_KEY, REPORT_DATE]
    row_struct = f"struct({', '.join(current_feed.columns)})"
    joined = select_columns(sent_feed, *join_keys, old=row_struct).join(
        select_columns(current_feed, *join_keys, new=row_struct), join_keys, "full"
    )
    changed_field_exprs = (
        f"IF({_column_changed_expr(name, dtype)}, '{name}', NULL)"
        for name, dtype in current_feed.dtypes
    )
    diff = derive_columns(
        joined,
        action="CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'cancelled' END",
        changed_fields=f"nvl2(action, array(), array_compact(array({', '.join(changed_field_exprs)})))",
        fields="coalesce(new, old)",
    )
    return select_columns(
        diff.filter("action IS NOT NULL OR size(changed_fields) > 0"),
        "coalesce(action, 'amended') AS action",
        "fields.*",
        "changed_fields",
        ead_change=delta_expr("onbalance_ead", "offbalance_ead"),
        ecl_change=delta_expr("ecl_on", "ecl_off"),
    )
