"""Map the regulatory feed to the reporting system's schema, which is loaded by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.keys import REPORT_DATE, TRANCHE_KEY
from mortgage_risk.operators.relational import conform_to_schema, derive_columns

# Column order and spelling must match the reporting system.
SUBMISSION_SCHEMA = """
    portfolio STRING, reportdate DATE, calc_date DATE, entityno STRING, instrument_id STRING,
    instrument_type STRING, instrument STRING, itemno STRING, is_ifrs STRING, country STRING,
    legalentity STRING, product_flag STRING, on_balance_ead DOUBLE, off_balance_eod DOUBLE,
    ead DOUBLE, isoffbalance INT, currentrating STRING, pd DOUBLE, initialrating STRING,
    initial_pd DOUBLE, dpd INT, ccf DOUBLE, lgd DOUBLE, maturitydate DATE, stage INT, ecl DOUBLE,
    ecl_off DOUBLE, ecl_on DOUBLE, ausfl STRING, dxaud DATE, risgr STRING, dxnpe DATE, dxfbe DATE,
    fbsfi STRING, imsfi STRING, pfsfi STRING, tpdfi STRING, scra_cluster STRING,
    due_dilligence STRING, ifrs_stage_reason STRING, forbearance_flag STRING
"""
# Maps submission columns to their source expressions in the feeds.
_COLUMN_MAPPING = {
    "reportdate": "report_date",
    "instrument_id": "loan_identifier",
    "itemno": "borrower_identifier",
    "legalentity": "legal_entity",
    "on_balance_ead": "onbalance_ead",
    "off_balance_eod": "offbalance_ead",
    "currentrating": "string(rating)",
    "initialrating": "string(initial_rating)",
    "maturitydate": "maturity_date",
    "ifrs_stage_reason": "stage_reason",
}
# Constant values required for every mortgage, followed by the columns that are left null.
_CONSTANT_COLUMNS = {
    "portfolio": "'mortgage'",
    "instrument_type": "'mortgage'",
    "instrument": "'credit'",
    "is_ifrs": "'yes'",
    "product_flag": "'mortgage'",
    "isoffbalance": "0",
}
_PLACEHOLDER_COLUMNS = (
    "entityno",
    "ccf",
    "dxfbe",
    "fbsfi",
    "scra_cluster",
    "due_dilligence",
)


def build_submission(regulatory: DataFrame, finance: DataFrame) -> DataFrame:
    """Conform the revised feed to ``SUBMISSION_SCHEMA``; append its portfolio as ``book``."""
    join_keys = [*TRANCHE_KEY, REPORT_DATE]
    df = regulatory.join(finance.select(*join_keys, "maturity_date"), join_keys, "left")
    null_columns = dict.fromkeys(_PLACEHOLDER_COLUMNS, "NULL")
    mapped = derive_columns(
        df, book="portfolio", **_COLUMN_MAPPING, **_CONSTANT_COLUMNS, **null_columns
    )
    return conform_to_schema(mapped, f"{SUBMISSION_SCHEMA}, book STRING")
