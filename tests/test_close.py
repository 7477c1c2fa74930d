"""Tests for the month-end close and the incremental jobs that resume from a stored close."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from datetime import date, datetime
from operator import itemgetter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from mortgage_risk.definitions import build_query
from mortgage_risk.functions.months import month_end
from mortgage_risk.plans.deliveries import list_delivered_months
from mortgage_risk.plans.stored import TRANCHE_HOLDERS_STATE, load_carried_state
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.landing import RAW_TAPES
from tests.awkward_book import MONTHS
from tests.closes import get_expected_rows
from tests.compare import connect


@pytest.fixture(scope="module")
def registers_only(awkward_tables, inputs_from) -> str:
    """Return an input directory with the insurance and forbearance registers but no tape rows."""
    table_names = ("insurance_sheets", "forbearance_changes")
    return inputs_from({name: awkward_tables[name] for name in table_names})


def test_list_delivered_months_skips_unparseable_months(spark, awkward_dir):
    assert list_delivered_months(InputReader(spark, awkward_dir)) == MONTHS


@pytest.fixture(scope="module")
def on_time_dir(awkward_tables, awkward_dir, inputs_from) -> str:
    late_rows_sql = f"""
        SELECT etl_row FROM (
            FROM ({build_query("ecb_dated_rows")})
            UNION ALL BY NAME
            FROM (FROM esma_loans UNION ALL BY NAME FROM esma_collateral)
            JOIN ({build_query("esma_file_names")}) USING (etl_source_file))
        WHERE etl_updated::DATE - pool_cut_off_date > 14"""
    late_row_ids = {
        row_id for (row_id,) in connect(awkward_dir).execute(late_rows_sql).fetchall()
    }
    on_time_tables = {
        name: [
            row for row in awkward_tables[name] if row["etl_row"] not in late_row_ids
        ]
        for name in RAW_TAPES
    }
    return inputs_from({**awkward_tables, **on_time_tables})


def make_single_correction(
    awkward_tables, awkward_dir, inputs_from, after_month: str
) -> tuple[str, str, str]:
    """Build inputs with a late correction to one tranche's balance in a month after ``after_month``.

    Return the tranche ID, the ID of its only borrower and the input directory.
    """
    tape_rows = [
        *get_expected_rows("ecb_tape_load", awkward_dir),
        *get_expected_rows("esma_tape_load", awkward_dir),
    ]
    loan_borrower_pairs = {
        (row["loan_identifier"], row["borrower_identifier"]) for row in tape_rows
    }
    borrower_counts = Counter(loan_id for loan_id, _ in loan_borrower_pairs)
    borrowers_sharing_loans = {
        borrower_id
        for loan_id, borrower_id in loan_borrower_pairs
        if borrower_counts[loan_id] > 1
    }
    candidates = {
        (
            row["loan_identifier"],
            row["borrower_identifier"],
            f"{row['pool_cut_off_date']:%Y_%m}",
        )
        for row in get_expected_rows("expected_credit_loss", awkward_dir)
        if row["borrower_identifier"] not in borrowers_sharing_loans
        and row["portfolio"] == "B"
        and row["ecl"]
    }
    loan_id, borrower_id, month = min(row for row in candidates if row[2] > after_month)
    original_row = max(
        (
            row
            for row in awkward_tables["esma_loans"]
            if row["loan_identifier"] == loan_id and month in row["etl_source_file"]
        ),
        key=itemgetter("etl_row"),
    )
    correction = {
        "etl_row": 10**7,
        "etl_updated": datetime(2027, 3, 1),
        "current_balance": "654321.00",
    }
    loan_rows = [*awkward_tables["esma_loans"], {**original_row, **correction}]
    return (
        loan_id,
        borrower_id,
        inputs_from({**awkward_tables, "esma_loans": loan_rows}),
    )
