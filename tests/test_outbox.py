"""Tests that a consumer applying every outbox dispatch reproduces the current state of the feed."""

from __future__ import annotations

from datetime import date

import pytest

from mortgage_risk import plans
from mortgage_risk.keys import TRANCHE_KEY
from mortgage_risk.sources.store import Draft, Store
from tests.compare import assert_rows_equal
from tests.tables import make_df

FEED = "finance_feed"
PROVISIONS_SCHEMA = """
    report_date DATE, portfolio STRING, loan_identifier STRING, stage INT,
    onbalance_ead DOUBLE, offbalance_ead DOUBLE, ecl_on DOUBLE, ecl_off DOUBLE
"""
MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)
BOOKED_ROWS = [
    (MAY, "A", "a", 1, 100.0, 0.0, 0.3, 0.0),
    (JUNE, "A", "a", 1, 90.0, 10.0, 1.0, 0.5),
    (JUNE, "B", "a", 3, 50.0, 0.0, None, None),
    (JUNE, "B", "b", 2, 20.0, 5.0, 2.0, 1.0),
]


@pytest.fixture
def book(spark, store):
    return lambda rows: store.write_history(
        FEED, make_df(spark, PROVISIONS_SCHEMA, rows), period="report_date"
    )


@pytest.fixture
def outbox(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "outbox"))


@pytest.fixture
def send(spark, store, outbox):
    return lambda: plans.dispatch_feed(spark, store.root, outbox.root, FEED)


def test_dispatches_only_changed_rows_exactly_once(spark, store, outbox, book, send):
    book(BOOKED_ROWS)
    assert_rows_equal(
        [row[:9] for row in send().collect()], [("new", *row) for row in BOOKED_ROWS]
    )
    book([(MAY, "A", "a", 1, 100.0, 0.0, 0.1 + 0.2, 0.0)])
    assert send().isEmpty()

    amended_row = (JUNE, "B", "a", 2, 50.0, 0.0, 4.0, None)
    new_row = (JULY, *BOOKED_ROWS[1][1:])
    store.amend(
        FEED,
        store.read(FEED, [JUNE]),
        make_df(spark, PROVISIONS_SCHEMA, [BOOKED_ROWS[1], amended_row]),
        TRANCHE_KEY,
    )
    book([new_row])
    assert_rows_equal(
        send(),
        [
            ("amended", *amended_row, ["stage", "ecl_on"], 0.0, 4.0, 2),
            ("cancelled", *BOOKED_ROWS[3], [], -25.0, -3.0, 2),
            ("new", *new_row, [], 100.0, 1.5, 2),
        ],
    )
    totals_by_date = outbox.read(f"{FEED}_dispatch_totals").groupBy("report_date")
    expected_totals = [(MAY, 100.0, 0.3), (JUNE, 150.0, 5.5), (JULY, 100.0, 1.5)]
    assert_rows_equal(totals_by_date.sum("ead_change", "ecl_change"), expected_totals)


def test_failed_dispatch_is_retried_on_next_run(spark, outbox, book, send, monkeypatch):
    def fail_publish(draft):
        raise OSError("storage is down")

    book(BOOKED_ROWS)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Draft, "publish", fail_publish)
        send()
    assert outbox.tables() == []
    assert [row.dispatch for row in send().collect()] == [1] * len(BOOKED_ROWS)

    with pytest.raises(ValueError, match="has been sent edition 1 of"):
        plans.dispatch_feed(spark, outbox.root, outbox.root, FEED)
    with pytest.raises(ValueError, match="the feeds are"):
        plans.dispatch_feed(spark, outbox.root, outbox.root, "risk_model")
