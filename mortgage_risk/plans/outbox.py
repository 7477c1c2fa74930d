"""Incremental delivery of a stored feed to downstream consumers as numbered dispatches.

A report date's rows can change after they are sent: the next close sets their default dates, and
late-arriving rows cause restatements. Sending only the changes avoids a full reload downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.keys import REPORT_DATE
from mortgage_risk.operators import feeds
from mortgage_risk.operators.relational import derive_columns, aggregate_by
from mortgage_risk.sources.store import Store

FEEDS = (
    "finance_feed",
    "regulatory_feed",
    "revised_finance_feed",
    "revised_regulatory_feed",
)
_DISPATCH_COLUMN = "dispatch"


def dispatch_feed(
    spark: SparkSession, close_dir: str, outbox_dir: str, feed: str = "regulatory_feed"
) -> DataFrame:
    """Append a feed's new, amended and cancelled rows since the last dispatch to an outbox.

    Replaying the dispatches in order reproduces the current feed. They are stored by sequence
    number in ``<feed>_dispatches``, with their aggregated changes in ``<feed>_dispatch_totals``.
    Only report dates written since the last dispatch are read. Each dispatch is committed
    atomically with a checkpoint of the close version it covers, so changes are published exactly
    once across reruns and failures. Returns the dispatched rows; if nothing has changed, no
    dispatch is created and no sequence number is consumed.
    """
    if feed not in FEEDS:
        raise ValueError(f"the feeds are {', '.join(FEEDS)}")
    close = Store(spark, close_dir).as_of()
    table_name = f"{feed}_dispatches"
    with Store(spark, outbox_dir, owner="outbox").transaction() as txn:
        source_root, last_version = txn.note(table_name) or (close.root, 0)
        if source_root != close.root or last_version > close.edition:
            raise ValueError(
                f"{txn.root} has been sent edition {last_version} of {source_root}"
            )
        changes_df = feeds.compute_corrections(*close.changed_since(last_version, feed))
        numbered_df = derive_columns(
            changes_df, **{_DISPATCH_COLUMN: str(len(txn.parts(table_name)) + 1)}
        )
        dispatch_df = txn.append(table_name, numbered_df, _DISPATCH_COLUMN)
        totals_df = aggregate_by(
            dispatch_df,
            (_DISPATCH_COLUMN, REPORT_DATE, "portfolio", "action"),
            tranches="count(*)",
            ead_change="sum(ead_change)",
            ecl_change="sum(ecl_change)",
        )
        txn.append(f"{feed}_dispatch_totals", totals_df, _DISPATCH_COLUMN)
        txn.set_note(table_name, [source_root, close.edition])
    return dispatch_df
