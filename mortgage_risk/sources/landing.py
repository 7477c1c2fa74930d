"""Landing zone for the raw tapes, stored as delivered and partitioned by portfolio and month."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row

from mortgage_risk.functions.months import MonthFilter
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH
from mortgage_risk.sources.store import Store, collect_distinct_months

RAW_TAPES = ("ecb_tape", "esma_loans", "esma_collateral")
MANIFEST = "delivery_manifest"
# Partition column of a landing table, with values such as ``B_2026_07``.
DELIVERY = "delivery"
# Partition value for rows whose month cannot be parsed.
UNDATED = "undated"


def landing_table_name(tape: str) -> str:
    """Return the name of the landing table for a raw tape."""
    return f"landed_{tape}"


@dataclass(frozen=True)
class LandingReader:
    """Reads one version of the landing tables, using the delivery manifest to prune partitions."""

    store: Store

    @cached_property
    def _deliveries(self) -> list[Row]:
        # Safe to collect: one row per table, portfolio and calendar month.
        manifest_df = self.store.read(MANIFEST)
        return manifest_df.select(
            "source_table", "portfolio", MONTH, DELIVERY
        ).collect()

    def months(self, *tapes: str) -> list[date]:
        """Return the months for which any of the given tapes has been delivered."""
        return sorted(
            {month for tape, _, month, _ in self._deliveries if month and tape in tapes}
        )

    def months_where(self, tape: str, condition: str) -> list[date]:
        """Return the months in which a tape has a manifest row matching a SQL condition."""
        tape_filter = f"source_table = {literal(tape)} AND {MONTH} IS NOT NULL"
        return collect_distinct_months(
            self.store.read(MANIFEST).filter(tape_filter).filter(condition)
        )

    def pattern(self, tape: str) -> str:
        """Return a glob matching a tape's committed files, excluding those of failed loads."""
        table_path = self.store.path(landing_table_name(tape))
        subdirs = (
            path.removeprefix(f"{table_path}/")
            for path in self.store.folders(landing_table_name(tape))
        )
        return f"{table_path}/{{{','.join(subdirs) or 'none'}}}"

    def rows(
        self, tape: str, months: MonthFilter = None, portfolio: str | None = None
    ) -> DataFrame:
        """Read a tape's deliveries. A None element in ``months`` selects the undated rows."""
        partitions = [
            delivery
            for source_table, delivery_portfolio, month, delivery in self._deliveries
            if source_table == tape and portfolio in (None, delivery_portfolio)
            if months is None or month in months
        ]
        return self.store.read(landing_table_name(tape), partitions).drop(DELIVERY)
