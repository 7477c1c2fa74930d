"""Read a stored close: its booked results and the state carried forward to the next month."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import MonthFilter, month_end, report_dates
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH, TRANCHE_MONTH_KEY
from mortgage_risk.operators import connections, esma, exposures, feeds, staging
from mortgage_risk.operators.relational import (
    RowFilter,
    derive_columns,
    build_key_filter,
    union_all,
)
from mortgage_risk.plans.book import PROVISION_INPUTS, ModelRun, OpeningState
from mortgage_risk.plans.loads import TAPE_TABLES
from mortgage_risk.portfolios import PORTFOLIOS, Portfolios
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.journal import RunJournal
from mortgage_risk.sources.store import Store

ARREARS_TABLES = {"A": "arrears_list_a", "B": "arrears_list_b"}
# The model output read by downstream steps, later months and reports.
RISK_MODEL_TABLE = "risk_model"
# History tables partitioned by report date rather than calculation month.
FEEDS = ("finance_feed", "regulatory_feed", "key_risk_indicators")
# Column holding the last month covered by a carry-forward table.
CARRIED_FROM = "carried_from"


def get_close_journal(store: Store) -> RunJournal:
    """Return the run journal of the closes in a store."""
    return RunJournal(store, "close")


def read_months(store: Store, table: str, months: MonthFilter) -> DataFrame:
    """Read the given calculation months from one of the close's history tables."""
    return store.read(table, report_dates(months) if table in FEEDS else months)


def read_portfolio_tables(
    store: Store, tables: Mapping[str, str], months: MonthFilter = None
) -> DataFrame:
    """Union the per-portfolio tables, adding a ``portfolio`` column."""
    return union_all(
        derive_columns(store.read(table, months), portfolio=literal(name))
        for name, table in tables.items()
    )


def united_tapes(store: Store, months: MonthFilter) -> DataFrame:
    """Union both portfolios' stored tapes into the model's input schema."""
    return exposures.union_tapes(
        {name: store.read(t, months) for name, t in TAPE_TABLES.items()}
    )


class CarryForwardState(NamedTuple):
    """A state table that reduces a full ``history`` to a few rows per ``key`` using ``pick``."""

    table: str
    key: Sequence[str]
    history: Callable[[Store, MonthFilter], DataFrame]
    pick: Callable[[DataFrame], DataFrame]


LAST_ARREARS_STATE = CarryForwardState(
    "carried_arrears",
    ("loan_identifier", MONTH),
    lambda store, months: store.read(TAPE_TABLES["B"], months),
    esma.last_arrears,
)
INITIAL_RECOGNITION_STATE = CarryForwardState(
    "carried_recognition",
    TRANCHE_MONTH_KEY,
    lambda store, months: store.read(RISK_MODEL_TABLE, months),
    staging.first_rows,
)
FIRST_DEFAULTS_STATE = CarryForwardState(
    "carried_defaults",
    ("borrower_identifier", "portfolio"),
    lambda store, months: read_portfolio_tables(store, ARREARS_TABLES, months),
    feeds.first_defaults,
)
TRANCHE_HOLDERS_STATE = CarryForwardState(
    "carried_holders",
    ("loan_identifier", "borrower_identifier"),
    united_tapes,
    connections.tranche_holders,
)


def load_carried_state(
    store: Store, state: CarryForwardState, month: date
) -> DataFrame:
    """Load a month's carry-forward state. No history is read if the saved state is up to date."""
    state_month = max(
        (day for day in store.periods(state.table) if day < month), default=date.min
    )
    pending_months = [
        m for m in get_close_journal(store).editions() if state_month < m < month
    ]
    if not store.has(state.table):
        return state.pick(state.history(store, pending_months))
    state_df = store.read(state.table, [state_month]).drop(CARRIED_FROM)
    if not pending_months:
        return state_df
    return state.pick(
        state_df.union(state.history(store, pending_months).select(*state_df.columns))
    )


def find_affected_pairs(store: Store, changed_df: DataFrame) -> DataFrame:
    """Return the (tranche, borrower) pairs that the rows in ``changed_df`` can affect."""
    loan_col, borrower_col = TRANCHE_HOLDERS_STATE.key
    pairs_df = load_carried_state(store, TRANCHE_HOLDERS_STATE, date.max).union(
        changed_df.select(loan_col, borrower_col)
    )
    return connections.find_connected_holdings(pairs_df, changed_df.select(loan_col))


def held_by(pairs_df: DataFrame) -> RowFilter:
    """Build a filter matching ``pairs_df`` on tranche, or on borrower if that column is absent."""
    loan_col, _ = TRANCHE_HOLDERS_STATE.key
    loan_filter, borrower_filter = (
        build_key_filter(pairs_df, key) for key in TRANCHE_HOLDERS_STATE.key
    )
    return lambda df: loan_filter(df) if loan_col in df.columns else borrower_filter(df)


def load_opening_state(store: Store, month: date) -> OpeningState | None:
    """Load a month's opening state from earlier closed months, or None if there are none."""
    if all(
        closed_month >= month for closed_month in get_close_journal(store).editions()
    ):
        return None
    return OpeningState(
        read_portfolio_tables(store, ARREARS_TABLES, [month_end(month, -1)]),
        load_carried_state(store, INITIAL_RECOGNITION_STATE, month),
        load_carried_state(store, FIRST_DEFAULTS_STATE, month),
    )


@dataclass
class StoredClose:
    """A view of selected closed months that exposes the ``ModelRun`` layers used by reports.

    Nothing is recomputed and only those months' partitions are read. ``only`` filters rows if set.
    """

    store: Store
    months: Sequence[date]
    carry: Sequence[str] = ()
    only: RowFilter | None = None

    @classmethod
    def of(
        cls, store: Store, months: MonthFilter = None, carry: Sequence[str] = ()
    ) -> StoredClose:
        """Open closed months (default: all) at the current version. Raise on any later month."""
        store = store.as_of()
        closed_months = list(get_close_journal(store).editions())
        requested_months = sorted(set(closed_months if months is None else months))
        if unclosed_months := [
            month
            for month in requested_months
            if month > max(closed_months, default=date.min)
        ]:
            raise ValueError(
                f"{store.root} holds no close of {', '.join(map(str, unclosed_months))}"
            )
        return cls(
            store,
            [month for month in requested_months if month in closed_months],
            carry,
        )

    def table(self, name: str) -> DataFrame:
        """Read the selected months from a history table, applying the row filter if set."""
        df = read_months(self.store, name, self.months)
        return self.only(df) if self.only else df

    @cached_property
    def tape(self) -> DataFrame:
        """The union of both portfolios' tapes."""
        return exposures.union_tapes(
            {name: self.table(t) for name, t in TAPE_TABLES.items()}
        )

    @cached_property
    def recognised(self) -> DataFrame:
        """The risk model output, projected to the provision inputs and ``carry`` columns."""
        return self.table(RISK_MODEL_TABLE).selectExpr(*PROVISION_INPUTS, *self.carry)

    @cached_property
    def provisions(self) -> DataFrame:
        """The expected credit losses."""
        return self.table("expected_credit_loss")

    @cached_property
    def finance(self) -> DataFrame:
        """The finance feed."""
        return self.table("finance_feed")

    @cached_property
    def regulatory(self) -> DataFrame:
        """The regulatory feed, with the calculation month column added."""
        return derive_columns(self.table("regulatory_feed"), **{MONTH: "calc_date"})

    @cached_property
    def reported(self) -> DataFrame:
        """The regulatory feed joined to the remaining risk model columns."""
        model_df = self.recognised.drop(
            *set(self.regulatory.columns).difference(TRANCHE_MONTH_KEY)
        )
        return self.regulatory.join(model_df, list(TRANCHE_MONTH_KEY))


def load_or_compute_book(
    spark: SparkSession,
    data_dir: str,
    close_dir: str | None,
    months: MonthFilter = None,
    carry: Sequence[str] = (),
    portfolios: Portfolios = PORTFOLIOS,
    keep: Sequence[str] = PROVISION_INPUTS,
) -> StoredClose | ModelRun:
    """Load ``months`` from the close in ``close_dir`` if given, or compute them from raw tapes."""
    if close_dir:
        return StoredClose.of(Store(spark, close_dir), months, carry)
    return ModelRun(
        InputReader(spark, data_dir), portfolios, carry, months=months, keep=keep
    )


def compute_incremental_book(
    spark: SparkSession,
    data_dir: str,
    close_dir: str | None,
    months: MonthFilter = None,
) -> ModelRun:
    """Compute ``months`` from raw tapes. Given the prior month's close, no other tapes are read."""
    opening_state = None
    if close_dir and months:
        close = StoredClose.of(Store(spark, close_dir), [month_end(min(months), -1)])
        opening_state = load_opening_state(close.store, min(months))
    return ModelRun(InputReader(spark, data_dir), months=months, opening=opening_state)
