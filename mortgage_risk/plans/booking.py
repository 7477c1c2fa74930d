"""Month-end close steps that build the feeds from stored tapes within a draft transaction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from mortgage_risk.functions.months import month_end, report_dates
from mortgage_risk.functions.sql import literal
from mortgage_risk.keys import MONTH, TRANCHE_KEY, TRANCHE_MONTH_KEY
from mortgage_risk.operators import ecl, feeds, macro, reports
from mortgage_risk.operators.relational import conform_to_schema, derive_columns
from mortgage_risk.plans import stored
from mortgage_risk.plans.book import PROVISION_INPUTS, ModelRun
from mortgage_risk.plans.model import RISK_LAYERS
from mortgage_risk.plans.parallel import run_concurrently
from mortgage_risk.plans.provisions import publish
from mortgage_risk.plans.stored import (
    ARREARS_TABLES,
    CARRIED_FROM,
    RISK_MODEL_TABLE,
    read_portfolio_tables,
)
from mortgage_risk.portfolios import Portfolio
from mortgage_risk.sources.store import Draft

# Store columns under their model names, so strip any alias from the select expressions.
_RISK_MODEL_COLUMNS = tuple(
    dict.fromkeys(
        column.split()[0]
        for columns in (
            PROVISION_INPUTS,
            reports.STATS_INPUTS,
            reports.LOAN_TAPE_INPUTS,
            *RISK_LAYERS.values(),
            ("first_month", "first_rate_month"),
        )
        for column in columns
    )
)
# Provision columns required by the expected credit loss table, the feeds and key risk indicators.
_PRICED_COLUMNS = (
    *(*TRANCHE_MONTH_KEY, "borrower_identifier", "pool_identifier", "segment"),
    *("current_loan_to_value", "date_of_loan_maturity", "undrawn", "mpd", "grade"),
    *("stage", "initial_pd", "pd", "lgd", "ead", "ecl"),
)


def get_required_vintages(months: Sequence[date]) -> set[date]:
    """Return the macro vintages needed: the same month for portfolio B, the next for portfolio A."""
    return {month_end(month, offset) for month in months for offset in (0, 1)}


def update_feed_default_dates(
    draft: Draft, table_name: str, months: Sequence[date]
) -> None:
    """Update the rows of a published regulatory feed whose stored default dates have changed."""
    published_df = draft.read(table_name, report_dates(months)).filter("stage = 3")
    undated_df = derive_columns(
        published_df.drop("dxnpe", "dxaud"), **{MONTH: "calc_date"}
    )
    updated_df = feeds.with_default_dates(
        undated_df, draft.read("default_dates", months)
    )
    draft.amend(table_name, published_df, updated_df, TRANCHE_KEY)


@dataclass(kw_only=True)
class PersistedModelRun(ModelRun):
    """A model run for selected months that writes each layer to a draft and reads it back."""

    draft: Draft

    def own(self, df: DataFrame) -> DataFrame:
        """Filter stored rows to this run's scope. By default, all rows are in scope."""
        return df

    def write(self, table_name: str, df: DataFrame) -> None:
        """Write a tranche-level layer. Only the small tables are shuffled before writing."""
        self.write_months(
            table_name,
            df,
            gather=table_name in (*ARREARS_TABLES.values(), "default_dates"),
        )

    def write_months(self, table_name: str, df: DataFrame, gather: bool = True) -> None:
        """Overwrite this run's monthly partitions of a history table."""
        if table_name in stored.FEEDS:
            publish(self.draft, table_name, df, self.months, gather)
        else:
            self.draft.write_history(table_name, df, self.months, gather=gather)

    def write_carried(self, state: stored.CarryForwardState, df: DataFrame) -> None:
        """Write the carry-forward state for the next month, dropping stale partitions."""
        self.draft.drop_periods(state.table, self._outdated(state))
        self.draft.write_history(state.table, df, self.months[-1:], CARRIED_FROM)

    def modelled(self) -> DataFrame:
        """Return the risk model rows to persist."""
        return self.compared.selectExpr(*_RISK_MODEL_COLUMNS)

    def whole_feed(self) -> DataFrame:
        """Return the ``reported`` provisions of all borrowers for this run's months."""
        return self.reported

    @cached_property
    def tape(self) -> DataFrame:
        return self.own(stored.united_tapes(self.draft, self.months))

    @cached_property
    def arrears(self) -> DataFrame:
        return self.own(read_portfolio_tables(self.draft, ARREARS_TABLES, self.months))

    @cached_property
    def streaks(self) -> DataFrame:
        return self.arrears

    @cached_property
    def macro_factors(self) -> DataFrame:
        yearly_changes = self.draft.read(
            "macro_input_load", get_required_vintages(self.months)
        )
        return macro.compute_factors(yearly_changes, self.inputs.parameters)

    @cached_property
    def model_rows(self) -> DataFrame:
        """The stored risk model rows, with all columns."""
        return self.own(self.draft.read(RISK_MODEL_TABLE, self.months))

    @cached_property
    def recognised(self) -> DataFrame:
        return self.model_rows.selectExpr(*PROVISION_INPUTS)

    def following_arrears(self) -> list[DataFrame]:
        """Read the next month's stored arrears list. Its defaults are unknown until it is closed."""
        return [
            read_portfolio_tables(
                self.draft, ARREARS_TABLES, report_dates(self.months[-1:])
            )
        ]

    def store_arrears(self) -> None:
        """Write the arrears lists and the tape-derived state that later runs need."""

        def write_arrears_list(portfolio: Portfolio) -> None:
            arrears_df = self.list_arrears([portfolio])
            self.write(ARREARS_TABLES[portfolio.name], arrears_df.drop("portfolio"))

        run_concurrently(
            self.draft.spark,
            *(partial(write_arrears_list, portfolio) for portfolio in self.portfolios),
            partial(self._carry, stored.LAST_ARREARS_STATE),
            partial(self._carry, stored.TRANCHE_HOLDERS_STATE),
        )

    def store_risk(self) -> None:
        """Write the risk model table and the other tables derived from the arrears lists."""
        arrears_df = read_portfolio_tables(self.draft, ARREARS_TABLES, self.months)
        run_concurrently(
            self.draft.spark,
            lambda: self.write(RISK_MODEL_TABLE, self.modelled()),
            self._store_default_dates,
            partial(self._carry, stored.FIRST_DEFAULTS_STATE),
            partial(
                self.write_months,
                "arrears_totals",
                reports.compute_arrears_totals(arrears_df),
            ),
        )

    def store_provisions(self) -> None:
        """Write the expected credit loss and the tables derived from the risk model table."""
        views = {
            name: self.model_rows.selectExpr(*columns)
            for name, columns in RISK_LAYERS.items()
        }
        risk_df = self.draft.read(RISK_MODEL_TABLE, self.months)
        stats_df = reports.portfolio_stats(
            risk_df, self.inputs.parameters, self.portfolios
        )

        def write_expected_credit_loss() -> None:
            self.provisions = self.provisions.select(*_PRICED_COLUMNS)
            provisions_df = self.share("provisions").provisions
            self.write(
                "expected_credit_loss",
                conform_to_schema(provisions_df, ecl.EXPECTED_CREDIT_LOSS_SCHEMA),
            )

        run_concurrently(
            self.draft.spark,
            write_expected_credit_loss,
            *(partial(self.write, *view) for view in views.items()),
            partial(self.write_months, "portfolio_stats", stats_df),
            partial(self._carry, stored.INITIAL_RECOGNITION_STATE),
            self._store_arrears_report,
        )

    def store_feeds(self) -> None:
        """Write the finance and regulatory feeds and the key risk indicators."""
        finance_df = conform_to_schema(self.finance, feeds.FINANCE_FEED_SCHEMA)
        self.default_dates = self.draft.read("default_dates", self.months)
        run_concurrently(
            self.draft.spark,
            partial(self.write, "finance_feed", finance_df),
            lambda: self.write(
                "regulatory_feed",
                conform_to_schema(self.regulatory, feeds.REGULATORY_FEED_SCHEMA),
            ),
        )
        self.write_months(
            "key_risk_indicators", reports.key_risk_indicators(self.whole_feed())
        )

    def _outdated(self, state: stored.CarryForwardState) -> list[date]:
        periods = self.draft.periods(state.table)
        return [
            period for period in periods if self.months and period >= self.months[0]
        ]

    def _carry(self, state: stored.CarryForwardState) -> None:
        state_df = state.pick(self.own(state.history(self.draft, self.months)))
        if self.opening:
            prior_state_df = self.own(
                stored.load_carried_state(self.draft, state, self.months[0])
            )
            state_df = state.pick(state_df.unionByName(prior_state_df))
        last_month_expr = f"date({literal(max(self.months, default=None))})"
        self.write_carried(
            state, derive_columns(state_df, **{CARRIED_FROM: last_month_expr})
        )

    def _store_default_dates(self) -> None:
        """Write this run's default dates and update those of the previous month.

        The previous month's feed is reported as of this run's first month, so it also includes
        default dates that fall in that month.
        """
        self.write("default_dates", self.default_dates)
        if self.opening:
            previous_months = [month_end(self.months[0], -1)]
            default_sources = self.opening.first_defaults, self.arrears
            updated_df = feeds.default_dates(self.opening.arrears, *default_sources)
            published_df = self.own(self.draft.read("default_dates", previous_months))
            if not self.draft.amend(
                "default_dates", published_df, updated_df, TRANCHE_KEY
            ).isEmpty():
                update_feed_default_dates(
                    self.draft, "regulatory_feed", previous_months
                )

    def _store_arrears_report(self) -> None:
        """Write every month's stored arrears totals, reweighted by each portfolio's latest risk."""
        draft = self.draft
        latest_risk_df = draft.read(
            RISK_MODEL_TABLE, draft.periods(RISK_MODEL_TABLE)[-1:]
        )
        if latest_risk_df.select("portfolio").distinct().count() < len(self.portfolios):
            latest_risk_df = draft.read(RISK_MODEL_TABLE).filter(
                reports.latest_month_predicate(draft.read(RISK_MODEL_TABLE))
            )
        totals_df = draft.read("arrears_totals")
        arrears_df = read_portfolio_tables(draft, ARREARS_TABLES)
        draft.replace(
            "arrears_stats",
            reports.reweight_arrears_stats(totals_df, arrears_df, latest_risk_df),
        )
