"""The provisioning model pipeline, from raw deliveries to output feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.functions.months import (
    MonthFilter,
    in_months,
    month_end,
    month_end_range,
)
from mortgage_risk.functions.sql import is_in, literal
from mortgage_risk.keys import MONTH, TRANCHE_MONTH_KEY
from mortgage_risk.operators import (
    arrears,
    ecl,
    energy,
    exposures,
    feeds,
    macro,
    risk,
    staging,
)
from mortgage_risk.operators.connections import tranche_holders
from mortgage_risk.operators.relational import join_preserving_partitioning
from mortgage_risk.plans.deliveries import (
    TAPE_READERS,
    materialize_arrears_tape,
    list_delivered_months,
)
from mortgage_risk.plans.parallel import materialize_concurrently
from mortgage_risk.portfolios import PORTFOLIOS, Portfolios
from mortgage_risk.session import wide_row_conf
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize

# Risk model columns required by staging, pricing, the feeds and the standard reports.
PROVISION_INPUTS = (
    *TRANCHE_MONTH_KEY,
    "borrower_identifier",
    "pool_identifier",
    "segment",
    "bridge",
    "balance",
    "undrawn",
    "borrower_balance",
    "income",
    "current_loan_to_value",
    "date_of_loan_maturity",
    "remaining_term",
    "payment_type",
    "account_status",
    "number_months_in_arrears",
    "arrears_balance",
    "mpd",
    "rate",
    "grade",
    "pd",
    "initial_pd",
    "lifetime_pd",
    "initial_lifetime_pd",
    "lgd_weighted",
)
# Subsets required by staging, the expected credit loss and the feeds, respectively.
STAGING_INPUTS = (
    *(
        *TRANCHE_MONTH_KEY,
        "borrower_identifier",
        "arrears_balance",
        "mpd",
        "rate",
        "grade",
        "pd",
    ),
    *("lifetime_pd", "initial_lifetime_pd"),
)
PRICING_INPUTS = (
    *STAGING_INPUTS,
    "balance",
    "remaining_term",
    "payment_type",
    "lgd_weighted",
)
FEED_INPUTS = (
    *PRICING_INPUTS,
    "pool_identifier",
    "undrawn",
    "date_of_loan_maturity",
    "initial_pd",
)


def _materialize_wide(df: DataFrame) -> DataFrame:
    with wide_row_conf(df.sparkSession):
        return materialize(df, compression="zstd")


class OpeningState(NamedTuple):
    """State from prior months: the latest arrears list, initial PDs and first defaults."""

    arrears: DataFrame
    first_rows: DataFrame
    first_defaults: DataFrame


@dataclass
class ModelRun:
    """A single run of the provisioning model.

    Each layer is built lazily and adds columns to the previous one; Spark prunes the columns a
    caller does not select. The plan branches twice, where borrower totals and borrower stages are
    joined back, and is materialized at both points to avoid recomputation. ``stored_tape``
    replaces the first materialization, and ``carry`` lists extra model columns to retain in the
    second. Between the two, rows are shuffled once, by tranche, before the model adds its columns.
    Borrower- and loan-level attributes are joined through ``holdings``. Jobs that do not build the
    reports can list fewer columns in ``keep``, so Spark skips the work for the rest.

    If ``months`` is set, ``recognised`` and downstream layers contain only those months, and later
    months are not converted. Earlier months are still converted to derive arrears streaks and
    initial PDs, unless ``opening`` provides that state.
    """

    inputs: InputReader
    portfolios: Portfolios = PORTFOLIOS
    carry: Sequence[str] = ()
    stored_tape: DataFrame | None = None
    months: MonthFilter = None
    opening: OpeningState | None = None
    tape_layout: str = exposures.MODEL_TAPE
    keep: Sequence[str] = PROVISION_INPUTS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        portfolios: Portfolios = PORTFOLIOS,
        carry: Sequence[str] = (),
        months: MonthFilter = None,
    ) -> ModelRun:
        """Create a model run that reads its input tables from ``data_dir``."""
        return cls(InputReader(spark, data_dir), portfolios, carry, months=months)

    def share(self, *layers: str) -> ModelRun:
        """Materialize the given layers so that multiple outputs can reuse them."""
        with wide_row_conf(self.inputs.spark):
            materialized_dfs = materialize_concurrently(
                *(getattr(self, layer) for layer in layers)
            )
        for layer, df in zip(layers, materialized_dfs):
            setattr(self, layer, df)
        return self

    @cached_property
    def delivered(self) -> DataFrame:
        """The union of the portfolio tapes, not materialized, for callers that read it once."""
        month_range = (
            month_end_range(min(self.months), max(self.months))
            if self.opening
            else None
        )
        tapes = {
            p.name: TAPE_READERS[p.name](self.inputs, month_range)
            for p in self.portfolios
        }
        df = exposures.union_tapes(tapes, self.tape_layout)
        return (
            df.filter(f"{MONTH} <= {literal(max(self.months))}") if self.months else df
        )

    @cached_property
    def tape(self) -> DataFrame:
        """The materialized union of the portfolio tapes."""
        return (
            _materialize_wide(self.delivered)
            if self.stored_tape is None
            else self.stored_tape
        )

    def list_arrears(self, portfolios: Portfolios) -> DataFrame:
        """Build the arrears lists for the given portfolios."""
        portfolio_filter = is_in("portfolio", (p.name for p in portfolios))
        opening_arrears = self.opening and self.opening.arrears.filter(portfolio_filter)
        return arrears.build_arrears_list(
            self.tape.filter(portfolio_filter), portfolios, opening_arrears
        )

    @cached_property
    def arrears(self) -> DataFrame:
        """The arrears lists for all portfolios in this run."""
        return self.list_arrears(self.portfolios)

    def following_arrears(self) -> list[DataFrame]:
        """Return the arrears list for the month after this run, if that month has been delivered."""
        next_months = self.months and list_delivered_months(
            self.inputs, [month_end(max(self.months), 1)]
        )
        if not next_months:
            return []
        tape = materialize_arrears_tape(
            self.inputs, self.portfolios, months=next_months
        )
        latest_arrears = self.arrears.filter(in_months([max(self.months)]))
        return [arrears.build_arrears_list(tape, self.portfolios, latest_arrears)]

    @cached_property
    def default_dates(self) -> DataFrame:
        """First default dates of tranches on the arrears lists, up to a month after this run."""
        prior_defaults = [self.opening.first_defaults] if self.opening else []
        dates_df = feeds.default_dates(
            self.arrears, *prior_defaults, *self.following_arrears()
        )
        return dates_df.filter(in_months(self.months))

    @cached_property
    def streaks(self) -> DataFrame:
        """Consecutive months in arrears for each tranche on the arrears lists."""
        return (
            self.arrears if self.opening else arrears.compute_tranche_streaks(self.tape)
        )

    @cached_property
    def macro_factors(self) -> DataFrame:
        """The PD factor and collateral indices per month."""
        yearly_changes = macro.compute_yearly_changes(
            self.inputs.table("macro_scenarios")
        )
        return macro.compute_factors(yearly_changes, self.inputs.parameters)

    @cached_property
    def holdings(self) -> DataFrame:
        """A materialized mapping of each tranche on the tape to every borrower that has held it."""
        return _materialize_wide(tranche_holders(self.tape))

    @cached_property
    def exposures(self) -> DataFrame:
        """Live tranches with borrower totals, past-due status and affordability."""
        past_due_sources = {portfolio.past_due for portfolio in self.portfolios}
        borrower_totals = exposures.compute_borrower_totals(
            exposures.build_live_tranches(self.tape, self.portfolios),
            self.streaks if "borrower_streak" in past_due_sources else None,
        )
        live_tranches = exposures.build_live_tranches(
            self.tape.repartition("loan_identifier"), self.portfolios
        )
        df = exposures.with_borrower_totals(
            live_tranches, borrower_totals, self.holdings
        )
        if "tranche_streak" in past_due_sources:
            df = exposures.with_own_arrears(df, self.arrears)
        df = exposures.with_past_due(df, self.portfolios)
        return exposures.with_affordability(df, self.portfolios)

    def _with_registered_labels(self, df: DataFrame) -> DataFrame:
        if all(portfolio.property_on_tape for portfolio in self.portfolios):
            return df
        return energy.with_registered_labels(
            df, self.inputs.latest_load("mo_collateral")
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add energy labels to the given exposures."""
        return energy.with_energy_labels(
            self._with_registered_labels(df), self.portfolios
        )

    @cached_property
    def frequencies(self) -> DataFrame:
        """Exposures with their risk bands and foreclosure frequency."""
        holdings_df = self._with_registered_labels(self.holdings).drop("loan_number")
        if any(
            portfolio.forced_default == "borrower_list" for portfolio in self.portfolios
        ):
            holdings_df = risk.with_forced_defaults(
                holdings_df, self.inputs.parameter_list("forced_default")
            )
        df = self.exposures
        if holdings_df.columns != self.holdings.columns:
            df = join_preserving_partitioning(
                df, holdings_df, "loan_identifier", ["borrower_identifier"]
            )
        banded_df = exposures.with_risk_bands(
            energy.with_energy_labels(df, self.portfolios)
        )
        return risk.with_foreclosure_frequency(
            banded_df, self.inputs.parameters, self.portfolios
        )

    @cached_property
    def risk(self) -> DataFrame:
        """Exposures with PD and LGD, for the baseline and for each scenario."""
        parameters = self.inputs.parameters
        df = risk.with_macro_factors(
            self.frequencies, self.macro_factors, self.portfolios
        )
        df = risk.with_probability_of_default(df, parameters, self.portfolios)
        df = risk.with_loss_given_default(df, parameters)
        return risk.with_scenarios(df, parameters, self.portfolios)

    @cached_property
    def compared(self) -> DataFrame:
        """Current risk alongside the risk at initial recognition."""
        history = self.opening and self.opening.first_rows
        df = staging.with_initial_recognition(self.risk, self.portfolios, history)
        return df.filter(in_months(self.months))

    @cached_property
    def recognised(self) -> DataFrame:
        """The columns of ``compared`` that downstream layers read, materialized."""
        return _materialize_wide(self.compared.selectExpr(*self.keep, *self.carry))

    @cached_property
    def staged(self) -> DataFrame:
        """Tranches with the stage assigned by the base rules."""
        return staging.with_stages(self.recognised)

    @cached_property
    def provisions(self) -> DataFrame:
        """Staged tranches with their expected credit loss."""
        return ecl.with_expected_credit_loss(self.staged, self.portfolios)

    @cached_property
    def finance(self) -> DataFrame:
        """Provisions with the finance feed columns."""
        return feeds.with_finance_fields(self.provisions)

    @cached_property
    def reported(self) -> DataFrame:
        """Provisions with all regulatory columns except default dates; the input to reports."""
        return feeds.with_regulatory_fields(self.finance, self.portfolios)

    @cached_property
    def regulatory(self) -> DataFrame:
        """Reported provisions joined to the small default dates table, which is materialized first."""
        return feeds.with_default_dates(self.reported, materialize(self.default_dates))
