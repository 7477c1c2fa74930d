"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from mortgage_risk.operators import exposures, reports, staging
from mortgage_risk.plans.book import ModelRun
from mortgage_risk.plans.deliveries import tape_a, tape_b
from mortgage_risk.plans.policy import read_control_rows
from mortgage_risk.session import WIDE_ROW_SETTINGS
from mortgage_risk.sources.inputs import InputReader
from tests.awkward_book import MONTHS
from tests.compare import plan_of


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast disabled and a skew threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.fixture(scope="module")
def model_plan(large, sample_dir) -> str:
    """Return the plans of all three model phases, from the raw tapes to the regulatory feed."""
    model_run = ModelRun.at(large, sample_dir)
    recognised_df = staging.with_initial_recognition(
        model_run.risk, model_run.portfolios
    )
    return "\n".join(
        map(plan_of, (model_run.delivered, recognised_df, model_run.regulatory))
    )


def test_model_has_no_python_udf_cross_join_or_single_task_window(model_plan):
    assert not re.search("Python|CartesianProduct|NestedLoop", model_plan)
    assert "windowspecdefinition(pool_cut_off_date" not in model_plan


def test_no_window_is_partitioned_by_borrower(model_plan):
    leading_keys = set(re.findall(r"windowspecdefinition\((\w+)#", model_plan))
    assert leading_keys == {"loan_identifier", "loannumber", "tnc_country"}


def test_only_monthly_macro_factors_use_broadcast_hint(model_plan):
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", model_plan)
    assert len(broadcast_joins) == 1 and "reference_date" in broadcast_joins[0]


def test_duplicates_are_dropped_before_shuffle(large, sample_dir):
    plan = plan_of(tape_b(InputReader(large, sample_dir)))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert plan.count("Exchange hashpartitioning") == 3


def test_skewed_borrower_is_split_across_tasks(large):
    tranches_df = large.range(0, 60_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS borrower_identifier",
        "DATE '2026-01-31' AS pool_cut_off_date",
        "'B' AS portfolio",
        "FALSE AS bridge",
        *(
            f"sqrt(id) AS {name}"
            for name in (
                "balance",
                "current_valuation_amount",
                "redemption",
                "interest",
            )
        ),
        "1D AS payment_due",
    )
    totals_df = exposures.with_borrower_totals(tranches_df)
    assert totals_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize(
    ("tape", "spelling"), [(tape_a, "08-2026"), (tape_b, "2026_08")]
)
def test_scan_pushes_down_month_filter_and_prunes_columns(
    spark, sample_dir, tape, spelling
):
    df = tape(InputReader(spark, sample_dir), [date(2026, 8, 31)]).select(
        "current_balance"
    )
    plan = plan_of(df, "formatted")
    assert re.search(rf"PushedFilters: .*StringContains\(\w+,{spelling}\)", plan)
    assert "primary_income" not in plan


@pytest.mark.parametrize("count", [1, 7, 18])
def test_controls_scan_each_raw_table_once_regardless_of_month_count(
    large, sample_dir, count
):
    plan = plan_of(
        read_control_rows(InputReader(large, sample_dir), MONTHS[:count]), "formatted"
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert [filters.count("StringContains") for filters in pushed_filters] == [
        2 * count
    ] * 2


def test_risk_model_has_no_interpreted_lambda(large, sample_dir):
    assert "lambdafunction" not in plan_of(
        ModelRun.at(large, sample_dir).risk, "formatted"
    )


def test_model_applies_codegen_settings_and_restores_session_config(
    spark, sample_dir, monkeypatch
):
    session = spark.newSession()
    unset_key, preset_key = WIDE_ROW_SETTINGS
    session.conf.unset(unset_key)
    session.conf.set(preset_key, "1m")

    def get_settings(*_, **__) -> list[str | None]:
        return [session.conf.get(key, None) for key in (unset_key, preset_key)]

    monkeypatch.setattr("mortgage_risk.plans.book.materialize", get_settings)
    assert ModelRun.at(session, sample_dir).tape == ["8000", "1m"]
    assert get_settings() == [None, "1m"]


@pytest.fixture(scope="module")
def book_beyond_broadcast(spark, sample_dir) -> ModelRun:
    """Return a model run whose tranches exceed the broadcast threshold but whose lookups do not."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "48k")
    return ModelRun.at(session, sample_dir)


def test_worst_stage_propagation_does_not_shuffle_tranches(book_beyond_broadcast):
    assert "Exchange hashpartitioning" not in plan_of(book_beyond_broadcast.staged)


def test_deriving_default_dates_does_not_shuffle_tranches(book_beyond_broadcast):
    assert "Exchange hashpartitioning" not in plan_of(book_beyond_broadcast.regulatory)


def test_portfolio_sums_are_not_shuffled_per_borrower(large, sample_dir):
    model_run = ModelRun.at(large, sample_dir, carry=reports.STATS_INPUTS)
    stats_df = reports.portfolio_stats(
        model_run.recognised, model_run.inputs.parameters, model_run.portfolios
    )
    borrower_aggregates = re.findall(
        r"HashAggregate\(keys=.*borrower_identifier#\d+\].*", plan_of(stats_df)
    )
    assert borrower_aggregates and not any(
        "sum(" in aggregate for aggregate in borrower_aggregates
    )
