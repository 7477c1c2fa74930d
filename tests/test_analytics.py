"""Tests for jobs with no single expected output, using brute-force results or holdout data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest

from mortgage_risk import plans
from mortgage_risk.definitions import build_query
from mortgage_risk.functions.months import month_end
from mortgage_risk.operators import audit, challengers, connections
from mortgage_risk.plans.deliveries import tape_b
from mortgage_risk.sources.inputs import InputReader
from mortgage_risk.sources.scratch import materialize
from tests.compare import assert_rows_equal, connect, run_reference_sql
from tests.tables import make_df

MARCH = date(2026, 3, 31)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path of a dataset large enough to measure accuracy."""
    return str(data_root / "sf0.1")


def test_connected_components_match_brute_force_on_chains_rings_and_stars(spark):
    nodes = [f"{number:04}" for number in random.Random(0).sample(range(1000), 400)]
    pairs = [
        *pairwise(nodes[:120]),
        *pairwise(sorted(nodes[120:200])),
        *pairwise([*nodes[200:230], nodes[200]]),
        *((nodes[230], leaf) for leaf in nodes[231:]),
    ]
    components = {node: {node} for node in nodes}
    for src, dst in pairs:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = make_df(
        spark, "high STRING, low STRING", [(max(pair), min(pair)) for pair in pairs]
    )
    assert_rows_equal(
        connections.find_connected_components(edges_df),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_ltv_percentile_rank_error_is_within_one_percent(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exposures_pdf = run_reference_sql("active_exposures", data_dir).to_pandas()
    groups = exposures_pdf.groupby(
        ["portfolio", "pool_cut_off_date", "segment"]
    ).current_loan_to_value
    rows = plans.approx_ltv_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(groups)
    for *group_key, percentile, tranche_count, ltv in rows:
        values = groups.get_group(tuple(group_key)).dropna()
        assert tranche_count == len(values) and (values == ltv).any()
        assert (
            (values < ltv).mean() - 0.01
            <= percentile / 100
            <= (values <= ltv).mean() + 0.01
        )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_borrower_counts_are_close_to_exact_counts(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = f"""
        SELECT portfolio, pool_identifier, pool_cut_off_date, count(DISTINCT etl_row),
            list(DISTINCT borrower_identifier)
        FROM esma_loans JOIN ({build_query("esma_file_names")}) USING (etl_source_file)
        WHERE borrower_identifier <> '' AND borrower_identifier NOT LIKE 'ND%'
        GROUP BY ALL ORDER BY ALL"""
    exact_rows = connect(data_dir).execute(exact_sql).fetchall()
    estimates = sorted(plans.approx_borrower_counts(spark, data_dir).collect())
    borrowers_by_pool = defaultdict(set)
    for row, (*key, row_count, borrowers) in zip(estimates, exact_rows, strict=True):
        cumulative_borrowers = borrowers_by_pool[row.portfolio, row.pool_identifier]
        cumulative_borrowers.update(borrowers)
        assert row[:4] == (*key, row_count)
        assert row[4:] == pytest.approx(
            (len(borrowers), len(cumulative_borrowers)), rel=0.05, abs=2
        )


def test_sample_contains_unmodified_tape_rows_numbered_from_one(spark, awkward_dir):
    tape_rows = run_reference_sql("esma_tape_load", awkward_dir).to_pylist()
    columns = (
        "pool_cut_off_date",
        "loan_identifier",
        "borrower_identifier",
        "current_balance",
    )
    monthly_counts = Counter(row["pool_cut_off_date"] for row in tape_rows)
    sample_size = sorted(monthly_counts.values())[len(monthly_counts) // 2]
    sample = plans.tape_sample(spark, awkward_dir, sample_size).collect()
    distinct_rows = {tuple(row[name] for name in columns) for row in sample}
    assert len(distinct_rows) == len(sample) and distinct_rows <= {
        tuple(map(row.get, columns)) for row in tape_rows
    }
    assert_rows_equal(
        [row[:3] for row in sample],
        [
            (month, i + 1, count)
            for month, count in monthly_counts.items()
            for i in range(min(count, sample_size))
        ],
    )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    rows = [
        (month_end(MARCH, offset), f"t{n}") for offset in range(400) for n in range(10)
    ]
    schema = "pool_cut_off_date DATE, loan_identifier STRING"
    sample = audit.sample_by_month(make_df(spark, schema, rows), 3, seed=0).collect()
    assert_rows_equal(
        audit.sample_by_month(make_df(spark, schema, rows[::-1]), 3, seed=0), sample
    )
    sample_counts = Counter(row.loan_identifier for row in sample)
    assert len(sample_counts) == 10 and all(
        85 < count < 155 for count in sample_counts.values()
    )


def test_arrears_model_out_of_time_auc_and_calibration(spark, large_dir):
    scored_pdf = plans.learned_arrears_model(spark, large_dir).toPandas()
    tape_pdf = run_reference_sql("esma_tape_load", large_dir).to_pandas()
    arrears_pdf = run_reference_sql("arrears_list_b", large_dir).to_pandas()
    outstanding_pdf = tape_pdf[
        (tape_pdf.pool_cut_off_date == MARCH) & (tape_pdf.current_balance > 0)
    ]
    march_arrears_pdf = arrears_pdf[arrears_pdf.pool_cut_off_date == MARCH]
    eligible_ids = set(outstanding_pdf.loan_identifier) - set(
        march_arrears_pdf.loan_identifier
    )
    later_arrears_pdf = arrears_pdf[
        (arrears_pdf.pool_cut_off_date > MARCH)
        & arrears_pdf.account_status.isin([2, 3])
    ]
    assert_rows_equal(
        scored_pdf[["loan_identifier", "fell_behind"]].itertuples(index=False),
        [
            (loan_id, loan_id in later_arrears_pdf.loan_identifier.values)
            for loan_id in eligible_ids
        ],
    )

    positives = scored_pdf.fell_behind.sum()
    mann_whitney_u = (
        scored_pdf.score.rank()[scored_pdf.fell_behind].sum()
        - positives * (positives + 1) / 2
    )
    assert (
        positives >= 200
        and mann_whitney_u / (positives * (len(scored_pdf) - positives)) >= 0.65
    )
    assert 0.5 < scored_pdf.score.mean() / scored_pdf.fell_behind.mean() < 2


def test_scores_are_independent_of_row_order_and_future_data(spark, awkward_dir):
    def fit_and_score(df):
        dataset_df = materialize(challengers.build_arrears_dataset(df))
        model = challengers.fit_arrears_model(dataset_df, month_end(MARCH, -6))
        scored_df = challengers.score_arrears(
            dataset_df.where(f"pool_cut_off_date = '{MARCH}'"), model
        )
        return sorted(scored_df.drop("fell_behind").collect())

    tape_df = tape_b(InputReader(spark, awkward_dir))
    as_of_scores = fit_and_score(
        tape_df.where(f"pool_cut_off_date <= '{MARCH}'").repartition(5)
    )
    assert as_of_scores == fit_and_score(tape_df) and all(
        0 <= row.score <= 1 for row in as_of_scores
    )


def test_energy_label_model_beats_majority_class_baseline_on_holdout(spark, large_dir):
    predictions_pdf = plans.learned_energy_label(spark, large_dir).toPandas()
    assert (
        predictions_pdf.collateralindexnumber.is_unique
        and predictions_pdf.predicted_label.isin([*"ABCDEFG"]).all()
    )
    labelled_pdf = predictions_pdf.dropna(subset="known_label")
    holdout_pdf = labelled_pdf[labelled_pdf.held_out]
    majority_label = labelled_pdf[~labelled_pdf.held_out].known_label.mode()
    accuracy = (holdout_pdf.predicted_label == holdout_pdf.known_label).mean()
    assert (
        len(holdout_pdf) >= 200
        and accuracy >= (holdout_pdf.known_label == majority_label[0]).mean() + 0.15
    )


@pytest.mark.parametrize(
    ("label", "known"), [("A++", "A"), ("C", "C"), ("c", None), ("B+", None)]
)
def test_training_excludes_invalid_and_holdout_labels(spark, label, known):
    rows = [
        {"collateralindexnumber": 1, "energylabel": label},
        {"collateralindexnumber": 5, "energylabel": "G"},
    ]
    dataset_df = challengers.build_energy_label_dataset(
        make_df(spark, "mo_collateral", rows)
    )
    assert_rows_equal(
        challengers.predict_energy_labels(dataset_df),
        [(1, known, False, known), (5, "G", True, known)],
    )
