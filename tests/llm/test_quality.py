"""Tests for the quality classifier's text statistics, scoring and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from mortgage_risk.llm.quality import (
    STATISTICS,
    QualityClassifier,
    compute_statistics,
    text_statistics,
)
from mortgage_risk.llm.queries import (
    document_statistics,
    fit_quality,
    quality_classifier,
    read_table,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "statistics array<double>, label int"


def test_statistics_match_hand_computed_values():
    null_stats, empty_stats, text_stats = compute_statistics(
        pa.array([None, "", "go go go go\nÉtés 42 #."])
    )
    ratios = {name: math.sin(angle) ** 2 for name, angle in zip(STATISTICS, text_stats)}
    expected = {
        "capitals": 1 / 12,
        "digits": 2 / 22,
        "punctuation": 1 / 22,
        "symbols": 1 / 22,
        "spaces": 6 / 22,
        "short_words": 6 / 7,
        "commonest_word": 3 / 7,
        "doubled_words": 3 / 6,
        "repeated_triples": 1 / 5,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert text_stats[STATISTICS.index("words")] == pytest.approx(math.log(8))
    assert not null_stats.any() and not empty_stats.any()


def test_unregularised_model_matches_quadratic_discriminant_analysis(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(n / 10, 1 + n / 10, (200 + 100 * n, len(STATISTICS))) for n in (0, 1)
    ]
    rows = [
        (row.tolist(), label)
        for label, samples in enumerate(class_samples)
        for row in samples
    ]
    invalid_label_rows = [(rows[0][0], None), (rows[0][0], 7)]
    labelled_df = add_conflicting_columns(
        table(spark, rows + invalid_label_rows, LABELLED_SCHEMA), "cell", "value"
    )
    model = QualityClassifier.fit(labelled_df, pooling=0, shrinkage=0)

    def unnormalised_posterior(samples, row):
        covariance = np.cov(samples.T, bias=True)
        offset = row - samples.mean(axis=0)
        density = math.exp(-offset @ np.linalg.inv(covariance) @ offset / 2)
        return (len(samples) + 1) * density / math.sqrt(np.linalg.det(covariance))

    for row, score in labelled_df.select("statistics", model.score("statistics")).take(
        20
    ):
        junk_weight, good_weight = (
            unnormalised_posterior(samples, row) for samples in class_samples
        )
        assert score == pytest.approx(good_weight / (good_weight + junk_weight))


def test_default_regularisation_matches_reference_with_singular_covariance(spark):
    rng = np.random.default_rng(1)
    n_features = len(STATISTICS)
    class_samples = [
        rng.normal(0, 1, (n_features // 2, n_features)),
        rng.normal(0.2, 1.2, (40, n_features)),
    ]
    rows = [
        (row.tolist(), label)
        for label, samples in enumerate(class_samples)
        for row in samples
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    priors = [(len(samples) + 1) / (len(rows) + 2) for samples in class_samples]
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled = priors[0] * covariances[0] + priors[1] * covariances[1]
    variances = np.diag(np.concatenate(class_samples).var(axis=0))

    def unnormalised_posterior(label, row):
        covariance = 0.9 * (covariances[label] + pooled) / 2 + 0.1 * variances
        offset = row - class_samples[label].mean(axis=0)
        density = math.exp(-offset @ np.linalg.solve(covariance, offset) / 2)
        return priors[label] * density / math.sqrt(np.linalg.det(covariance))

    scored_df = labelled_df.select(
        "statistics", QualityClassifier.fit(labelled_df).score("statistics")
    )
    for row, score in scored_df.collect():
        assert score == pytest.approx(
            unnormalised_posterior(1, row)
            / (unnormalised_posterior(0, row) + unnormalised_posterior(1, row))
        )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, 1], None)]
)
def test_scores_edge_case_texts_with_degenerate_training_data(spark, labels, expected):
    rows = [([float(n)] * len(STATISTICS), label) for n, label in enumerate(labels)]
    model = QualityClassifier.fit(table(spark, rows, LABELLED_SCHEMA))
    docs_df = table(spark, enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)]))
    scores = [
        row[0] for row in docs_df.select(model.score(text_statistics("text"))).collect()
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert expected is None or scores == pytest.approx([expected] * len(scores))


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    predictions_df = (
        quality_classifier(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    grouped_by_class = predictions_df.selectExpr(
        "quality", "int(predicted = quality) AS right"
    ).groupBy("quality")
    assert [row[1] >= 0.95 for row in grouped_by_class.avg("right").collect()] == [
        True,
        True,
    ]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    statistics_df = document_statistics(read_table(spark, sample_dir, "documents"))
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    original_whitening, flipped_whitening = (
        fit_quality(statistics_df, df).junk.whitening for df in (labels_df, flipped_df)
    )
    assert np.allclose(original_whitening, flipped_whitening)
