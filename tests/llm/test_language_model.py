"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from mortgage_risk.llm.bloom import LEVEL_COUNTS, build_shard, lookup_levels
from mortgage_risk.llm.language_model import PRIORS, BloomLanguageModel, SmoothingConfig
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def generate_markov_text(seed, length):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    state = seed % 50
    words = []
    for _ in range(length):
        state = (3 * state + rng.randrange(3)) % 50
        words.append(f"W{state}")
    return " ".join(words)


def trigrams(text):
    tokens = [None, None, *split_words(text, lower=True), None]
    return list(zip(tokens, tokens[1:], tokens[2:]))


TRAINING_DOCS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_markov_text(0, 30_000),
            *(generate_markov_text(seed, 40) for seed in range(1, 60)),
        ]
    )
]
TRAINING_DOCS += TRAINING_DOCS[-1:]
HELD_OUT_DOCS = [
    (100, generate_markov_text(100, 300)),
    (101, " ".join(generate_markov_text(100, 300).split()[::-1])),
    (None, "new É é"),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = add_conflicting_columns(table(spark, TRAINING_DOCS), "bucket", "keys")
    return BloomLanguageModel.train(docs, order=3, block_bytes=30_000)


@pytest.fixture(scope="module")
def scores(spark, model):
    return model.score(
        add_conflicting_columns(table(spark, TRAINING_DOCS + HELD_OUT_DOCS), "score")
    ).collect()


def test_counts_and_base_score_are_exact(model, scores):
    counts = Counter(gram[-1] for _, text in TRAINING_DOCS for gram in trigrams(text))
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in TRAINING_DOCS + HELD_OUT_DOCS:
        token_counts = [counts[gram[-1]] for gram in trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert (
        model.totals == (counts.total(), len(counts), len(TRAINING_DOCS))
        and model.buckets > 1
    )
    assert_rows_equal([row[:4] for row in scores], expected)


def test_score_approximates_exact_score_and_depends_on_word_order(model, scores):
    counts = Counter(
        g[start:]
        for _, text in TRAINING_DOCS
        for g in trigrams(text)
        for start in range(3)
    )
    contexts = Counter(
        g[start:2]
        for _, text in TRAINING_DOCS
        for g in trigrams(text)
        for start in range(2)
    )
    exact_score = 0
    for gram in trigrams(HELD_OUT_DOCS[0][1]):
        prob = (counts[gram[2:]] + 1) / (
            model.totals.tokens + model.totals.vocabulary + 1
        )
        for start in (1, 0):
            prob = (counts[gram[start:]] + 500 * prob) / (contexts[gram[start:2]] + 500)
        exact_score += math.log10(prob)
    by_id = {row.doc_id: row for row in scores}
    assert by_id[100].score == pytest.approx(exact_score, abs=0.03 * 301)
    assert by_id[101].score < by_id[101].base_score < by_id[100].score
    assert all(-math.inf < row.score < 0 for row in scores)


def test_scores_match_when_model_is_too_large_to_broadcast(spark, model, scores):
    assert_rows_equal(
        model.score(table(spark, TRAINING_DOCS + HELD_OUT_DOCS), broadcast_bytes=0),
        scores,
    )


def test_scores_do_not_depend_on_position_within_task(spark, model):
    rows = [(seed, generate_markov_text(seed % 2, 150_000)) for seed in range(6)]
    scored = model.score(table(spark, rows)).collect()
    assert len({(row.doc_id % 2, *row[1:]) for row in scored}) == 2


def test_best_smoothing_maximizes_exact_leave_one_out_likelihood(spark, model):
    def count_ngrams(texts):
        grams = [gram for text in texts for gram in trigrams(text)]
        return [
            Counter(gram[start:end] for gram in grams for start in range(3))
            for end in (3, 2)
        ]

    tuning_docs, (counts, contexts) = TRAINING_DOCS[10:30], count_ngrams(
        text for _, text in TRAINING_DOCS
    )
    denominator = model.totals.tokens + model.totals.vocabulary + 1
    exact_scores = Counter()
    for _, text in tuning_docs:
        loo_counts, loo_contexts = (
            total - in_doc
            for total, in_doc in zip((counts, contexts), count_ngrams([text]))
        )
        for gram, prior in product(trigrams(text), PRIORS):
            prob = (loo_counts[gram[2:]] + 1) / denominator
            for start in (1, 0):
                prob = (loo_counts[gram[start:]] + prior * prob) / (
                    loo_contexts[gram[start:2]] + prior
                )
                exact_scores[prior, 3 - start] += math.log10(prob)
    smoothing = model.best_smoothing(table(spark, tuning_docs))
    assert exact_scores[smoothing] == pytest.approx(
        max(exact_scores.values()), rel=0.01
    )
    assert exact_scores[smoothing] > 0.9 * exact_scores[512, 3]
    assert (
        model.best_smoothing(table(spark, tuning_docs), broadcast_bytes=0) == smoothing
    )
    assert model.best_smoothing(table(spark, [])) == SmoothingConfig()


def test_best_smoothing_excludes_each_documents_own_bigrams(spark):
    docs = table(
        spark, [(seed, f"{generate_text(seed, 50, 1000)} " * 5) for seed in range(40)]
    )
    model = BloomLanguageModel.train(docs)
    smoothing = model.best_smoothing(docs)
    assert smoothing.order == 1 or smoothing.prior > 1000
    for row in model.score(docs, SmoothingConfig(order=1)).collect():
        assert row.score == pytest.approx(row.base_score, rel=0.02)


def test_save_and_load_preserves_scores(spark, model, scores, tmp_path):
    model.save(f"{tmp_path}/model")
    loaded = BloomLanguageModel.load(spark, f"{tmp_path}/model")
    assert_rows_equal(loaded.score(table(spark, TRAINING_DOCS + HELD_OUT_DOCS)), scores)


def test_save_and_load_empty_model(spark, tmp_path):
    BloomLanguageModel.train(table(spark, [])).save(f"{tmp_path}/model")
    assert BloomLanguageModel.load(spark, f"{tmp_path}/model").totals == (0, 0, 0)


def test_empty_training_or_scoring_input(spark, model):
    empty_model = BloomLanguageModel.train(table(spark, []))
    for limit in (0, -1):
        scored = empty_model.score(table(spark, [(1, "a b")]), broadcast_bytes=limit)
        assert_rows_equal(scored, [(1, 3, 0, 0.0, 0.0, 1.0)])
    assert model.score(table(spark, [])).collect() == []


def test_bloom_filter_never_underestimates_levels_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(2, 20_000)
    shard = np.frombuffer(build_shard(keys[:20_000], counts), np.uint8)
    estimates = LEVEL_COUNTS[
        lookup_levels(shard, np.array([0, len(shard)]), np.zeros(40_000, int), keys)
    ]
    ratio = estimates[:20_000] / counts
    assert ratio.min() > 0.8 and (ratio > 1.25).mean() < 0.02
    assert (estimates[20_000:] > 0).mean() < 0.02
