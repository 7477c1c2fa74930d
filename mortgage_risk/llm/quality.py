"""Text quality classification using regularised quadratic discriminant analysis on document statistics.

Based on Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortgage_risk.llm.arrays import (
    to_list_array,
    chunk_bounds,
    parent_indices,
    release_memory,
    run_offsets,
)
from mortgage_risk.llm.words import HashedWords, hash_strings, span_hashes, split_words
from mortgage_risk.operators.relational import select_columns, aggregate_by

STATISTICS = (
    "words",
    "word_length",
    "word_length_spread",
    "words_per_line",
    "vocabulary_growth",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "short_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)
_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _NEWLINE = _KINDS = range(7)
# Keyed by Unicode general category or its first letter. Unlisted categories count as symbols.
_CATEGORY_TO_CHAR_CLASS = {"Lu": _CAPITAL, "L": _LETTER, "M": _LETTER, "N": _DIGIT}
_SENTENCE_PUNCTUATION = ".,;:?'\"()-’“”。，、"
_SHORT_WORD_LENGTH = 3


def _classify_char(character: str) -> int:
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if character in _SENTENCE_PUNCTUATION:
        return _PUNCTUATION
    category = unicodedata.category(character)
    return _CATEGORY_TO_CHAR_CLASS.get(
        category, _CATEGORY_TO_CHAR_CLASS.get(category[0], _SYMBOL)
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
    decoded = [text.decode(errors="replace") for text in raw_texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    frequencies = np.bincount(code_points)
    class_lookup = np.zeros(len(frequencies), np.uint8)
    class_lookup[frequencies > 0] = [
        _classify_char(chr(code_point)) for code_point in np.flatnonzero(frequencies)
    ]
    flat_indices = np.repeat(
        np.arange(len(raw_texts)) * len(_KINDS), [len(text) for text in decoded]
    )
    flat_indices += class_lookup[code_points]
    return (
        np.bincount(flat_indices, minlength=len(raw_texts) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )


def _repetition_stats(
    hashes: np.ndarray, hashes_per_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    text_idx = parent_indices(hashes_per_text)
    index_bits = len(hashes_per_text).bit_length()
    run_bounds = run_offsets(
        np.sort(text_idx.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits)
    )
    max_frequencies = np.zeros(len(hashes_per_text), np.int64)
    np.maximum.at(max_frequencies, text_idx[run_bounds[:-1]], np.diff(run_bounds))
    return (
        np.bincount(text_idx[run_bounds[:-1]], minlength=len(hashes_per_text)),
        max_frequencies,
    )


def _arcsine_proportion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to ``count / total``."""
    return np.arcsin(np.sqrt(count / np.maximum(total, 1)))


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, log-scaling sizes and arcsine-scaling proportions."""
    word_strings, offsets = split_words(texts)
    words = HashedWords(hash_strings(word_strings), offsets)
    n_words = words.lengths
    text_idx = parent_indices(words.lengths)
    word_lengths = pc.utf8_length(word_strings).to_numpy().clip(1)
    mean, mean_square = (
        np.bincount(text_idx, np.log(word_lengths) ** power, len(texts))
        / n_words.clip(1)
        for power in (1, 2)
    )
    n_distinct_words, max_word_frequency = _repetition_stats(words.hashes, n_words)
    bigram_starts, n_bigrams = words.windows(2)
    doubled_text_idx = text_idx[
        bigram_starts[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]]
    ]
    trigram_starts, n_trigrams = words.windows(3)
    n_distinct_trigrams, _ = _repetition_stats(
        span_hashes(words.hashes, trigram_starts, 3), n_trigrams
    )
    char_counts = _count_char_classes(texts)
    n_chars = char_counts.sum(axis=0)
    statistics = {
        "words": np.log1p(n_words),
        "word_length": mean,
        "word_length_spread": np.sqrt((mean_square - mean**2).clip(0)),
        "words_per_line": np.log1p(n_words / (char_counts[_NEWLINE] + 1)),
        "vocabulary_growth": np.log1p(n_distinct_words) / np.log1p(n_words.clip(1)),
        "capitals": _arcsine_proportion(
            char_counts[_CAPITAL], char_counts[_CAPITAL] + char_counts[_LETTER]
        ),
        "digits": _arcsine_proportion(char_counts[_DIGIT], n_chars),
        "punctuation": _arcsine_proportion(char_counts[_PUNCTUATION], n_chars),
        "symbols": _arcsine_proportion(char_counts[_SYMBOL], n_chars),
        "spaces": _arcsine_proportion(
            char_counts[_SPACE] + char_counts[_NEWLINE], n_chars
        ),
        "short_words": _arcsine_proportion(
            np.bincount(text_idx, word_lengths <= _SHORT_WORD_LENGTH, len(texts)),
            n_words,
        ),
        "commonest_word": _arcsine_proportion(
            (max_word_frequency - 1).clip(0), n_words
        ),
        "doubled_words": _arcsine_proportion(
            np.bincount(doubled_text_idx, minlength=len(texts)), n_bigrams
        ),
        "repeated_triples": _arcsine_proportion(
            n_trigrams - n_distinct_trigrams, n_trigrams
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def text_statistics(text: Column | str) -> Column:
    """Return the full text's ``STATISTICS`` as an array column. Null text is treated as empty."""

    def statistics(texts: pa.Array) -> pa.Array:
        features = np.empty((len(texts), len(STATISTICS)))
        for start, stop in chunk_bounds(texts):
            features[start:stop] = compute_statistics(texts[start:stop])
        release_memory()
        return to_list_array(
            np.arange(len(texts) + 1) * len(STATISTICS), features.ravel()
        )

    return F.arrow_udf(statistics, "array<double>")(text)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _class_moments(labelled_df: DataFrame) -> np.ndarray:
    """Sum ``z z^T`` per class for ``z = (1, statistics)``, giving counts, sums and cross products."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["statistics"])]
            )
            class_matrices = [
                design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
            ]
            sums = np.ravel([matrix.T @ matrix for matrix in class_matrices])
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    training_df = select_columns(
        labelled_df.filter("label IN (0, 1)"), "statistics", label="int(label)"
    )
    partial_sums_df = training_df.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_idx, value in aggregate_by(
        partial_sums_df, ["cell"], value="sum(value)"
    ).collect():
        moments.flat[flat_idx] = value
    return moments


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> _Gaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by both classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A two-class Gaussian model, factorised at fit time. ``informed`` means both classes had examples."""

    junk: _Gaussian
    good: _Gaussian
    informed: bool

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, pooling: float = 0.5, shrinkage: float = 0.1
    ) -> QualityClassifier:
        """Fit on all rows of ``statistics`` and ``label`` (1 good, 0 junk) in a single pass.

        Rows with a null or any other label are ignored. Duplicate rows each count.
        """
        return cls.from_moments(_class_moments(labelled_df), pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityClassifier:
        """Fit from class moments, blending each covariance with the pooled one by ``pooling`` and
        then with the overall variances by ``shrinkage``, which makes it positive definite.

        If either class has no examples, every text scores the smoothed prior of the good class.
        """

        def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scaled = sums / max(sums[0, 0], 1)
            return scaled[0, 1:], scaled[1:, 1:] - np.outer(
                scaled[0, 1:], scaled[0, 1:]
            )

        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        priors = (counts + 1) / (counts.sum() + 2)
        class_params = [
            mean_and_covariance(class_moments if counts.all() else total_moments)
            for class_moments in moments
        ]
        pooled_cov = sum(
            prior * covariance for prior, (_, covariance) in zip(priors, class_params)
        )
        variances = np.diag(mean_and_covariance(total_moments)[1].diagonal().clip(1e-4))
        gaussians = []
        for prior, (mean, covariance) in zip(priors, class_params):
            blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * variances
            gaussians.append(_Gaussian.of(mean, shrunk_cov, prior))
        return cls(*gaussians, informed=bool(counts.all()))

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is good, given its ``text_statistics``. Never null."""
        good, junk = self.good, self.junk

        def probability(statistics: pa.Array) -> pa.Array:
            features = _to_matrix(statistics)
            log_odds = good.log_density(features) - junk.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return F.arrow_udf(probability, "double")(statistics)
