"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into words, with A-Z lowercased, followed by an end token. Every n-gram in the
training texts is counted exactly and inserted into the filter, without pruning. The filter has one
shard per hash range, sized to its contents, so the error rate is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from mortgage_risk.llm.arrays import (
    in_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from mortgage_risk.llm.bloom import (
    LEVEL_COUNTS,
    build_shard,
    quantize_counts,
    lookup_levels,
)
from mortgage_risk.llm.exchange import (
    BLOCK_BYTES,
    RESPONSE_SCHEMA,
    DocumentBlocks,
    BlockFinalizer,
    KeyBatch,
    KeyExtractor,
    ShuffleRouter,
    sum_key_counts,
    assign_buckets,
    count_blocks,
    flat,
    build_response,
)
from mortgage_risk.llm.words import SECOND_HASH_BASE, hash_words, span_hashes
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
)
from mortgage_risk.sources.scratch import materialize

BROADCAST_BYTES = 256 << 20
# Candidate weights for the lower orders, searched by ``best_smoothing``.
PRIORS = tuple(2.0**power for power in range(15))

_TRIAL_SCHEMA = "prior double, order bigint, score double"
_SHARD_SCHEMA = "bucket bigint, bits binary, words binary, counts binary, tokens bigint, texts bigint"
_SCORE_SCHEMA = """
    doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,
    perplexity double
"""
# Words never contain a space, so its hash is free for the end token. A key's lowest bit flags a unigram.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b" ") | 1
# A lookup result packs the filter level into its low byte and the exact unigram count above it.
_LEVEL_BITS = 8
_LEVEL_MASK = (1 << _LEVEL_BITS) - 1
# Minimum level for a key to be cached, and the size at which a task's cache stops growing.
_MEMO_LEVEL, _MEMO_KEYS = 8, 1 << 19


class CorpusTotals(NamedTuple):
    """Token, vocabulary and text counts of the training corpus."""

    tokens: int
    vocabulary: int
    texts: int


class SmoothingConfig(NamedTuple):
    """Scoring parameters. ``order`` is the maximum n-gram length and defaults to the model's.

    Each order is smoothed towards the next lower one, weighted as ``prior`` pseudo-counts.
    """

    prior: float = 500.0
    order: int | None = None


def _ngram_keys(texts: pa.Array, order: int) -> KeyBatch:
    """Return the keys of the n-grams ending at each token: all unigrams, then bigrams, and so on."""
    words = hash_words(pc.ascii_lower(texts))
    # Left-pad each text with end tokens, which double as start tokens.
    offsets = lengths_to_offsets(words.lengths + order)
    text_starts = offsets[:-1] + order - 1
    tokens = np.full(offsets[-1], _END_TOKEN_HASH, np.uint64)
    tokens[concat_ranges(text_starts, words.lengths)] = words.hashes
    ngram_ends = concat_ranges(text_starts, words.lengths + 1)
    higher_order_keys = [
        span_hashes(tokens, ngram_ends - n + 1, n) >> 1 << 1
        for n in range(2, order + 1)
    ]
    keys = np.concatenate([tokens[ngram_ends] | 1, *higher_order_keys])
    return KeyBatch(keys, keys, words.lengths + 1)


def _build_model_shard(tallies: pa.Table) -> pa.Table:
    """Build the Bloom filter and exact unigram counts for one hash range."""
    keys, counts, _ = sum_key_counts(tallies)
    is_unigram = (keys & 1).astype(bool)
    shard = {
        "bucket": tallies["bucket"][0].as_py(),
        "bits": build_shard(keys, counts),
        "words": keys[is_unigram].tobytes(),
        "counts": counts[is_unigram].tobytes(),
        "tokens": counts[is_unigram].sum(),
        "texts": counts[keys == _END_TOKEN_HASH].sum(),
    }
    return pa.Table.from_pylist([shard])


def _load_shards(shards: Iterable[Mapping], num_buckets: int) -> tuple[np.ndarray, ...]:
    """Concatenate shards into flat arrays. The shards must be sorted by bucket."""
    bits = bytearray()
    words = bytearray()
    counts = bytearray()
    sizes = np.zeros(num_buckets, np.int64)
    for shard in shards:
        sizes[shard["bucket"]] = len(shard["bits"])
        bits += shard["bits"]
        words += shard["words"]
        counts += shard["counts"]
    exact_counts = np.frombuffer(counts, np.int64)
    return (
        np.frombuffer(bits, np.uint8),
        lengths_to_offsets(sizes),
        np.frombuffer(words, np.uint64),
        exact_counts.astype(np.min_scalar_type(-1 - exact_counts.max(initial=0))),
    )


def _lookup_keys(model_arrays: tuple[np.ndarray, ...], keys: np.ndarray) -> np.ndarray:
    bits, offsets, words, counts = model_arrays
    results = lookup_levels(bits, offsets, assign_buckets(keys, len(offsets) - 1), keys)
    if len(words):
        unigram_indices = np.flatnonzero(keys & 1)
        positions = np.searchsorted(words, keys[unigram_indices]).clip(
            max=len(words) - 1
        )
        in_vocabulary = words[positions] == keys[unigram_indices]
        results[unigram_indices[in_vocabulary]] |= (
            counts[positions[in_vocabulary]].astype(np.int64) << _LEVEL_BITS
        )
    return results


class _CachedLookup:
    """A lookup that caches frequent keys, which are queried most often and need the most probes."""

    def __init__(self, model_arrays: tuple[np.ndarray, ...]):
        self._loaded = model_arrays
        self._keys = np.array([_END_TOKEN_HASH], np.uint64)
        self._known = _lookup_keys(model_arrays, self._keys)

    def answers(self, keys: np.ndarray) -> np.ndarray:
        """Return the lookup results for ``keys``, which must be distinct and sorted ascending."""
        positions = np.searchsorted(self._keys, keys)
        nearest = positions.clip(max=len(self._keys) - 1)
        results = self._known[nearest]
        misses = np.flatnonzero(self._keys[nearest] != keys)
        results[misses] = _lookup_keys(self._loaded, keys[misses])
        if len(self._keys) < _MEMO_KEYS:
            frequent = misses[(results[misses] & _LEVEL_MASK) >= _MEMO_LEVEL]
            self._keys = np.insert(self._keys, positions[frequent], keys[frequent])
            self._known = np.insert(self._known, positions[frequent], results[frequent])
        return results


def _ngram_statistics(
    estimates: np.ndarray, keys: KeyBatch, totals: CorpusTotals
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each token's unigram probability, and its n-gram and context counts per higher order."""
    counts = estimates[0]
    text_starts = lengths_to_offsets(keys.per_text)[:-1]
    unigram_probs = np.minimum(
        (counts + 1) / (totals.tokens + totals.vocabulary + 1), 1
    )
    order_stats = []
    for ngram_estimates in estimates[1:]:
        context_counts = np.roll(counts, 1)
        context_counts[text_starts] = totals.texts
        # An n-gram cannot be more frequent than its prefix or suffix; capping removes many false positives.
        counts = np.minimum(ngram_estimates, np.minimum(context_counts, counts))
        order_stats.append((counts, context_counts))
    return unigram_probs, order_stats


def _smoothed_probabilities(
    probs: np.ndarray,
    order_stats: Iterable[tuple[np.ndarray, np.ndarray]],
    prior: float,
) -> Iterator[np.ndarray]:
    """Yield smoothed token probabilities for each higher order, given ``_ngram_statistics``."""
    for counts, context_counts in order_stats:
        probs = (counts + prior * probs) / (context_counts + prior)
        yield probs


def _estimate_counts(answers: np.ndarray, keys: KeyBatch) -> np.ndarray:
    """Decode filter levels into estimated counts, indexed by order and token."""
    return LEVEL_COUNTS[answers & _LEVEL_MASK].reshape(-1, keys.per_text.sum())


def _score_smoothing_trials(
    _: pa.Table, keys: KeyBatch, answers: np.ndarray, totals: CorpusTotals
) -> pa.Table:
    """Return the total leave-one-out score of a batch of training texts for each prior and order."""
    estimates = _estimate_counts(answers, keys)
    salts = parent_indices(keys.per_text).astype(np.uint64) * SECOND_HASH_BASE
    salted_keys = keys.values + np.tile(salts, len(estimates))
    inverse, in_text_counts = np.unique(
        salted_keys, return_inverse=True, return_counts=True
    )[1:]
    leave_one_out_counts = (
        estimates
        - LEVEL_COUNTS[quantize_counts(in_text_counts)][inverse].reshape(
            estimates.shape
        )
    ).clip(0)
    unigram_probs, order_stats = _ngram_statistics(leave_one_out_counts, keys, totals)
    # Unigram scores do not depend on the prior, so emit one trial with the prior that wins ties.
    trials = [{"prior": PRIORS[0], "order": 1, "score": np.log10(unigram_probs).sum()}]
    trials += [
        {"prior": prior, "order": order, "score": np.log10(probs).sum()}
        for prior in PRIORS
        for order, probs in enumerate(
            _smoothed_probabilities(unigram_probs, order_stats, prior), 2
        )
    ]
    return pa.Table.from_pylist(trials)


def _score_documents(
    docs: pa.Table,
    keys: KeyBatch,
    answers: np.ndarray,
    totals: CorpusTotals,
    prior: float,
) -> pa.Table:
    """Sum each text's log probabilities from the lookup results for its n-grams."""
    text_indices = parent_indices(keys.per_text)
    exact_counts = answers[: len(text_indices)] >> _LEVEL_BITS
    denominator = totals.tokens + totals.vocabulary + 1
    unigram_probs, order_stats = _ngram_statistics(
        _estimate_counts(answers, keys), keys, totals
    )
    *_, probs = unigram_probs, *_smoothed_probabilities(
        unigram_probs, order_stats, prior
    )
    score = np.bincount(text_indices, np.log10(probs))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": keys.per_text,
            "n_known": np.bincount(text_indices[exact_counts > 0], minlength=len(docs)),
            "base_score": np.bincount(
                text_indices, np.log10((exact_counts + 1) / denominator)
            ),
            "score": score,
            "perplexity": 10 ** (-score / keys.per_text),
        }
    )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model: a table of filter shards on shared storage, and their size in bytes."""

    shards: DataFrame
    buckets: int
    order: int
    totals: CorpusTotals
    size: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, block_bytes: int = BLOCK_BYTES
    ) -> BloomLanguageModel:
        """Count all n-grams of up to ``order`` tokens in ``text``, one shard per ``block_bytes``.

        Null texts are treated as empty, and duplicate rows are each counted.
        """
        if order < 1:
            raise ValueError("the order is at least 1")
        router = ShuffleRouter.to(count_blocks(docs, block_bytes))

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # All chunks of a task use the same relays, so a retry can safely chunk differently.
            block_id = Random(TaskContext.get().partitionId()).randrange(router.buckets)
            for chunk in in_chunks(batches, size=block_bytes):
                yield from router.requests(
                    _ngram_keys(chunk["text"], order), block_id
                ).to_batches()

        partial_counts = select_columns(docs, text="string(text)").mapInArrow(
            count_ngrams, router.schema
        )
        shards = (
            router.delivered(partial_counts)
            .groupBy("bucket")
            .applyInArrow(_build_model_shard, _SHARD_SCHEMA)
        )
        return cls._of(materialize(shards), router.buckets, order)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomLanguageModel:
        """Load a model written by ``save``."""
        model_df = spark.read.parquet(path)
        num_buckets, order = model_df.select("buckets", "order").first() or (1, 1)
        return cls._of(model_df.drop("buckets", "order"), num_buckets, order)

    @classmethod
    def _of(cls, shards: DataFrame, num_buckets: int, order: int) -> BloomLanguageModel:
        totals_df = aggregate_by(
            shards,
            [],
            tokens="sum(tokens)",
            vocabulary="sum(length(words) DIV 8)",
            texts="sum(texts)",
            size="sum(length(bits) + length(words) + length(counts))",
        )
        *totals, size = totals_df.fillna(0).first()
        return cls(shards, num_buckets, order, CorpusTotals(*totals), size)

    def save(self, path: str) -> None:
        """Write the model as a new Parquet table so other applications can score with it."""
        derive_columns(
            self.shards, buckets=str(self.buckets), order=str(self.order)
        ).write.parquet(path)

    def best_smoothing(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> SmoothingConfig:
        """Select the order and prior that best predict a sample of the training texts.

        Uses leave-one-out scoring: each ``text`` has its own n-grams subtracted from the counts,
        so no retraining is needed. All orders and ``PRIORS`` are evaluated in one pass. Ties go
        to the lower order and prior. Returns the default smoothing for empty input.
        """
        finalize = partial(_score_smoothing_trials, totals=self.totals)
        trials = self._probed(
            docs, self.order, finalize, _TRIAL_SCHEMA, broadcast_bytes
        )
        total_scores = aggregate_by(trials, SmoothingConfig._fields, score="sum(score)")
        best = total_scores.orderBy(-total_scores["score"], "order", "prior").first()
        return SmoothingConfig(best.prior, best.order) if best else SmoothingConfig()

    def score(
        self,
        docs: DataFrame,
        smoothing: SmoothingConfig = SmoothingConfig(),
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Compute the log10 probability of each full text.

        Reads ``doc_id`` and ``text``. Returns one row per input row, including null ids and texts:
        ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score``, ``score`` and
        ``perplexity``. The base score uses exact unigram counts with add-one smoothing; the score
        uses only the filter's estimates. A model trained on an empty corpus scores all texts 0.

        A model of up to ``broadcast_bytes`` is broadcast to avoid a shuffle. For a larger model,
        the lookup keys are shuffled to the shards instead; the scores are identical.
        """
        finalize = partial(_score_documents, totals=self.totals, prior=smoothing.prior)
        order = min(smoothing.order or self.order, self.order)
        return self._probed(docs, order, finalize, _SCORE_SCHEMA, broadcast_bytes)

    def _probed(
        self,
        docs: DataFrame,
        order: int,
        finalize: BlockFinalizer,
        schema: str,
        broadcast_bytes: int,
    ) -> DataFrame:
        """Call ``finalize`` on each batch of texts with its n-gram keys and their lookup results."""
        texts = select_columns(docs, doc_id="bigint(doc_id)", text="string(text)")
        probe = (
            self._probe_in_place
            if self.size <= broadcast_bytes
            else self._probe_by_shuffle
        )
        return probe(texts, partial(_ngram_keys, order=order), finalize, schema)

    @cached_property
    def _broadcast(self) -> Broadcast:
        model_arrays = _load_shards(
            self.shards.orderBy("bucket").toLocalIterator(), self.buckets
        )
        return self.shards.sparkSession.sparkContext.broadcast(model_arrays)

    def _probe_in_place(
        self,
        docs: DataFrame,
        extract_keys: KeyExtractor,
        finalize: BlockFinalizer,
        schema: str,
    ) -> DataFrame:
        broadcast_model = self._broadcast

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = _CachedLookup(broadcast_model.value)
            for chunk in in_chunks(batches):
                keys = extract_keys(chunk["text"])
                distinct_keys, inverse = np.unique(keys.values, return_inverse=True)
                yield from finalize(
                    chunk, keys, lookup.answers(distinct_keys)[inverse]
                ).to_batches()

        return docs.mapInArrow(probe_partition, schema)

    def _probe_by_shuffle(
        self,
        docs: DataFrame,
        extract_keys: KeyExtractor,
        finalize: BlockFinalizer,
        schema: str,
    ) -> DataFrame:
        def probe_shard(requests: pa.Table, shards: pa.Table) -> pa.Table:
            model_arrays = _load_shards(
                (shard | {"bucket": 0} for shard in shards.to_pylist()), 1
            )
            return build_response(
                requests,
                _lookup_keys(model_arrays, flat(requests["keys"]).view(np.uint64)),
            )

        def serve_requests(grouped_requests: GroupedData) -> DataFrame:
            return grouped_requests.cogroup(self.shards.groupBy("bucket")).applyInArrow(
                probe_shard, RESPONSE_SCHEMA
            )

        return DocumentBlocks.of(
            docs, extract_keys, BLOCK_BYTES, self.buckets
        ).answered(serve_requests, finalize, schema)
