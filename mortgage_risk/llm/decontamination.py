"""Detect benchmark contamination in training documents.

Each document is split into overlapping passages, and each passage is used as a query against a
BM25 index of the benchmark items. All items scoring above a threshold are retrieved, then verified
by the word n-gram overlap of their question and answer with the document. Matching ignores case,
punctuation and whitespace.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mortgage_risk.llm.arrays import (
    to_list_array,
    in_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from mortgage_risk.llm.exchange import flat
from mortgage_risk.llm.wand import BlockMaxIndex
from mortgage_risk.llm.words import HashedWords, hash_strings, span_hashes, split_words
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.sources.scratch import materialize

_ITEM_SCHEMA = "item_id bigint, question array<bigint>, answer array<bigint>"
_MATCH_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "answer_leaked": pa.bool_(),
    }
)
_LEAK_SCHEMA = from_arrow_schema(
    _MATCH_SCHEMA.insert(0, pa.field("doc_id", pa.int64()))
)
# Items are indexed in segments of up to this many words. Passages are twice as long and use this
# stride, so any segment that occurs in a document is fully contained in at least one passage.
_STRIDE = 48
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_ASCII_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    A passage retrieves an item if it reaches ``min_score`` of the item's BM25 self-score. The
    question and answer are checked separately: each has leaked if at least ``min_overlap`` of its
    words are covered by n-grams of length ``run_words`` found around that passage. Items of at most
    ``run_words`` words must match in full, since a partial match is indistinguishable from chance.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4


def hash_normalized_words(texts: pa.Array) -> HashedWords:
    """Tokenize each text into lowercase, NFKC-normalized alphanumeric words and hash them.

    In scripts written without spaces, each character is treated as a word.
    """
    raw_bytes = texts.fill_null("").cast(pa.binary()).to_pylist()
    cleaned = [
        text.translate(_ASCII_NORMALIZATION_TABLE).decode(errors="replace")
        for text in raw_bytes
    ]
    tokens, offsets = split_words(pa.array(cleaned, pa.string()))
    # Unicode normalization is more expensive than the ASCII pass, so run it once per distinct word.
    encoded = tokens.dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKC"))
    normalized = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    subtokens, bounds = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\pN\pM]+", " ")
    )
    codes = encoded.indices.to_numpy()
    counts = np.diff(bounds)[codes]
    return HashedWords(
        hash_strings(subtokens)[concat_ranges(bounds[codes], counts)],
        lengths_to_offsets(counts)[offsets],
    )


def _hash_doc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``doc_id`` and each document's word ``hashes``, serialized as bytes."""
    for chunk in in_chunks(batches):
        words = hash_normalized_words(chunk["text"])
        hashes = [
            words.hashes[start:stop].tobytes()
            for start, stop in pairwise(words.offsets)
        ]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "hashes": pa.array(hashes, pa.binary())}
        )


def _get_doc_words(docs: pa.RecordBatch) -> HashedWords:
    """Return hashed words from either the ``text`` column or the precomputed ``hashes`` column."""
    if "text" in docs.column_names:
        return hash_normalized_words(docs["text"])
    hashes = np.frombuffer(b"".join(docs["hashes"].to_pylist()), np.uint64)
    return HashedWords(
        hashes,
        lengths_to_offsets(pc.binary_length(docs["hashes"]).to_numpy())
        // hashes.itemsize,
    )


def _ngram_overlap(
    part: np.ndarray, passage: np.ndarray, ngram_size: int
) -> float | None:
    """Return the fraction of a question's or answer's words covered by n-grams in the passage."""
    if not len(part):
        return None
    width = min(ngram_size, len(part))
    part_ngrams, passage_ngrams = (
        span_hashes(words, np.arange(len(words) - width + 1), width).tolist()
        for words in (part, passage)
    )
    matched = set(passage_ngrams).intersection(part_ngrams)
    return float(
        (
            np.convolve([ngram in matched for ngram in part_ngrams], np.ones(width)) > 0
        ).mean()
    )


class _BenchmarkShard:
    """Task-local search index over one shard of the benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        weights: pa.Table,
        mean_length: float,
        thresholds: LeakThresholds,
    ):
        self._rules = thresholds
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._vocabulary = weights["word"].combine_chunks()
        lengths = items["words"].combine_chunks().value_lengths().to_numpy()
        self._words = HashedWords(
            flat(items["words"]).view(np.uint64), lengths_to_offsets(lengths)
        )
        segment_counts = -(-lengths // _STRIDE)
        self._item_of = item_indices = parent_indices(segment_counts)
        segment_lengths = (
            lengths[item_indices] + concat_ranges(0, segment_counts)
        ) // segment_counts[item_indices]
        terms = self._terms(self._words)
        idf = weights["idf"].to_numpy()
        self._index = BlockMaxIndex(
            terms, segment_lengths, idf, mean_length, thresholds.min_score
        )

    def _terms(self, words: HashedWords) -> np.ndarray:
        return (
            pc.index_in(words.hashes.view(np.int64), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )

    def _verify(
        self, item_idx: int, text: np.ndarray, hits: list[tuple[int, float]]
    ) -> dict | None:
        """Verify a candidate item against the text spanning its first to last matching passage."""
        words = self._words.hashes[
            self._words.offsets[item_idx] : self._words.offsets[item_idx + 1]
        ]
        starts, scores = zip(*hits)
        context = text[
            max(min(starts) - len(words), 0) : max(starts) + 2 * _STRIDE + len(words)
        ]
        if len(words) <= self._rules.run_words and not _ngram_overlap(
            words, context, len(words)
        ):
            return None
        question_overlap = _ngram_overlap(
            words[: self._asked[item_idx]], context, self._rules.run_words
        )
        if question_overlap < self._rules.min_overlap:
            return None
        answer_overlap = _ngram_overlap(
            words[self._asked[item_idx] :], context, self._rules.run_words
        )
        return {
            "item_id": self._ids[item_idx],
            "score": min(max(scores), 1.0),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "answer_leaked": answer_overlap is None
            or answer_overlap >= self._rules.min_overlap,
        }

    def leaks(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per verified (document, item) match."""
        words = _get_doc_words(docs)
        passage_counts = (-(-words.lengths // _STRIDE) - 1).clip(1)
        doc_indices = parent_indices(passage_counts)
        starts = concat_ranges(0, passage_counts) * _STRIDE
        lengths = np.minimum(words.lengths[doc_indices] - starts, 2 * _STRIDE)
        terms = self._terms(words)[
            concat_ranges(words.offsets[doc_indices] + starts, lengths)
        ]

        candidates = defaultdict(list)
        for passage, segment, score in self._index.search(terms, lengths):
            candidates[doc_indices[passage], self._item_of[segment]].append(
                (starts[passage], score)
            )
        matched_rows, leaks = [], []
        for (doc_idx, item_idx), hits in candidates.items():
            text = words.hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            if leak := self._verify(item_idx, text, hits):
                matched_rows.append(doc_idx)
                leaks.append(leak)
        matches = pa.RecordBatch.from_pylist(leaks, _MATCH_SCHEMA)
        return matches.add_column(
            0, "doc_id", docs["doc_id"].take(pa.array(matched_rows, pa.int64()))
        )


def _hash_item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(batches, "question"):
        columns = {"item_id": chunk["item_id"]}
        for name in ("question", "answer"):
            words = hash_normalized_words(chunk[name])
            columns[name] = to_list_array(words.offsets, words.hashes.view(np.int64))
        yield pa.record_batch(columns)


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize each item into hashed ``words``, with ``asked`` as the question's word count."""
    texts = select_columns(
        items,
        item_id="bigint(item_id)",
        question="string(question)",
        answer="string(answer)",
    )
    hashed = select_columns(
        texts.mapInArrow(_hash_item_batches, _ITEM_SCHEMA),
        "item_id",
        words="concat(question, answer)",
        asked="IF(size(question) IN (0, size(words)), ceil(0.75D * size(words)), size(question))",
    )
    return hashed.where("size(words) > 0").distinct()


def _scan(docs: DataFrame, shard: tuple, thresholds: LeakThresholds) -> DataFrame:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
    content_col = docs.columns[-1]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _BenchmarkShard(*broadcast_shard.value, thresholds).leaks,
            in_chunks(batches, content_col),
        )

    return docs.mapInArrow(search_partition, _LEAK_SCHEMA)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item's question.

    Reads ``doc_id`` and ``text`` from ``docs``, and ``item_id``, ``question`` and ``answer`` from
    ``items``. An item with only a question or only an answer is treated as a completion task, with
    its last quarter as the answer. Returns both ids, the best retrieval ``score``,
    ``question_overlap``, ``answer_overlap`` and ``answer_leaked``. Only ``answer_leaked`` confirms
    a leak, since many questions share a prefix; an item too short to have an answer counts as
    leaked when its question matches. Null texts and texts with no words never match, and null ids
    are passed through. Items are deduplicated; duplicate documents are each reported.

    Documents are read and tokenized once and never shuffled. Items are broadcast in shards of about
    ``shard_words`` words; with multiple shards, the tokenized documents are materialized and
    scanned once per shard. IDF weights are computed over all items, so sharding does not affect
    the result.
    """
    hashed_items = materialize(_tokenize_items(items))
    num_items, num_words, num_segments = hashed_items.selectExpr(
        "count(*)", "sum(size(words))", f"sum(ceil(size(words) / {_STRIDE}))"
    ).first()
    if not num_items:
        return docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)
    num_shards = -(-num_words // shard_words)
    sharded_items = derive_columns(
        hashed_items, shard=f"pmod(xxhash64(item_id, words), {num_shards})"
    )
    terms = select_columns(
        sharded_items, "shard", word="explode(array_distinct(words))"
    )
    idf = aggregate_by(
        terms,
        ["word"],
        idf=f"ln(1 + ({num_items} - count(*) + 0.5D) / (count(*) + 0.5D))",
    )
    weights = materialize(join_lookup(terms.distinct(), idf, ["word"], "inner"))

    texts = select_columns(docs, doc_id="bigint(doc_id)", text="string(text)")
    if num_shards > 1:
        texts = materialize(
            texts.mapInArrow(_hash_doc_batches, "doc_id bigint, hashes binary")
        )
    shard_results = []
    for shard in range(num_shards):
        shard_items, shard_weights = (
            df.where(f"shard = {shard}").toArrow() for df in (sharded_items, weights)
        )
        if len(shard_items):
            shard_results.append(
                _scan(
                    texts,
                    (shard_items, shard_weights, num_words / num_segments),
                    thresholds,
                )
            )
    return union_all(shard_results)
