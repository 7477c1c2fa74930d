"""Substring deduplication: remove passages that occur more than once in a corpus."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mortgage_risk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from mortgage_risk.llm.exchange import BLOCK_BYTES, DocumentBlocks, KeyBatch
from mortgage_risk.llm.words import SECOND_HASH_BASE, hash_words, span_hashes
from mortgage_risk.operators.relational import derive_columns

_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, stop: bigint>>, text binary
"""
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def _window_keys(texts: pa.Array, window: int) -> KeyBatch:
    """Compute two hashes per window: one for bucketing and one for equality within a bucket.

    Buckets have a fixed size, so the false positive rate stays near 3e-14 per window
    regardless of corpus size.
    """
    words = hash_words(texts)
    starts, windows_per_text = words.windows(window)
    primary_hashes = span_hashes(words.hashes, starts, window)
    return KeyBatch(
        primary_hashes,
        span_hashes(words.hashes, starts, window, SECOND_HASH_BASE),
        windows_per_text,
    )


def _remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the given word spans, preserving the whitespace that follows each remaining word."""
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    for start, stop in spans:
        words[start:stop] = [b""] * (stop - start)
    return b"".join(words).rstrip()


def _deduplicate_block(
    block: pa.Table, keys: KeyBatch, counts: np.ndarray, window: int
) -> pa.Table:
    """Merge overlapping or adjacent duplicate windows into spans and remove them from the text."""
    is_duplicate = counts > 1
    doc_idx = parent_indices(keys.per_text)[is_duplicate]
    window_starts = concat_ranges(0, keys.per_text)[is_duplicate]
    is_boundary = np.ones(len(doc_idx) + 1, bool)
    is_boundary[1:-1] = (np.diff(doc_idx) > 0) | (np.diff(window_starts) > window)
    doc_idx = doc_idx[is_boundary[:-1]]
    starts = window_starts[is_boundary[:-1]]
    stops = window_starts[is_boundary[1:]] + window
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(block)))

    texts = block["text"].cast(pa.binary()).to_pylist()
    word_counts = keys.per_text + window - 1
    for row in np.flatnonzero(keys.per_text == 0):
        word_counts[row] = len((texts[row] or b"").split())
    for row in np.unique(doc_idx):
        doc_slice = slice(offsets[row], offsets[row + 1])
        texts[row] = _remove_spans(texts[row], zip(starts[doc_slice], stops[doc_slice]))
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": word_counts,
            "n_removed": np.bincount(doc_idx, stops - starts, len(block)).astype(
                np.int64
            ),
            "removed": to_list_array(offsets, spans),
            "text": pa.array(texts, pa.binary()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that occurs more than once in the corpus.

    Rabin-Karp hashes of all windows are counted across the corpus, and duplicate windows are merged
    into maximal intervals. All occurrences are removed, including the first and any repeats within
    a single document. Words are split on ASCII whitespace and compared without normalization.

    Reads ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` word intervals (zero-based, ``stop`` exclusive) and the remaining
    ``text``. Null, empty and short texts are unchanged, null IDs are passed through, and duplicate
    rows count as repeats. Each task holds about ``block_bytes`` of text, or a single longer text.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    blocks = DocumentBlocks.of(docs, partial(_window_keys, window=window), block_bytes)
    return derive_columns(
        blocks.counted(partial(_deduplicate_block, window=window), _RESULT_SCHEMA),
        text="string(text)",
    )
