"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mortgage_risk.llm.arrays import (
    to_list_array,
    chunk_bounds,
    in_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from mortgage_risk.operators.relational import select_columns

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CACHE_BYTES = 64 << 20
# Each chunk requires a full scan of the word cache, so use larger chunks than usual.
_CHUNK_BYTES = 4 << 20
# Limit the text per tokenizer call because the returned encoding objects are large.
_ENCODE_CALL_BYTES = 64 << 10
_SPACE, _PUNCTUATION = " \t\n\r", ".,;:!?"


def _splits_at_words(definition: str) -> bool:
    """Return whether tokens are guaranteed not to cross the boundaries found by ``_word_starts``."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    delimiters = set(_SPACE + _PUNCTUATION)
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or delimiters.intersection(token["content"])
            for token in config.get("added_tokens", ())
        )
    )


def _word_starts(text: np.ndarray) -> np.ndarray:
    """Flag UTF-8 bytes that are whitespace after a visible character or punctuation after a letter."""
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(_SPACE.encode())], class_lookup[list(_PUNCTUATION.encode())] = (
        1,
        2,
    )
    byte_class = class_lookup[text]
    padded = np.concatenate([np.zeros(2, np.uint8), text])
    prev_byte, lead_byte = padded[1:-1], padded[:-2]
    # No character from U+00C0 to U+07FF is whitespace.
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    follows_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    return ((byte_class == 1) & follows_visible) | ((byte_class == 2) & follows_letter)


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token IDs per word.

    If tokens may cross word boundaries, each text is treated as a single word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(definition)
        self._memo = self._tokenize(pa.array([], pa.string()))

    def _tokenize(self, words: pa.Array) -> pa.Table:
        texts = [
            word.decode(errors="replace")
            for word in words.cast(pa.binary()).to_pylist()
        ]
        token_ids = []
        for start, stop in chunk_bounds(words, _ENCODE_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:stop], add_special_tokens=False
            )
            token_ids += [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))
        flat_ids = np.fromiter(chain.from_iterable(token_ids), np.uint32)
        return pa.table({"word": words, "ids": to_list_array(offsets, flat_ids)})

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for the given distinct words, tokenizing only cache misses."""
        cache_hits = self._memo.filter(pc.is_in(self._memo["word"], words))
        new_entries = self._tokenize(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        if self._memo.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._memo = pa.concat_tables([self._memo, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        texts = texts.fill_null("")
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        text_bytes = b"".join(texts.cast(pa.binary()).to_pylist())
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self._by_word:
            is_boundary[:-1] = _word_starts(np.frombuffer(text_bytes, np.uint8))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)
        )
        dict_encoded = words.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return token_ids.flatten().to_numpy(), token_offsets


def _tokenize_batch(
    docs: pa.RecordBatch, encoder: CachingEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    stops = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(stops, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32). Only a document's first piece may be shorter than
    ``capacity``. Null or empty text yields just ``end_id``; null document IDs and duplicate rows
    are passed through. The tokenizer's JSON file is read on the driver and broadcast.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for chunk in in_chunks(batches, size=_CHUNK_BYTES):
            yield _tokenize_batch(chunk, worker_state["encoder"], capacity, end_id)

    return select_columns(
        docs, doc_id="bigint(doc_id)", text="string(text)"
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)
