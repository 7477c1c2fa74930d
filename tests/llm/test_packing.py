"""Tests for tokenization and packing against the reference tokenizer and sequential best fit."""

import os
import random
import struct
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mortgage_risk.llm.packing import build_sequences, pack_best_fit
from mortgage_risk.llm.tokenization import CachingEncoder, tokenize_into_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

PIECES_SCHEMA = "name bigint, length bigint"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 .,!?'1é×中\U0001f600",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is packed without gaps or overlaps."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    check_token_ids()


def test_packed_sequences_preserve_all_document_tokens(spark):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, generate_text(0, 5000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    docs = add_conflicting_columns(table(spark, rows), "piece", "length")
    pieces = tokenize_into_pieces(docs, str(tokenizer_file()), capacity=64)
    packed = pack_best_fit(pieces.drop("ids"), capacity=64)
    placements = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed, pieces).collect()
    }
    assert count_sequences(placements, 64) == len(sequences)

    expected = []
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, a, ids[a:b])
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]

    def unpack_token_ids(row):
        return struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )

    assert_rows_equal(
        [(*row[:3], unpack_token_ids(row)) for row in placements], expected
    )


def test_sequence_count_is_close_to_sequential_best_fit(spark):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(4000)] + [
        1
    ] * 2000
    rows = pack_best_fit(table(spark, enumerate(lengths), PIECES_SCHEMA)).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 2048) <= 1.002 * best_fit_decreasing(lengths, 2048)


def test_assigns_pieces_by_best_fit_and_breaks_ties_by_rank(spark):
    lengths = [6, 7, 8, 3, 3, 2, None, 0, 11]
    pieces = add_conflicting_columns(
        table(spark, enumerate(lengths), PIECES_SCHEMA), "kind", "size", "offset"
    )
    packed = pack_best_fit(pieces, capacity=10).select(
        "name", "sequence_id", "offset", "size"
    )
    placements = [(2, 0), (1, 0), (0, 0), (1, 7), (2, 6), (0, 8), *[(None, None)] * 3]
    assert_rows_equal(
        packed,
        [(name, *placement, "extra") for name, placement in enumerate(placements)],
    )


def test_empty_input(spark):
    assert (
        pack_best_fit(
            tokenize_into_pieces(table(spark, []), str(tokenizer_file()))
        ).collect()
        == []
    )


def test_preserves_non_orderable_columns(spark):
    rows = [(3, {"a": 1}), (3, {"b": 2}), (1, None)]
    placements = pack_best_fit(
        table(spark, rows, "length int, tags map<string, int>"), 4
    ).collect()
    assert sorted(map(repr, rows)) == sorted(repr(row[:2]) for row in placements)
    assert count_sequences(placements, 4) == 2
