"""Tests for partitioning documents into blocks and shuffling their keys to buckets and back."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mortgage_risk.llm import exchange
from mortgage_risk.llm.arrays import to_list_array, lengths_to_offsets
from mortgage_risk.llm.exchange import DocumentBlocks, KeyBatch, ShuffleRouter
from mortgage_risk.llm.language_model import BloomLanguageModel
from mortgage_risk.llm.substring_dedup import remove_repeated_passages
from mortgage_risk.llm.words import hash_words
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)

BLOCK_BYTES = 10_000


def make_skewed_row(doc_id):
    """Return a corpus in which a third of the rows are exact duplicates, including the ID."""
    return [(doc_id, generate_text(0, 20))] * 500 + [
        (n, generate_text(n, 20)) for n in range(1, 1001)
    ]


@pytest.mark.parametrize("doc_id", [0, None])
def test_duplicate_rows_do_not_skew_block_sizes(spark, doc_id):
    docs = add_conflicting_columns(
        table(spark, make_skewed_row(doc_id)), "number", "block"
    )
    rows = DocumentBlocks.of(docs, keys_of=None, block_bytes=BLOCK_BYTES).rows
    sizes = (
        rows.selectExpr("block", "length(text) AS size").groupBy("block").sum("size")
    )
    assert max(size for _, size in sizes.collect()) < 1.5 * BLOCK_BYTES


def test_detects_duplicate_rows_across_blocks(spark):
    rows = make_skewed_row(0)
    result = remove_repeated_passages(
        table(spark, rows), window=6, block_bytes=BLOCK_BYTES
    )
    assert_rows_equal(
        result.select("doc_id", "n_removed"), [(n, 0 if n else 20) for n, _ in rows]
    )


def test_shuffle_rows_stay_batched_with_many_buckets():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 500_000, np.uint64)
    requests = ShuffleRouter.to(200_000).requests(
        KeyBatch(hashes, hashes, np.array([len(hashes)])), block=7
    )
    assert len(exchange.flat(requests["keys"])) == len(hashes)
    assert len(hashes) / len(requests) > 1000


@pytest.mark.parametrize(
    ("buckets", "key_type"), [(None, np.int32), (200_000, np.int64)]
)
def test_relayed_shuffle_returns_correct_counts(spark, monkeypatch, buckets, key_type):
    def extract_keys(texts):
        hashed = hash_words(texts)
        return KeyBatch(hashed.hashes, hashed.hashes, hashed.lengths)

    def build_result(block, keys, counts):
        count_lists = to_list_array(lengths_to_offsets(keys.per_text), counts)
        return pa.table({"doc_id": block["doc_id"], "counts": count_lists})

    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(f"the {generate_text(n, 30, 300)}" for n in range(300)),
            ]
        )
    )
    blocks = DocumentBlocks.of(
        table(spark, rows), extract_keys, BLOCK_BYTES // 2, buckets
    )
    assert ShuffleRouter.to(blocks.buckets).region > 1
    word_counts = Counter(word for _, text in rows for word in split_words(text))
    assert_rows_equal(
        blocks.counted(build_result, "doc_id bigint, counts array<bigint>", key_type),
        [
            (doc_id, [word_counts[word] for word in split_words(text)])
            for doc_id, text in rows
        ],
    )


def test_relayed_shuffle_preserves_language_model_and_scores(spark, monkeypatch):
    docs = table(spark, [*make_skewed_row(0), *enumerate(EDGE_CASE_TEXTS, 2000)])
    direct_model = BloomLanguageModel.train(docs, block_bytes=BLOCK_BYTES)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    relayed_model = BloomLanguageModel.train(docs, block_bytes=BLOCK_BYTES)
    assert_rows_equal(relayed_model.shards, direct_model.shards.collect())
    assert_rows_equal(
        relayed_model.score(docs, broadcast_bytes=0), direct_model.score(docs).collect()
    )
