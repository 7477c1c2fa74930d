"""Tests for benchmark decontamination, using exhaustive scoring and injected leaks."""

from collections import Counter

import numpy as np
import pytest

from mortgage_risk.llm import wand
from mortgage_risk.llm.decontamination import find_leaks
from mortgage_risk.llm.queries import decontamination, read_table
from mortgage_risk.llm.wand import BlockMaxIndex
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("dense_one_in", [0, 10**9], ids=["sorted", "dense"])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_index_search_matches_exhaustive_scoring(monkeypatch, threshold, dense_one_in):
    monkeypatch.setattr(wand, "_DENSE_ONE_IN", dense_one_in)
    monkeypatch.setattr(wand, "_BOUNDS_AT_ONCE", 1000)
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 200 for _ in range(101)]
    queries = [
        rng.zipf(1.3, rng.integers(0, 90)) % 201 - 1 for _ in range(150)
    ] + entries
    idf = np.log(2 + np.arange(200.0))

    def bm25(entry, query):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / 15)
        term_freqs = Counter(term for term in entry if term in query)
        return sum(
            idf[term] * n * 2.2 / (n + length_norm) for term, n in term_freqs.items()
        )

    scores = [
        (q, e, float(bm25(entry, set(query)) / bm25(entry, set(entry))))
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    ]
    ragged = [
        (np.concatenate(arrays), np.array(list(map(len, arrays))))
        for arrays in (entries, queries)
    ]
    matches = BlockMaxIndex(*ragged[0], idf, 15, threshold).search(*ragged[1])
    assert_rows_equal(matches, [row for row in scores if row[2] >= threshold - 1e-9])


@pytest.mark.parametrize("shard_words", [1_000_000, 300], ids=["one shard", "several"])
def test_finds_injected_leaks_without_false_positives(spark, shard_words):
    question = "Où " + generate_text(1, 23)
    answer = generate_text(2, 6)
    long_text = generate_text(3, 400)
    items = [(1, question, answer)] * 2 + [
        (2, long_text, None),
        (None, None, generate_text(4, 20)),
        (3, "very short", None),
        (4, None, None),
        *((seed, generate_text(seed, 20), "yes") for seed in range(10, 30)),
    ]
    reworded = question.split()
    reworded[10] = "changed"
    injected_rows = [
        (101, f"{generate_text(40, 70_000)} {question} {answer}"),
        (
            102,
            f"{generate_text(41, 40)} «{question.upper().replace(' ', ',  ')}»? {generate_text(42, 40)}",
        ),
        (103, " ".join([*reworded, answer])),
        (104, f"{generate_text(43, 31)} {long_text}"),
        (105, " ".join(sorted(f"{question} {answer}".split()))),
        (106, f"very short {answer} {' '.join(question.split()[:6])}"),
        *[(None, generate_text(4, 20))] * 2,
    ]
    docs = add_conflicting_columns(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), *injected_rows]), "item_id", "score"
    )
    benchmark = add_conflicting_columns(
        table(spark, items, ITEMS_SCHEMA), "words", "shard"
    )
    assert_rows_equal(
        find_leaks(docs, benchmark, shard_words=shard_words).drop("score"),
        [
            (101, 1, 1.0, 1.0, True),
            (102, 1, 1.0, 0.0, False),
            (103, 1, 23 / 24, 1.0, True),
            (104, 2, 1.0, 1.0, True),
            (106, 3, 1.0, None, True),
            *[(None, None, 1.0, 1.0, True)] * 2,
        ],
    )


def test_flags_short_and_unspaced_items_but_not_shared_prefix(spark, tmp_path):
    # Synthetic benchmark items.
    prefix = "Which of the following statements is true about"
    items = [
        "Capital of Australia? Canberra",
        "澳大利亚的首都是哪里？堪培拉",
        f"{prefix} mitosis? It yields two identical cells",
    ]
    docs = [
        "capital of Australia: Canberra.",
        "Canberra was not always the capital of Australia",
        "他问我澳大利亚的首都是哪里堪培拉是我的回答",
        f"{prefix} dogs and their food",
    ]
    table(spark, enumerate(docs)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = table(spark, enumerate(items), "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_rows_equal(
        [row[:4] for row in decontamination(spark, str(tmp_path)).collect()],
        [
            (0, True, [0], []),
            (1, False, [], []),
            (2, True, [1], []),
            (3, False, [], [2]),
        ],
    )


def test_reads_documents_once_with_multiple_shards(spark):
    read_count = spark.sparkContext.accumulator(0)
    texts = [generate_text(seed, 20) for seed in range(12)]

    def count_read(row):
        read_count.add(1)
        return row

    docs = (
        spark.sparkContext.parallelize(enumerate(texts), 2)
        .map(count_read)
        .toDF(DOCS_SCHEMA)
    )
    items = table(
        spark,
        [(item_id, text, None) for item_id, text in enumerate(texts)],
        ITEMS_SCHEMA,
    )
    leaks = find_leaks(docs, items, shard_words=80).select("doc_id", "item_id")
    assert_rows_equal(leaks, [(i, i) for i in range(len(texts))])
    assert read_count.value == len(texts)


def test_empty_documents_or_benchmark(spark):
    docs = table(spark, [(1, generate_text(0, 9))])
    items = table(spark, [(1, generate_text(0, 9), None)], ITEMS_SCHEMA)
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    item_texts = {item.item_id: " ".join(item.text.lower().split()) for item in items}
    expected = []
    for doc in docs:
        text = " ".join(doc.text.lower().split())
        matched_ids = sorted(
            item_id for item_id, item_text in item_texts.items() if item_text in text
        )
        expected.append((doc.doc_id, bool(matched_ids), matched_ids))
    assert any(row[1] for row in expected)
    assert_rows_equal(
        [row[:3] for row in decontamination(spark, sample_dir).collect()], expected
    )
