"""Test substring deduplication against a brute-force count of sliding windows."""

from collections import Counter

from mortgage_risk.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def brute_force(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in sliding_windows(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), [
            w for index, w in enumerate(words) if index not in removed_indices
        ]


def test_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 40, vocabulary=5) for seed in range(60)),
        f"{generate_text(2, 60_000)} {passage}",
        f"{passage}\n{generate_text(3, 20)}",
        passage.upper(),
        "again " * 7,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(4, 30)),
        (900, generate_text(5, 8)),
        (900, generate_text(5, 8)),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "block", "removed", "n_words")
    result = remove_repeated_passages(docs_df, window=6, block_bytes=20_000).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert_rows_equal(actual, brute_force(rows, 6))


def test_merges_windows_into_maximal_intervals_and_preserves_whitespace(spark):
    rows = [
        (1, "keep\tthis\na b c d e f\nand a b c"),
        (2, "d e f"),
        (3, " as  it was "),
        (4, None),
    ]
    result_df = remove_repeated_passages(table(spark, rows), window=3)
    assert {row.doc_id: (row.removed, row.text) for row in result_df.collect()} == {
        1: ([(2, 8), (9, 12)], "keep\tthis\nand"),
        2: ([(0, 3)], ""),
        3: ([], " as  it was "),
        4: ([], None),
    }
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_and_null_text(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
    assert_rows_equal(
        remove_repeated_passages(table(spark, [(1, None)])), [(1, 0, 0, [], None)]
    )
