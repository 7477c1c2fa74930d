"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortgage_risk.llm import divide_skip
from mortgage_risk.llm.divide_skip import InvertedIndex, merge_skip
from mortgage_risk.llm.jaccard_join import JaccardJoin
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - 4, 1)) if words else ()
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def brute_force(rows):
    sets = {
        doc_id: shingles(text) for doc_id, text in sorted(rows, key=lambda row: row[0])
    }
    min_id_by_set = {}
    set_ids = {
        i: min_id_by_set.setdefault(shingle_set, i) if shingle_set else i
        for i, shingle_set in sets.items()
    }
    links = [
        (low_id, high_id, len(a & b) / len(a | b))
        for (a, low_id), (b, high_id) in combinations(min_id_by_set.items(), 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    roots = dict(set_ids)
    for low_id, high_id, _ in links:
        new_root, old_root = sorted((roots[low_id], roots[high_id]))
        roots = {i: new_root if root == old_root else root for i, root in roots.items()}
    return [(i, len(sets[i]), roots[i], set_ids[i]) for i, _ in rows], links


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    sliding_words = generate_text(1, 200).split()
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two Words", "two\nwords", "two words more", "É a", "é a"),
        *(
            apply_random_edits(generate_text(3 + seed % 4, 100), seed, seed % 5)
            for seed in range(160)
        ),
        *(" ".join(sliding_words[start : start + 60]) for start in range(0, 140, 5)),
        *(
            f"{generate_text(10, 50)} {generate_text(seed, seed % 12)}"
            for seed in range(20, 60)
        ),
        *[generate_text(11, 40)] * 30,
        *(long_text, apply_random_edits(long_text, 0, 50), long_text[:90_000]),
        # 40 of 50 shingles is exactly the threshold, and 39 is just below it.
        *(
            generate_text(12, 54),
            generate_text(12, 44),
            generate_text(13, 54),
            generate_text(13, 43),
        ),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (999, generate_text(14, 20)),
        (999, generate_text(14, 20)),
    ]


@pytest.mark.parametrize(
    "bounds", [{}, {"slice_shingles": 400}, {"slice_sets": 7}], ids=str
)
def test_matches_brute_force(spark, rows, bounds):
    docs = add_conflicting_columns(
        table(spark, [*rows, (None, "no id")]), "set_id", "cell", "shared"
    )
    join = JaccardJoin(docs, **bounds)
    components, links = brute_force(rows)
    assert_rows_equal(join.components(), components)
    assert_rows_equal(join.links(), links)


def test_duplicate_id_with_different_texts(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    rows = [(1, a), (1, b), (2, f"{a} more"), (3, f"{b} more"), (4, c), (5, c), (5, d)]
    expected = [(1, 96, 1, 1)] * 2 + [(2, 97, 1, 2), (3, 97, 1, 3)]
    expected += [(4, 96, 4, 4), (5, 96, 4, 4), (5, 96, 5, 5)]
    assert_rows_equal(JaccardJoin(table(spark, rows)).components(), expected)


def build_inverted_index(sets):
    sizes = np.array([len(elements) for elements in sets])
    return InvertedIndex(
        np.array([value for elements in sets for value in elements]), sizes, sizes
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 400), max_size=60), min_size=1, max_size=8),
    st.integers(1, 100),
)
def test_search_finds_all_similar_sets(differences, threshold_pct):
    # The many small sets keep the bitmaps narrow, forcing collisions within the large sets.
    sets = [set(range(200)) ^ difference for difference in differences] + [
        {n % 3} for n in range(60)
    ]
    matches = build_inverted_index(sets).search(
        0, np.arange(len(sets)) > 0, threshold_pct
    )
    overlaps = [
        (n, len(elements & sets[0]), len(elements | sets[0]))
        for n, elements in enumerate(sets)
        if n
    ]
    assert list(zip(*matches)) == [
        row[:2] for row in overlaps if 100 * row[1] >= threshold_pct * row[2]
    ]


def test_pages_sharing_only_a_template_are_pruned_before_merge_skip(monkeypatch):
    template, merge_sizes = generate_text(0, 200), []
    texts = [apply_random_edits(template, seed, 6) for seed in range(500)]
    shingle_ids = {}
    sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in sorted(shingles(t))
        ]
        for t in texts
    ]

    def merge_skip_spy(posting_lists, threshold):
        merge_sizes.append(len(set().union(*posting_lists)))
        return merge_skip(posting_lists, threshold)

    monkeypatch.setattr(divide_skip, "merge_skip", merge_skip_spy)
    components, _ = brute_force(list(enumerate(texts)))
    assert build_inverted_index(sets).groups(80).tolist() == [
        row[2] for row in components
    ]
    assert sum(merge_sizes) < len(sets)


def test_empty_input(spark):
    assert JaccardJoin(table(spark, [])).components().collect() == []


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.integers(0, 20)), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(sets, threshold):
    counts = Counter(value for elements in sets for value in elements)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert (
        list(merge_skip([sorted(elements) for elements in sets], threshold)) == expected
    )
