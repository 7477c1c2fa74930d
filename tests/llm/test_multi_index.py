"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from mortgage_risk.llm.multi_index import MultiIndex, cells_by_distance, measure_recall
from mortgage_risk.llm.queries import nearest_neighbours, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import table, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, query_ids, k=10):
    vectors = dict(rows)
    for query_id in query_ids:
        neighbours = sorted(
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(neighbours[:k], 1)
        )


def test_cells_are_unique_and_sorted_by_summed_distance():
    first_distances = np.array([3.0, 0, 3, 1])
    second_distances = np.array([2.0, 0.5, 9])
    cells = list(cells_by_distance(first_distances, second_distances))
    assert sorted(cells) == list(range(12))
    assert (
        np.diff(np.add.outer(first_distances, second_distances).ravel()[cells]) >= 0
    ).all()


def test_full_scan_is_exact_with_ties_skew_and_invalid_rows(spark):
    points = np.random.default_rng(0).integers(1, 6, (300, 5)).astype(float)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    invalid_vectors = [
        [value, 1.0, 1.0, 1.0, 1.0] for value in (None, math.nan, math.inf, -math.inf)
    ]
    edge_case_rows = [
        *enumerate([None, [], [0.0] * 5, [1.0], *invalid_vectors], 1000),
        (None, [1.0] * 5),
        rows[7],
    ]
    vectors = add_conflicting_columns(
        table(spark, rows + edge_case_rows, VECTORS_SCHEMA), "cell", "shard", "score"
    )
    index = MultiIndex.build(vectors, sample_rows=100)
    result = index.search(vectors, share=1, shard_rows=40, batch_queries=100)
    assert_rows_equal(result, brute_force(rows, range(300)))


def test_recall_on_sample_embeddings(spark, data_root):
    vectors = read_table(spark, str(data_root / "sf0.1"), "embeddings")
    rows = [row[:2] for row in vectors.collect()]
    ground_truth = brute_force(rows, [i for i, _ in rows if i % 50 == 0])
    result = MultiIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"))
    assert measure_recall(result, table(spark, ground_truth, result.schema)) >= 0.9


def test_clustered_vectors_reach_target_recall_with_small_scan_fraction(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(0, 1, (80, 8)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (8000, 8)
    )
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors, sample_rows=4000)
    queries = vectors.filter("vec_id % 50 = 0")
    assert index.share < 0.1
    assert measure_recall(index.search(queries), index.search(queries, share=1)) >= 0.9


def test_larger_index_scans_smaller_fraction_with_same_sample_size(spark):
    points = np.random.default_rng(3).uniform(1, 2, (20_000, 4))
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    small_index, large_index = (
        MultiIndex.build(vectors.filter(f"vec_id < {size}"), sample_rows=1000)
        for size in (1000, 20_000)
    )
    assert large_index.share < small_index.share / 5
    queries = vectors.filter("vec_id % 50 = 0")
    assert (
        measure_recall(
            large_index.search(queries), large_index.search(queries, share=1)
        )
        >= 0.9
    )


@pytest.mark.parametrize("size", [0, 200])
def test_save_and_load_preserves_search_results(spark, tmp_path, size):
    points = np.random.default_rng(2).normal(0, 1, (size, 5))
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors)
    index.save(str(tmp_path))
    loaded = MultiIndex.load(spark, str(tmp_path))
    assert_rows_equal(loaded.search(vectors), index.search(vectors).collect())


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_than_k_candidates(spark, size):
    rows = [(i, [float(i * i + 1)]) for i in range(size)]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert_rows_equal(
        MultiIndex.build(vectors).search(vectors), brute_force(rows, range(size))
    )


def test_job_searches_only_vectors_matching_query_dimension(spark, tmp_path):
    rows_2d = [(i, [1.0, i % 7 + 1.0]) for i in (0, 1, 2, 3, 4, 200)]
    rows_3d = [(i, [1.0, 2.0, float(i)]) for i in (5, 100)]
    row_1d = (300, [1.0])
    table(spark, [*rows_2d, *rows_3d, row_1d], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [*brute_force(rows_2d, [0, 200]), *brute_force(rows_3d, [100])]
    assert_rows_equal(nearest_neighbours(spark, str(tmp_path)), expected)
