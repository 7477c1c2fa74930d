"""Test the ball tree and product quantization job against brute-force nearest-centroid search."""

import hashlib
import math

import numpy as np
import pytest

from mortgage_risk.llm import queries
from mortgage_risk.llm.anchors import BallTree
from mortgage_risk.llm.vector_codes import ProductQuantizer
from tests.compare import assert_rows_equal
from tests.llm.corpus import table, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_reference_codes(rows, n_subvectors=16, n_centroids=64, n_iterations=2):
    """Return the codebooks and an (id, label, code, error) tuple for each valid row."""
    rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    quantized = np.array([[math.floor(256 * x) for x in row[1]] for row in rows])
    codebooks, codes, errors = [], [], 0
    for points in np.split(quantized, n_subvectors, axis=1):
        codebook = points[:n_centroids].copy()
        for _ in range(n_iterations):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codebooks.append(codebook)
        codes.append(squared_distances(points, codebook).argmin(axis=1).tolist())
        errors += squared_distances(points, codebook).min(axis=1)
    encoded_rows = zip(rows, zip(*codes), errors.tolist())
    return np.array(codebooks), [
        (row[0], row[2], bytes(code), error) for row, code, error in encoded_rows
    ]


def generate_point_sets():
    rng = np.random.default_rng(0)
    yield "one", np.array([[3, -4]])
    yield "copies", np.tile([[1, 1, 1]], (500, 1))
    yield "ties", rng.integers(-3, 4, (3000, 3))
    yield "line", np.arange(-700, 700)[:, None]
    yield "normal", (rng.normal(size=(5000, 4)) * 30).astype(int)
    yield "heavy tails", (rng.standard_cauchy((3000, 2)) * 50).clip(-1e8, 1e8).astype(
        int
    )
    yield "far out", rng.integers(-5, 6, (2000, 4)) + 180_000_000
    yield "wide", rng.integers(-100, 100, (800, 48))


@pytest.mark.parametrize("leaf_points", [1, 16])
@pytest.mark.parametrize(
    "points", dict(generate_point_sets()).values(), ids=dict(generate_point_sets())
)
def test_ball_tree_matches_brute_force(points, leaf_points):
    original_tree, point_indices = BallTree.build(points, leaf_points)
    tree = BallTree.from_bytes(original_tree.to_bytes())
    centroids = points[np.random.default_rng(1).integers(len(points), size=40)]
    nearest = squared_distances(points, centroids).argmin(axis=1)
    assert (tree.nearest(centroids)[point_indices] == nearest).all()
    counts, sums = tree.totals(centroids)
    assert counts.tolist() == np.bincount(nearest, minlength=40).tolist()
    assert sums.tolist() == [
        points[nearest == cluster].sum(axis=0).tolist() for cluster in range(40)
    ]


def test_each_ball_bounds_its_points_and_caches_their_count_and_sum():
    points = np.random.default_rng(2).integers(-40, 40, (2000, 2))
    tree, point_indices = BallTree.build(points)

    def check_subtree(ball):
        if tree.children[ball, 0]:
            ball_points = np.vstack(
                [check_subtree(child) for child in tree.children[ball]]
            )
        else:
            ball_points = points[tree.leaves[point_indices] == ball]
            assert 0 < len(np.unique(ball_points, axis=0)) <= 16
        assert (tree.counts[ball], *tree.sums[ball]) == (
            len(ball_points),
            *ball_points.sum(axis=0),
        )
        assert (
            np.linalg.norm(ball_points - ball_points.mean(axis=0), axis=1).max()
            <= tree.radii[ball] + 1e-9
        )
        return ball_points

    assert len(check_subtree(0)) == len(points)


def test_well_separated_clusters_are_assigned_as_whole_balls():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-5000, 5000, (20, 4))
    tree, _ = BallTree.build(
        centroids.repeat(500, axis=0) + rng.integers(-20, 20, (10_000, 4))
    )
    ownership = tree.ownership(centroids)
    assert len(ownership.points) == 0 and len(ownership.balls) < 40


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = (rng.integers(-6, 7, (400, 16)) / 64 - 0.001).tolist()
    valid_rows = [
        (n - 5, vectors[n if n % 3 else 0], (None, 1, 2)[n % 7 % 3]) for n in range(400)
    ]
    invalid_vectors = [
        [invalid_value, *vectors[0][1:]]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *valid_rows,
        valid_rows[8],
        *((-99, vector, 1) for vector in (None, *invalid_vectors)),
    ][::-1]


@pytest.mark.parametrize("block_components", [1 << 21, 1000], ids=["one block", "many"])
def test_codes_are_independent_of_block_size(spark, rows, block_components):
    vectors_df = add_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "code", "error", "part", "tree"
    )
    quantizer = ProductQuantizer.train(
        vectors_df, 4, 20, 3, block_components=block_components
    )
    codebooks, encoded_rows = compute_reference_codes(rows, 4, 20, 3)
    assert quantizer.codebooks.tolist() == codebooks.tolist()
    assert_rows_equal(quantizer.encode(vectors_df, "label"), encoded_rows)


@pytest.mark.parametrize("source", ["sample", "odd", "few"])
def test_job_matches_reference(spark, sample_dir, tmp_path, rows, source):
    data_dir = sample_dir if source == "sample" else str(tmp_path)
    if source != "sample":
        input_rows = rows[:12] if source == "few" else rows
        table(spark, input_rows, VECTORS_SCHEMA).write.parquet(
            f"{data_dir}/embeddings.parquet"
        )
    codebooks, encoded_rows = compute_reference_codes(
        queries.read_table(spark, data_dir, "embeddings").collect()
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    expected = [
        (
            vec_id,
            code.hex(),
            error,
            sum(row[3] for row in encoded_rows if row[1] == label),
            digest,
        )
        for vec_id, label, code, error in encoded_rows
    ]
    assert_rows_equal(queries.vector_codes(spark, data_dir), expected)


@pytest.mark.parametrize("size", [0, 100])
def test_save_load_round_trip_preserves_codes(spark, rows, tmp_path, size):
    vectors_df = table(spark, rows[:size], VECTORS_SCHEMA)
    path = str(tmp_path / "coder")
    quantizer = ProductQuantizer.train(
        vectors_df, parts=4, entries=5, rounds=1, scale=100
    )
    quantizer.save(spark, path)
    loaded = ProductQuantizer.load(spark, path)
    assert (loaded.fingerprint(), loaded.grid) == (
        quantizer.fingerprint(),
        quantizer.grid,
    )
    assert_rows_equal(loaded.encode(vectors_df), quantizer.encode(vectors_df).collect())


def test_round_trip_pads_short_vectors_and_clips_extreme_values(spark):
    rows = [
        (1, [0.5, -0.25, 0.125], 0),
        (None, [1.0], 0),
        (3, [], 0),
        (4, [1e300, -1e300], 0),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    quantizer = ProductQuantizer.train(vectors_df, parts=2)
    encoded_df = quantizer.encode(vectors_df)
    assert {row.error for row in encoded_df.collect()} == {0}
    decoded = quantizer.decode(encoded_df).collect()
    reconstructed = {
        vec_id: [x - 1 / 512 for x in vector] for vec_id, vector in decoded
    }
    clip_limit = reconstructed[4][0]
    assert clip_limit > 1e6
    assert reconstructed == {
        1: [0.5, -0.25, 0.125, 0],
        None: [1, 0, 0, 0],
        3: [0, 0, 0, 0],
        4: [clip_limit, -clip_limit, 0, 0],
    }
    with pytest.raises(Exception, match="up to 4 components"):
        quantizer.encode(table(spark, [(1, [0.0] * 5, 0)], VECTORS_SCHEMA)).collect()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "unusable"])
def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    table(spark, rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []
