"""Approximate nearest neighbour search with an inverted multi-index.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector is
quantised with its own codebook, and each pair of centroids defines a cell. A query probes cells in
order of summed distance until it has enough candidates, which are then reranked by exact distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from mortgage_risk.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    first_row_per_key,
    top_n_per_key,
    union_all,
)
from mortgage_risk.sources.scratch import materialize

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_INDEX_METADATA_SCHEMA = (
    "codebooks array<array<array<double>>>, starts array<bigint>, share double"
)
_ENTRIES_PER_CELL = 32
_KMEANS_ITERATIONS = 12
_CALIBRATION_QUERIES = 400
# Number of vectors whose distances to a whole shard or codebook are held in memory at once.
_BATCH_ROWS = 256

Codebooks = tuple[np.ndarray, np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping null ids and null, zero or non-finite vectors."""
    is_finite_expr = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite_expr} AND exists(embedding, x -> x <> 0)"
    )
    return select_columns(valid_df, "embedding", vec_id="bigint(vec_id)")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product.

    This is fast, but has a rounding error of about 1e-15 times the squared norms.
    """
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first distinct points."""
    _, first_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(first_indices)[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / counts.clip(1), centroids)
    return centroids


def _assign_cells(vectors: np.ndarray, codebooks: Codebooks) -> np.ndarray:
    first_codes, second_codes = map(
        _nearest_centroids, np.array_split(vectors, 2, axis=1), codebooks
    )
    return first_codes * len(codebooks[1]) + second_codes


def _subspace_distances(vector: np.ndarray, codebooks: Codebooks) -> list[np.ndarray]:
    subvectors = np.array_split(vector, 2)
    return [
        np.square(codebook - subvector).sum(axis=1)
        for subvector, codebook in zip(subvectors, codebooks)
    ]


def cells_by_distance(row_dists: np.ndarray, col_dists: np.ndarray) -> Iterator[int]:
    """Yield cell ids from nearest to farthest, using the multi-sequence algorithm.

    Cell ``i * len(col_dists) + j`` has distance ``row_dists[i] + col_dists[j]``.
    """
    row_order, col_order = (
        np.argsort(dists, kind="stable").tolist() for dists in (row_dists, col_dists)
    )
    sorted_row_dists = row_dists[row_order].tolist()
    sorted_col_dists = col_dists[col_order].tolist()
    heap = [(sorted_row_dists[0] + sorted_col_dists[0], 0, 0)]
    while heap:
        _, i, j = heappop(heap)
        yield row_order[i] * len(col_order) + col_order[j]
        if j + 1 < len(col_order):
            heappush(heap, (sorted_row_dists[i] + sorted_col_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_order):
            heappush(heap, (sorted_row_dists[i + 1] + sorted_col_dists[0], i + 1, 0))


def _neighbour_cells(
    entries_df: DataFrame, calibration_queries: pa.Table, k: int
) -> pa.Table:
    """Find the ``cell`` of each calibration query's ``k`` exact neighbours in one full scan.

    The ``trial`` column holds the query's index in ``calibration_queries``.
    """
    query_ids = calibration_queries["vec_id"].to_numpy()
    queries = _to_matrix(calibration_queries["embedding"])

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_dists = np.full((len(queries), k), np.inf)
        top_cells = np.zeros((len(queries), k), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch[start : start + _BATCH_ROWS]
                distances = _squared_distances(queries, _to_matrix(chunk["embedding"]))
                distances[query_ids[:, None] == chunk["vec_id"].to_numpy()] = np.inf
                chunk_cells = np.broadcast_to(chunk["cell"].to_numpy(), distances.shape)
                candidates = np.hstack([top_dists, distances]), np.hstack(
                    [top_cells, chunk_cells]
                )
                top_indices = np.argpartition(candidates[0], k - 1)[:, :k]
                top_dists, top_cells = (
                    np.take_along_axis(values, top_indices, 1) for values in candidates
                )
        valid = np.nonzero(top_dists < np.inf)
        yield pa.record_batch(
            {"trial": valid[0], "cell": top_cells[valid], "distance": top_dists[valid]}
        )

    candidates_df = entries_df.mapInArrow(
        find_partition_top_k, "trial bigint, cell bigint, distance double"
    )
    return top_n_per_key(
        candidates_df, ["trial"], "distance, cell", k, "rank"
    ).toArrow()


def _calibrate_probe_fraction(
    entries_df: DataFrame,
    calibration_queries: pa.Table,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
) -> float:
    """Return the fraction of entries the calibration queries must scan to reach ``recall``.

    This is measured on the full index, because a larger index has closer neighbours and needs a
    smaller fraction.
    """
    neighbours = _neighbour_cells(entries_df, calibration_queries, k)
    scan_counts = []
    query_indices = neighbours["trial"].to_numpy()
    cells = neighbours["cell"].to_numpy()
    for i, query in enumerate(_to_matrix(calibration_queries["embedding"])):
        distances = np.add.outer(*_subspace_distances(query, codebooks)).ravel()
        scan_counts += [
            cell_sizes[distances <= distances[cell]].sum()
            for cell in cells[query_indices == i]
        ]
    return float(np.quantile(scan_counts or [1], recall) / cell_sizes.sum())


def _select_probe_cells(
    vector: np.ndarray,
    codebooks: Codebooks,
    cell_offsets: Sequence[int],
    budget: int,
    shard_rows: int,
) -> dict[int, list[int]]:
    """Return the cells a query must probe to scan ``budget`` entries, grouped by shard."""
    cells_by_shard = defaultdict(list)
    for cell in cells_by_distance(*_subspace_distances(vector, codebooks)):
        start = cell_offsets[cell]
        stop = cell_offsets[cell + 1]
        if stop > start:
            for shard in range(start // shard_rows, (stop - 1) // shard_rows + 1):
                cells_by_shard[shard].append(cell)
            if (budget := budget - (stop - start)) <= 0:
                break
    return cells_by_shard


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries from its probed cells within one shard."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["embedding"])
        max_squared_norm = np.square(vectors).sum(axis=1).max()
        for batch in filter(len, probes.to_batches(_BATCH_ROWS)):
            queries = _to_matrix(batch["embedding"])
            approx_dists = _probed_distances(queries, batch["cells"], vectors, cells)
            for query_id, query, dists in zip(
                batch["vec_id"].to_numpy(), queries, approx_dists
            ):
                candidates = np.flatnonzero((dists < np.inf) & (ids != query_id))
                if len(candidates) > k:
                    tolerance = 1e-12 * (max_squared_norm + query @ query)
                    candidates = candidates[
                        dists[candidates]
                        <= np.partition(dists[candidates], k - 1)[k - 1] + tolerance
                    ]
                exact_dists = np.sqrt(
                    np.square(vectors[candidates] - query).sum(axis=1)
                )
                top_k = np.lexsort((ids[candidates], exact_dists))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        exact_dists[top_k],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _probed_distances(
    queries: np.ndarray,
    cells_per_query: pa.ListArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute squared distances from queries to entries, with infinity for unprobed cells."""
    distances = np.full((len(queries), len(vectors)), np.inf)
    probed_cells = cells_per_query.flatten().to_numpy()
    order = np.argsort(probed_cells)
    query_indices = parent_indices(cells_per_query.value_lengths().to_numpy())[order]
    probed_cells = probed_cells[order]
    for start, stop in pairwise(run_offsets(probed_cells)):
        cell_slice = slice(
            *np.searchsorted(cells, [probed_cells[start], probed_cells[start] + 1])
        )
        rows = query_indices[start:stop]
        distances[rows, cell_slice] = _squared_distances(
            queries[rows], vectors[cell_slice]
        )
    return distances


def _rank_top_k(neighbours_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_n_per_key(neighbours_df, ["query_id"], "score, vec_id", k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: a table of vectors and cell ids on shared storage, plus cell offsets."""

    entries: DataFrame
    codebooks: Codebooks
    starts: np.ndarray
    share: float

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_rows: int = 20_000,
        k: int = 10,
        recall: float = 0.97,
        max_centroids: int = 512,
    ) -> MultiIndex:
        """Index the valid vectors of the most common dimension, deduplicated by id.

        See ``filter_valid_vectors`` for which vectors are valid. The codebooks are fitted on a
        deterministic sample of at most ``sample_rows`` vectors. A brute-force search for up to 400
        of those against all entries calibrates how many entries a query must scan to reach
        ``recall`` on its ``k`` nearest neighbours: few for clustered data, most for unstructured.

        Codebook size grows with the vector count up to ``max_centroids``, whose square bounds the
        size of the broadcast cell table. Beyond that (8 million vectors by default), the number of
        entries per cell grows instead.
        """
        vectors_df = filter_valid_vectors(df)
        dim_counts_df = aggregate_by(
            vectors_df, ["size(embedding) AS length"], rows="count(*)"
        )
        dim, count = dim_counts_df.orderBy(F.desc("rows"), "length").first() or (0, 0)
        if not count:
            return cls(vectors_df, (np.empty((0, 0)),) * 2, np.zeros(1, np.int64), 1.0)
        vectors_df = first_row_per_key(
            vectors_df.filter(f"size(embedding) = {dim}"), ["vec_id"], "embedding"
        )
        vectors_df = materialize(vectors_df)
        count = vectors_df.count()
        sampled_df = vectors_df.filter(
            f"pmod(xxhash64(vec_id), {count}) < {2 * sample_rows + 64}"
        )
        sample = sampled_df.orderBy(F.hash("vec_id")).limit(sample_rows).toArrow()
        subspaces = np.array_split(_to_matrix(sample["embedding"]), 2, axis=1)
        n_centroids = min(math.isqrt(count // _ENTRIES_PER_CELL) + 1, max_centroids)
        codebooks = tuple(_fit_kmeans(subspace, n_centroids) for subspace in subspaces)

        def assign_cell(embedding: pa.Array) -> pa.Array:
            return pa.array(_assign_cells(_to_matrix(embedding), codebooks))

        entries_df = materialize(
            vectors_df.withColumn(
                "cell", F.arrow_udf(assign_cell, "bigint")("embedding")
            )
        )
        cell_counts = entries_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        share = _calibrate_probe_fraction(
            entries_df, sample[:_CALIBRATION_QUERIES], codebooks, cell_sizes, k, recall
        )
        return cls(entries_df, codebooks, lengths_to_offsets(cell_sizes), share)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MultiIndex:
        """Load an index written by ``save``."""
        codebooks, cell_offsets, share = spark.read.parquet(f"{path}/layout").first()
        entries_df = spark.read.parquet(f"{path}/entries")
        return cls(
            entries_df, tuple(map(np.array, codebooks)), np.array(cell_offsets), share
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Metadata is written last, so partial writes won't load."""
        self.entries.write.parquet(f"{path}/entries")
        metadata = (
            [codebook.tolist() for codebook in self.codebooks],
            self.starts.tolist(),
            self.share,
        )
        self.entries.sparkSession.createDataFrame(
            [metadata], _INDEX_METADATA_SCHEMA
        ).write.parquet(f"{path}/layout")

    def _sharded(self, shard_rows: int) -> DataFrame:
        """Assign entries to shards by cell offset, so that a skewed cell spans several shards."""
        cell_ranges = {"start": self.starts[:-1], "size": np.diff(self.starts)}
        cell_table = pa.table({"cell": np.arange(len(self.starts) - 1), **cell_ranges})
        joined_df = self.entries.join(
            F.broadcast(self.entries.sparkSession.createDataFrame(cell_table)), "cell"
        )
        shard_expr = f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_rows}"
        return select_columns(
            joined_df, "cell", "vec_id", "embedding", shard=shard_expr
        )

    def _probes(self, queries_df: DataFrame, budget: int, shard_rows: int) -> DataFrame:
        """Return one row per query and probed ``shard``, with the ``cells`` to probe there."""
        index_broadcast = queries_df.sparkSession.sparkContext.broadcast(
            (self.codebooks, self.starts.tolist())
        )

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BATCH_ROWS):
                    chunk = batch[start : start + _BATCH_ROWS]
                    plans = [
                        _select_probe_cells(
                            vector, *index_broadcast.value, budget, shard_rows
                        )
                        for vector in _to_matrix(chunk["embedding"])
                    ]
                    shards, cells = zip(
                        *(probe for plan in plans for probe in plan.items())
                    )
                    rows = chunk.take(
                        parent_indices(np.array([len(plan) for plan in plans]))
                    )
                    rows = rows.append_column("shard", pa.array(shards, pa.int64()))
                    yield rows.append_column(
                        "cells", pa.array(cells, pa.list_(pa.int32()))
                    )

        typed_df = select_columns(
            queries_df, "vec_id", embedding="CAST(embedding AS array<double>)"
        )
        schema = (
            "vec_id bigint, embedding array<double>, shard bigint, cells array<int>"
        )
        return typed_df.mapInArrow(generate_probes, schema)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        share: float | None = None,
        shard_rows: int = 16_384,
        batch_queries: int = 8_192,
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours, excluding its own id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean
        distance in double precision; ties are broken by the smaller id. Invalid queries and those
        of a different dimension produce no rows, and queries are deduplicated by id. ``share``
        overrides the fraction of the index scanned per query; 1 makes the search exact. Each task
        compares one shard of about ``shard_rows`` entries with about ``batch_queries`` of the
        queries that probe it.
        """
        if not self.starts[-1]:
            return _rank_top_k(
                queries_df.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
            )
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        queries_df = filter_valid_vectors(queries_df).filter(f"size(embedding) = {dim}")
        budget = max(math.ceil((share or self.share) * self.starts[-1]), k + 1)
        probes_df = self._probes(
            first_row_per_key(queries_df, ["vec_id"], "embedding"), budget, shard_rows
        )
        probes_df = materialize(probes_df)
        batch_counts_df = aggregate_by(
            probes_df, ["shard"], batches=f"ceil(count(*) / {batch_queries})"
        )

        def group_by_shard_batch(df: DataFrame, batch_expr: str) -> GroupedData:
            joined_df = join_lookup(df, batch_counts_df, ["shard"], "inner")
            return (
                derive_columns(joined_df, batch=batch_expr)
                .drop("batches")
                .groupBy("shard", "batch")
            )

        def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(probes, entries, k)

        cogrouped = group_by_shard_batch(
            probes_df, "pmod(xxhash64(vec_id), batches)"
        ).cogroup(
            group_by_shard_batch(
                self._sharded(shard_rows), "explode(sequence(0, batches - 1))"
            )
        )
        return _rank_top_k(cogrouped.applyInArrow(rerank, _NEIGHBOUR_SCHEMA), k)


def search_by_dimension(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 10
) -> DataFrame:
    """Run ``MultiIndex.search`` with a separate index for each query dimension.

    Distance is undefined between vectors of different dimensions, so they are never compared.
    """
    dims = (
        filter_valid_vectors(queries_df)
        .selectExpr("size(embedding)")
        .distinct()
        .collect()
    )
    return union_all(
        MultiIndex.build(vectors_df.filter(f"size(embedding) = {dim}"), k=k).search(
            queries_df, k
        )
        for (dim,) in dims or [(0,)]
    )


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the results, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(*join_keys).join(
        select_columns(results_df, *join_keys, hit="1"), join_keys, "left"
    )
    return hits_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]
