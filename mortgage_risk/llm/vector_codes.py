"""Compress vectors to one byte per subvector by product quantization in exact integer arithmetic.

Each task builds ball trees from its own rows, one per vector block and subspace. The trees are
materialized once and reused in every k-means iteration, which shuffles only one set of codebook
partial sums per task. The vectors are never shuffled, and results do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mortgage_risk.llm.anchors import BallTree, squared_norms
from mortgage_risk.llm.arrays import to_list_array, parent_indices, concat_ranges
from mortgage_risk.operators.relational import select_columns, aggregate_by
from mortgage_risk.sources.scratch import materialize

# Number of vector components per block. Ball trees are built one block at a time.
BLOCK_COMPONENTS = 1 << 21
_IS_FINITE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), FALSE))"
_TOTALS_SCHEMA = "component bigint, count bigint, sum bigint"


def _filter_valid_vectors(vectors: DataFrame, *passthrough_columns: str) -> DataFrame:
    df = select_columns(
        vectors, *passthrough_columns, embedding="CAST(embedding AS ARRAY<DOUBLE>)"
    )
    return df.filter(_IS_FINITE)


def _build_output_schema(
    df: DataFrame, dropped_column: str, added_ddl: str
) -> StructType:
    return StructType([*df.drop(dropped_column).schema, *StructType.fromDDL(added_ddl)])


@dataclass(frozen=True)
class _SubvectorLayout:
    """Splits vectors into ``parts`` subvectors of ``width`` integers and groups them in blocks."""

    parts: int
    width: int
    scale: int
    block_components: int

    def points(self, vectors: pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to an integer array of shape (parts, rows, width)."""
        list_array = vectors.combine_chunks()
        padded_dim = self.parts * self.width
        lengths = list_array.value_lengths().to_numpy()
        if lengths.max(initial=0) > padded_dim:
            raise ValueError(
                f"the codebooks are for vectors of up to {padded_dim} components"
            )
        clip_limit = isqrt(np.iinfo(np.int64).max // padded_dim) // 2 // self.scale
        padded = np.zeros((len(list_array), padded_dim), np.int64)
        components = list_array.flatten().to_numpy().clip(-clip_limit, clip_limit)
        padded[parent_indices(lengths), concat_ranges(0, lengths)] = np.floor(
            components * self.scale
        )
        return np.ascontiguousarray(
            padded.reshape(-1, self.parts, self.width).swapaxes(0, 1)
        )

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Rebatch a task's rows into fixed-size blocks. The last block may be smaller."""
        rows_per_block = max(self.block_components // (self.parts * self.width), 1)
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer) >= rows_per_block:
                yield buffer[:rows_per_block]
                buffer = buffer[rows_per_block:]
        if buffer:
            yield buffer

    def trees(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a serialized ball ``tree`` for each block and subspace (``part``)."""
        for block in self.blocks(batches):
            trees = [
                BallTree.build(subvectors)[0].to_bytes()
                for subvectors in self.points(block["embedding"])
            ]
            yield pa.record_batch({"part": np.arange(self.parts), "tree": trees})


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes and decodes vectors with ``codebooks`` of shape (parts, entries, width).

    A component ``x`` is converted to the integer ``floor(scale * x)``. Rows whose ``embedding`` is
    null, or contains a null or non-finite component, are dropped. Vectors are zero-padded to the
    longest training vector, then to a multiple of ``parts``. Components large enough to overflow a
    64-bit squared error are clipped: beyond 740,000 with the defaults and 64 components. Duplicate
    rows are counted and encoded individually.
    """

    codebooks: np.ndarray
    grid: _SubvectorLayout

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        parts: int = 16,
        entries: int = 64,
        rounds: int = 2,
        scale: int = 256,
        block_components: int = BLOCK_COMPONENTS,
    ) -> ProductQuantizer:
        """Run k-means in each subspace over all vectors. Reads ``vec_id`` and ``embedding``.

        Centroids are initialized from the vectors with the smallest ids, or from all vectors if
        there are fewer than ``entries``. Null ids sort last and ties are broken by embedding. Each
        iteration updates every centroid to the mean of its assigned subvectors, rounded down. The
        centroid of an empty cluster is left unchanged.
        """
        if not 0 < entries <= 256:
            raise ValueError("a codebook holds from 1 to 256 entries")
        valid_df = _filter_valid_vectors(vectors, "vec_id")
        max_dim = valid_df.selectExpr("max(size(embedding))").first()[0] or 1
        layout = _SubvectorLayout(parts, -(-max_dim // parts), scale, block_components)
        seeds = valid_df.orderBy(
            valid_df["vec_id"].asc_nulls_last(), "embedding"
        ).limit(entries)
        quantizer = cls(layout.points(seeds.toArrow()["embedding"]), layout)
        if rounds and quantizer.codebooks.size:
            trees = valid_df.select("embedding").mapInArrow(
                layout.trees, "part bigint, tree binary"
            )
            trees = materialize(trees)
            for _ in range(rounds):
                quantizer = quantizer._refined(trees)
        return quantizer

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductQuantizer:
        """Load a quantizer written by ``save``."""
        record = spark.read.parquet(path).first().asDict()
        components = np.array(record.pop("components"), np.int64)
        layout = _SubvectorLayout(**record)
        return cls(components.reshape(layout.parts, -1, layout.width), layout)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the quantizer to a new Parquet table so other applications can encode or decode."""
        layout_columns = {name: [value] for name, value in asdict(self.grid).items()}
        components = pa.array([self.codebooks.ravel()], pa.list_(pa.int64()))
        spark.createDataFrame(
            pa.table({**layout_columns, "components": components})
        ).write.parquet(path)

    def _refined(self, trees: DataFrame) -> ProductQuantizer:
        codebooks_bc = trees.sparkSession.sparkContext.broadcast(self.codebooks)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros_like(codebooks_bc.value)
            sums = np.zeros_like(codebooks_bc.value)
            for batch in batches:
                for part, tree in zip(batch["part"].to_pylist(), batch["tree"]):
                    tree_counts, tree_sums = BallTree.from_bytes(tree.as_py()).totals(
                        codebooks_bc.value[part]
                    )
                    counts[part] += tree_counts[:, None]
                    sums[part] += tree_sums
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "component": nonzero,
                    "count": counts.flat[nonzero],
                    "sum": sums.flat[nonzero],
                }
            )

        aggregations = {
            "count": "sum(count)",
            "sum": "sum(CAST(sum AS DECIMAL(28, 0)))",
        }
        totals = aggregate_by(
            trees.mapInArrow(compute_partial_sums, _TOTALS_SCHEMA),
            ["component"],
            **aggregations,
        )
        means = select_columns(
            totals, "component", mean="(sum - pmod(sum, count)) DIV count"
        ).toArrow()
        codebooks = self.codebooks.copy()
        codebooks.flat[means["component"].to_numpy()] = means["mean"].to_numpy()
        return replace(self, codebooks=codebooks)

    def encode(self, vectors: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``vec_id``, the passthrough columns, ``code`` and ``error`` for each valid row.

        The code has one byte per subvector: the index of the nearest centroid, with ties going to
        the lowest index. The error is the squared distance from the integer vector to those
        centroids.
        """
        codebooks_bc = vectors.sparkSession.sparkContext.broadcast(self.codebooks)
        layout = self.grid

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in layout.blocks(batches):
                codes = np.empty((len(block), layout.parts), np.uint8)
                errors = np.zeros(len(block), np.int64)
                for part, subvectors in enumerate(layout.points(block["embedding"])):
                    tree, point_indices = BallTree.build(subvectors)
                    codes[:, part] = tree.nearest(codebooks_bc.value[part])[
                        point_indices
                    ]
                    errors += squared_norms(
                        subvectors - codebooks_bc.value[part, codes[:, part]]
                    )
                encoded = block.drop_columns("embedding").append_column(
                    "code", pa.array(map(bytes, codes), pa.binary())
                )
                yield from encoded.append_column("error", pa.array(errors)).to_batches()

        valid_df = _filter_valid_vectors(vectors, "vec_id", *passthrough_columns)
        return valid_df.mapInArrow(
            encode_batches,
            _build_output_schema(valid_df, "embedding", "code binary, error long"),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``vec_id`` and the approximate ``embedding`` for rows with a non-null ``code``.

        Each integer is dequantized to the midpoint of its quantization interval.
        """
        codebooks_bc = encoded_df.sparkSession.sparkContext.broadcast(self.codebooks)
        layout = self.grid

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in layout.blocks(batches):
                codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8)
                centroids = codebooks_bc.value[
                    np.arange(layout.parts), codes.reshape(len(block), -1)
                ]
                offsets = np.arange(len(block) + 1) * layout.parts * layout.width
                vectors = to_list_array(
                    offsets, (centroids.ravel() + 0.5) / layout.scale
                )
                yield from block.set_column(1, "embedding", vectors).to_batches()

        valid_df = encoded_df.select("vec_id", "code").filter("code IS NOT NULL")
        return valid_df.mapInArrow(
            decode_batches,
            _build_output_schema(valid_df, "code", "embedding array<double>"),
        )

    def fingerprint(self) -> str:
        """Return the SHA-256 of the comma-joined codebook values, to identify compatible codes."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()
