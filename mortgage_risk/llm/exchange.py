"""Look up a corpus-wide statistic for every word window of every document.

One row per window would shuffle ten times the size of the text. Instead, documents are grouped
into blocks, and each block sends each hash bucket one request row with its distinct keys for that
bucket. The bucket responds with an array in the same order, so document ids and positions are not
shuffled. Even a hot key that occurs in a third of all documents is sent only once per block.

    blocks ──requests──▶ buckets ──responses──▶ blocks

The bucket count grows with the corpus, so request rows would eventually hold one key each. Above
``FAN_OUT`` buckets, a block therefore sends one row per *region* (a range of buckets). A relay
merges the requests from a group of blocks (the ``gang`` column) for one region and forwards them
to that region's buckets.

    blocks ──▶ relays ──▶ buckets ──▶ relays ──▶ blocks
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from mortgage_risk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    release_memory,
    run_offsets,
)
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
)
from mortgage_risk.sources.scratch import materialize

# Target text size per block. Larger blocks shuffle fewer, longer rows but need more memory.
BLOCK_BYTES = 4 << 20
# Maximum bucket count for direct routing. At this limit, request rows still hold about 40 keys,
# which is cheaper than shuffling every key twice.
FAN_OUT = 1 << 14
RESPONSE_SCHEMA = "block bigint, bucket bigint, answers array<bigint>"
_SQL_TYPES = {np.int32: "int", np.int64: "bigint"}
# Add a fixed per-row overhead so that empty texts also count toward the block size.
_TOTAL_BYTES_EXPR = "sum(coalesce(octet_length(text), 0) + 32)"


class KeyBatch(NamedTuple):
    """Concatenated keys of a batch of texts, with the routing hashes used to assign buckets."""

    values: np.ndarray
    routes: np.ndarray
    per_text: np.ndarray


class KeyCounts(NamedTuple):
    """Distinct keys sorted by bucket, with their counts and the inverse indices (``places``)."""

    keys: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray
    places: np.ndarray

    def rows(
        self, block: int, key_type: type, count_type: type, region_size: int = 1
    ) -> pa.Table:
        """Build one row per bucket: ``bucket``, ``keys``, ``counts`` and the requesting ``block``.

        If ``region_size`` > 1, build one row per region, with each key's bucket in ``homes``.
        """
        destinations = self.buckets // region_size
        offsets = run_offsets(destinations)
        columns = {
            "bucket": destinations[offsets[:-1]],
            "keys": to_list_array(offsets, self.keys.astype(key_type)),
            "counts": to_list_array(offsets, self.counts.astype(count_type)),
            "block": np.full(len(offsets) - 1, block, np.int64),
        }
        if region_size > 1:
            columns["homes"] = to_list_array(offsets, self.buckets.astype(np.int32))
        return pa.table(columns)


KeyExtractor = Callable[[pa.Array], KeyBatch]
BlockFinalizer = Callable[[pa.Table, KeyBatch, np.ndarray], pa.Table]
RequestHandler = Callable[[GroupedData], DataFrame]


def assign_buckets(routing_hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving hash order."""
    return ((routing_hashes >> 32) * buckets >> 32).astype(np.int64)


def count_keys(keys: KeyBatch, buckets: int) -> KeyCounts:
    """Count occurrences of each key. The output order is independent of the order of the texts."""
    distinct, inverse, counts = np.unique(
        keys.values, return_inverse=True, return_counts=True
    )
    bucket_ids = np.empty(len(distinct), np.min_scalar_type(buckets))
    bucket_ids[inverse] = assign_buckets(keys.routes, buckets)
    order = np.argsort(bucket_ids, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return KeyCounts(
        distinct[order],
        counts[order],
        bucket_ids[order].astype(np.int64),
        ranks[inverse],
    )


def flat(list_column: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return list_column.combine_chunks().flatten().to_numpy()


def sum_key_counts(
    partial_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum a bucket's counts by key, returning the distinct keys, totals and inverse indices."""
    keys, inverse = np.unique(
        flat(partial_counts["keys"]).astype(np.uint64), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, flat(partial_counts["counts"])).astype(np.int64),
        inverse,
    )


def build_response(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build ``RESPONSE_SCHEMA`` rows from one value per requested key."""
    offsets = lengths_to_offsets(
        requests["keys"].combine_chunks().value_lengths().to_numpy()
    )
    return requests.select(["block", "bucket"]).append_column(
        "answers", to_list_array(offsets, values)
    )


def _merge_requests(requests: pa.Table) -> KeyCounts:
    """Merge a relay's requests into key counts. The key order is independent of the row order."""
    keys = flat(requests["keys"])
    bucket_ids = flat(requests["homes"]).astype(np.int64)
    order = np.lexsort((keys, bucket_ids))
    keys, bucket_ids = keys[order], bucket_ids[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (bucket_ids[1:] != bucket_ids[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return KeyCounts(
        keys[is_first],
        np.bincount(inverse, flat(requests["counts"])),
        bucket_ids[is_first],
        inverse,
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes keys to ``buckets`` hash buckets, directly or via relays of ``region`` buckets each.

    Each block group also has ``region`` blocks, so a relay holds about one block's worth of keys.
    """

    buckets: int
    region: int
    key_type: type = np.int64

    @classmethod
    def to(cls, buckets: int, key_type: type = np.int64) -> ShuffleRouter:
        """Create a router: direct up to ``FAN_OUT`` buckets, else two stages of equal fan-out."""
        return cls(
            buckets, 1 if buckets <= FAN_OUT else isqrt(buckets - 1) + 1, key_type
        )

    @property
    def schema(self) -> str:
        """DDL schema of the rows returned by ``requests``."""
        return self._layout("int") + (", homes array<int>" if self.region > 1 else "")

    def requests(self, keys: KeyBatch, block: int) -> pa.Table:
        """Build the request rows for one block."""
        return count_keys(keys, self.buckets).rows(
            block, self.key_type, np.int32, self.region
        )

    def delivered(self, requests: DataFrame) -> DataFrame:
        """Return per-bucket requests, merging them at the relays if routing has two stages."""

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            return _merge_requests(relay_requests).rows(
                relay_requests["gang"][0].as_py(), self.key_type, np.int64
            )

        if self.region == 1:
            return requests
        return self._by_relay(requests).applyInArrow(
            forward_requests, self._layout("bigint")
        )

    def returned(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        """Map the responses to the ``delivered`` requests back to the original requests."""

        def scatter_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            return build_response(
                relay_requests,
                flat(relay_responses.sort_by("bucket")["answers"])[
                    _merge_requests(relay_requests).places
                ],
            )

        if self.region == 1:
            return responses
        region_responses = responses.selectExpr(
            "*", f"bucket DIV {self.region} AS region"
        )
        cogrouped = self._by_relay(requests).cogroup(
            region_responses.groupBy("block", "region")
        )
        return cogrouped.applyInArrow(scatter_responses, RESPONSE_SCHEMA)

    def _by_relay(self, requests: DataFrame) -> GroupedData:
        with_block_group = requests.selectExpr("*", f"block DIV {self.region} AS gang")
        return with_block_group.groupBy("gang", "bucket")

    def _layout(self, count_type: str) -> str:
        keys_field = f"keys array<{_SQL_TYPES[self.key_type]}>"
        return f"bucket bigint, {keys_field}, counts array<{count_type}>, block bigint"


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the number of blocks needed to hold the texts (at least one)."""
    return (docs.selectExpr(_TOTAL_BYTES_EXPR).first()[0] or 0) // block_bytes + 1


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks, with a key extractor. Both passes share a text shuffle."""

    rows: DataFrame
    keys_of: KeyExtractor
    buckets: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        keys_of: KeyExtractor,
        block_bytes: int,
        buckets: int | None = None,
    ) -> DocumentBlocks:
        """Hash-partition documents by ``doc_id`` and ``text``. Defaults to one bucket per block.

        Duplicate rows hash to the same block, so if the rows of one id could overflow a block, all
        rows are first salted with a unique number. The salt is materialized so that a retry cannot
        change the partitioning.
        """
        texts = select_columns(docs, doc_id="bigint(doc_id)", text="string(text)")
        id_stats = aggregate_by(
            texts, ["doc_id"], size=_TOTAL_BYTES_EXPR, repeated="count(*) > 1"
        )
        total_bytes, max_duplicate_bytes = id_stats.selectExpr(
            "sum(size)", "max(IF(repeated, size, 0))"
        ).first()
        if (max_duplicate_bytes or 0) > block_bytes:
            texts = materialize(
                derive_columns(texts, number="monotonically_increasing_id()")
            )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max((total_bytes or 0) // block_bytes + 1, parallelism)
        block_expr = (
            f"pmod(xxhash64({', '.join(texts.columns)}), {num_blocks}) AS block"
        )
        return cls(
            texts.selectExpr(block_expr, "doc_id", "text"),
            keys_of,
            buckets or num_blocks,
        )

    def answered(
        self,
        handler: RequestHandler,
        finalizer: BlockFinalizer,
        schema: str,
        key_type: type = np.int64,
    ) -> DataFrame:
        """Call ``finalizer`` with each block, its keys and the response value for each key.

        ``handler`` receives the requests grouped by bucket and returns one response per request
        (see ``build_response``).
        """
        keys_of = self.keys_of
        router = ShuffleRouter.to(self.buckets, key_type)

        def build_requests(block: pa.Table) -> pa.Table:
            keys = keys_of(block["text"].combine_chunks())
            block_requests = router.requests(keys, block["block"][0].as_py())
            release_memory()
            return block_requests

        def finalize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            keys = keys_of(block["text"].combine_chunks())
            values = flat(block_responses.sort_by("bucket")["answers"])
            result = finalizer(
                block, keys, values[count_keys(keys, router.buckets).places]
            )
            release_memory()
            return result

        requests = self.rows.groupBy("block").applyInArrow(
            build_requests, router.schema
        )
        responses = router.returned(
            requests, handler(router.delivered(requests).groupBy("bucket"))
        )
        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(finalize_block, schema)

    def counted(
        self, finalizer: BlockFinalizer, schema: str, key_type: type = np.int64
    ) -> DataFrame:
        """Call ``finalizer`` with each block, its keys and each key's corpus-wide count.

        A narrower ``key_type`` reduces shuffle size, but occasional collisions merge key counts.
        """

        def count_bucket(requests: pa.Table) -> pa.Table:
            _, totals, inverse = sum_key_counts(requests)
            return build_response(requests, totals[inverse])

        def handle_requests(buckets: GroupedData) -> DataFrame:
            return buckets.applyInArrow(count_bucket, RESPONSE_SCHEMA)

        return self.answered(handle_requests, finalizer, schema, key_type)
