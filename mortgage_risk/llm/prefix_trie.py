"""Prefix trie over conversations, used to find shared prefixes and measure deduplication savings.

Only turn digests and lengths are shuffled. The 128-bit signature of a prefix is the XOR of its
turn hashes, each salted with its depth, so the segments of a long conversation can be hashed
independently. Conversations are inserted as segments, and identical segments are deduplicated.
Row and task sizes therefore do not grow with conversation length or with the number of duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mortgage_risk.llm import z_fast
from mortgage_risk.llm.z_fast import BOTTOM_DEPTH, EXTENT_SIGNATURE, PARENT_SIGNATURE
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    with_global_row_number,
    select_columns,
    aggregate_by,
    first_row_per_key,
    union_all,
)
from mortgage_risk.sources.scratch import iterate, materialize

SEGMENT_TURNS = 32

_ROOT_NODE_EXPR = f"named_struct('signature', X'{'00' * 16}', 'chars', 0L)"
_HASH_COLUMNS = ("first_half", "second_half")
# Columns aggregated over each node's subtree, mapped to their aggregate functions.
_SUBTREE_AGGREGATES = {
    "conv_id": "min",
    "n_convs": "sum",
    "n_leaves": "sum",
    "member_chars": "sum",
    "stored_chars": "sum",
}
# IDs that differ only in this many low bits are serialized into the same row.
_ID_RANGE_BITS = 14
_DIGESTS_PER_BATCH = 10_000


def _hash_turns(turns: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``digest``, ``chars`` and ``depth`` per turn. A conversation may span many tasks."""
    normalized_df = select_columns(
        turns.filter("conv_id IS NOT NULL"),
        "turn",
        conv_id="bigint(conv_id)",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
    )
    digest_expr = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
    digests_df = select_columns(
        normalized_df,
        "conv_id",
        "turn",
        *extra_cols,
        digest=digest_expr,
        chars="length(text)",
    )
    # Materialize first: a range sort reads its input twice, once to sample it.
    numbered_df = with_global_row_number(
        materialize(digests_df), ("conv_id", "turn", "digest"), "place"
    )
    first_rows_df = aggregate_by(numbered_df, ["conv_id"], first="min(place)")
    return derive_columns(
        join_lookup(numbered_df, first_rows_df, ["conv_id"], "inner"),
        depth="place - first + 1",
    )


def _split_into_segments(turns: DataFrame, size: int) -> DataFrame:
    """Split conversations into trie keys: start depth ``top`` and a ``path`` of up to ``size`` turns."""
    hashed_df = select_columns(
        _hash_turns(turns),
        "conv_id",
        "depth",
        "chars",
        top=f"(depth - 1) DIV {size} * {size}",
        **{
            hash_col: f"xxhash64('{hash_col}', depth, digest)"
            for hash_col in _HASH_COLUMNS
        },
    )
    agg_funcs = {**dict.fromkeys(_HASH_COLUMNS, "bit_xor"), "chars": "sum"}
    segment_window = (
        "OVER (PARTITION BY conv_id, top ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    running_df = derive_columns(
        hashed_df,
        **{
            name: f"{func}({name}) {segment_window}" for name, func in agg_funcs.items()
        },
    )
    steps_expr = f"sort_array(collect_list(struct(depth, {', '.join(agg_funcs)})))"
    segments_df = aggregate_by(running_df, ("conv_id", "top"), steps=steps_expr)

    # Only the totals of full segments are carried forward to a conversation's later segments.
    totals_df = segments_df.filter(f"size(steps) = {size}").selectExpr(
        "conv_id", f"top + {size} AS top", f"steps[{size - 1}] AS total"
    )
    conv_window = "OVER (PARTITION BY conv_id ORDER BY top ROWS UNBOUNDED PRECEDING)"
    cumulative_exprs = {
        name: f"{func}(total.{name}) {conv_window}" for name, func in agg_funcs.items()
    }
    prior_totals_df = select_columns(totals_df, "conv_id", "top", **cumulative_exprs)
    joined_df = segments_df.join(prior_totals_df, ["conv_id", "top"], "left").fillna(
        0, list(agg_funcs)
    )

    signature_hex = " || ".join(
        f"lpad(hex({hash_col} ^ step.{hash_col}), 16, '0')"
        for hash_col in _HASH_COLUMNS
    )
    prefix_expr = f"named_struct('signature', unhex({signature_hex}), 'chars', chars + step.chars)"
    zero_fields = ", ".join(f"0L AS {name}" for name in ("depth", *agg_funcs))
    path_expr = (
        f"transform(array_prepend(steps, struct({zero_fields})), step -> {prefix_expr})"
    )
    return select_columns(joined_df, "conv_id", "top", path=path_expr)


def _pointer_doubling_step(rows: DataFrame) -> DataFrame:
    """Given each node's n-level subtree aggregates and n-th ancestor, compute those for 2n."""
    active_df = rows.filter("ancestor IS NOT NULL")
    next_ancestors_df = select_columns(
        active_df, ancestor="node_id", farther="ancestor"
    )
    jumps_df = join_lookup(
        active_df.select("node_id", "ancestor"),
        next_ancestors_df,
        ["ancestor"],
        "inner",
    )
    parts = (
        rows.drop("ancestor"),
        select_columns(active_df, *_SUBTREE_AGGREGATES, node_id="ancestor"),
        select_columns(jumps_df, "node_id", ancestor="farther"),
    )
    agg_exprs = {name: f"{func}({name})" for name, func in _SUBTREE_AGGREGATES.items()}
    return aggregate_by(
        union_all(parts), ["node_id"], ancestor="max(ancestor)", **agg_exprs
    )


def _aggregate_subtrees(node_metrics_df: DataFrame) -> DataFrame:
    """Aggregate each node's subtree by pointer doubling, in log2(trie height) iterations."""
    iterations = iterate(node_metrics_df, _pointer_doubling_step)
    return next(df for df in iterations if df.filter("ancestor IS NOT NULL").isEmpty())


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(node_id: bytes, rows: Iterator[tuple]) -> dict:
        hasher = hashlib.sha256(next(rows)[1].as_buffer())
        for _, ids in rows:
            hasher.update(b",")
            hasher.update(ids.as_buffer())
        return {"node_id": node_id, "ends_sha256": hasher.hexdigest()}

    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch["ids"])
    )
    digests = (compute_digest(*group) for group in groupby(rows, itemgetter(0)))
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


@dataclass(frozen=True)
class ConversationTrie:
    """A trie stored as compacted ``edges``, plus ``ends`` mapping ``conv_id`` to its last ``node_id``.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text is
    treated as empty, and rows with a null ``conv_id`` are dropped. Turns are ordered by ``turn``,
    nulls first. Rows with the same turn number, including duplicates, are all kept and ordered
    deterministically by content. A trie with no conversations has no nodes, not even a root.
    """

    edges: DataFrame
    ends: DataFrame
    stretch_turns: int = SEGMENT_TURNS

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        ids: DataFrame | None = None,
        stretch_turns: int = SEGMENT_TURNS,
    ) -> ConversationTrie:
        """Build a trie from ``turns``. ``ids`` may list additional conversations with no turns."""
        if stretch_turns < 1 or stretch_turns.bit_count() != 1:
            raise ValueError("the turns in a stretch must be a power of two")
        empty_df = turns.sparkSession.range(0).limit(0)
        edges = select_columns(empty_df, top="id", path=f"array({_ROOT_NODE_EXPR})")
        ends = select_columns(
            empty_df, conv_id="id", node_id=f"{_ROOT_NODE_EXPR}.signature"
        )
        return cls(edges, ends, stretch_turns).insert(turns, ids)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConversationTrie:
        """Load a trie written by ``save``."""
        [stretch_turns] = spark.read.parquet(f"{path}/layout").first()
        edges, ends = (
            spark.read.parquet(f"{path}/{name}") for name in ("edges", "ends")
        )
        return cls(edges, ends, stretch_turns)

    def save(self, path: str) -> None:
        """Write the trie to a new directory. A partially written trie cannot be loaded."""
        self.edges.write.parquet(f"{path}/edges")
        self.ends.write.parquet(f"{path}/ends")
        layout_df = select_columns(
            self.edges.sparkSession.range(1), stretch_turns=str(self.stretch_turns)
        )
        layout_df.write.parquet(f"{path}/layout")

    def longest_prefixes(self, turns: DataFrame) -> DataFrame:
        """Find each conversation's longest prefix match in the trie, like a prompt cache lookup.

        Returns ``conv_id``, ``n_turns``, and the ``depth``, ``node_id`` and ``shared_chars`` of
        the deepest matching node, or of the root if nothing matches. The trie is not modified.
        """
        segments_df = materialize(
            derive_columns(
                _split_into_segments(turns, self.stretch_turns), extent=EXTENT_SIGNATURE
            )
        )
        keys_df = first_row_per_key(segments_df, ["extent"], "conv_id")
        exit_points_df = z_fast.find_exit_points(
            keys_df, self.edges, self.stretch_turns.bit_length()
        )
        matched_df = select_columns(
            exit_points_df.filter("depth > top"),
            "depth",
            extent=EXTENT_SIGNATURE,
            node="path[int(depth - top)]",
        )
        return aggregate_by(
            join_lookup(
                select_columns(segments_df, "conv_id", "extent", bottom=BOTTOM_DEPTH),
                matched_df,
                ["extent"],
            ),
            ["conv_id"],
            n_turns="max(bottom)",
            depth="coalesce(max(depth), 0)",
            node_id=f"coalesce(max_by(node, depth), {_ROOT_NODE_EXPR}).signature",
            shared_chars="coalesce(max(node.chars), 0)",
        )

    def insert(
        self, turns: DataFrame, ids: DataFrame | None = None
    ) -> ConversationTrie:
        """Return a new trie with the conversations added. Raises ``ValueError`` on an existing ID."""
        segments_df = materialize(_split_into_segments(turns, self.stretch_turns))
        keys_df = first_row_per_key(
            derive_columns(segments_df, extent=EXTENT_SIGNATURE), ["extent"], "conv_id"
        )
        candidate_ends_df = select_columns(
            segments_df, "conv_id", depth=BOTTOM_DEPTH, node_id=EXTENT_SIGNATURE
        )
        if ids is not None:
            valid_ids_df = select_columns(
                ids.filter("conv_id IS NOT NULL"), conv_id="bigint(conv_id)"
            )
            candidate_ends_df = candidate_ends_df.union(
                derive_columns(
                    valid_ids_df, depth="0L", node_id=f"{_ROOT_NODE_EXPR}.signature"
                )
            )
        ends = materialize(
            first_row_per_key(candidate_ends_df, ["conv_id"], "depth DESC").drop(
                "depth"
            )
        )
        if duplicate := ends.join(self.ends, "conv_id", "left_semi").first():
            raise ValueError(f"conversation {duplicate.conv_id} is in the trie already")
        edges = z_fast.insert(keys_df.select("top", "path"), self.edges)
        return ConversationTrie(edges, self.ends.union(ends), self.stretch_turns)

    def _branches(self) -> DataFrame:
        """Return the root and all edges, each with the metrics of its target node."""
        root_df = select_columns(
            self.ends.limit(1), top="0L", path=f"array({_ROOT_NODE_EXPR})"
        )
        branches_df = derive_columns(
            union_all(
                [derive_columns(self.edges, parent_id=PARENT_SIGNATURE), root_df]
            ),
            node_id=EXTENT_SIGNATURE,
        )
        end_counts_df = aggregate_by(
            self.ends, ["node_id"], n_ends="count(*)", first_end="min(conv_id)"
        )
        child_counts_df = aggregate_by(
            self.edges, [f"{PARENT_SIGNATURE} AS node_id"], n_children="count(*)"
        )
        branches_df = branches_df.join(end_counts_df, "node_id", "left").join(
            child_counts_df, "node_id", "left"
        )
        branches_df = materialize(branches_df.fillna(0, ["n_ends", "n_children"]))
        chars_expr = "element_at(path, -1).chars"
        node_metrics_df = select_columns(
            branches_df,
            "node_id",
            ancestor="parent_id",
            conv_id="first_end",
            n_convs="n_ends",
            n_leaves="bigint(n_children = 0)",
            member_chars=f"n_ends * {chars_expr}",
            stored_chars=f"{chars_expr} - path[0].chars",
        )
        subtree_metrics_df = _aggregate_subtrees(node_metrics_df)
        parents_df = select_columns(
            subtree_metrics_df, parent_id="node_id", parent_conv_id="conv_id"
        )
        return join_lookup(
            branches_df.join(subtree_metrics_df, "node_id"), parents_df, ["parent_id"]
        )

    def nodes(self) -> DataFrame:
        """Expand the edges into one row per distinct prefix, with the root at ``depth`` 0.

        ``n_convs`` counts the conversations that start with the prefix, ``conv_id`` is their
        smallest ID, and ``n_ends`` counts those that end at the node. ``n_leaves`` and
        ``saved_chars`` cover the node's subtree, including the node itself. ``saved_chars`` is the
        number of code points saved by storing each shared turn once instead of per conversation.
        A given prefix has the same ``node_id`` in every trie.
        """
        step_expr = (
            "explode(sequence(least(size(path) - 1, 1), size(path) - 1)) AS step"
        )
        exploded_df = derive_columns(
            self._branches().selectExpr("*", step_expr),
            above="path[greatest(step - 1, 0)]",
            is_inner="step < size(path) - 1",
        )
        return select_columns(
            exploded_df,
            "conv_id",
            depth="top + step",
            parent_conv_id="IF(step > 1, conv_id, parent_conv_id)",
            n_convs="n_convs",
            n_children="IF(is_inner, 1, n_children)",
            n_leaves="n_leaves",
            n_ends="IF(is_inner, 0, n_ends)",
            saved_chars="member_chars - stored_chars - path[0].chars - (n_convs - 1) * above.chars",
            node_id="path[step].signature",
            parent_id="IF(step > 0, above.signature, NULL)",
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each last turn, null for the root.

        If ``turns`` contains the inserted turns, the result and ``ends`` together can reconstruct
        every conversation, with each shared prefix stored once.
        """
        texts_df = _hash_turns(turns, "role", "text").select(
            "conv_id", "depth", "role", "text"
        )
        return self.nodes().join(texts_df, ["conv_id", "depth"], "left")

    def end_digests(self) -> DataFrame:
        """Compute ``ends_sha256`` per terminal ``node_id`` from its sorted, comma-joined conversation IDs.

        The IDs are sorted and serialized in parallel, in bounded ranges. SHA-256 is sequential,
        so each node's ranges are then streamed through a single hasher, a few at a time.
        """
        id_ranges_df = aggregate_by(
            self.ends,
            ("node_id", f"shiftright(conv_id, {_ID_RANGE_BITS}) AS id_range"),
            ids="array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',')",
        )
        sorted_df = id_ranges_df.repartition("node_id").sortWithinPartitions(
            "node_id", "id_range"
        )
        return sorted_df.mapInArrow(
            _digest_sorted_batches, "node_id binary, ends_sha256 string"
        )
