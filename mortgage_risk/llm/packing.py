"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Each round range-sorts the pending pieces together with the gaps (remaining capacity) of the open
sequences, by descending size. In that order, gaps are pushed onto a stack and each piece pops the
top one: its successor, the smallest free gap that fits it. A row's stack height is derived from
its rank, so pieces competing for the same gap get different heights, and each height is processed
independently, in parallel. The gaps are then updated for the next round. About ten rounds are
enough for any number of pieces.

Only row counts per size are collected to the driver: at most two numbers per token of capacity.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.operators.relational import (
    derive_columns,
    with_global_row_number,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.sources.scratch import materialize

# Gaps sort before pieces of the same size, so that a piece can fill a gap exactly.
_GAP, _WAITING, _PLACED = 0, 1, 2
_SORT_ORDER = (f"kind = {_PLACED}", "-size", "kind", "sequence_id")


class _SizeHistogram(NamedTuple):
    """Counts of gaps and pending pieces, indexed by size."""

    gaps: np.ndarray
    waiting: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, capacity: int) -> _SizeHistogram:
        counts = np.zeros((2, capacity + 1), np.int64)
        for kind, size, count in df.groupBy("kind", "size").count().collect():
            counts[kind, size] = count
        return cls(counts[_GAP], counts[_WAITING])

    def sequences_needed(self) -> int:
        """Return a lower bound on the new sequences needed for the longest pending pieces.

        The bound considers both token count and piece count. Pieces up to half the maximum
        length are excluded for now, and reserved for filling gaps.
        """
        sizes = np.arange(len(self.gaps))
        capacity = len(self.gaps) - 1
        lengths = np.flatnonzero(self.waiting)
        lower_bound = 0
        for length in lengths[2 * lengths > lengths[-1]]:
            excess_tokens = (self.waiting - self.gaps)[length:] @ sizes[length:]
            excess_pieces = self.waiting[length:].sum() - self.gaps @ (sizes // length)
            lower_bound = max(
                lower_bound,
                -(-excess_tokens // capacity),
                -(-excess_pieces // (capacity // length)),
            )
        return int(lower_bound)

    def runs(self, n_new_sequences: int) -> tuple[pa.Table, int]:
        """Return the stack state per run of equal size and kind, and the unassigned piece count.

        ``seats`` is a gap's slot count: how many copies of the longest fitting piece it can hold.
        ``first`` and ``top`` are the position and stack height of the run's first row. ``floor``
        is the minimum stack height from that run onwards, so slots up to it remain unused.
        """
        sizes = np.arange(len(self.gaps))
        longest_fit = np.maximum.accumulate(np.where(self.waiting > 0, sizes, 0))
        gap_slots = np.where(longest_fit > 0, sizes // longest_fit.clip(1), 0)

        def interleave_descending(
            gap_values: np.ndarray, piece_values: np.ndarray
        ) -> np.ndarray:
            return np.column_stack([gap_values, piece_values])[::-1].flatten()

        kind = np.tile([_GAP, _WAITING], len(sizes))
        count = interleave_descending(*self)
        slots = interleave_descending(gap_slots, np.ones_like(sizes))
        count[0] += n_new_sequences
        net_slots = np.cumsum(np.where(kind == _GAP, count * slots, -count))
        unassigned = np.maximum.accumulate(-net_slots).clip(0)
        height = net_slots + unassigned
        runs = {
            "size": interleave_descending(sizes, sizes),
            "kind": kind,
            "first": np.cumsum(count) - count + 1 - n_new_sequences,
            "seats": slots,
            "top": np.repeat(height[kind == _GAP], 2),
            "floor": np.minimum.accumulate(height[::-1])[::-1],
        }
        return pa.table(runs).filter(count > 0), int(unassigned[-1])


def _run_packing_round(df: DataFrame, runs: pa.Table, capacity: int) -> DataFrame:
    """Assign sorted pieces to their best-fit gaps. Return placed pieces, pending pieces and gaps."""
    heights_df = derive_columns(
        df.join(F.broadcast(df.sparkSession.createDataFrame(runs)), ["size", "kind"]),
        highest="top - (position - first) * seats",
        lowest="greatest(highest - seats, floor) + 1",
    )
    # At each stack height, gaps alternate with the pieces assigned to them.
    slots_df = derive_columns(
        heights_df.filter("highest >= lowest"),
        height="explode(sequence(lowest, highest))",
    )
    matched_df = derive_columns(
        slots_df, taken="lag(sequence_id) OVER (PARTITION BY height ORDER BY position)"
    )
    columns = ("kind", "size", "piece", "position")
    assigned_df = select_columns(
        matched_df.filter(f"kind = {_WAITING}"), *columns, sequence_id="taken"
    )
    gaps_df = df.filter(f"kind = {_GAP}").select(*columns, "sequence_id")

    remaining_expr = f"sum(IF(kind = {_GAP}, size, -size)) OVER (PARTITION BY sequence_id ORDER BY position"
    remaining_df = derive_columns(
        assigned_df.union(gaps_df),
        room_after=f"{remaining_expr} ROWS UNBOUNDED PRECEDING)",
        room_left=f"{remaining_expr} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    updated_df = select_columns(
        remaining_df,
        "piece",
        "sequence_id",
        offset=f"{capacity} - room_after - size",
        size=f"IF(kind = {_GAP}, room_left, size)",
        kind=f"IF(kind = {_GAP}, {_GAP}, {_PLACED})",
    )
    unassigned_df = heights_df.filter(f"kind = {_WAITING} AND highest < lowest")
    return union_all(
        [updated_df.filter("size > 0"), unassigned_df.select("kind", "size", "piece")]
    )


def pack_best_fit(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign rows to sequences of ``capacity`` tokens using best-fit bin packing.

    Reads ``length`` and returns all input rows and columns plus ``sequence_id`` (0-based) and
    ``offset`` (0-based, contiguous), overwriting existing columns with those names. Both are null
    for rows whose length is null, below 1 or above the capacity. Duplicate rows are placed
    individually. Ties in length are broken by row values, so the result does not depend on
    partitioning. Every round shuffles all columns, so omit the token ids and let
    ``build_sequences`` join them back.
    """
    spark = pieces_df.sparkSession
    state_df = select_columns(
        pieces_df,
        piece="struct(*)",
        size="bigint(length)",
        kind=f"IF(length BETWEEN 1 AND {capacity}, {_WAITING}, {_PLACED})",
        sequence_id="bigint(NULL)",
        offset="bigint(NULL)",
    )
    # Map and variant types are not orderable.
    has_unorderable_type = re.search("map<|variant", pieces_df.schema.simpleString())
    sort_keys = (*_SORT_ORDER, "to_json(piece)" if has_unorderable_type else "piece")
    # Materialize because a range sort reads its input twice, the first time for sampling.
    state_df = materialize(state_df)
    round_dfs = []
    n_sequences = 0
    n_unassigned = None
    while n_unassigned != 0:
        state_df = with_global_row_number(state_df, sort_keys, "position")
        active_df = state_df.filter(f"kind <> {_PLACED}")
        histogram = _SizeHistogram.of(active_df, capacity)
        if not histogram.waiting.any():
            break
        n_new_sequences = histogram.sequences_needed()
        runs, n_unassigned = histogram.runs(n_new_sequences)
        new_gaps_df = select_columns(
            spark.range(n_new_sequences),
            kind=str(_GAP),
            size=f"bigint({capacity})",
            sequence_id=f"id + {n_sequences}",
            position=f"id + 1 - {n_new_sequences}",
        )
        round_dfs.append(state_df)
        state_df = _run_packing_round(
            union_all([active_df, new_gaps_df]), runs, capacity
        )
        n_sequences = n_sequences + n_new_sequences

    placed_df = union_all([*round_dfs, state_df]).filter(f"kind = {_PLACED}")
    piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    return placed_df.select(
        piece.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")


def build_sequences(placements_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``length``, ``ids`` and piece ``offsets``.

    ``pieces_df`` is the output of ``tokenize_into_pieces`` and ``placements_df`` is the result of
    packing it. They are joined on ``doc_id`` and ``piece``, so rows with the same id must have the
    same text. Unplaced pieces are excluded, and empty input produces no sequences.
    """
    join_key = "struct(doc_id, piece)"
    tokens_df = select_columns(pieces_df, "ids", key=join_key).dropDuplicates(["key"])
    placed_df = placements_df.filter("sequence_id IS NOT NULL")
    joined_df = select_columns(
        placed_df, "sequence_id", "offset", "length", key=join_key
    ).join(tokens_df, "key")
    sequences_df = aggregate_by(
        joined_df,
        ["sequence_id"],
        length="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    return select_columns(
        sequences_df,
        "sequence_id",
        "length",
        ids="aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))",
        offsets="parts.offset",
    )
