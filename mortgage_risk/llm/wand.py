"""A BM25 index that uses block-max WAND to return every entry whose score meets a threshold.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are
fixed ranges of entries, as in Dimopoulos, Nepomnyachiy and Suel, "A Candidate Filtering Mechanism
for Fast Top-k Query Processing on Modern CPUs" (2013), so upper bounds can be summed for many
queries at once and cursors only visit live blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from mortgage_risk.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_K1, _B = 1.2, 0.75
_ENTRIES_PER_BLOCK = 4
# Number of block upper bounds summed per batch.
_BOUNDS_AT_ONCE = 1 << 16
# A dense accumulator is faster than sorting when at least one in this many cells has a bound.
_DENSE_ONE_IN = 16
# Allow for floating-point error in impact sums, so a score equal to the threshold still matches.
_TOLERANCE = 1e-9


def _wand_search(
    cursors: list[list], entries: list[int], impacts: list[float], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield entries that meet the threshold. A cursor is ``[entry, position, end, block_max]``."""
    while cursors:
        cursors.sort()
        upper_bound = 0.0
        for pivot, _, _, block_max in cursors:
            upper_bound += block_max
            if upper_bound >= threshold:
                break
        else:
            return
        if cursors[0][0] == pivot:
            score = sum(
                impacts[position] for entry, position, _, _ in cursors if entry == pivot
            )
            if score >= threshold:
                yield pivot, score
            pivot += 1
        for cursor in cursors:
            while cursor[0] < pivot and cursor[1] + 1 < cursor[2]:
                cursor[1] += 1
                cursor[0] = entries[cursor[1]]
        cursors = [cursor for cursor in cursors if cursor[0] >= pivot]


def _sum_and_filter_bounds(
    cells: np.ndarray, bounds: np.ndarray, min_sum: float
) -> tuple[np.ndarray, ...]:
    """Return the cells whose bounds sum to at least ``min_sum``, along with their sums."""
    if cells.max(initial=0) < _DENSE_ONE_IN * len(cells):
        sums = np.bincount(cells, bounds)
        return np.flatnonzero(sums >= min_sum), sums[sums >= min_sum]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    sums = np.bincount(inverse, bounds)
    return unique_cells[sums >= min_sum], sums[sums >= min_sum]


class BlockMaxIndex:
    """An inverted index of short texts. Scores are BM25, normalized by the entry's self-score."""

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        threshold: float,
    ):
        """Build the index. ``terms`` is all entries' terms concatenated, as ``idf`` indices."""
        self._threshold = threshold - _TOLERANCE
        self._vocabulary = len(idf)
        self._blocks = -(-len(lengths) // _ENTRIES_PER_BLOCK)
        pairs, term_freqs = np.unique(
            parent_indices(lengths) * len(idf) + terms, return_counts=True
        )
        entry_ids, term_ids = np.divmod(pairs, len(idf))
        length_norm = _K1 * (1 - _B + _B * lengths[entry_ids] / mean_length)
        impacts = idf[term_ids] * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        impacts /= np.bincount(entry_ids, impacts)[entry_ids]

        # Assume every query contains an entry's most common terms, up to a third of the threshold
        # in total impact. The bounds then come only from short posting lists, and are also tighter.
        order = np.lexsort((idf[term_ids], entry_ids))
        entry_ids = entry_ids[order]
        term_ids = term_ids[order]
        impacts = impacts[order]
        is_common = np.cumsum(impacts) - entry_ids <= threshold / 3
        self._granted = np.zeros(self._blocks)
        common_scores = np.bincount(entry_ids, impacts * is_common)
        np.maximum.at(
            self._granted, np.arange(len(lengths)) // _ENTRIES_PER_BLOCK, common_scores
        )

        # Each posting list covers one term in one block.
        keys = entry_ids // _ENTRIES_PER_BLOCK * len(idf) + term_ids
        order = np.argsort(keys, kind="stable")
        self._entries = entry_ids[order]
        self._impacts = impacts[order]
        self._list_offsets = run_offsets(keys[order])
        starts = self._list_offsets[:-1]
        block_ids, self._list_terms = np.divmod(keys[order][starts], len(idf))
        self._maxima = np.maximum.reduceat(self._impacts, starts)
        self._block_offsets = lengths_to_offsets(np.bincount(block_ids))

        rare_maxima = np.maximum.reduceat((impacts * ~is_common)[order], starts)
        rare_lists = np.flatnonzero(rare_maxima)
        rare_lists = rare_lists[np.argsort(self._list_terms[rare_lists], kind="stable")]
        self._rare_blocks = block_ids[rare_lists]
        self._rare_maxima = rare_maxima[rare_lists]
        self._rare_counts = np.bincount(
            self._list_terms[rare_lists], minlength=len(idf)
        )
        self._rare_offsets = lengths_to_offsets(self._rare_counts)

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (query, block) pairs whose summed block maxima meet the threshold.

        The common-term score (``_granted``) never meets the threshold on its own, so only blocks
        that share a rare term with the query are evaluated.
        """
        min_sum = self._threshold - self._granted.max()
        bound_offsets = lengths_to_offsets(
            np.bincount(query_ids, self._rare_counts[term_ids]).astype(np.int64)
        )
        for start, stop in pairwise(
            run_offsets(bound_offsets[query_ids] // _BOUNDS_AT_ONCE)
        ):
            counts = self._rare_counts[term_ids[start:stop]]
            list_ids = concat_ranges(self._rare_offsets[term_ids[start:stop]], counts)
            rows = query_ids[start:stop] - query_ids[start]
            cells = np.repeat(rows * self._blocks, counts) + self._rare_blocks[list_ids]
            cells, sums = _sum_and_filter_bounds(
                cells, self._rare_maxima[list_ids], min_sum
            )
            rows, blocks = np.divmod(cells, self._blocks)
            is_live = sums + self._granted[blocks] >= self._threshold
            yield from zip(
                (rows[is_live] + query_ids[start]).tolist(), blocks[is_live].tolist()
            )

    def _search_block(
        self, terms: np.ndarray, block: int
    ) -> Iterator[tuple[int, float]]:
        list_start, list_stop = self._block_offsets[block : block + 2]
        block_terms = self._list_terms[list_start:list_stop]
        list_ids = list_start + np.flatnonzero(
            terms.take(terms.searchsorted(block_terms), mode="clip") == block_terms
        )
        start = self._list_offsets[list_start]
        stop = self._list_offsets[list_stop]
        positions = self._list_offsets[list_ids]
        ends = self._list_offsets[list_ids + 1]
        columns = (
            self._entries[positions],
            positions - start,
            ends - start,
            self._maxima[list_ids],
        )
        cursors = [
            list(cursor) for cursor in zip(*(column.tolist() for column in columns))
        ]
        entries = self._entries[start:stop].tolist()
        impacts = self._impacts[start:stop].tolist()
        return _wand_search(cursors, entries, impacts, self._threshold)

    def search(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) meeting the threshold. Term -1 is out of vocabulary."""
        in_vocabulary = terms >= 0
        pairs = np.sort(
            parent_indices(lengths)[in_vocabulary] * self._vocabulary
            + terms[in_vocabulary]
        )
        query_ids, term_ids = np.divmod(
            pairs[run_offsets(pairs)[:-1]], self._vocabulary
        )
        offsets = lengths_to_offsets(np.bincount(query_ids))
        for query_id, block in self._live_blocks(query_ids, term_ids):
            query_terms = term_ids[offsets[query_id] : offsets[query_id + 1]]
            for entry, score in self._search_block(query_terms, block):
                yield query_id, entry, score
