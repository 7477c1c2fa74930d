"""T-occurrence search over the sets within a single task.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). The bound that prunes most merges is from Sandes, Teodoro and
Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from mortgage_risk.llm.arrays import lengths_to_offsets, parent_indices

# Cost of a binary search probe relative to a heap operation, from the DivideSkip paper.
_PROBE_COST = 0.0085
# Bitmap width in bits per element, based on the average set size.
_BITS_PER_ELEMENT = 4


def merge_skip(
    posting_lists: Sequence[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values that occur in at least ``threshold`` ascending lists."""
    heap = [
        (values[0], list_idx, 0)
        for list_idx, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # No value below the head of the threshold-th list can occur in enough lists.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(posting_lists[list_idx], target, position)
            if position < len(posting_lists[list_idx]):
                heappush(heap, (posting_lists[list_idx][position], list_idx, position))


def _bitmaps(terms: np.ndarray, set_ids: np.ndarray, num_sets: int) -> np.ndarray:
    """Build XOR bitmaps whose Hamming distance lower-bounds the sets' symmetric difference."""
    num_words = _BITS_PER_ELEMENT * len(terms) // (64 * num_sets) + 1
    bitmaps = np.zeros((num_sets, num_words), np.uint64)
    bits = np.uint64(1) << (terms % 64).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps.ravel(), set_ids * num_words + terms // 64 % num_words, bits
    )
    return bitmaps


class InvertedIndex:
    """Inverted index from elements to 0-based set ids, limited to elements in at least two sets."""

    def __init__(self, elements: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        """Index the sets, whose supplied elements are concatenated in ``elements``.

        Set ``i`` has ``sizes[i]`` elements: ``lengths[i]`` are supplied, the rest are unique to it.
        """
        _, terms, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        frequencies[frequencies == 1] = 0
        is_shared = frequencies[terms] > 0
        set_ids = parent_indices(lengths)[is_shared]
        self._sizes = sizes
        self._terms = terms[is_shared]
        self._shared = np.bincount(set_ids, minlength=len(sizes))
        self._term_offsets = lengths_to_offsets(self._shared)
        self._frequencies = frequencies
        self._list_offsets = lengths_to_offsets(frequencies)
        self._postings = np.sort(self._terms * len(sizes) + set_ids)
        self._holders = self._postings % len(sizes)
        self._bitmaps = _bitmaps(self._terms, set_ids, len(sizes))

    def _hopeful(
        self, query: int, search_mask: np.ndarray, required: np.ndarray
    ) -> np.ndarray:
        """Return a mask of sets that pass the size and bitmap filters for the required overlap."""
        candidate_mask = search_mask & (
            required <= np.minimum(self._shared, self._shared[query])
        )
        set_ids = np.flatnonzero(candidate_mask)
        differing_bits = np.bitwise_count(self._bitmaps[set_ids] ^ self._bitmaps[query])
        max_matched = (
            self._shared[set_ids]
            + self._shared[query]
            - differing_bits.sum(axis=1, dtype=np.int64)
        )
        candidate_mask[set_ids] = max_matched >= 2 * required[set_ids]
        return candidate_mask

    def _list(self, term: int, candidate_mask: np.ndarray) -> list[int]:
        set_ids = self._holders[self._list_offsets[term] : self._list_offsets[term + 1]]
        return set_ids[candidate_mask[set_ids]].tolist()

    def _probe(self, terms: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count how many of the terms' posting lists contain each candidate, by binary search."""
        probe_keys = terms[:, None] * len(self._sizes) + candidates
        found_keys = self._postings.take(
            np.searchsorted(self._postings, probe_keys), mode="clip"
        )
        return (found_keys == probe_keys).sum(axis=0)

    def search(
        self, query: int, search_mask: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap sizes of the sets in ``search_mask`` similar to the query.

        A set matches if its Jaccard similarity to the query is at least ``percent`` percent.
        """
        required = -(-percent * (self._sizes[query] + self._sizes) // (100 + percent))
        candidate_mask = self._hopeful(query, search_mask, required)
        if not candidate_mask.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        threshold = int(required[candidate_mask].min())
        terms = self._terms[self._term_offsets[query] : self._term_offsets[query + 1]]
        terms = terms[np.argsort(-self._frequencies[terms])]
        num_long_lists = int(
            threshold / (_PROBE_COST * math.log2(self._frequencies[terms[0]]) + 1)
        )

        short_lists = [
            self._list(term, candidate_mask) for term in terms[num_long_lists:].tolist()
        ]
        merged = list(merge_skip(short_lists, threshold - num_long_lists))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        overlaps = overlaps + self._probe(terms[:num_long_lists], candidates)
        is_similar = overlaps >= required[candidates]
        return candidates[is_similar], overlaps[is_similar]

    def groups(self, percent: int) -> np.ndarray:
        """Label each set with the lowest set id in its connected component of similar sets.

        Visited sets are excluded from later searches, so a cluster of near-duplicates costs one
        search that finds them all rather than one comparison per pair.
        """
        roots = np.arange(len(self._sizes))
        unvisited = np.ones(len(roots), bool)
        for root in range(len(roots)):
            frontier = [root] if unvisited[root] else []
            unvisited[root] = False
            while frontier:
                neighbors, _ = self.search(frontier.pop(), unvisited, percent)
                unvisited[neighbors], roots[neighbors] = False, root
                frontier += neighbors.tolist()
        return roots
