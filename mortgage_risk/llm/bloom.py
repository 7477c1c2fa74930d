"""Sharded log-frequency Bloom filter.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each count is quantized
to a level on a log scale, and its key is inserted once per level up to that one. Lookups probe
successive levels until the first miss, so levels are never underestimated and rarely overestimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# These settings give a false positive rate of about 1% per probe.
_BITS_PER_ENTRY = 10
_NUM_HASHES = 5
_LEVEL_RATIO = 1.5

# Minimum count for levels 1, 2, ...: 1, 2, 3, 4, 6, 8, 12, 18 and so on.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(_LEVEL_RATIO ** np.arange(110)))
# Representative count for levels 0, 1, ...: the geometric mean of each level's bounds.
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1))]
)


def _places(
    keys: np.ndarray, level: int, num_bits: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions at ``level`` in shards of ``num_bits``, by double hashing."""
    # Constants from the SplitMix64 generator.
    hashes = keys + (level * 0x9E3779B97F4A7C15) % (1 << 64)
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    step = (hashes ^ (hashes >> 31)) << 32
    for _ in range(_NUM_HASHES):
        yield ((hashes >> 32) * num_bits >> 32).view(np.int64)
        hashes += step


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to its log-scale level."""
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter shard sized for the given distinct keys and their counts."""
    levels = quantize_counts(counts)
    bits = np.zeros((int(levels.sum()) * _BITS_PER_ENTRY // 512 + 1) * 512, bool)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        for positions in _places(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def lookup_levels(
    shards: np.ndarray, offsets: np.ndarray, shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in the shard given by ``shard_ids``, returning 0 for missing keys.

    ``shards`` holds the concatenated bytes of all shards, which start at ``offsets``.
    """
    levels = np.zeros(len(keys), np.int64)
    num_bits = (8 * np.diff(offsets)).astype(np.uint64)
    active_indices = np.flatnonzero(num_bits[shard_ids])
    for level in range(len(LEVEL_COUNTS) - 1):
        if not len(active_indices):
            break
        active_shard_ids = shard_ids[active_indices]
        starts = offsets[active_shard_ids]
        is_hit = np.ones(len(active_indices), np.uint8)
        for positions in _places(
            keys[active_indices], level, num_bits[active_shard_ids]
        ):
            is_hit &= shards[starts + (positions >> 3)] >> (positions & 7).astype(
                np.uint8
            )
        active_indices = active_indices[is_hit.view(bool)]
        levels[active_indices] = level + 1
    return levels
