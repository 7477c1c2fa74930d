"""Tokenize batches of text into 64-bit word hashes and compute Rabin-Karp hashes of word spans."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mortgage_risk.llm.arrays import lengths_to_offsets, concat_ranges

# Bases for two independent polynomial hashes. Both are odd, so they are invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sliding window of ``width`` words, and the count per text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string's bytes, computing the hash once per distinct string."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each text's offset."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(non_empty),
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ],
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Split each text into words and hash them. Null texts are treated as empty."""
    words, offsets = split_words(texts)
    return HashedWords(hash_strings(words), offsets)


def span_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = HASH_BASE,
) -> np.ndarray:
    """Return each span's Rabin-Karp hash: the sum of ``word[start + j] * base ** j`` modulo 2^64.

    The rolling hash uses prefix sums, so each span takes constant time regardless of its width.
    """
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
