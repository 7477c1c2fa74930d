"""Generalised suffix automaton for matching a token stream against a set of token sequences.

Based on Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
Matching statistics are from Chang and Lawler, "Sublinear Approximate String Matching and
Biological Applications" (1994).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

_ROOT, _NOWHERE = 0, -1


class Match(NamedTuple):
    """A match of ``length`` tokens ending before ``end`` in the stream and ``sequence_end`` in a sequence."""

    end: int
    length: int
    sequence: int
    sequence_end: int


class SuffixAutomaton:
    """Accepts every substring of the given sequences, using at most two states per token.

    A match is reported if it has at least ``min_length`` tokens or covers a whole shorter sequence.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]], min_length: int):
        self._sequences = sequences
        self._needed = [min(len(sequence), min_length) for sequence in sequences]
        self._shortest = min(filter(None, self._needed), default=1)
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [_NOWHERE], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_idx, end))

        # End positions of each state's substrings, for states that meet the minimum match length.
        self._places: dict[int, list[tuple[int, int]]] = {}
        for state, sequence_idx, end in prefixes:
            while self._lengths[state] >= self._needed[sequence_idx]:
                self._places.setdefault(state, []).append((sequence_idx, end))
                state = self._links[state]

    def __len__(self) -> int:
        return len(self._moves)

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _solid_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is ``state``'s plus ``token``, cloning if needed."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state != _NOWHERE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._solid_target(state, token)
        new_state = self._add_state(self._lengths[state] + 1, _ROOT, {})
        while state != _NOWHERE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state != _NOWHERE:
            self._links[new_state] = self._solid_target(state, token)
        return new_state

    def _stopping(
        self, state: int, length: int, end: int, token: Hashable
    ) -> Iterator[Match]:
        """Yield matches that ``token`` does not extend, among suffixes of the current longest match."""
        seen = set()
        while length >= self._shortest:
            for sequence_idx, sequence_end in self._places.get(state, ()):
                if (sequence_idx, sequence_end) not in seen and length >= self._needed[
                    sequence_idx
                ]:
                    seen.add((sequence_idx, sequence_end))
                    sequence = self._sequences[sequence_idx]
                    if sequence_end == len(sequence) or sequence[sequence_end] != token:
                        yield Match(end, length, sequence_idx, sequence_end)
            state = self._links[state]
            length = self._lengths[state]

    def matches(self, tokens: Iterable[Hashable]) -> Iterator[Match]:
        """Yield all maximal exact matches, ordered by end position in the stream.

        The stream is not buffered. Only its matching statistic is tracked: the length of its
        longest suffix that occurs in any sequence, and the state of that suffix.
        """
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        min_length = self._shortest
        vocabulary = transitions[_ROOT]
        state = _ROOT
        length = 0
        for position, token in enumerate(chain(tokens, [object()])):
            if length >= min_length:
                yield from self._stopping(state, length, position, token)
            if token not in vocabulary:
                state, length = _ROOT, 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][token]
            length = length + 1
