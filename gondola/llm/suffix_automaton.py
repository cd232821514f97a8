"""Generalized suffix automaton (Blumer et al., 1987) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens, at ``start`` in the query and at ``offset`` in indexed sequence ``sequence``."""

    start: int
    length: int
    sequence: int
    offset: int


class SuffixAutomaton:
    """Finds all substrings that a token stream shares with any number of indexed sequences in a single pass."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.sequences = sequences
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, start=1):
                state = self._extended(state, token)
                prefixes.append((state, sequence_id, end))
        # The endpos set of each state: the (sequence id, end position) pairs at which its substrings occur.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_id, end in prefixes:
            while state > 0:
                self._ends[state].append((sequence_id, end))
                state = self._link[state]

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _direct_successor(self, state: int, token: int) -> int:
        """Return the state reached on ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _extended(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._direct_successor(state, token)
        new_state = self._new_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._direct_successor(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Sequence[int], min_length: int
    ) -> Iterator[Match]:
        """Yield matches of at least ``min_length`` tokens that cannot be extended either way, by end position."""
        for end, (state, length) in enumerate(
            self.matching_statistics(tokens), start=1
        ):
            seen = set()
            while length >= min_length:
                for sequence_id, stop in self._ends[state]:
                    next_token = self.sequences[sequence_id][stop : stop + 1]
                    if (sequence_id, stop) not in seen and not (
                        next_token and next_token == tokens[end : end + 1]
                    ):
                        yield Match(end - length, length, sequence_id, stop - length)
                seen.update(self._ends[state])
                state = self._link[state]
                length = self._longest[state]
