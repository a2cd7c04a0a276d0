"""A generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Sequence

import numpy as np

from profilemill.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

ROOT = 0


class SuffixAutomaton:
    """Substring index in which each state represents the substrings that share a set of end positions.

    A state's suffix link points to the state of its next shorter suffix. Positions are token offsets into the
    concatenation of all ``sequences``. There are at most two states per token.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefix_states = []
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
                prefix_states.append(state)

        self._entry, self._exit = self._tour()
        entry_times = self._entry[np.array(prefix_states, np.int64)]
        self._places = np.argsort(entry_times)
        self._place_bounds = np.searchsorted(
            entry_times[self._places], [self._entry, self._exit]
        )

    def matching_statistics(
        self, tokens: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest indexed substring that ends at each token."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        lengths, states, length, state = [], [], 0, ROOT
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            lengths.append(length)
            states.append(state)
        return np.array(lengths, np.int64), np.array(states, np.int64)

    def suffix_states(self, length: int) -> np.ndarray:
        """Map each state with substrings of at least ``length`` tokens to the state of their last ``length`` tokens."""
        ancestors = np.arange(len(self._links))
        for state in self._shortest_first():
            if self._longest[self._links[state]] >= length:
                ancestors[state] = ancestors[self._links[state]]
        return ancestors

    def end_places(self, states: np.ndarray) -> Ragged:
        """Return the end positions (the endpos set) of each of ``states``."""
        starts, stops = self._place_bounds[:, states]
        return Ragged(
            self._places[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._solid_target(last_state, token)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the target state of a transition, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._links) - 1

    def _shortest_first(self) -> list[int]:
        return sorted(range(1, len(self._links)), key=self._longest.__getitem__)

    def _tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Return Euler tour entry and exit times for the suffix link tree. Each subtree spans ``[entry, exit)``."""
        order = self._shortest_first()
        subtree_sizes = [1] * len(self._links)
        for state in reversed(order):
            subtree_sizes[self._links[state]] += subtree_sizes[state]
        entry_times = [0] * len(subtree_sizes)
        next_entry = [1] * len(subtree_sizes)
        for state in order:
            entry_times[state] = next_entry[self._links[state]]
            next_entry[self._links[state]] += subtree_sizes[state]
            next_entry[state] = entry_times[state] + 1
        return np.array(entry_times), np.add(entry_times, subtree_sizes)
