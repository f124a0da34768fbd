"""Generalised suffix automaton: the smallest automaton for all substrings of a set of sequences."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985), with at most two states per symbol.

    A state represents the substrings that share the same set of end positions. The longest has
    `lengths[state]` symbols, `links[state]` is the suffix link, and `moves[state]` holds the
    transitions. The root, state 0, represents the empty string.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def windows(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of `width` symbols in an indexed sequence."""
        state = 0
        for prefix_length, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if prefix_length >= width:
                yield state

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of `state` plus `symbol`, cloning if needed."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.lengths) - 1
