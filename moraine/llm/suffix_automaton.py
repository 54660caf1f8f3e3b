"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram in the input sequences, using at most two states per word.

    Each state represents the n-grams that share the same end positions. ``lengths`` stores the length of the longest
    one. ``links`` stores the suffix link: the state of the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[bytes]]):
        self.edges: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for words in sequences:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

    def matches(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Stream words and yield ``(end, state, length)`` for the longest match ending at each one.

        Matches shorter than ``min_length`` words are skipped unless they are the longest seen so far.
        """
        edges = self.edges
        links = self.links
        lengths = self.lengths
        vocabulary = edges[ROOT]
        state = ROOT
        length = 0
        threshold = 1
        for end, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state][word]
            length += 1
            if length >= threshold:
                threshold = min(length + 1, min_length)
                yield end, state, length

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self.edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.edges[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1
