"""Generalised suffix automaton over sequences of integers."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every run of every sequence it was built from.

    `ends[state]` lists (sequence, position after the run) for all places where
    the state's runs end; `longest[state]` is the length of its longest run;
    `whole[state]` lists the sequences that this run ends with.
    """

    def __init__(self, sequences: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.suffix = [-1]
        self.longest = [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, symbol in enumerate(sequence, 1):
                last = self._extend(last, symbol)
                self.ends[last].add((number, position))
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__, reverse=True):
            self.ends[self.suffix[state]] |= self.ends[state]
        self.ends[0] = set()
        self.whole: list[frozenset[int]] = [frozenset()] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            own = {n for n, end in self.ends[state] if end == len(sequences[n]) <= self.longest[state]}
            self.whole[state] = self.whole[self.suffix[state]] | own

    def _new(self, length: int, steps: dict[int, int], suffix: int) -> int:
        self.steps.append(steps)
        self.longest.append(length)
        self.suffix.append(suffix)
        self.ends.append(set())
        return len(self.steps) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state for `state`'s runs plus `symbol`, made separate if longer runs share it."""
        target = self.steps[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        twin = self._new(self.longest[state] + 1, dict(self.steps[target]), self.suffix[target])
        self.suffix[target] = twin
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = twin
            state = self.suffix[state]
        return twin

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.steps[last]:
            return self._split(last, symbol)
        added = self._new(self.longest[last] + 1, {}, 0)
        state = last
        while state >= 0 and symbol not in self.steps[state]:
            self.steps[state][symbol] = added
            state = self.suffix[state]
        if state >= 0:
            self.suffix[added] = self._split(state, symbol)
        return added

    def match(self, symbols: list[int]) -> list[tuple[int, int]]:
        """Matching statistics: after each symbol, the state and length of the longest run that ends there."""
        state, length, found = 0, 0, []
        for symbol in symbols:
            while state and symbol not in self.steps[state]:
                state = self.suffix[state]
                length = self.longest[state]
            if symbol in self.steps[state]:
                state = self.steps[state][symbol]
                length += 1
            found.append((state, length))
        return found
