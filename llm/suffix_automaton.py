"""A suffix automaton: all substrings of a growing set of sequences, in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """States are classes of substrings that end at the same places; state 0 is the empty one."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, following: dict[Hashable, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _exact(self, before: int, item: Hashable) -> int:
        """The state of ``before`` plus ``item``, which exists; it is split off if it also holds longer substrings."""
        found = self.next[before][item]
        if self.length[found] == self.length[before] + 1:
            return found
        split = self._state(dict(self.next[found]), self.link[found], self.length[before] + 1)
        self.link[found] = split
        while before >= 0 and self.next[before].get(item) == found:
            self.next[before][item] = split
            before = self.link[before]
        return split

    def add(self, items: Sequence[Hashable]) -> None:
        last = 0
        for item in items:
            if item in self.next[last]:
                last = self._exact(last, item)
                continue
            new, before = self._state({}, 0, self.length[last] + 1), last
            while before >= 0 and item not in self.next[before]:
                self.next[before][item] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._exact(before, item)
            last = new

    def match(self, items: Sequence[Hashable]) -> list[int]:
        """Matching statistics: for each item, the length of the longest known substring that ends there."""
        follow, link, length = self.next, self.link, self.length
        state, size, out = 0, 0, []
        for item in items:
            while (after := follow[state].get(item)) is None and state:
                state = link[state]
                size = length[state]
            if after is not None:
                state = after
                size += 1
            out.append(size)
        return out
