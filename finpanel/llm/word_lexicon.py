"""A lexicon of frequent words with their token ids, as a minimal automaton in a few small arrays.

Words that end alike share states.  A walk along a word's bytes adds up to the
word's number, and the number tells its ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

#: Longest word in bytes that the lexicon takes.
LONGEST = 40


class _Automaton:
    """States of a minimal automaton: what can follow, and how many words do."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self.known: dict[tuple, int] = {}
        self.states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        self.sizes: list[int] = []
        self.root = self._state(words, 0, len(words), 0)

    def _state(self, words: Sequence[bytes], low: int, high: int, depth: int) -> int:
        """The state for the sorted ``words[low:high]``, which agree up to ``depth``."""
        final = low < high and len(words[low]) == depth
        start, arcs = low + final, []
        while start < high:
            byte, stop = words[start][depth], start + 1
            while stop < high and words[stop][depth] == byte:
                stop += 1
            arcs.append((byte, self._state(words, start, stop, depth + 1)))
            start = stop
        state = (final, tuple(arcs))
        if state not in self.known:
            self.known[state] = len(self.states)
            self.states.append(state)
            self.sizes.append(final + sum(self.sizes[to] for _, to in arcs))
        return self.known[state]


class Lexicon(NamedTuple):
    """Arcs lie at ``base[state] + byte`` where ``owner`` is the state; ``first`` marks where a word's ids begin."""

    base: np.ndarray
    final: np.ndarray
    owner: np.ndarray
    to: np.ndarray
    skipped: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:end]``, or -1; all words move on by one byte at a time."""
        number = np.full(len(starts), -1, np.int64)
        words = np.flatnonzero((ends > starts) & (ends - starts <= LONGEST))
        at, end = starts[words], ends[words]
        state, passed = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        while len(words):
            arc = self.base[state] + data[at]
            on = self.owner[arc] == state
            words, at, end, arc = words[on], at[on] + 1, end[on], arc[on]
            state, passed = self.to[arc], passed[on] + self.skipped[arc]
            over = at == end
            done = over & (self.final[state] == 1)
            number[words[done]] = passed[done]
            words, at, end, state, passed = (x[~over] for x in (words, at, end, state, passed))
        return number


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> Lexicon:
    """The lexicon of words (up to ``LONGEST`` bytes, none empty) and their ids."""
    words = sorted(entries)
    automaton = _Automaton(words)
    order = [automaton.root, *(s for s in range(len(automaton.states)) if s != automaton.root)]
    renamed = {state: new for new, state in enumerate(order)}
    base, final = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    owner, to, skipped = ([-1] * 2048 for _ in range(3))
    free = tail = 0
    # States with several arcs go one behind the other, each as close as it fits; single arcs fill the gaps.
    for state in sorted(range(len(order)), key=lambda s: -len(automaton.states[s][1])):
        is_final, arcs = automaton.states[state]
        final[renamed[state]] = is_final
        if not arcs:
            continue
        if len(arcs) == 1:
            free = owner.index(-1, max(free, arcs[0][0]))
            place = free - arcs[0][0]
        else:
            while any(owner[tail + byte] != -1 for byte, _ in arcs):
                tail += 1
            place = tail
        base[renamed[state]], passed = place, int(is_final)
        for byte, target in arcs:
            owner[place + byte], to[place + byte], skipped[place + byte] = renamed[state], renamed[target], passed
            passed += automaton.sizes[target]
        if max(place, tail) + 1024 > len(owner):
            for table in (owner, to, skipped):
                table.extend([-1] * len(table))
    used = int(base.max()) + 256
    ids = [entries[word] for word in words]
    first = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
    return Lexicon(base, final, *(np.array(x[:used]) for x in (owner, to, skipped)), first,
                   np.array([i for x in ids for i in x], np.int64))
