"""Suffix arrays by linear grouping, without recursion or renaming.

First, suffixes are grouped by their longest prefix that is a Lyndon word.  Groups
start out by first symbol and are taken in descending order; each suffix of a group
points to the nearest one before it in a lower group, and the suffixes pointed at
move into a new group just above their old one, the more pointers the higher.
Then the suffixes are scanned in ascending order.  The suffix before the scanned
one, and on along the pointers, as long as none is placed yet, take the next free
place of their groups: that is their final order.
"""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix the first place of its final group, and the nearest smaller suffix before it (or -1)."""
    count = len(text)
    order = sorted(range(count), key=text.__getitem__)
    place, group, size = [0] * count, [0] * count, [0] * count
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    before = [-1] * count

    def lift(chosen: list[int]) -> None:
        """Moves suffixes to new groups above the rest of their old ones."""
        moved: dict[int, int] = {}
        for i in chosen:
            old = group[i]
            done = moved.get(old, 0)
            target, here = old + size[old] - 1 - done, place[i]
            other = order[target]
            order[here], order[target] = other, i
            place[other], place[i] = here, target
            moved[old] = done + 1
        for old, number in moved.items():
            if number < size[old]:
                new = old + size[old] - number
                size[old] -= number
                size[new] = number
                for i in order[new:new + number]:
                    group[i] = new

    last = count - 1
    while last >= 0:
        first = group[order[last]]
        members = order[first:last + 1]
        if first != last:
            members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if len(pointed) == len(members):
            lift(list(pointed))
        elif pointed:
            by_count: dict[int, list[int]] = {}
            for j, number in pointed.items():
                by_count.setdefault(number, []).append(j)
            for number in sorted(by_count, reverse=True):
                lift(by_count[number])
        last = first - 1
    return group, before


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes in ascending order; a suffix that begins another is smaller."""
    count = len(text)
    group, free = lyndon_groups(text)
    before, free = free, list(range(count))
    out, placed = [-1] * count, bytearray(count)

    def place_from(i: int) -> None:
        while i >= 0 and not placed[i]:
            placed[i] = 1
            at = free[group[i]]
            free[group[i]] = at + 1
            out[at] = i
            i = before[i]

    place_from(count - 1)  # the empty suffix comes first
    for at in range(count):
        place_from(out[at] - 1)
    return out
