"""Suffix arrays by linear grouping.

Suffixes are first sorted into groups that share their Lyndon prefix.  Groups are handled from the
greatest down: every suffix of a group points to the last earlier suffix of a smaller group, and
those targets move up behind their old group, further the more pointers they got.  Afterwards one
pass from the smallest suffix on puts every suffix at its place in its group.  Nothing is renamed or
sorted again at a deeper level.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; a suffix sorts before its extensions."""
    size = len(symbols) + 1
    ranks = np.append(np.unique(symbols, return_inverse=True)[1] + 1, 0)
    order = np.argsort(ranks, kind="stable")
    starts = np.searchsorted(ranks[order], ranks, "left")
    # A group is named by where it starts in ``order``; ``ends`` says where it ends.
    group, order = starts.tolist(), order.tolist()
    place = [0] * size
    for at, suffix in enumerate(order):
        place[suffix] = at
    ends = {int(s): int(s + n) for s, n in zip(*np.unique(starts, return_counts=True))}
    smaller = [-1] * size

    top = size
    while top > 0:
        first = group[order[top - 1]]
        pointers: dict[int, int] = {}
        for suffix in sorted(order[first:top]):
            target = suffix - 1
            while target >= 0 and group[target] >= first:
                target = smaller[target]
            smaller[suffix] = target
            if target >= 0:
                pointers[target] = pointers.get(target, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for target, count in pointers.items():
            moving.setdefault((-count, group[target]), []).append(target)
        for (_, old), targets in sorted(moving.items()):
            end = last = ends[old]
            for target in targets:
                last -= 1
                at, other = place[target], order[last]
                order[at], order[last] = other, target
                place[other], place[target] = at, last
            for target in targets:
                group[target] = last
            ends[old], ends[last] = last, end
        top = first

    result, free = [-1] * size, {}
    result[0] = size - 1
    placed = bytearray(size)
    placed[size - 1] = 1
    for at in range(size):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            start = group[suffix]
            slot = free.get(start, start)
            result[slot], free[start], placed[suffix] = suffix, slot + 1, 1
            suffix = smaller[suffix]
    return np.array(result[1:])
