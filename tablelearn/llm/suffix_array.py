"""Suffix arrays by linear grouping."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in their order; the last symbol must be smaller than all others.

    First the suffixes are put into groups that share their longest Lyndon
    prefix: groups are taken from the highest to the lowest, and each moves
    the nearest smaller suffix before each of its members behind the rest of
    that suffix's own group.  Then the groups' inner order follows in one pass
    from the lowest suffix up: whenever a suffix is in place, those whose
    Lyndon prefix ends there take the next free place of their groups.
    """
    n = len(symbols)
    first = np.argsort(symbols, kind="stable")
    ordered = symbols[first]
    opens = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(np.append(opens, n))
    start = np.empty(n, np.int64)
    start[first] = np.repeat(opens, sizes)
    place = np.empty(n, np.int64)
    place[first] = np.arange(n)
    end_at = np.zeros(n + 1, np.int64)
    end_at[opens] = opens + sizes
    # groups are ranges of ``order``, named by their first place
    order, group, place, end = first.tolist(), start.tolist(), place.tolist(), end_at.tolist()
    smaller = _group_by_lyndon_prefix(order, group, place, end)

    free, done = list(range(n)), [False] * n
    result = [0] * n
    result[0] = n - 1
    done[n - 1] = True
    for i in range(n):
        j = result[i] - 1
        while j >= 0 and not done[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            done[j] = True
            j = smaller[j]
    return np.array(result)


def _group_by_lyndon_prefix(order: list[int], group: list[int], place: list[int], end: list[int]) -> list[int]:
    """Split the groups by first symbol into groups by longest Lyndon prefix; returns each suffix's nearest smaller one before it."""
    smaller = [-1] * len(order)
    top = len(order)

    def move_back(chosen: list[int]) -> None:
        """Make ``chosen``, all of one group, a group of its own behind the rest of it."""
        old = group[chosen[0]]
        new = end[old]
        for j in chosen:
            new -= 1
            other, at = order[new], place[j]
            order[at], order[new], place[other], place[j] = other, j, at, new
        if new != old:
            end[new], end[old] = end[old], new
            for j in chosen:
                group[j] = new

    while top:
        low = group[order[top - 1]]
        if top - low == 1:
            i = order[low]
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0 and end[group[j]] - group[j] > 1:
                move_back([j])
        else:
            times: dict[int, int] = {}
            for i in sorted(order[low:top]):
                j = i - 1
                while j >= 0 and group[j] >= low:
                    j = smaller[j]
                smaller[i] = j
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
            together: dict[tuple[int, int], list[int]] = {}
            for j, n in times.items():
                together.setdefault((-n, group[j]), []).append(j)
            for key in sorted(together):
                move_back(together[key])
        top = low
    return smaller
