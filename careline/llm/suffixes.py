"""Suffix arrays by linear grouping.

Suffixes are first grouped by their Lyndon prefix, the longest Lyndon word they begin
with.  Groups begin as suffixes with equal first symbols.  They are taken in descending
order: each suffix of a group points to the nearest earlier suffix of a smaller group, and
suffixes that are pointed at move to a new group behind their own, those with more pointers
further behind.  One ascending pass over the result then puts the suffixes of each group
in order, following the same pointers.  Nothing is renamed, and there is no recursion.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` in lexicographic order.

    The last symbol must be smaller than all others.
    """
    n = len(symbols)
    order_ = np.argsort(symbols, kind="stable")
    firsts = np.searchsorted(symbols[order_], symbols)
    place_ = np.empty(n, np.int64)
    place_[order_] = np.arange(n)
    order, group, place = order_.tolist(), firsts.tolist(), place_.tolist()
    size = np.bincount(firsts, minlength=n).tolist()
    previous, skip, done = [-1] * n, list(range(-1, n - 1)), bytearray(n)

    last = n - 1
    while last >= 0:
        first = group[order[last]]
        if first == last:
            # Most groups hold one suffix, and so move one at most.
            i = order[last]
            done[i] = 1
            j, passed = i - 1, [i]
            while j >= 0 and done[j]:
                passed.append(j)
                j = skip[j]
            for p in passed:
                skip[p] = j
            previous[i] = j
            if j >= 0 and size[old := group[j]] > 1:
                size[old] -= 1
                to, at = old + size[old], place[j]
                other = order[to]
                order[to], order[at], place[j], place[other] = j, other, to, at
                size[to], group[j] = 1, to
            last -= 1
            continue
        members = sorted(order[first:last + 1])
        pointers: dict[int, int] = {}
        for i in members:
            done[i] = 1
            j, passed = i - 1, [i]
            while j >= 0 and done[j]:
                passed.append(j)
                j = skip[j]
            for p in passed:
                skip[p] = j
            previous[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        by_count: dict[int, list[int]] = {}
        for j, count in pointers.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for j in by_count[count]:
                old = group[j]
                moved[old] = taken = moved.get(old, 0) + 1
                to, at = old + size[old] - taken, place[j]
                other = order[to]
                order[to], order[at], place[j], place[other] = j, other, to, at
            for old, taken in moved.items():
                if taken < size[old]:
                    size[old] -= taken
                    new = old + size[old]
                    size[new] = taken
                    for at in range(new, new + taken):
                        group[order[at]] = new
        last = first - 1

    result, free, placed = [-1] * n, list(range(n)), bytearray(n)
    result[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        s = result[i] - 1
        while s >= 0 and not placed[s]:
            placed[s] = 1
            result[free[group[s]]] = s
            free[group[s]] += 1
            s = previous[s]
    return np.array(result, np.int64)
