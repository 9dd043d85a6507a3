"""Suffix arrays by grouping suffixes that start with the same Lyndon word.

The Lyndon prefix of a suffix reaches to the next smaller suffix. Groups start as the
suffixes of one letter and are visited from the largest down. The one visited is complete:
each member is appended to the prefix of the nearest suffix on its left that lies in a
smaller group, and suffixes extended this way move up to a group of their own. At the end a
suffix is its group's prefix followed by a smaller suffix, so one pass in ascending order
puts the members of every group in place.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (whole numbers) in ascending order."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    initial = np.argsort(text, kind="stable")
    _, first, sizes = np.unique(text[initial], return_index=True, return_counts=True)
    group = np.empty(n, np.int64)
    group[initial] = np.repeat(first, sizes)
    last = np.zeros(n, np.int64)
    last[first] = first + sizes - 1
    place = np.empty(n, np.int64)
    place[initial] = np.arange(n)
    order, group, last, place = initial.tolist(), group.tolist(), last.tolist(), place.tolist()
    smaller = [-2] * n  # nearest suffix on the left in a smaller group; -2 while unknown
    after = list(range(1, n + 1))  # end of the prefix so far
    top = n - 1
    while top >= 0:
        low = group[order[top]]
        gained: dict[int, int] = {}
        for s in order[low:top + 1]:
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p] if smaller[p] != -2 else p - 1
            smaller[s] = p
            if p >= 0:
                gained[p] = gained.get(p, 0) + 1
                if after[s] > after[p]:
                    after[p] = after[s]
        level, times = list(gained), 1
        while level:
            moved: dict[int, int] = {}
            for p in level:
                g = group[p]
                to = last[g] - moved.get(g, 0)
                moved[g] = moved.get(g, 0) + 1
                other, at = order[to], place[p]
                order[to], order[at], place[p], place[other] = p, other, to, at
            for g, count in moved.items():
                end = last[g]
                start = end - count + 1
                if start != g:
                    last[g], last[start] = start - 1, end
                    for p in order[start:end + 1]:
                        group[p] = start
            times += 1
            level = [p for p in level if gained[p] >= times]
        top = low - 1
    waiting = np.argsort(after, kind="stable")
    cuts = np.searchsorted(np.asarray(after)[waiting], np.arange(n + 2)).tolist()
    waiting = waiting.tolist()
    out, free = [0] * n, {}
    s = n
    for at in range(-1, n):
        if at >= 0:
            s = out[at]
        for q in waiting[cuts[s]:cuts[s + 1]]:
            g = group[q]
            to = free.get(g, g)
            out[to], free[g] = q, to + 1
    return np.array(out)


def repeated_strings(text: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """Whether the string of ``length`` letters at each of ``starts`` also begins at another of them."""
    inside = np.zeros(len(text), dtype=bool)
    inside[starts] = True
    order = suffix_array(text)
    order = order[inside[order]]
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for k in range(length):
        same &= text[order[:-1] + k] == text[order[1:] + k]
    twice = np.zeros(len(text), dtype=bool)
    twice[order[:-1][same]] = twice[order[1:][same]] = True
    return twice[starts]
