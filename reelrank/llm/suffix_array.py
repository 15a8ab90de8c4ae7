"""Suffix arrays of byte strings by induced sorting, with numpy.

Suffixes are smaller (S) or larger (L) than the one that follows them.  The
leftmost of each run of S-suffixes are sorted first; from their order follows
that of all L-suffixes in one pass over the array, and from those the order of
all S-suffixes in a pass back.  A pass handles all entries of a bucket that are
known so far at once.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last position must hold the unique smallest value."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    ends = differs[np.searchsorted(differs, np.arange(n - 1))]
    return np.append(text[ends] < text[ends + 1], True)


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    If those are given in text order instead, they come out ordered by the text
    up to the next one.
    """
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    order = np.full(len(text), -1, dtype=np.int64)

    def put(found: np.ndarray, at: np.ndarray, way: int) -> None:
        """Append suffixes to the buckets of their first values, at the front (1) or from the back (-1)."""
        first = text[found]
        by_first = np.argsort(first, kind="stable")
        found, first = found[by_first], first[by_first]
        count = np.bincount(first, minlength=len(at))
        order[at[first] + way * (np.arange(len(found)) - (np.cumsum(count) - count)[first])] = found
        at += way * count

    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=len(sizes)))
    heads = begins.copy()
    for value in range(len(sizes)):
        done = begins[value]
        while done < heads[value]:
            part, done = order[done:heads[value]], heads[value]
            before = part[part > 0] - 1
            put(before[~smaller[before]], heads, 1)
        part = seeds[seed_ends[value - 1] if value else 0:seed_ends[value]]
        before = part[part > 0] - 1
        put(before[~smaller[before]], heads, 1)
    tails = ends - 1
    for value in range(len(sizes) - 1, -1, -1):
        done = ends[value] - 1
        while done > tails[value]:
            part, done = order[tails[value] + 1:done + 1][::-1], tails[value]
            before = part[part > 0] - 1
            put(before[smaller[before]], tails, -1)
        part = order[begins[value]:heads[value]][::-1]
        before = part[part > 0] - 1
        put(before[smaller[before]], tails, -1)
    order[0] = len(text) - 1
    return order


def ranked(names: np.ndarray, spans: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of ``names``, as far as ``depth`` characters of text tell.

    ``spans`` are the lengths of text that the names stand for.  Each round
    renames every place by its own name and the one that follows it, and so
    doubles what a name stands for.
    """
    ranks, n, step = names, len(names), 1
    while True:
        covered = np.append(np.cumsum(spans), np.full(step, np.iinfo(np.int64).max // 2))
        least = (covered[step - 1:step - 1 + n] - np.append(0, covered[:n - 1])).min()
        order = np.argsort(ranks, kind="stable")
        if least >= depth or step >= n or ranks.max() == n - 1 and len(np.unique(ranks)) == n:
            return order
        pairs = ranks * (n + 1) + np.append(ranks[step:] + 1, np.zeros(min(step, n), dtype=np.int64))[:n]
        ranks = np.unique(pairs, return_inverse=True)[1]
        step *= 2


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` (bytes) in the order of what follows them, by at least ``depth`` bytes."""
    text = np.append(data.astype(np.int64) + 1, 0)
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        by_part = induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        by_part = by_part[is_leftmost[by_part]]
        spans = np.diff(np.append(leftmost, len(text)))
        span = np.zeros(len(text), dtype=np.int64)
        span[leftmost] = spans
        new = np.append(True, ~_equal_parts(text, by_part[1:], by_part[:-1], span))
        names = np.zeros(len(text), dtype=np.int64)
        names[by_part] = np.cumsum(new) - 1
        leftmost = leftmost[ranked(names[leftmost], spans, depth)]
    return induce(text, smaller, leftmost)[1:]


def _equal_parts(text: np.ndarray, one: np.ndarray, other: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Whether the parts up to and including the next leftmost place are the same."""
    equal = span[one] == span[other]
    going = np.flatnonzero(equal)
    step = 0
    while len(going):
        same = text[np.minimum(one[going] + step, len(text) - 1)] == text[np.minimum(other[going] + step, len(text) - 1)]
        equal[going[~same]] = False
        going = going[same]
        going = going[span[one[going]] > step]
        step += 1
    return equal
