"""Suffix arrays by induced sorting, and common prefixes with the suffix sorted before.

A suffix is small if it sorts before the one that starts a place later, else
large. The leftmost small suffixes (a large one stands before them) are sorted
first: the substrings between them are named by rank, and where names repeat the
sequence of names is sorted the same way. One scan from the left then places all
large suffixes and one from the right all small ones. Time is linear in the
length of the sequence.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.texts import mix, range_hashes


BUCKET_COST = 100
"""A bucket of its own takes about as long as placing so many suffixes one by one."""


def _small(s: np.ndarray) -> np.ndarray:
    """Which suffixes are small; each place takes after the next change of value."""
    rises = np.append(s[:-1] < s[1:], True)
    changes = np.append(s[:-1] != s[1:], True)
    following = np.minimum.accumulate(np.where(changes, np.arange(len(s)), len(s))[::-1])[::-1]
    return rises[following]


def _induce(s: list[int], small: list[bool], leftmost: list[int], ends: np.ndarray) -> list[int]:
    """Place every suffix, given the leftmost small ones in order."""
    order = [-1] * len(s)
    free = ends.tolist()
    for i in reversed(leftmost):
        free[s[i]] -= 1
        order[free[s[i]]] = i
    free = [0, *ends[:-1].tolist()]
    for i in order:
        if i > 0 and not small[i - 1]:
            c = s[i - 1]
            order[free[c]] = i - 1
            free[c] += 1
    free = ends.tolist()
    for k in range(len(s) - 1, -1, -1):
        i = order[k]
        if i > 0 and small[i - 1]:
            c = s[i - 1]
            free[c] -= 1
            order[free[c]] = i - 1
    return order


def _place(order: np.ndarray, found: np.ndarray, values: np.ndarray, free: np.ndarray, step: int) -> None:
    """Put suffixes, in this order, at the next free places of their buckets."""
    by_bucket = np.argsort(values, kind="stable")
    found, values = found[by_bucket], values[by_bucket]
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    counts = np.diff(new, append=len(values))
    rank = np.arange(len(values)) - np.repeat(new, counts)
    order[free[values] + step * rank] = found
    free[values[new]] += step * counts


def _induce_buckets(s: np.ndarray, small: np.ndarray, leftmost: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same as ``_induce``, a bucket at a time: for long sequences of few values."""
    order = np.full(len(s), -1)
    begins = np.append(0, ends[:-1])
    last = ends - 1
    _place(order, leftmost[::-1], s[leftmost[::-1]], last, -1)
    next_large = begins.copy()

    def induce(batch: np.ndarray, want_small: bool, free: np.ndarray, step: int) -> None:
        before = batch[batch > 0] - 1
        before = before[small[before] == want_small]
        if len(before):
            _place(order, before, s[before], free, step)

    for c in range(len(ends)):
        done = begins[c]
        while done < next_large[c]:  # equal neighbours come back to the same bucket
            batch = order[done:next_large[c]]
            done = next_large[c]
            induce(batch, False, next_large, 1)
        induce(order[last[c] + 1:ends[c]], False, next_large, 1)
    last = ends - 1
    for c in range(len(ends) - 1, -1, -1):
        done = ends[c] - 1
        while done > last[c]:
            batch = order[last[c] + 1:done + 1][::-1]
            done = last[c]
            induce(batch, True, last, -1)
        induce(order[begins[c]:next_large[c]][::-1], True, last, -1)
    return order


def _induced(s: np.ndarray, small: np.ndarray, leftmost: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if len(ends) * BUCKET_COST < len(s):
        return _induce_buckets(s, small, leftmost, ends)
    return np.array(_induce(s.tolist(), small.tolist(), leftmost.tolist(), ends))


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order. ``s`` holds whole numbers from 0
    and ends with its only 0."""
    if len(s) == 1:
        return np.zeros(1, np.int64)
    small = _small(s)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.cumsum(np.bincount(s))
    order = _induced(s, small, starts, ends)
    # Name the substrings from one leftmost small suffix to the next.
    is_start = np.zeros(len(s), dtype=bool)
    is_start[starts] = True
    ranked = order[is_start[order]]
    number = np.zeros(len(s), np.int64)
    number[starts] = np.arange(len(starts))
    stops = np.append(starts[1:] + 1, len(s))
    content = range_hashes(mix(s.astype(np.uint64)), starts, stops)[number[ranked]]
    names = np.zeros(len(starts), np.int64)
    names[number[ranked]] = np.cumsum(np.append(0, content[1:] != content[:-1]))
    if names.max() + 1 < len(starts):
        ranked = starts[suffix_array(names)]
    return _induced(s, small, ranked, ends)


def common_prefixes(s: np.ndarray, order: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place in text order: how much its suffix has in common with the one
    sorted before it, counted up to ``longest``, and where that one starts. All
    places grow their common part together, by halving steps, comparing hashes."""
    before = np.zeros(len(s), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    at, values = np.arange(len(s)), mix(s.astype(np.uint64) + np.uint64(1))
    common = np.zeros(len(s), np.int64)
    step = 1 << (longest.bit_length() - 1)
    while step:
        fits = np.flatnonzero((common + step <= longest) & (np.maximum(at, before) + common + step <= len(s)))
        mine, other = at[fits] + common[fits], before[fits] + common[fits]
        same = range_hashes(values, mine, mine + step) == range_hashes(values, other, other + step)
        common[fits[same]] += step
        step //= 2
    common[order[0]] = 0
    return common, before
