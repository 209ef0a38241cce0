"""Suffix order of byte strings by two-stage sorting.

Only suffixes that are smaller than their successors are sorted directly. All
others follow from the order of their successors, by one scan over the buckets of
first bytes. Comparisons look at a bounded number of bytes, which is all that
finding repeats of a given length needs.
"""

from __future__ import annotations

import numpy as np


def leading_words(data: np.ndarray, more: int) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow
    the data, for ``more`` positions beyond its end as well."""
    word = np.zeros(len(data) + more + 8, np.uint64)
    word[:len(data)] = data
    for shift in (1, 2, 4):
        word[:-shift] = word[:-shift] << np.uint64(8 * shift) | word[shift:]
    return word[:len(data) + more]


def sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The positions ordered by the ``depth`` bytes that begin there."""
    at = at[np.argsort(words[at])]
    key = words[at]
    group = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
    for offset in range(8, depth, 8):
        size = np.bincount(group)
        tied = np.flatnonzero(size[group] > 1)
        if not len(tied):
            break
        key = words[at[tied] + offset]
        order = np.lexsort((key, group[tied]))
        at[tied] = at[tied][order]
        key = key[order]
        new = np.zeros(len(at), np.int64)
        new[tied[1:]] = (key[1:] != key[:-1]) & (group[tied][1:] == group[tied][:-1])
        new[1:] += group[1:] != group[:-1]
        group = np.cumsum(new)
    return at


def suffix_order(data: np.ndarray, wanted: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions (a mask over ``data``) in the order of their suffixes,
    which is exact for the first ``depth`` bytes. ``words``: :func:`leading_words`."""
    n = len(data)
    place = np.arange(n)
    if not n:
        return place
    # A run of equal bytes is as its last byte is: smaller than what follows, or larger.
    turns = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    rises = np.append(data[turns[:-1]] < data[turns[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(turns, prepend=-1))
    # Needed besides the wanted: successors, up to the first that is sorted directly.
    last_wanted = np.maximum.accumulate(np.where(wanted, place, -1))
    last_smaller = np.concatenate(([-1], np.maximum.accumulate(np.where(smaller, place, -1))[:-1]))
    needed = last_wanted > last_smaller
    induced = needed & ~smaller

    direct = sort_directly(np.flatnonzero(needed & smaller), words, depth)
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[-1]:
        waiting[data[-1]].append(np.array([n - 1]))
    order = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Deal the predecessors to their buckets; return those of this bucket."""
        before = found[found > 0] - 1
        before = before[induced[before]]
        first = data[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        cuts = np.flatnonzero(np.diff(first, prepend=-1, append=256).astype(bool)) if len(first) else []
        own = before[:0]
        for a, b in zip(cuts, cuts[1:]):
            if first[a] == byte:
                own = before[a:b]
            else:
                waiting[first[a]].append(before[a:b])
        return own

    data = data.astype(np.int16)
    for byte in range(256):
        if waiting[byte]:
            found = np.concatenate(waiting[byte])
            waiting[byte] = []
            while len(found):
                order.append(found)
                found = induce(found, byte)
        found = direct[edges[byte]:edges[byte + 1]]
        if len(found):
            order.append(found)
            induce(found, byte)
    order = np.concatenate(order or [place[:0]])
    return order[wanted[order]]


def common_prefixes(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in the order, up to ``depth``."""
    shared = np.zeros(len(order), np.int64)
    going = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        differ = words[order[going] + offset] ^ words[order[going - 1] + offset]
        same = differ == 0
        shared[going[same]] += 8
        differ, rest = differ[~same], going[~same]
        for k in range(1, 8):  # leading bytes without a difference
            shared[rest[differ < np.uint64(1) << np.uint64(64 - 8 * k)]] += 1
        going = going[same]
    return np.minimum(shared, depth)
