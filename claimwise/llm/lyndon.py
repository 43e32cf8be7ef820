"""Periodic runs of a sequence, from its Lyndon words under both orders of the alphabet.

A run is a stretch with a smallest period that no neighbour extends. Each run
holds a Lyndon word of the length of its period which is also the longest
Lyndon word at its place, under one of the two orders. Baier's grouping, the
first phase of a suffix sorter, gives those lengths directly; the words are
then extended to both sides as far as the sequence repeats itself.
"""

from __future__ import annotations

import numpy as np


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by their first letter, then the groups are taken from
    the largest to the smallest. Each suffix of a group is appended to the
    nearest one before it that lies in a smaller group; those it was appended to
    form new groups, right after their old one. When a group's turn comes, what
    its suffixes have in common is their longest Lyndon word.
    """
    size = len(letters)
    alphabet = sorted(set(letters))
    rank = {letter: n + 1 for n, letter in enumerate(alphabet)}
    group = [0, *map(rank.__getitem__, letters)]  # position 0 stands before the sequence
    members: list[list[int]] = [[] for _ in range(len(alphabet) + 1)]
    for i in range(1, size + 1):
        members[group[i]].append(i)
    common = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1] = 0
    lengths = [0] * (size + 1)
    smaller = list(range(size + 1))  # leads to the nearest position at or before this one that had no turn yet

    current = len(members) - 1
    while current > 0:
        width = common[current]
        turn = [i for i in members[current] if group[i] == current]
        for i in turn:
            lengths[i] = width
            smaller[i] = i - 1
        appended: dict[int, int] = {}
        for i in turn:
            j = i
            while smaller[j] != j:
                smaller[j] = j = smaller[smaller[j]]
            if j:
                appended[j] = appended.get(j, 0) + 1
        parts: dict[tuple[int, int], list[int]] = {}
        for j, times in appended.items():
            parts.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(parts, reverse=True):
            new = len(members)
            members.append(parts[times, old])
            common.append(common[old] + times * width)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for j in members[new]:
                group[j] = new
        current = below[current]
    return lengths[1:]


def _equal_steps(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements two arrays have in common."""
    size, at, width = min(len(one), len(other)), 0, 64
    while at < size:
        differ = one[at : min(at + width, size)] != other[at : min(at + width, size)]
        if differ.any():
            return at + int(differ.argmax())
        at += width
        width *= 4
    return size


def _repeating_stretches(letters: np.ndarray, shortest: int, exponent: int) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` outside of which no run can lie.

    Every window of ``width`` elements in a run occurs again one period away, so
    elements in no window that repeats are left out. Hashes may take different
    windows for equal, which only leaves more to look at.
    """
    width = min(max(shortest, exponent * p) - 2 * p + 1 for p in range(1, shortest + 1))
    if len(letters) < shortest:
        return []
    keys = np.zeros(len(letters) - width + 1, np.uint64)
    for k in range(width):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + letters[k : k + len(keys)].astype(np.uint64)
    keys ^= keys >> np.uint64(32)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    change = np.zeros(len(letters) + 1, np.int64)
    change[: len(keys)] += found
    change[width : width + len(keys)] -= found
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= shortest]


def runs(letters: np.ndarray, shortest: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``shortest`` elements and ``exponent`` (2 or more) periods.

    They are ordered by start, then period. Elements are compared as integers; each run comes once.
    """
    found = set()
    for begin, end in _repeating_stretches(letters, shortest, exponent):
        stretch = letters[begin:end]
        backwards = stretch[::-1]
        for order in (stretch, -stretch):
            words = np.array(lyndon_lengths(order.tolist()))
            at = np.arange(len(words))
            for k in range(1, exponent - 1):  # a run holds its Lyndon word this often, in a row
                at = at[at + k * words[at] < len(words)]
                at = at[words[at + k * words[at]] == words[at]]
            seen: dict[int, int] = {}
            for i, period in zip(at.tolist(), words[at].tolist()):
                if i + period <= seen.get(period, 0):
                    continue
                last = i + period + _equal_steps(stretch[i:], stretch[i + period :])
                first = i - _equal_steps(backwards[len(words) - i :], backwards[len(words) - i - period :])
                seen[period] = last
                if last - first >= max(shortest, exponent * period):
                    found.add((begin + first, last - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))
