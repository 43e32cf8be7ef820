"""Counts of word sequences in a trie of hash tables, small enough for one task.

A sequence of up to three word numbers is one integer, so that tables are plain
arrays and many sequences are counted at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in a sequence, and bits of each; unused places at the end are 0, which is no word.
LONGEST, BITS = 3, 21
#: Bits of a key that lead from a node to the next one.
STEP = 3
MIX = np.uint64(0x9E3779B97F4A7C15)


def distinct_windows(numbers: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the different windows of ``length`` numbers that begin at ``starts``, in order, and how often each occurs."""
    keys = np.zeros(len(starts), np.int64)
    for k in range(length):
        keys |= numbers[starts + k] << BITS * (LONGEST - 1 - k)
    return np.unique(keys, return_counts=True)


def words_of(keys: np.ndarray) -> list[np.ndarray]:
    """First, second and third word numbers of the sequences."""
    return [keys >> BITS * (LONGEST - 1 - k) & (1 << BITS) - 1 for k in range(LONGEST)]


class Table:
    """A hash table in two arrays; key 0 marks a free place."""

    def __init__(self, room: int = 1 << 10):
        self.keys, self.times, self.size = np.zeros(room, np.int64), np.zeros(room, np.int64), 0

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        """Count different keys."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            held = self.entries()
            self.__init__(1 << (4 * (self.size + len(keys))).bit_length())
            self.add(*held)
        last = len(self.keys) - 1
        at = (keys.astype(np.uint64) * MIX >> np.uint64(64 - last.bit_length())).astype(np.int64)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]  # where several want one place, one of them gets it
            mine = self.keys[at] == keys
            self.times[at[mine]] += times[mine]
            self.size += int(np.count_nonzero(free & mine))
            keys, times, at = keys[~mine], times[~mine], at[~mine] + 1 & last

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        used = np.flatnonzero(self.keys)
        return self.keys[used], self.times[used]


class HatTrie:
    """Counts sequences. A table with more than ``burst`` of them becomes a node with a table for each next digit."""

    def __init__(self, burst: int = 1 << 15):
        self.burst = burst
        self.root: Table | list = Table()

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        """Count different sequences, given in order."""
        self.root = self._add(self.root, BITS * LONGEST - STEP, keys, times)

    def _add(self, node: Table | list, shift: int, keys: np.ndarray, times: np.ndarray) -> Table | list:
        if isinstance(node, Table):
            node.add(keys, times)
            if node.size <= self.burst or shift < 0:
                return node
            keys, times = node.entries()
            order = np.argsort(keys)
            keys, times, node = keys[order], times[order], [Table() for _ in range(1 << STEP)]
        edges = np.searchsorted(keys >> shift & (1 << STEP) - 1, np.arange((1 << STEP) + 1))
        for digit in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[digit], edges[digit + 1])
            node[digit] = self._add(node[digit], shift - STEP, keys[part], times[part])
        return node

    def _tables(self, node: Table | list) -> Iterator[Table]:
        if isinstance(node, Table):
            yield node
        else:
            for below in node:
                yield from self._tables(below)

    @property
    def size(self) -> int:
        return sum(table.size for table in self._tables(self.root))

    def take(self, left: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Empty whole tables, the largest first, until at most ``left`` sequences remain; return what they held, in order."""
        size, taken = self.size, [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for table in sorted(self._tables(self.root), key=lambda t: t.size, reverse=True):
            if size <= left:
                break
            size -= table.size
            taken.append(table.entries())
            table.__init__()
        keys, times = map(np.concatenate, zip(*taken))
        order = np.argsort(keys)
        return keys[order], times[order]
