"""Greedy string tiling of benchmark items over documents."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Stand for words already covered, one for each side, so that they never match.
USED_ITEM, USED_TEXT = (np.uint64(1 << 62), np.uint64(1 << 61))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), base))))


class _Rolling:
    """Karp-Rabin hashes of all windows of a sequence, for any window length."""

    def __init__(self, words: np.ndarray):
        mixed = words * np.uint64(0xD6E8FEB86659FD93) ^ words >> np.uint64(7)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed * _powers(BASE, len(words)))))
        self.back = _powers(INVERSE, len(words))

    def windows(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.back[:n] if n > 0 else np.empty(0, np.uint64)


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[int]:
    """Lengths of the tiles that cover ``item`` with pieces of ``text`` in any order.

    The longest common run of uncovered words is marked again and again, on
    both sides, until none of at least ``least`` words is left.
    """
    item, text, tiles = item.copy(), text.copy(), []
    while True:
        a, b = _Rolling(item), _Rolling(text)
        low, high = least - 1, min(len(item), len(text))
        while low < high:  # a common run of some length implies one of each shorter length
            size = (low + high + 1) // 2
            low, high = (size, high) if np.isin(a.windows(size), b.windows(size)).any() else (low, size - 1)
        if low < least:
            return tiles
        there, marked = b.windows(low), 0
        for i in np.flatnonzero(np.isin(a.windows(low), there)):
            for j in np.flatnonzero(there == a.windows(low)[i]):
                if np.array_equal(item[i : i + low], text[j : j + low]):
                    item[i : i + low], text[j : j + low] = USED_ITEM, USED_TEXT
                    tiles.append(int(low))
                    marked += 1
                    break
        if not marked:  # only a collision of hashes
            return tiles


class Benchmark:
    """A bounded set of test items, searched for in any number of texts."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]], least: int, coverage: float):
        words = [(i, WORD.findall((t or "").lower())) for i, t in items]
        self.ids = [i for i, w in words if w]
        self.number: dict[str, int] = {}
        self.items = [
            np.array([self.number.setdefault(x, len(self.number) + 1) for x in w], np.uint64) for _, w in words if w
        ]
        self.least, self.coverage = least, coverage
        self.seeds = {}
        for size in {min(least, len(w)) for w in self.items}:
            mine = [n for n, w in enumerate(self.items) if min(least, len(w)) == size]
            grams = [_Rolling(self.items[n]).windows(size) for n in mine]
            owner = np.repeat(mine, [len(g) for g in grams])
            place = np.concatenate([np.arange(len(g)) for g in grams])
            order = np.argsort(flat := np.concatenate(grams), kind="stable")
            self.seeds[size] = flat[order], owner[order], place[order]

    def find(self, text: str | None) -> list[tuple[int | None, float, int]]:
        """``(item id, share of its words covered, number of tiles)`` of each item that the text leaks."""
        known = self.number.get
        words = np.array([known(w, 0) for w in WORD.findall((text or "").lower())], np.uint64)
        found = []
        for size, (grams, owner, place) in self.seeds.items():
            strange = np.concatenate(([0], np.cumsum(words == 0)))
            at = np.flatnonzero(strange[size:] == strange[: max(len(strange) - size, 0)])
            if not len(at):
                continue
            here = _Rolling(words).windows(size)[at]
            first = np.searchsorted(grams, here)
            seen = grams[np.minimum(first, len(grams) - 1)] == here
            at, here = at[seen], here[seen]
            if not len(at):
                continue
            shared = np.flatnonzero(np.isin(grams, here))
            for n in np.unique(owner[shared]):
                item, mine = self.items[n], shared[owner[shared] == n]
                if self._spread(place[mine], size, len(item)).sum() < self.coverage * len(item):
                    continue
                near = self._spread(at[np.isin(here, grams[mine])], size, len(words))
                gaps = near | np.concatenate(([False], near[:-1]))  # one stranger between separate passages
                tiles = tile(item, np.where(near, words, USED_TEXT)[gaps], size)
                if sum(tiles) >= self.coverage * len(item):
                    found.append((self.ids[n], sum(tiles) / len(item), len(tiles)))
        return found

    @staticmethod
    def _spread(starts: np.ndarray, size: int, length: int) -> np.ndarray:
        """Which of ``length`` words lie in a window of ``size`` words from one of the starts."""
        edge = np.zeros(length + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + size, -1)
        return np.cumsum(edge[:-1]) > 0
