"""Suffix arrays by induced sorting, and the permuted common prefixes of neighbours.

The text is an array of bytes in which 0 occurs once, at the end, and a 1 ends
each earlier piece of the text. No common prefix goes past a 1: these marks
count as different letters, ordered by position. Every step handles a whole
bucket of suffixes at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MARK = 1


def joined(pieces: Iterable[bytes]) -> np.ndarray:
    """Pieces of UTF-8 as one text; bytes from 0xFE on, which UTF-8 never has, make room for the marks."""
    data = np.frombuffer(b"\xff".join(pieces) + b"\xfe", np.uint8)
    return data + np.uint8(2)


def _classify(text: np.ndarray) -> np.ndarray:
    """Starts of the leftmost smaller suffixes: smaller than the next suffix, after one that is larger."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    smaller = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)  # one value for each run of equal bytes
    starts = np.append(0, ends[:-1] + 1)
    return starts[1:][smaller[1:] & ~smaller[:-1]].astype(np.int32)


def _place(out: np.ndarray, free: np.ndarray, step: int, found: np.ndarray, letters: np.ndarray) -> None:
    """Put suffixes into the next free places of their buckets, in the order given."""
    order = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=256)
    nth = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[np.repeat(free, counts) + step * nth] = found[order]
    free += step * counts


def _induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    out = np.empty(len(text), np.int32)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    first = text[leftmost]
    cuts = np.searchsorted(first, np.arange(257))
    letters = np.flatnonzero(sizes)

    larger = heads.copy()  # suffixes larger than the next one fill each bucket from its start
    for letter in letters:
        done = heads[letter]
        while done < larger[letter]:  # a run of one letter grows by one at a time
            wave = out[done : larger[letter]] - 1
            done = larger[letter]
            before = text[wave]
            _place(out, larger, 1, wave[before >= letter], before[before >= letter])
        wave = leftmost[cuts[letter] : cuts[letter + 1]] - 1
        if len(wave):
            wave = wave[text[wave] > letter]
            _place(out, larger, 1, wave, text[wave])

    smaller = ends - 1  # the others fill it from its end
    for letter in letters[::-1]:
        if letter <= MARK:  # in order already
            out[heads[letter] : ends[letter]] = leftmost[cuts[letter] : cuts[letter + 1]]
            continue
        done = ends[letter] - 1
        while done > smaller[letter]:
            wave = out[smaller[letter] + 1 : done + 1][::-1] - 1
            done = smaller[letter]
            before = text[wave]
            ours = (before <= letter) & (before > MARK)
            _place(out, smaller, -1, wave[ours], before[ours])
        wave = out[heads[letter] : larger[letter]][::-1] - 1
        before = text[wave]
        ours = (before < letter) & (before > MARK)
        _place(out, smaller, -1, wave[ours], before[ours])
    return out


def _name(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each leftmost smaller suffix, how many have a smaller substring up to the next such suffix."""
    size = np.diff(leftmost, append=len(text))
    nth = np.empty(len(text), np.int32)
    nth[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    at = nth[ordered]
    ends = text[np.minimum(ordered + size[at], len(text) - 1)] <= MARK
    same = (size[at[1:]] == size[at[:-1]]) & ~ends[1:] & ~ends[:-1] & (text[ordered[1:]] > MARK)
    left, k = np.flatnonzero(same), 0
    while len(left):
        equal = text[ordered[left] + k] == text[ordered[left + 1] + k]
        same[left[~equal]] = False
        k += 1
        left = left[equal & (size[at[left]] >= k)]
    names = np.empty(len(leftmost), np.int64)
    names[at] = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(at))))
    return names


def _rank(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names: groups of neighbours get new names until all differ."""
    bits = max(1, len(names).bit_length())
    group, width = max(2, 63 // bits), 1  # so many names fit into one integer
    left = np.flatnonzero(np.bincount(names, minlength=len(names))[names] > 1)
    while len(left):
        key = names[left]
        for k in range(1, group):
            key = (key << bits) | names[np.minimum(left + k * width, len(names) - 1)]
        order = np.argsort(key)
        key, at = key[order], np.arange(len(left))
        old, new = key >> (bits * (group - 1)), np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        names[left[order]] = old - first + np.maximum.accumulate(np.where(new, at, 0))
        tied = np.empty(len(left), bool)
        tied[order] = ~(new & np.append(new[1:], True))
        left = left[tied]
        width *= group
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text``, in order."""
    leftmost = _classify(text)
    rough = _induce(text, leftmost[np.argsort(text[leftmost], kind="stable")])
    chosen = np.zeros(len(text), bool)
    chosen[leftmost] = True
    ranks = _rank(_name(text, leftmost, rough[chosen[rough]]))
    ordered = np.empty_like(leftmost)
    ordered[ranks] = leftmost
    return _induce(text, ordered)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(before, common)`` by position: the preceding suffix in order, and the length both have in common.

    Lengths are compared only where the bytes before both suffixes differ; from
    there on, each next position has one byte less in common.
    """
    before = np.empty(len(text), np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = suffixes[0]
    last = text[np.arange(-1, len(text) - 1)]
    at = np.flatnonzero((last != text[before - 1]) | (last <= MARK))
    marks = np.flatnonzero(text <= MARK)
    room = marks[np.searchsorted(marks, at)] - at
    words = np.ndarray(len(text), "<u8", np.append(text, np.zeros(8, np.uint8)).tobytes(), strides=(1,))
    common, left, k = room.copy(), np.flatnonzero(room), 0
    while len(left):
        differ = words[at[left] + k] ^ words[before[at[left]] + k]
        lowest = differ & (~differ + np.uint64(1))
        ended = differ != 0
        equal = np.log2(lowest[ended].astype(np.float64)).astype(np.int64) // 8
        common[left[ended]] = np.minimum(room[left[ended]], k + equal)
        k += 8
        left = left[~ended & (room[left] > k)]
    reach = np.zeros(len(text), np.int64)
    reach[at] = at + common
    return before, np.maximum.accumulate(reach) - np.arange(len(text))


def repeated(text: np.ndarray, length: int) -> np.ndarray:
    """Positions in order at which a string of ``length`` bytes starts that also starts elsewhere."""
    before, common = common_prefixes(text, suffix_array(text))
    at = np.flatnonzero(common >= length)
    found = np.zeros(len(text), bool)
    found[at] = found[before[at]] = True
    return np.flatnonzero(found)
