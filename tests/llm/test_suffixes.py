"""Suffix arrays against plain sorting of all suffixes."""

from __future__ import annotations

import random

import pytest

from claimwise.llm.suffixes import common_prefixes, joined, suffix_array


def common(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("letters", ["a", "ab", "abc\0é", "abcdefghijklmnop \n"])
def test_order_and_common_prefixes_equal_plain_sorting(letters):
    rng = random.Random(letters)
    for _ in range(150):
        passage = "".join(rng.choices(letters, k=30))
        pieces = ["".join(rng.choices(letters, k=rng.randrange(1, 30))) + passage[rng.randrange(30) :] for _ in range(rng.randrange(1, 9))]
        text = joined(p.encode() for p in pieces)
        marks = [i for i, x in enumerate(text.tolist()) if x <= 1]
        # marks are different letters below all others, in order of position; the last byte is the least
        letter = {i: (0, i) for i in marks} | {marks[-1]: (0, -1)}
        plain = [letter.get(i, (1, x)) for i, x in enumerate(text.tolist())]
        order = sorted(range(len(plain)), key=lambda i: plain[i:])
        suffixes = suffix_array(text)
        assert suffixes.tolist() == order
        before, shared = common_prefixes(text, suffixes)
        for a, b in zip(order, order[1:]):
            assert before[b] == a and shared[b] == common(plain[a:], plain[b:])
