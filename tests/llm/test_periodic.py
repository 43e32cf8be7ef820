"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimwise.llm import periodic
from claimwise.llm.lyndon import lyndon_lengths, runs


def longest_lyndon(word, start):
    ends = range(start + 1, len(word) + 1)
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    return max(end - start for end in ends if is_lyndon(word[start:end]))


def all_runs(word, shortest, exponent):
    found = {}
    for period in range(1, len(word) // exponent + 1):
        start = 0
        while start + period < len(word):
            end = start
            while end + period < len(word) and word[end] == word[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(shortest, exponent * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, size):
    word = []
    while len(word) < size:
        part = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(1, 5))]
        word += part * rng.choice([1, 1, 2, 4, 5]) + part[: rng.randint(0, len(part))]
    return word


def test_lyndon_lengths_equal_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        word = [rng.randint(0, 2) for _ in range(rng.randint(0, 12))]
        assert lyndon_lengths(word) == [longest_lyndon(word, i) for i in range(len(word))]


@pytest.mark.parametrize("shortest, exponent", [(6, 4), (2, 2), (4, 3), (10, 5)])
def test_runs_equal_search_over_all_periods(shortest, exponent):
    rng = random.Random(2)
    for _ in range(500):
        word = repetitive(rng, rng.randint(0, 60))
        assert runs(np.array(word, np.int64), shortest, exponent) == all_runs(word, shortest, exponent)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a a a a a a"), (4, "x " + "b c d " * 5 + "y"), (4, "x"), (6, "é\n" * 50_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = [tuple(r) for r in periodic.run_summary(periodic.periodic_runs(docs)).collect()]
    assert [r[:6] for r in got] == [
        (1, 0, None, None, None, None),
        (2, 0, None, None, None, None),
        (None, 1, 0, 6, 1, 6000),
        (4, 1, 1, 10, 2, 5000),
        (4, 0, None, None, None, None),
        (6, 1, 0, 50_000, 1, 50_000_000),
    ]
    texts = [r["collapsed"] for r in periodic.periodic_runs(docs).collect()]
    assert texts == ["", "", "a", "x b c d y", "x", "é"]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
