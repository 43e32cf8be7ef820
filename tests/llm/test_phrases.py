"""Collocations against a count of all phrases in memory, and the trie of hash tables by itself."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from claimwise.llm import phrases
from claimwise.llm.hat_trie import HatTrie, distinct_windows, words_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_in_memory(rows, longest, at_least, best):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, known in counts.items():
        often = {p: a for p, a in known.items() if len(p) > 1 and a >= at_least}
        found = []
        for p, a in often.items():
            inside = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if 100 * max(inside, default=0) < 50 * a:
                score, cut = min((10**6 * a * a // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), known[p[:cut]], known[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def texts(seed, count):
    rng = random.Random(seed)
    words = ["new", "York", "city", "of", "the", "é", "a b", "x1"]
    ends = [" ", " ", " ", " ", "\t ", ". ", "\n", "\r", ", "]
    for _ in range(count):
        yield "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 30)))


def test_equals_count_in_memory(spark, monkeypatch):
    rows = [("en", t) for t in texts(3, 300)] + [(None, t) for t in texts(4, 80)] + [("fr", None), ("fr", ""), ("xx", "?")]
    rows += [("en", "new York City " * 5000)]
    docs = spark.createDataFrame([(lang, t, "n", 1) for lang, t in rows], "lang string, text string, phrase string, n int")
    want = counted_in_memory(rows, 3, 10, 40)
    assert sorted(map(tuple, phrases.collocations(docs.repartition(3), best=40).collect())) == want
    limits = {"HELD": 50, "PORTION": 100, "TOGETHER": 7}
    small = lambda *args: [setattr(phrases, *limit) for limit in limits.items()] and counted(*args)
    counted = phrases._count
    monkeypatch.setattr(phrases, "_count", small)
    assert sorted(map(tuple, phrases.collocations(docs.repartition(3), best=40).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counts_near_64_bits_stay_exact(spark):
    times = 3_000_000_019
    table = spark.createDataFrame([("a", times), ("b", times), ("a b", times - 2)], "phrase string, n long")
    found = phrases.weakest_cuts(table.selectExpr("'en' as lang", "phrase", "n")).first()
    assert found["weakest"]["score"] == 10**6 * (times - 2) ** 2 // times**2


def test_trie_returns_what_it_was_given():
    rng, trie, want, got = np.random.default_rng(5), HatTrie(burst=8), Counter(), Counter()
    for _ in range(300):
        numbers, length = rng.integers(1, 9, 40), int(rng.integers(1, 4))
        trie.add(*distinct_windows(numbers, np.arange(41 - length), length))
        want.update((*numbers[i : i + length].tolist(), 0, 0)[:3] for i in range(41 - length))
        if trie.size > 200:
            got.update(read(trie.take(100)))
            assert trie.size <= 100
    got.update(read(trie.take()))
    assert got == want and trie.size == 0


def read(taken):
    return dict(zip(zip(*(column.tolist() for column in words_of(taken[0]))), taken[1].tolist()))
