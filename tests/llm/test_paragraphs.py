"""Repeated paragraphs against all pairs, on small rows."""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np

from claimwise.llm import paragraphs


def test_clusters_equal_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(30):
        line = rng.choices(words, k=60)
        for _ in range(rng.randrange(1, 5)):
            near = list(line)
            near[rng.randrange(60)] = "other"
            texts.append("Short line\n" + " ".join(rng.choices(words, k=40)) + "\n" + " ".join(near))
    texts += [texts[0], None, "", "\n\n"]
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, cluster string")
    got = paragraphs.repeated_paragraphs(docs).collect()

    def grams(line):
        w = line.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    lines = {(i, n): grams(x) for i, t, _ in rows for n, x in enumerate((t or "").split("\n")) if len(x.split()) >= 30}
    linked = {frozenset((a, b)) for a, b in combinations(lines, 2) if len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b])}
    place = {(r.doc_id, r.paragraph): r for r in got}
    assert set(place) == {p for pair in linked for p in pair}
    assert all(len({place[p].cluster for p in pair}) == 1 for pair in linked)
    clusters = {r.cluster for r in got}
    assert sum(not r.removed for r in got) == len(clusters)
    assert place[(0, 1)].removed is False and place[(len(texts) - 4, 1)].removed
    assert paragraphs.repeated_paragraphs(docs.limit(0)).count() == 0


def test_large_groups_are_not_compared_pair_by_pair():
    """Unlike sets with a few common values, each with one near copy."""
    rng = np.random.default_rng(5)
    sets = [np.unique(np.append(rng.integers(10, 2**60, 40), [1, 2, 3])) for _ in range(10_000)]
    sets += [np.append(s[:-1], 2**61) for s in sets]
    start = time.process_time()
    assert paragraphs.link_similar(sets, 0.8) == 2 * list(range(10_000))
    assert time.process_time() - start < 60
