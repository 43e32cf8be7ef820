"""Repeated byte strings against a plain version that counts every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from claimwise.llm import substrings


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("together, shard", [(8_000, 2_000), (7, 3), (0, 1)])
def test_removed_bytes_equal_the_plain_version(spark, monkeypatch, together, shard):
    monkeypatch.setattr(substrings, "TOGETHER", together)
    monkeypatch.setattr(substrings, "SHARD", shard)
    rng, length = random.Random(6), 40
    text = lambda n: "".join(rng.choices("abcé \n", k=n))
    passages = [text(rng.choice([25, 39, 40, 41, 60, 200])) for _ in range(12)]
    texts = [text(rng.randrange(80)) + rng.choice(passages) + text(rng.randrange(80)) for _ in range(80)]
    near = text(300)
    texts += [near[:i] + "#" + near[i:] for i in range(0, 300, 23)]
    texts += [texts[0], texts[0], None, "", "a" * 39, "a" * 500, "xy" * 21, text(39), "z" * 40]
    rows = [(i or None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    got = {r.doc_id or 0: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeats(docs, length).collect()}
    assert got == dict(enumerate(plain(texts, length)))
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_ids_stay_exact_beside_nulls(spark):
    rows = [(2**53 + 1, "a"), (2**53 + 3, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert {r.doc_id for r in substrings.remove_repeats(docs).collect()} == {i for i, _ in rows}
