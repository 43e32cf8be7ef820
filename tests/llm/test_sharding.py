"""Shard placement: balance, whole groups, gapless slots."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from claimwise.llm import sharding

SCHEMA = "doc_id bigint, text string, shard string, rows int"


def corpus():
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 400))) for _ in range(900)]
    texts += ["copied text é"] * 150 + ["hot " * 90] * 600 + [None, "", "long " * 4000]
    return [(i if i % 50 else None, t, "old", 7) for i, t in enumerate(texts)]


def test_shards_are_balanced_and_complete(spark):
    rows = corpus()
    got = sharding.shard_table(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    texts = [t or "" for _, t, *_ in rows]
    want = Counter((i, len(t.encode()) + 16, zlib.crc32(t.encode())) for (i, *_), t in zip(rows, texts))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(size.values()) < 1.15 * min(size.values())
    hot = zlib.crc32(("hot " * 90).encode())
    assert len(where.pop(hot)) > 1, "a group larger than a shard is split"
    assert all(len(s) == 1 for s in where.values()), "all other groups stay whole"


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(corpus()[:40], SCHEMA)
    out = sharding.with_shards(docs, shards=3)
    assert set(out.columns) == set(docs.columns) and {r.shard for r in out.collect()} == {0, 1, 2}
    assert sharding.shard_table(docs.limit(0)).count() == 0


def test_packing_balances_every_dimension():
    items = np.random.default_rng(1).integers(1, 100, (500, 3)).astype(float)
    sums = np.zeros((5, 3))
    np.add.at(sums, sharding.pack(items, 5), items)
    assert (np.ptp(sums, axis=0) < 0.02 * sums.mean(axis=0)).all()
