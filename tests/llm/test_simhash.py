"""SimHash near duplicates against a plain all-pairs version on small rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Row

from claimwise.llm import simhash
from claimwise.llm.components import connected_components
from claimwise.llm.simhash_bits import fingerprint

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits=4):
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(ids)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= bits:
            root[find(b)] = find(a)
    best = {}
    for n, i in enumerate(ids):
        r = find(n)
        best[r] = i if best.get(r) is None else (best[r] if i is None else min(best[r], i))
    return [best[find(n)] for n in range(len(ids))]


def sample_texts():
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = rng.choices(WORDS, k=rng.choice([3, 60, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            near = list(words)
            near[rng.randrange(len(near))] = "Other"
            texts.append("\t".join(near))
    return texts + [texts[0], texts[0].upper(), None, "", " \n ", "é ü", "x " * 70_000]


def test_any_four_shared_bytes_contain_a_triple():
    triples = [set(t) for t in simhash.byte_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_equals_the_plain_version():
    for text in sample_texts():
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_components_equal_all_pairs(spark):
    texts = sample_texts()
    ids = [100 - i if i % 9 else None for i in range(len(texts))]
    ids[3] = ids[4]
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in zip(ids, texts)], "doc_id bigint, text string, print string"
    )
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    want = zip(ids, [f"{p:016x}" for p in prints], plain_components(ids, prints))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_long_lists_link_the_same_components(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(np.column_stack([rng.choice(centres, 300), flips]), axis=1))
    keys = np.zeros(len(prints), np.int64)

    def parts(links):
        ids = [int(p) for p in prints]
        root = {i: i for i in ids}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in zip(links["a"].to_numpy().view(np.uint64), links["b"].to_numpy().view(np.uint64)):
            root[find(int(a))] = find(int(b))
        groups = {}
        for i in ids:
            groups.setdefault(find(i), set()).add(i)
        return sorted(map(sorted, groups.values()))

    short = parts(simhash._linked(keys, prints, 4))
    monkeypatch.setattr(simhash, "LONG_LIST", 10)
    monkeypatch.setattr(simhash, "HELD", 5000)
    assert parts(simhash._linked(keys, prints, 4)) == short


def test_one_document_of_each_group_stays(spark):
    text = " ".join(WORDS[:100])
    rows = [Row(doc_id=i, text=t, row="x") for i, t in [(4, text), (2, text), (2, text), (9, "else " * 9), (None, text)]]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]
    assert simhash.keep_one_of_each(spark.createDataFrame(rows).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
