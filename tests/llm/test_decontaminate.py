"""Benchmark leaks found by tiling, on documents made for the test."""

from __future__ import annotations

import random

from claimwise.llm import decontaminate
from claimwise.llm.tiling import Benchmark

rng = random.Random(4)
WORDS = [f"w{i}" for i in range(300)]
ITEM = rng.choices(WORDS, k=30)
FILL = " ".join(rng.choices(WORDS, k=200))


def test_leaks_are_caught_and_clean_documents_are_not():
    bench = Benchmark([(1, " ".join(ITEM)), (2, "Only three words"), (3, None), (None, "a b c d e f")], 5, 0.8)
    moved = " ".join(ITEM[18:] + ["x", "y"] + ITEM[6:18] + ["z"] + ITEM[:6])
    assert bench.find(f"{FILL} {' '.join(ITEM).upper()}! {FILL}") == [(1, 1.0, 1)]
    assert bench.find(moved) == [(1, 1.0, 3)]
    assert bench.find(" ".join(ITEM[:24])) == [(1, 0.8, 1)]
    assert bench.find(" ".join(ITEM[:23])) == []
    assert bench.find(" ".join(ITEM[i + k] for i in range(0, 28, 4) for k in range(3))) == []
    assert bench.find("so only THREE, words here") == [(2, 1.0, 1)]
    assert bench.find("a b c d e f " * 3) == [(None, 1.0, 1)]
    assert bench.find(FILL) == bench.find(None) == bench.find("") == bench.find("a a a a a a a") == []


def test_pairs_and_kept_documents(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE", 60)  # several slices of the benchmark
    items = spark.createDataFrame([(i, " ".join(rng.choices(WORDS, k=12))) for i in range(9)], "item_id bigint, text string")
    texts = [r.text for r in items.collect()]
    rows = [(i, f"{FILL} {t} {FILL}", "x") for i, t in enumerate(texts)] + [(50, FILL, "x"), (None, None, "x"), (3, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()}
    assert found == {(i, i) for i in range(9)} | {(3, 0)}
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {50, None}
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.leaks(docs.limit(0), items).count() == 0


def test_ids_stay_exact_beside_nulls(spark):
    big = 2**53 + 1
    items = spark.createDataFrame([(big, " ".join(ITEM)), (None, " ".join(ITEM))], "item_id bigint, text string")
    docs = spark.createDataFrame([(big + 2, " ".join(ITEM)), (None, " ".join(ITEM))], "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs.coalesce(1), items).collect()}
    assert found == {(d, i) for d in (big + 2, None) for i in (big, None)}
