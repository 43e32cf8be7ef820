"""The corpus pipeline on documents with odd rows and with columns that are called like its own working columns."""

from __future__ import annotations

import random

import corpus_pipeline

CLASHING = ["__tokens", "__group", "__shard", "__rate", "doc", "row", "print", "quality", "unit"]


def documents():
    rng = random.Random(4)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrt"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(rng.randint(60, 200)), "en", f"s{i % 5}") for i in range(120)]
    rows += [(200 + i, rows[0][1], "en", "s1") for i in range(5)]
    return rows + [(300, None, None, None), (301, "", "de", "s2"), (302, text(20_000), "de", None)]


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    benchmark = " ".join(f"item{i}" for i in range(80))
    rows = [*documents(), (400, "before " + benchmark + " after", "en", "s3")]
    columns = "doc_id bigint, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame([(*r, 1) for r in rows], columns)
    for name in CLASHING:
        docs = docs.selectExpr("*", f"'mine' as `{name}`")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == before.columns + (["shard"] if name == "shards" else [])
        seen[name] = {r["doc_id"] for r in kept.collect()}
    assert seen["quality rules"].isdisjoint({300, 301}) and len(seen["quality rules"]) > 100
    assert len({0, *range(200, 205)} & seen["near duplicates"]) == 1
    assert 400 in seen["near duplicates"] and 400 not in seen["benchmark leaks"]
    assert len(seen["benchmark leaks"]) == len(seen["near duplicates"]) - 1
    assert seen["shards"] == seen["target mixture"]
    assert all(r[c] == "mine" for r in kept.collect() for c in CLASHING)
    assert all(0 <= r["shard"] < 40 for r in kept.collect())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "x")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
