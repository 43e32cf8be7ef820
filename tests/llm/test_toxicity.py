"""Toxicity scores on held-out documents; the telling words are made up for the test."""

from __future__ import annotations

import random

from claimwise.llm import toxicity


def test_held_out_labels_are_predicted(spark):
    rng = random.Random(3)
    words, bad = [f"w{i}" for i in range(200)], ["grumbo", "zlatch", "frink"]
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        text = rng.choices(words, k=60)
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(60), rng.choice(bad))
        rows.append((i, " ".join(text).title(), "x"))
        labels.append((i, int(toxic)))
    rows += [(None, "Grumbo frink", "x"), (2000, None, "x"), (2001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string")
    marks = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id bigint, toxic int")
    out = {r.doc_id: r for r in toxicity.score(docs, marks).collect()}
    assert len(out) == len(rows) and 200 < sum(r.held_out for r in out.values()) < 400
    tested = [(r.predicted, dict(labels)[i]) for i, r in out.items() if r.held_out and i is not None and i < 1200]
    assert sum(p == y for p, y in tested) > 0.97 * len(tested)
    assert out[2000].score == out[2001].score < 0.3
    none = toxicity.score(docs, marks.limit(0)).collect()
    assert len(none) == len(rows) and all(r.predicted == 0 for r in none)
