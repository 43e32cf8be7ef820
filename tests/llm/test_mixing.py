"""Raked mixtures against their targets."""

from __future__ import annotations

from collections import Counter

import pytest

from claimwise.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, lang string, weight string"


def corpus():
    rows = []
    for i in range(1200):
        words = 1 + i * 7 % 40
        mark = " license" if i % 5 == 0 else ""
        source = ["web", "web", "books", None][i % 4]
        rows.append((i, "word " * words + mark, source, "en" if i % 3 else "de", "x"))
    return rows + [(None, None, "web", "en", "x"), (5000, "", "books", None, "x")]


@pytest.mark.parametrize("targets", [None, {"source": {"web": 1, "books": 3}, "lang": {"en": 1, "de": 1}}])
def test_weighted_tokens_meet_the_targets(spark, targets):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    out = mixing.mixture(docs, targets=targets, temperature=0.5).collect()
    assert len(out) == len(corpus())
    for a in mixing.ATTRIBUTES:
        have, got = Counter(), Counter()
        for r in out:
            have[r[a]] += r.n_tokens
            got[r[a]] += r.n_tokens * (r.weight or 0)
        given = (targets or {}).get(a)
        wish = {v: given.get(v, 0) if given else n**0.5 for v, n in have.items() if n}
        for v, w in wish.items():
            assert got[v] / sum(got.values()) == pytest.approx(w / sum(wish.values()), abs=1e-3)
    rates = [r.probability for r in out]
    assert 0 <= min(rates) and max(rates) == 1
    expected = sum(rates)
    assert sum(r.sampled for r in out) == pytest.approx(expected, abs=4 * expected**0.5)


def test_sampled_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    kept = mixing.sample_mixture(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in mixing.mixture(docs).where("sampled").collect()}
    assert {r.doc_id for r in kept.collect()} == ids
    assert mixing.mixture(docs.limit(0)).count() == 0
