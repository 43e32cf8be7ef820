"""Passages that texts share although their lines differ."""

from __future__ import annotations

import random

from claimwise.llm import passages


def test_passages_are_found_whatever_the_lines(spark):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " ".join(some(300))]
    pairs = []
    for _ in range(40):
        shared = some(50)
        inside = " ".join(some(60) + shared + some(60))
        short = some(7) + shared + some(9)
        over = "\n".join(" ".join(short[i : i + 8]) for i in range(0, len(short), 8))
        pairs.append((len(texts), len(texts) + 1, set(shared)))
        texts += [inside, over]
    letter = "\n".join(" ".join(some(6)) for _ in range(6))
    texts += [letter, letter]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = passages.repeated_passages(docs).collect()
    kept, removed = ({r.doc_id for r in rows if r.removed is gone} for gone in (False, True))
    assert kept == {a for a, _, _ in pairs} | {len(texts) - 2}
    assert removed == {b for _, b, _ in pairs} | {len(texts) - 1}
    shared = {i: words for a, b, words in pairs for i in (a, b)}
    for r in rows:
        words = " ".join(texts[r.doc_id].split("\n")[r.paragraph :]).split()[r.first_word :][: r.n_words]
        assert len(words) == 30 and set(words) <= shared.get(r.doc_id, set(letter.split()))
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_one_copy_stays_beside_removed_lines(spark):
    words = [f"w{i}" for i in range(200)]
    line = " ".join(words[:60])
    texts = [" ".join(["x", *words, "y"]), line, line]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = passages.repeated_passages(docs).collect()
    whole = {(r.doc_id, r.removed) for r in rows if r.n_words == 60}
    parts = {(r.doc_id, r.removed) for r in rows if r.n_words == 30}
    assert whole == {(1, False), (2, True)} and parts == {(0, False), (1, True)}
