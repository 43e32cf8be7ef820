"""Quality measures and host verdicts against a plain version on small rows."""

from __future__ import annotations

import re
from collections import Counter

from claimwise.llm import quality_rules

TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    "a b c a b c",
    "a a a a a a",
    "x y z q x y z\nx y z q x y z\n\nlast # line $",
    "tail blank line \n tail\n" * 3,
    "é ü word\x0bword\x0cword   end",
    "a bc d ab c d " * 2,
    " ".join(f"w{i}" for i in range(80)),
    "same words again " * 40,
    "long " + " ".join(f"v{i % 700}" for i in range(4000)),
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {p + k for p, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        failed,
    )


def test_measures_equal_the_plain_version(spark):
    rows = [(i if i else None, t, "h", 5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int")
    out = quality_rules.quality_report(docs)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id or 0: tuple(r[f] for f in fields) for r in out.collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    good, bad = TEXTS[10], "spam " * 60
    rows = [(i, bad if i % 10 else good, "junk") for i in range(100)]
    rows += [(100 + i, good, f"site{i % 5}") for i in range(100)]
    rows += [(300, good, None), (301, bad, "tiny"), (302, good, "tiny"), (303, good, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(100, 200), 300, 302, 303}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert quality_rules.keep_good(docs).count() == 0
    assert quality_rules.quality_report(docs).count() == 0
