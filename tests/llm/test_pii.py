"""Personal data spans; all addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from claimwise.llm import pii
from claimwise.llm.pii_spans import KINDS, Span, candidates, luhn, proven, settled

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    spans = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), k, m.end()))
    return sorted(spans)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("a1234567890..@@+- ()é\n%"), max_size=60))
def test_proven_spans_equal_the_patterns(text):
    assert proven(text) == plain(text)


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_documents(spark):
    rng = random.Random(1)
    texts = [None, "", "x" * 200_000 + "@", "mail é a.b@c.org, ip 10.0.0.1 or 10.0.0.256", "card 4111 1111 1111 1111 tel +1 (212) 555-0100"]
    for _ in range(300):
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        texts.append(f"version {rng.randrange(99)}.{rng.randrange(9)} at {ip} by u{rng.randrange(99)}@mail.example.com in {rng.randrange(2000)}")
    rows = [(i or None, t, 1) for i, t in enumerate(texts)]
    out = pii.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, row int")).collect()
    assert len(out) == len(rows)
    for r in out:
        base = plain(texts[r.doc_id or 0] or "")
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[1] == n for s in base) for n in range(4)]
        written = [f"{KINDS[k]}:{a}:{b}" for a, k, b in base]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(",")) | {""}
    assert pii.personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_numbers_that_no_check_proves_are_found(spark):
    rng = random.Random(5)
    n = lambda k: "".join(rng.choices("123456789", k=k))
    texts, planted = [], {}
    for i in range(600):
        texts.append(f"Order of 2024-0{rng.randrange(1, 10)}-1{rng.randrange(10)}, ${n(8)}, item x{n(9)}. Call +1 {n(3)}-{n(3)}-{n(4)} or write to u{n(2)}@mail.example.com")
        if i % 10 == 0:
            number, other = f"{n(3)}-{n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}"
            planted[len(texts)] = {number, other, "jo.doe[at]mail.example.com"}
            texts.append(f"Call {number} 10.0.0.1 or call {other} or write to jo.doe[at]mail.example.com")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = wanted = wrong = 0
    for r in pii.personal_data(docs).collect():
        text, base = texts[r.doc_id], {f"{KINDS[k]}:{a}:{b}" for a, k, b in plain(texts[r.doc_id])}
        added = {text[int(a) : int(b)] for _, a, b in (s.split(":") for s in set(r.spans.split(",")) - base - {""})}
        mine = planted.get(r.doc_id, set())
        found, wanted, wrong = found + len(added & mine), wanted + len(mine), wrong + len(added - mine)
    assert found >= 0.9 * wanted and wrong <= 0.02 * wanted


def test_overlapping_candidates():
    text = "555-123-4568 10.0.0.1 " + " ".join(["212 555 0100"] * 60)
    open_spans = {text[s.start : s.end] for s, label, _ in candidates(text, proven(text)) if label is None}
    assert {"555-123-4568", "212 555 0100"} <= open_spans
    spans = [(0.9, Span(0, 3, 12)), (0.8, Span(4, 3, 20)), (0.9, Span(0, 3, 8)), (0.7, Span(12, 3, 20))]
    assert settled(spans) == [Span(0, 3, 12), Span(12, 3, 20)]
