"""Archives written and read back, with repeated payloads and odd pages."""

from __future__ import annotations

import hashlib
from collections import Counter

from claimwise.llm import warc


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 4000)
    monkeypatch.setattr(warc, "FILE_BYTES", 300)
    long = "<p>é</p>" * 200
    pages = [(i, f"http://a.example/{i}", f"<html>{i}</html>" * (i % 90)) for i in range(120)]
    pages += [(200 + i, "http://b.example/\r\nX: é", long) for i in range(30)]
    pages += [(229, "u", long), (7, None, long), (None, None, None), (300, "u", ""), (301, "u", "short"), (302, "u", "short")]
    folder, manifest = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    files = manifest.collect()
    assert sum(f.records for f in files) == len(pages) and len({f.file for f in files}) == len(files) > 5
    got = warc.read_archives(folder, manifest).collect()
    want = Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        want[(i, len(data), hashlib.sha1(data).hexdigest())] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in got) == want
    copies = [r for r in got if r.payload_digest == hashlib.sha1(long.encode()).hexdigest()]
    assert [r.page_id for r in copies if r.record_type == "response"] == [229]
    assert {r.refers_to for r in copies if r.record_type == "revisit"} == {229} and len(copies) == 32
    assert all(r.record_type == "response" and r.refers_to is None for r in got if r not in copies)


def test_empty_table(spark):
    folder, manifest = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert manifest.count() == 0 and warc.read_archives(folder, manifest).count() == 0


def test_ids_stay_exact(spark):
    long, other = "<p>x</p>" * 200, "<p>y</p>" * 200
    big = 2**53
    pages = [(big + 1, long), (big + 3, long), (big + 5, long), (None, long), (0, other), (-1, other), (None, other)]
    docs = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id bigint, url string, html string")
    got = {(r.page_id, r.payload_digest): r.refers_to for r in warc.read_archives(*warc.write_archives(docs.coalesce(1))).collect()}
    sha1 = lambda html: hashlib.sha1(html.encode()).hexdigest()
    assert got == {(i, sha1(long)): None if i == big + 5 else big + 5 for i in (big + 1, big + 3, big + 5, None)} | {
        (i, sha1(other)): 0 if i != 0 else None for i in (0, -1, None)
    }
