"""WARC records as bytes: one compressed member each, and the way back."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SAFE = "".join(map(chr, range(33, 127)))


class Record(NamedTuple):
    """One archived page. ``refers_to`` is the page whose payload a revisit repeats."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def encode(page_id: int | None, url: str | None, payload: bytes, digest: str, of: tuple | None, date: str) -> bytes:
    """A response, or with ``of = (page id,)`` a revisit that leaves the payload out.

    All headers follow from the arguments, so the same page always gives the
    same bytes. Characters that a header can't hold are percent-encoded.
    """
    block = HTTP % len(payload) + (b"" if of else payload)
    head = {
        "WARC-Type": "revisit" if of else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=SAFE),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
    }
    if of:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["X-Refers-To-Page-ID"] = "" if of[0] is None else of[0]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return _member(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")


def decode(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive file, one in memory at a time; digests are checked against what was read."""
    number = lambda x: int(x) if x else None
    with io.BufferedReader(gzip.GzipFile(fileobj=stream)) as data:
        while data.readline():
            head = {}
            while line := data.readline().strip():
                name, _, value = line.decode().partition(":")
                head[name] = value.strip()
            block = data.read(int(head["Content-Length"]))
            data.read(4)
            if f"sha1:{hashlib.sha1(block).hexdigest()}" != head["WARC-Block-Digest"]:
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            size, digest = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
            if head["WARC-Type"] == "response":
                payload = block[len(block) - size :]
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            refers_to = number(head.get("X-Refers-To-Page-ID"))
            yield Record(number(head["X-Page-ID"]), size, digest, head["WARC-Type"], refers_to)
