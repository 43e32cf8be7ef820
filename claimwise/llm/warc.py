"""Pages written to sharded WARC files in page order, and read back.

Pages are dealt into ranges of page ids. Each task sorts its ranges and writes
records to files under temporary names, starts a new file when the compressed
size is reached, and renames a file once it is complete. The manifest, a table
with one row per file, is written last: a file counts only if it is listed, so
what a failed or repeated attempt leaves behind is never read.

Of pages with the same long payload, the one with the largest id holds it and
the others refer to it. These references are found from ids and digests alone
and travel to the writer as rows of their own, so that no payload is joined.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .store import stored
from .warc_records import Record, decode, encode

#: Payload bytes in a range of pages, compressed bytes in a file, and payloads too short to refer to.
RANGE_BYTES, FILE_BYTES, SHORT = 32 << 20, 16 << 20, 1000


class _Files:
    """Archive files of one range: written under temporary names, renamed when complete."""

    def __init__(self, folder: str, shard: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.done, self.out = shard, [], None

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records = self.store.open_output_stream(self.temporary), 0, 0
        self.out.write(record)
        self.size += len(record)
        self.records += 1
        if self.size >= FILE_BYTES:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.store.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((name, self.records, self.size))
            self.out = None


def _listed(files: _Files) -> pa.RecordBatch:
    """Rows of the manifest for the files of a range."""
    names, records, sizes = zip(*files.done)
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(records), pa.array(sizes)], ["file", "records", "bytes"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write sorted rows; references to a page's payload come right before the page."""
    files, page, refers = None, None, {}
    for row in (scalars.as_py() for batch in batches for scalars in batch.to_struct_array()):
        page_id = row["page_id"]
        if files is None or row["shard"] != files.shard:
            if files:
                files.close()
                yield _listed(files)
            files, page = _Files(folder, row["shard"]), None
        if page != (page_id,):
            page, refers = (page_id,), {}
        if row["digest"] is not None:
            refers[row["digest"]] = (row["refers_to"],)
            continue
        payload = (row["html"] or "").encode("utf-8", "surrogatepass")
        digest = hashlib.sha1(payload).hexdigest()
        files.add(encode(page_id, row["url"], payload, digest, refers.get(digest), date))
        if len(payload) >= SHORT:  # rows that repeat this page refer to it
            refers.setdefault(digest, (page_id,))
    if files:
        files.close()
        yield _listed(files)


def write_archives(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write ``pages (page_id, url, html)``; return the folder and its manifest ``(file, records, bytes)``.

    Null html is an empty payload. Among equal long payloads without any page
    id, and among rows that repeat one, the first written holds the payload.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    ids = stored(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("n")), "payloads")
    total = ids.agg(F.sum("n")).first()[0] or 0
    parts = 1 + total // RANGE_BYTES
    cuts = [i / parts for i in range(1, parts)]
    bounds = ids.agg(F.percentile_approx("page_id", cuts, 10_000)).first()[0] if cuts else []
    shard = F.size(F.filter(F.array(*map(F.lit, bounds or [])).cast("array<bigint>"), lambda b: b < F.col("page_id")))
    long = ids.where(F.col("n") >= SHORT)
    copies = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("k")).where("k > 1")
    refers = long.join(copies, "digest").where("not (page_id <=> refers_to)").select("page_id", "digest", "refers_to")
    rows = pages.select("page_id", "url", "html").unionByName(refers.distinct(), allowMissingColumns=True)
    rows = rows.withColumn("shard", F.greatest(shard, F.lit(0)))
    dealt = rows.repartitionById(parts, "shard").sortWithinPartitions("shard", "page_id", F.col("digest").isNull(), "url", "html")
    folder = new_run_dir(spark, "archives")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    write = lambda batches: _write(batches, folder, date)
    return folder, stored(dealt.mapInArrow(write, "file string, records bigint, bytes bigint"), "manifest")


def read_archives(folder: str, manifest: DataFrame) -> DataFrame:
    """One row per record of the listed files: ids, type, and size and digest of the full payload."""

    schema = pa.schema(dict(zip(Record._fields, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (f for batch in batches for f in batch.column("file").to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                yield pa.RecordBatch.from_pylist([record._asdict() for record in decode(stream)], schema)

    types = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, types)
