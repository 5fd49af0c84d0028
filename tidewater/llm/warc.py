"""WARC archives with an index: write pages once, then read any selection back by byte ranges.

Every task writes one archive.  Each record is compressed on its own, and its place is noted as it is
written, so any record can be read without those before it.  A reader gets the selected index rows sorted by
offset and fetches neighbouring records in one request.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import row_slices
from tidewater.session import saved, scratch_dir
from tidewater.tables import read_table

# Records closer than this are fetched together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
END = "\r\n\r\n"
_PAGE = re.compile(rb"<urn:page:(-?\d*)>")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: every five hexadecimal digits are four digits of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, digest and the whole WARC record of every page.

    Pages with equal payloads of at least ``least_bytes`` bytes share one response, that of the largest
    page_id; the others revisit it.  Rows that repeat that page_id are responses too.  A NULL html is an
    empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20").alias("url"), html.alias("html"),
                        F.octet_length(html).alias("bytes"), base32_sha1(html.cast("binary")).alias("digest"))
    last = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    joined = rows.join(last.where("copies > 1").drop("copies"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    body = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page("page_id"), F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Target-URI: "),
        F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), page("original")))
        .otherwise(""), F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), body, F.lit(END))
    record = F.concat(head, http, F.when(revisit, "").otherwise(F.col("html")), F.lit(END))
    return joined.select("page_id", "url", "digest", record.cast("binary").alias("record"))


def _located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path if ":" in path else f"file://{path}"))


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write archives below ``path`` and return their index: path, offset, length, url, page_id, digest.

    A task that runs again writes another archive; the index names only those of the tasks that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _located(path)
        files.create_dir(folder, recursive=True)
        name, offset = f"{os.urandom(12).hex()}.warc.gz", 0
        with files.open_output_stream(f"{folder}/{name}", compression=None) as archive:
            for batch in row_slices(batches):
                places = []
                for record in batch["record"]:
                    packer = zlib.compressobj(wbits=31)
                    data = packer.compress(record.as_py()) + packer.flush()
                    archive.write(data)
                    places.append((f"{path}/{name}", offset, len(data)))
                    offset += len(data)
                if places:
                    columns = [pa.array(c, t) for c, t in zip(zip(*places, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, batch["url"], batch["page_id"], batch["digest"]],
                                                     names=["path", "offset", "length", "url", "page_id", "digest"])

    return saved(records(pages).mapInArrow(write, "path string, offset long, length long, url string, page_id long, digest string"), "warc-index")


def _page(fields: dict[bytes, bytes], name: bytes) -> int | None:
    found = _PAGE.search(fields.get(name, b""))
    return int(found[1]) if found and found[1] else None


def _parse(record: bytes) -> tuple:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of one compressed record."""
    head, _, block = zlib.decompress(record, 31).removesuffix(END.encode()).partition(END.encode())
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = block.partition(END.encode())
    kind, size = fields[b"WARC-Type"].decode(), int(http.rpartition(b": ")[2])
    digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of page {_page(fields, b'WARC-Record-ID')}")
    return _page(fields, b"WARC-Record-ID"), size, digest, kind, _page(fields, b"WARC-Refers-To")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the ranges of index rows (path, offset, length), sorted, and parse their records."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        rows = list(zip(*(batch[c].to_pylist() for c in ("path", "offset", "length")), strict=True))
        start = 0
        for end in range(1, len(rows) + 1):
            path, first, _ = rows[start]
            _, offset, length = rows[end - 1]
            if end == len(rows) or rows[end][0] != path or rows[end][1] > offset + length + GAP_BYTES or rows[end][1] - first > READ_BYTES:
                files, name = _located(path)
                with files.open_input_file(name) as archive:
                    data = archive.read_at(offset + length - first, first)
                parsed = [_parse(data[o - first:o - first + n]) for _, o, n in rows[start:end]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parsed, strict=True), types, strict=True)], names=names)
                start = end


def read_records(selected: DataFrame) -> DataFrame:
    """The records of the selected index rows: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    total = selected.agg(F.sum("length")).first()[0] or 0
    reads = selected.select("path", "offset", "length").repartition(total // READ_BYTES + 1, "path", F.floor(F.col("offset") / READ_BYTES))
    return (reads.sortWithinPartitions("path", "offset")
            .mapInArrow(_fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def page_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    return read_records(write_archives(read_table(spark, folder, "pages"), scratch_dir(spark, "warc")))
