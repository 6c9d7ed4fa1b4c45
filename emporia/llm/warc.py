"""Writing web pages to WARC archives and reading these back record by record.

Archives hold one gzip member per record, so a reader can start at any of them.
Pages with equal content are stored once: the page with the smallest id is a
``response`` record, the others are ``revisit`` records that name it and carry only
headers.  Contents under ``min_shared`` bytes are always stored.

The reader goes through an archive in order with constant memory: it inflates a
piece at a time, takes record and payload lengths from the headers, and checks the
digests of what it has read.  Archives and their list lie in the session's shared
folder; a task that runs twice writes two archives, of which the list has one.

A null page is an empty one.  Of repeated rows one is the response.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.batches import table
from emporia.operators.lineage import materialize, new_shared_path

CHUNK = 1 << 16
VERSION = b"WARC/1.1\r\n"


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def record_bytes(url: str, page: str, payload: bytes, size: int, digest: str, refers_to: str | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit's block has the HTTP headers of the page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", " ".join(url.split())),
        ("WARC-Page-ID", page),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{sha256(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To-Page-ID", refers_to or "")]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(data) + press.flush()


class MemberReader:
    """The inflated bytes of one gzip member after another, a piece at a time."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.raw, self.ready = stream, b"", b""
        self.inflate = None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.raw = self.raw or self.stream.read(CHUNK)
        self.inflate = zlib.decompressobj(31) if self.raw else None
        return self.inflate is not None

    def more(self) -> bool:
        """Inflate another piece; False when the member has ended."""
        while not self.inflate.eof:
            self.raw = self.raw or self.stream.read(CHUNK)
            if not self.raw:
                raise ValueError("the archive ends inside a record")
            piece = self.inflate.decompress(self.raw, CHUNK)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                self.ready += piece
                return True
        return False

    def line(self) -> bytes:
        while b"\r\n" not in self.ready:
            if not self.more():
                raise ValueError("a header line has no end")
        line, self.ready = self.ready.split(b"\r\n", 1)
        return line

    def pieces(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes in pieces."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece


def headers(reader: MemberReader) -> tuple[dict[str, str], bytes]:
    """Header fields up to the empty line, by lower-case name, and the bytes read."""
    fields, read = {}, b""
    while line := reader.line():
        read += line + b"\r\n"
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, read + b"\r\n"


def read_records(stream: BinaryIO, keep_payload: bool = False) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """(WARC headers, payload length, payload if asked for) of every record; damage raises ValueError."""
    reader = MemberReader(stream)
    while reader.next_member():
        if reader.line() + b"\r\n" != VERSION:
            raise ValueError("a record doesn't start with its version")
        fields, _ = headers(reader)
        status = reader.line() + b"\r\n"
        http, read = headers(reader)
        block, payload, kept = hashlib.sha256(status + read), hashlib.sha256(), []
        for piece in reader.pieces(int(fields["content-length"]) - len(status) - len(read)):
            block.update(piece)
            payload.update(piece)
            if keep_payload:
                kept.append(piece)
        if b"".join(reader.pieces(4)) != b"\r\n\r\n" or reader.ready or reader.more():
            raise ValueError("a record is longer than its Content-Length")
        if fields["warc-block-digest"] != f"sha256:{block.hexdigest()}":
            raise ValueError(f"block digest differs for {fields['warc-record-id']}")
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha256:{payload.hexdigest()}":
            raise ValueError(f"payload digest differs for {fields['warc-record-id']}")
        yield fields, int(http["content-length"]), b"".join(kept) if keep_payload else None


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def with_first_copies(pages: DataFrame, min_shared: int) -> DataFrame:
    """``pages`` (page_id, url, html) with size, digest, ``first`` (smallest page_id of equal contents) and ``revisit``."""
    html = F.coalesce("html", F.lit(""))
    measured = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest"))
    copied = measured.where(F.col("size") >= min_shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = materialize(copied.where("copies > 1").drop("copies"))
    marked = measured.join(firsts.withColumn("shared", F.lit(True)), "digest", "left")
    # Only repeated ids with equal contents meet in a window; it also deals the pages out to archives.
    same_row = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    is_first = F.col("page_id").eqNullSafe(F.col("first")) & (F.col("copy") == 1)
    return marked.withColumn("copy", same_row).withColumn("revisit", F.coalesce("shared", F.lit(False)) & ~is_first)


def write_archives(pages: DataFrame, min_shared: int = 100, archive_bytes: int = 1 << 28) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to archives of about ``archive_bytes``; returns their (path, records)."""
    spark = pages.sparkSession
    folder = new_shared_path(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                text = lambda x: "" if x is None else str(x)
                out.write(gzip_member(record_bytes(text(row["url"]), text(row["page_id"]), (row["html"] or "").encode(), row["size"], row["digest"], text(row["first"]), row["revisit"], date)))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records}])

    rows = with_first_copies(pages, min_shared)
    slim = rows.select("page_id", "url", F.when(~F.col("revisit"), F.col("html")).alias("html"), "size", "digest", "first", "revisit")
    return materialize(slim.mapInArrow(run, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Per record of the archives (path): page_id, payload_bytes, payload_digest, record_type and refers_to."""
    number = lambda x: int(x) if x else None

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = file_system(path)
                rows = []
                with store.open_input_stream(name, compression=None) as stream:
                    for fields, size, _ in read_records(stream):
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        rows.append((number(fields["warc-page-id"]), size, digest, fields["warc-type"], number(fields.get("warc-refers-to-page-id"))))
                        if len(rows) == 10_000:
                            yield as_batch(rows)
                            rows = []
                yield as_batch(rows)

    def as_batch(rows):
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # Each archive is one task's work.
    dealt = archives.select("path").repartition(max(1, archives.count()))
    return dealt.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, source: str) -> DataFrame:
    """Stores all pages in archives and returns what reading these back gives."""
    return read_archives(write_archives(table(spark, source, "pages")))
