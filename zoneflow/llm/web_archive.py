"""Web captures as WARC archives: written by page, read back by transaction.

A capture is three records: the request, the response (or a revisit, whose digest is that
of the response with the same payload) and metadata.  They may lie in different files;
their concurrent-to identifiers bring them together again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import work_dir
from zoneflow.sinks.interim import saved

FILE_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "page string, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(kind: str, page: str, row: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{kind}/{page}/{row}/{digest}'.encode()).digest())}>"


def _record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    raw = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def capture_records(
    page: str, url: str | None, html: str | None, revisit: bool | None, date: str, row: int = 0, original_url: str | None = None
) -> bytes:
    """The compressed request, response or revisit, and metadata records of one page.

    ``row`` tells pages of equal id and payload apart.  A revisit names the digest, and the URL,
    of the response that holds its payload.
    """
    payload = (html or "").encode()
    digest = payload_digest(payload)
    encoded = lambda u: None if u is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in u)
    uri = encoded(url)
    own = _record_id("response", page, row, digest)
    host, _, path = (uri or "").partition("://")[2].partition("/")
    common = [("WARC-Target-URI", uri), ("WARC-Date", date)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    answer = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", own),
        *common,
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("WARC-Refers-To-Target-URI", encoded(original_url) if revisit else None),
        ("WARC-Refers-To-Date", date if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    beside = lambda kind, content: [("WARC-Type", kind), ("WARC-Record-ID", _record_id(kind, page, row, digest)), *common, ("WARC-Concurrent-To", own), ("Content-Type", content)]
    return (
        _record(beside("request", "application/http; msgtype=request"), f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode())
        + _record(answer, http + (b"" if revisit else payload))
        + _record(beside("metadata", "application/warc-fields"), f"page: {page}\r\n".encode())
    )


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        out, name, size = None, "", 0
        for batch in batches:
            for *page, row, original_url in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    # A new name for each attempt: only files of tasks that finished are listed in the result.
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = capture_records(*page, date, row, original_url)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "2026-01-01T00:00:00Z",
    revisit_from: int = 0,
) -> DataFrame:
    """Write three records for every row of pages, repeated ones too; returns the list of files (path).

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one with the smallest
    id is a response and the others revisit it.  ``folder`` is a URI in a store that all
    executors reach.  A null html is an empty payload, a null URL leaves its header out,
    and rows with a null id are written as responses.  Other columns are not read.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size")
    )
    shared = (
        rows.filter(F.col("id").isNotNull() & (F.col("size") >= revisit_from))
        .groupBy("digest")
        .agg(F.min(F.struct("id", "url")).alias("first"), F.count("id").alias("n"))
        .filter("n > 1")
        .select("digest", F.col("first.id").alias("original"), F.col("first.url").alias("original_url"))
    )
    again = (F.col("id") != F.col("original")) & (F.col("size") >= revisit_from)
    # The number only tells the record ids of one run apart, so it may differ if a task runs again.
    planned = rows.join(shared, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "url", "html", again.alias("revisit"), F.monotonically_increasing_id().alias("row"), "original_url"
    )
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return saved(planned.mapInArrow(_write(folder, date), "path string"), "archive-list")


def parse_records(stream, keep_payload: bool) -> Iterator[tuple]:
    """The records of one archive, as rows of RECORD."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        kind = headers.get("warc-type")
        page = size = digest = payload = None
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), payload_digest(payload)
            if kind == "revisit":
                fields = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:])
                size, digest = int(fields[b"content-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
        elif kind == "metadata":
            page = dict(x.split(": ", 1) for x in block.decode().split("\r\n") if ": " in x).get("page")
        yield (
            headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"),
            headers.get("warc-date"), page, size, digest, payload if keep_payload else None,
        )


def _read(keep_payload: bool):
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows: list[tuple] = []
                    for row in parse_records(stream, keep_payload):
                        rows.append(row)
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def read_records(files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Every record of the listed archives, read by as many tasks as there are files."""
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(_read(keep_payload), RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: capture_id, request, response, metadata.

    Request and metadata records name their response as concurrent; a part without
    its response, or a response without them, still makes a row.  Records written twice
    make one capture.
    """
    part = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    pick = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), part), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        pick("request").alias("request"), pick("response", "revisit").alias("response"), pick("metadata").alias("metadata")
    )


def capture_summary(captures: DataFrame) -> DataFrame:
    """page, payload_bytes, payload_digest, record_type and refers_to (the page whose response has a revisit's payload)."""
    flat = saved(
        captures.select(F.col("metadata.page").alias("page"), "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type")),
        "captures",
    )
    again = flat.filter("record_type = 'revisit'")
    held = flat.filter("record_type = 'response' and page != ''").join(again.select("payload_digest"), "payload_digest", "left_semi")
    held = held.groupBy("payload_digest").agg(F.min("page").alias("refers_to"))
    others = flat.filter("record_type is distinct from 'revisit'").withColumn("refers_to", F.lit(None).cast("string"))
    return again.join(held, "payload_digest", "left").select(others.columns).unionByName(others)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the shared folder, as a URI."""
    path = work_dir(pages.sparkSession, "archives")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
