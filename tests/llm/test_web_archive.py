import base64
import gzip
import hashlib
import io

import pytest

from zoneflow.llm import web_archive as wa

#: Made up for the tests: equal, empty, missing and very long pages, and URLs with control characters.
PAGES = [
    (5, "http://a.org/x", "<p>same €</p>"),
    (3, "http://b.org/", "<p>same €</p>"),
    (9, None, "<p>same €</p>"),
    (1, "http://c.org/a\r\nb c", None),
    (2, "no scheme", ""),
    (4, "http://d.org", "WARC/1.1\r\n\r\nnot a record\r\n\r\n"),
    (6, "http://e.org", "long " * 300_000),
    (None, "http://f.org", "<p>nobody</p>"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")


def expected(revisit_from):
    out = set()
    for own, _, html in PAGES:
        data = (html or "").encode()
        equal = [i for i, _, other in PAGES if (other or "").encode() == data and i is not None]
        first = min(equal, default=None)
        again = own is not None and own != first and len(data) >= revisit_from
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        name = "" if own is None else str(own)
        out.add((name, len(data), digest, "revisit" if again else "response", str(first) if again else None))
    return out


@pytest.mark.parametrize("revisit_from", [0, 10])
def test_pages_come_back_from_the_archives(pages, revisit_from):
    files = wa.write_archives(pages, wa.archive_folder(pages), revisit_from=revisit_from)
    captures = wa.assemble_captures(wa.read_records(files))
    assert {tuple(r) for r in wa.capture_summary(captures).collect()} == expected(revisit_from)
    html = {r["page"]: bytes(r["payload"]) for r in captures.select("metadata.page", "response.payload", "response.type").filter("type = 'response'").collect()}
    assert html["6"] == ("long " * 300_000).encode() and html["4"] == PAGES[5][2].encode()
    assert captures.filter("request is null or response is null or metadata is null").count() == 0


def test_parts_may_lie_in_different_files_or_be_missing(spark, pages):
    files = wa.write_archives(pages, wa.archive_folder(pages))
    records = wa.read_records(files)
    alone = wa.assemble_captures(records.filter("type != 'metadata'"))
    assert alone.count() == len(PAGES) and alone.filter("metadata is not null").count() == 0
    assert wa.assemble_captures(records.union(records)).count() == len(PAGES)


def test_repeated_pages_keep_a_capture_for_each_row(spark):
    rows = [(1, "http://a.org", "<p>x</p>")] * 2 + [(1, "http://b.org", "<p>x</p>"), (2, "http://c.org", "<p>x</p>")]
    rows += [(None, "http://d.org", "<p>x</p>"), (None, "http://e.org", "<p>x</p>"), (3, None, None), (3, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = wa.assemble_captures(wa.read_records(wa.write_archives(pages, wa.archive_folder(pages))))
    urls = [r[0] for r in captures.select("response.target_uri").collect()]
    assert sorted(urls, key=str) == sorted((url for _, url, _ in rows), key=str)
    found = [(r["page"], r["record_type"], r["refers_to"]) for r in wa.capture_summary(captures).collect()]
    assert sorted(found, key=str) == sorted([("1", "response", None)] * 3 + [("2", "revisit", "1")] + [("", "response", None)] * 2 + [("3", "response", None)] * 2, key=str)


def test_every_record_is_a_gzip_member_of_its_own():
    data = wa.capture_records("7", "http://a.org/", "<p>x</p>", None, "2026-01-01T00:00:00Z")
    rows = list(wa.parse_records(gzip.GzipFile(fileobj=io.BytesIO(data)), True))
    assert [r[1] for r in rows] == ["request", "response", "metadata"]
    assert data.count(b"\x1f\x8b\x08") == 3 and rows[1][9] == b"<p>x</p>"


def test_no_rows(pages):
    files = wa.write_archives(pages.limit(0), wa.archive_folder(pages))
    assert wa.capture_summary(wa.assemble_captures(wa.read_records(files))).collect() == []
