"""Web archives: round trips and damaged files. All pages and the damage are made up for the tests."""

import gzip
import hashlib
import io
import random
import zlib
from base64 import b32encode

import pytest

from millsense.llm import warc
from millsense.llm.tables import new_folder

SCHEMA = "page_id long, url string, html string, archive string, payload int, digest string"
LONG = "".join(random.Random(1).choices("abcdef <>\n", k=300_000))
PAGES = [
    (1, "http://a.example/1", "<p>same"),
    (5, "http://a.example/5\r\nWARC-Type: metadata", "<p>same"),
    (3, None, "<p>same"),
    (None, "http://a.example/none", "<p>same"),
    (7, "http://ä.example/ü", None),
    (8, "", ""),
    (9, "http://b.example/long", LONG),
    (10, "http://b.example/ends", "text\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, None, "alone"),
    (12, "http://b.example/twice", "twice"),
    (12, "http://b.example/twice", "twice"),
]


def frame(spark, rows=PAGES):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


def facts(html):
    payload = (html or "").encode()
    return len(payload), b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back_as_written(spark):
    archives = warc.write_archives(frame(spark), new_folder(spark, "test-archives"))
    records = warc.read_archives(archives, with_payload=True)
    found = warc.page_records(records).collect()
    kinds = {1: 5, 3: 5, 5: None, None: 5, 7: 8, 8: None, 9: None, 10: None, 12: None}
    expected = [
        (i, *facts(html), "response" if html == "alone" or kinds[i] is None else "revisit", None if html == "alone" else kinds[i]) for i, _, html in PAGES
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    full = {r["fields"][warc.PAGE_FIELD]: bytes(r["payload"]).decode() for r in records.collect() if r["record_type"] == "response" and warc.PAGE_FIELD in r["fields"]}
    assert full == {"5": "<p>same", "8": "", "9": LONG, "10": PAGES[7][2], "12": "twice"}
    ids = {r["record_id"] for r in records.collect()}
    assert {r["fields"]["WARC-Refers-To"] for r in records.collect() if r["record_type"] == "revisit"} <= ids


def test_short_payloads_are_written_in_full(spark):
    archives = warc.write_archives(frame(spark), new_folder(spark, "test-archives"), least_bytes=6)
    found = warc.page_records(warc.read_archives(archives)).collect()
    assert {r["page_id"] for r in found if r["record_type"] == "revisit"} == {None, 1, 3}
    nothing = warc.write_archives(frame(spark).limit(0), new_folder(spark, "test-archives"))
    assert nothing.count() == 0 and warc.read_archives(nothing).count() == 0


def member(payload=b"<p>text", page="1", refers_to=None):
    return warc.page_record(page, "http://a.example/", payload, hashlib.sha1(payload).digest(), refers_to, "2026-01-05T00:00:00Z")


def altered(old, new, payload=b"<p>text"):
    return gzip.compress(gzip.decompress(member(payload)).replace(old, new))


def read(raw):
    return list(warc.read_records(io.BytesIO(raw), with_payload=True))


def test_every_record_is_a_gzip_member():
    raw = member() + member(b"x" * 200_000, "2") + member(b"", "3")
    assert gzip.decompress(raw).count(b"WARC/1.1\r\n") == 3
    records = read(raw)
    assert [r.payload_bytes for r in records] == [7, 200_000, 0] and not any(r.problem for r in records)
    for record in records:
        assert zlib.decompressobj(31).decompress(raw[record.offset :]).startswith(b"WARC/1.1")


@pytest.mark.parametrize(
    ("bad", "problem"),
    [
        (altered(b"<p>text", b"<p>best"), "digest"),
        (altered(b"<p>text", b"<p>texts"), "does not end"),
        (altered(b"<p>text", b"<p>"), "does not end"),
        (altered(b"<p>text", b""), "shorter"),
        (altered(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (altered(b"application/http;msgtype=response\r\nContent-Length", b"application/http\r\nLength"), "no length"),
        (gzip.compress(b"WARC/1.1\r\n" + b"a: b\r\n" * 400_000), "no end"),
    ],
)
def test_a_bad_record_is_reported_and_the_next_one_read(bad, problem):
    first, broken, last = read(member() + bad + member(b"after"))
    assert problem in broken.problem and first.problem is None and last.problem is None and last.payload == b"after"


def test_a_damaged_file_ends_with_a_problem():
    raw = member() + member(LONG.encode())
    assert [r.problem for r in read(raw[:-20_000])] == [None, "the archive ends inside a record"]
    assert read(raw[:600] + b"\0" * 2000)[-1].problem
    assert read(b"") == []


def test_other_writers_fields_are_understood():
    """Names in other cases, a digest of another kind, and a block that is no HTTP message."""
    head = b"WARC/1.0\r\nwarc-type: metadata\r\ncontent-length: 5\r\nWARC-Payload-Digest: md5:abc\r\n\r\n"
    (record,) = read(gzip.compress(head + b"hello\r\n\r\n"))
    assert record.problem is None and record.payload == b"hello" and record.get("WARC-Type") == "metadata"
