"""Web archives written and read back, on pages made up for these tests."""

import base64
import gzip
import hashlib
import os
from datetime import datetime

import pytest

from linkrank.llm import web_archive
from linkrank.llm.web_archive import find_captures, read_captures, sort_key, write_archives, write_index

SCHEMA = "page_id long, url string, html string, same string, first int"
# Made up: copies of one payload, nulls, a repeated row, URLs with blanks and line ends, and columns named like the operator's own.
ROWS = [
    (7, "http://b.example/x", "<p>one</p>", "s", 1),
    (3, "http://a.example/y?q=1", "<p>one</p>", "s", 2),
    (9, "http://a.example/y?q=1", "<p>one</p>", "t", 3),
    (4, None, None, None, None),
    (5, "not a url", "", "s", 1),
    (6, "http://[broken", "<p>Ünï \r\n\r\n日本</p>", "s", 1),
    (8, "http://c.example/a b\r\nWARC-Type: x", "x" * 3_000_000, "s", 1),
    (10, "http://B.example:81/x#y", "alone", "s", 1),
    (10, "http://B.example:81/x#y", "alone", "s", 1),
    (None, "http://no.id/", "<p>one</p>", "s", 1),
]


def by_hand(rows, least=0):
    out, first = [], {}
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            data = (html or "").encode()
            again = len(data) >= least and first[html or ""] != page_id
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            out.append((page_id, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(out, key=str)


def round_trip(spark, pages, out_dir, **options):
    captures = write_archives(pages, f"{out_dir}/archives", **options)
    blocks = write_index(captures, f"{out_dir}/index")
    found = find_captures(pages.select("page_id", "url"), f"{out_dir}/index", blocks)
    return read_captures(found, f"{out_dir}/archives")


def facts(read):
    return sorted((tuple(r) for r in read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


@pytest.mark.parametrize("least", [0, 5, 100])
def test_pages_come_back(spark, out_dir, least):
    read = round_trip(spark, spark.createDataFrame(ROWS, SCHEMA), out_dir, least_bytes=least)
    assert facts(read) == by_hand(ROWS, least)
    payloads = {r.page_id: r.payload for r in read.collect() if r.record_type == "response"}
    assert all(payloads[i] == (html or "").encode() for i, _, html, *_ in ROWS if i in payloads)


def test_archives_are_standard_files(spark, out_dir):
    rows = [(1, "http://a.example/", "same"), (2, "http://b.example/", "same")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), out_dir, datetime(2026, 5, 1))
    text = b"".join(gzip.open(os.path.join(out_dir, name)).read() for name in sorted(os.listdir(out_dir)) if name.endswith(".warc.gz"))
    records = [r for r in text.split(b"WARC/1.1\r\n") if r and not r.startswith(b"WARC-Type: warcinfo")]
    assert len(records) == 2 and all(r.endswith(b"\r\n\r\n") for r in records)
    revisit = next(r for r in records if b"WARC-Type: revisit" in r)
    assert b"WARC-Refers-To-Target-URI: http://a.example/\r\n" in revisit and b"WARC-Date: 2026-05-01T00:00:00Z" in revisit


def test_many_pages_over_many_blocks(spark, out_dir):
    pages = spark.range(9000).selectExpr(
        "id AS page_id", "concat('http://host', id % 7, '.example/', id) AS url", "concat('page ', id % 4000) AS html"
    )
    assert facts(round_trip(spark, pages, out_dir)) == by_hand([tuple(r) for r in pages.collect()])


def test_lookup_finds_only_what_is_there(spark, out_dir):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    blocks = write_index(write_archives(pages, f"{out_dir}/archives"), f"{out_dir}/index")
    wanted = spark.createDataFrame([(7, "http://b.example/x"), (7, "http://other/"), (99, "http://b.example/x")], "page_id long, url string")
    assert [r.page_id for r in find_captures(wanted, f"{out_dir}/index", blocks).collect()] == [7]


def test_empty_table(spark, out_dir):
    assert round_trip(spark, spark.createDataFrame([], SCHEMA), out_dir).collect() == []


def test_sort_keys_reverse_the_host():
    assert sort_key("https://www.Example.com:8080/a?b=c#d") == "com,example,www:8080)/a?b=c"
    assert sort_key("http://example.com") == "com,example)/"
    assert sort_key("http://[broken") == "http://[broken"


def test_damage_is_noticed():
    member = web_archive.page_record(1, "http://a.example/", b"payload", "2026-05-01T00:00:00Z", None)
    text = gzip.decompress(member).replace(b"payload", b"pay1oad")
    with pytest.raises(ValueError, match="damaged"):
        web_archive.read_record(gzip.compress(text))
