"""Pages as WARC files with a two-level index of their captures.

Every task writes archives of its own, one gzip member a record, so that any
record can be read by itself. A page whose payload another page already has
becomes a revisit that names it. The index holds one line per capture, sorted
by URL with the host reversed (``com,example,www)/path``) and by page id, in
compressed blocks. A directory keeps the first line of each block. A lookup
searches the first lines of the index files, then the file's directory, then
one block, and what it finds are byte ranges to read.

Only files named in the tables that finished tasks left are ever read, so a
task that is run again leaves at worst an unused file. Archives and index
files are opened through Arrow, which covers local, HDFS and object stores.

Pages without an id are left out. A null payload is empty; a page without a
URL is filed under its record's own address. Rows that repeat an id are
captures of their own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import read_table, tasks_for
from linkrank.session import scratch_path, stored

#: An archive is closed once it is this long.
ARCHIVE_BYTES = 1 << 30
#: Captures in a block of the index, and blocks in one of its files.
BLOCK_LINES = 3000
FILE_BLOCKS = 256
#: Ranges of an archive are read together up to this many bytes.
READ_BYTES = 1 << 22
#: A payload that over a thousandth of all pages share is joined by broadcast; there can't be a thousand of them.
COMMON_SHARE = 1000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ADDRESS = "urn:x-page:"


def sort_key(url: str) -> str:
    """A URL with its host reversed and lower-cased, scheme and fragment dropped: neighbours come from one site."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return url
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest


def _address(page_id: int, url: str | None) -> str:
    """The URL as a header can hold it, without blanks or control characters."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"{ADDRESS}{page_id}"


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int, url: str | None, payload: bytes, date: str, original: tuple[int, str | None] | None) -> bytes:
    """A response with its payload, or a revisit of ``original`` (page id and URL) that has an equal one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        ("WARC-Type", "revisit" if original else "response"),
        ("WARC-Record-ID", f"<{ADDRESS}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _address(page_id, url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if original:
        headers += [
            ("WARC-Profile", PROFILE),
            ("WARC-Refers-To", f"<{ADDRESS}{original[0]}>"),
            ("WARC-Refers-To-Target-URI", _address(*original)),
            ("WARC-Refers-To-Date", date),
        ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _member(headers, http.encode() + (b"" if original else payload))


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def read_record(member: bytes) -> dict:
    """What a record says of its page. A payload that doesn't fit its digest is an error."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(headers[name][len(ADDRESS) + 1 : -1]) if name in headers else None
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(_headers(http)["Content-Length"]),
        "payload": None if revisit else payload,
    }


class _Writer:
    """Files that one task writes one after the other into a folder."""

    def __init__(self, folder: str, suffix: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder)
        self.suffix, self.stream = suffix, None

    def next_file(self) -> None:
        self.close()
        self.name = f"{TaskContext.get().partitionId():05d}-{uuid4().hex}.{self.suffix}"
        self.stream, self.length = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None), 0

    def write(self, data: bytes) -> tuple[int, int]:
        self.stream.write(data)
        self.length += len(data)
        return self.length - len(data), len(data)

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.stream = None


def _archiving(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Writer(folder, "warc.gz")
        for batch in batches:
            rows = []
            originals = zip(batch.column("refers_to").to_pylist(), batch.column("refers_to_url").to_pylist())
            columns = (batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), batch.column("html"), originals)
            for page_id, url, html, original in zip(*columns):
                if not archive.stream or archive.length >= ARCHIVE_BYTES:
                    archive.next_file()
                    archive.write(_member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid4()}>"), ("WARC-Date", date)], b""))
                record = page_record(page_id, url, html.as_buffer().to_pybytes(), date, original if original[0] is not None else None)
                rows.append((sort_key(_address(page_id, url)), page_id, archive.name, *archive.write(record)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "page_id", "archive", "start", "length"])
        archive.close()

    return write


CAPTURES = "key string, page_id long, archive string, start long, length long"


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as WARC files into ``folder``; returns the captures, unsorted.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it. ``date`` is when the
    pages were captured, now by default.
    """
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    # Payloads are compared by a digest that nobody can forge, unlike the one the format asks for.
    pages = pages.withColumn("same", F.unhex(F.sha2(F.col("html").cast("binary"), 256)))
    groups = pages.where(F.octet_length("html") >= least_bytes).groupBy("same").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    groups = stored(groups.where("copies > 1"), "equal-payloads")
    common = F.col("copies") > pages.count() / COMMON_SHARE
    hot = groups.where(common).select("same", F.col("first").alias("hot_first"))
    rest = groups.where(~common).select(F.col("same").alias("shared"), "first")
    # Copies of a common payload meet it where they are, and then spread by their ids.
    placed = pages.join(F.broadcast(hot), "same", "left").withColumn(
        "spread", F.when(F.col("hot_first").isNull(), F.col("same")).otherwise(F.col("page_id").cast("string").cast("binary"))
    )
    placed = placed.join(rest, F.col("spread") == F.col("shared"), "left").withColumn("first", F.coalesce("hot_first", "first"))
    again = F.col("first.page_id") < F.col("page_id")
    records = placed.select(
        "page_id", "url", "html",
        F.when(again, F.col("first.page_id")).alias("refers_to"),
        F.when(again, F.col("first.url")).alias("refers_to_url"),
    )
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_archiving(folder, stamp), CAPTURES), "captures")


def _indexing(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, blocks, lines = _Writer(folder, "cdx.gz"), 0, []

        def block() -> pa.RecordBatch:
            nonlocal blocks
            if blocks % FILE_BLOCKS == 0:
                index.next_file()
            blocks += 1
            start, length = index.write(zlib.compress("\n".join(map(json.dumps, lines)).encode(), 6, 31))
            row = (lines[0][0], lines[0][1], index.name, start, length)
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["key", "page_id", "file", "start", "length"])

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    yield block()
                    lines = []
        if lines:
            yield block()
        index.close()

    return write


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted capture lines into ``folder``; returns the directory, one row per block."""
    ordered = captures.repartitionByRange(tasks_for(captures.sparkSession), "key", "page_id").sortWithinPartitions("key", "page_id")
    blocks = ordered.select(*captures.columns).mapInArrow(_indexing(folder), "key string, page_id long, file string, start long, length long")
    return stored(blocks, "index-blocks")


def _searching(folder: str):
    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        """Find captures in one index file: the block that can hold each, then its line there."""
        found = []
        if len(wanted) and len(blocks):
            store, path = fs.FileSystem.from_uri(folder)
            blocks = blocks.sort_values(["key", "page_id"])
            firsts = list(zip(blocks["key"], blocks["page_id"]))
            wanted = sorted(zip(wanted["key"], wanted["page_id"]))
            with store.open_input_file(f"{path}/{blocks['file'].iloc[0]}") as file:
                lows = [bisect_left(wanted, first) for first in firsts]
                highs = [*(bisect_right(wanted, first) for first in firsts[1:]), len(wanted)]
                for start, length, low, high in zip(blocks["start"], blocks["length"], lows, highs):
                    if low == high:
                        continue
                    lines = [json.loads(line) for line in zlib.decompress(file.read_at(int(length), int(start)), 31).split(b"\n")]
                    keys = [(key, page_id) for key, page_id, *_ in lines]
                    for one in wanted[low:high]:
                        found.extend(lines[bisect_left(keys, one) : bisect_right(keys, one)])
        return pd.DataFrame(found, columns=["key", "page_id", "archive", "start", "length"]).astype({"key": object, "archive": object})

    return search


def find_captures(wanted: DataFrame, folder: str, blocks: DataFrame) -> DataFrame:
    """Look up ``(page_id, url)`` rows in the index; returns the captures found.

    ``blocks`` is the directory that :func:`write_index` returned for ``folder``.
    """
    spark = wanted.sparkSession
    # One row for each index file.
    files = blocks.groupBy("file").agg(F.min(F.struct("key", "page_id")).alias("first"))
    files = sorted((tuple(row["first"]), row["file"]) for row in files.collect())
    shared = spark.sparkContext.broadcast(([first for first, _ in files], [name for _, name in files]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, names = shared.value
        for batch in batches:
            ids, urls = batch.column("page_id").to_pylist(), batch.column("url").to_pylist()
            rows = []
            for one in zip([sort_key(_address(*page)) for page in zip(ids, urls)], ids):
                # Equal lines can end one file and begin the next.
                rows.extend((*one, names[k]) for k in range(max(0, bisect_left(firsts, one) - 1), bisect_right(firsts, one)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "page_id", "file"])

    pages = wanted.where(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    placed = pages.mapInArrow(place, "key string, page_id long, file string").distinct()
    return placed.groupBy("file").cogroup(blocks.groupBy("file")).applyInPandas(_searching(folder), CAPTURES)


PAGES = (
    "page_id long, url string, record_type string, refers_to long,"
    " payload_digest string, payload_bytes long, payload binary"
)
_PAGE_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The pages behind captures, read back from the archives in ``folder``; a revisit has no payload of its own.

    Captures are sorted by place, so neighbouring records take one read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            places = list(zip(*(batch.column(name).to_pylist() for name in ("archive", "start", "length"))))
            at = 0
            while at < len(places):
                name, begin, length = places[at]
                end, upto = begin + length, at + 1
                while upto < len(places) and places[upto][0] == name and sum(places[upto][1:]) - begin <= READ_BYTES:
                    end, upto = sum(places[upto][1:]), upto + 1
                if name != opened:
                    if file:
                        file.close()
                    opened, file = name, store.open_input_file(f"{path}/{name}")
                data = file.read_at(end - begin, begin)
                rows = [read_record(data[start - begin : start - begin + size]) for _, start, size in places[at:upto]]
                columns = [pa.array([row[name] for row in rows], kind) for name, kind in zip(rows[0], _PAGE_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, list(rows[0]))
                at = upto
        if file:
            file.close()

    tasks = tasks_for(captures.sparkSession)
    ordered = captures.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start")
    return ordered.select("archive", "start", "length").mapInArrow(read, PAGES).select(
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"
    )


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look each of them up again and tell what its record says."""
    pages = read_table(spark, tables_dir, "pages")
    archives, index = scratch_path(spark, "archives"), scratch_path(spark, "capture-index")
    blocks = write_index(write_archives(pages, archives), index)
    found = stored(find_captures(pages.select("page_id", "url"), index, blocks), "found-captures")
    return read_captures(found, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
