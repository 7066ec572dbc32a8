"""WARC archives of web pages with a two-level capture index.

Archives hold one gzip member a record, so any record can be read by itself.
The index lists captures by reversed-host URL key in compressed blocks, sorted
over all index files; each file ends with a sparse directory of its blocks.  A
lookup finds the file, then the block by binary search, then reads the byte
ranges of its records: never a whole archive.

Files get names of their own for each attempt to write them.  Only those of
successful tasks are listed in the index, so lost executors leave no trace.
"""

from __future__ import annotations

import base64
import bisect
import functools
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import durable, new_folder

ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 1000
GZIP = 31
CAPTURE = "url_key string, page_id long, url string, archive string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels in reverse, then path and query.  Null counts as empty."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:  # not a URL; it is its own key
        return url
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){path}"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Type, page, reference, URL and payload of a record, with the full payload's size and digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) if ": " in x else (x.rstrip(":"), "") for x in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    stated = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    page, refers = (fields.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != stated or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of page {page}")
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": int(refers) if refers else None,
            "payload": None if revisit else payload, "payload_bytes": stated, "payload_digest": digest}


def mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """pages (page_id, url, html) with refers_to: the smallest page with an equal payload of at least `least_bytes`, unless it is the row's own."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.withColumn("digest", F.sha1(payload))
    # only ids and digests are grouped; equal pages, however many, never come together
    sizes = pages.select("page_id", "digest", F.length(payload).alias("size")).where(F.col("page_id").isNotNull() & (F.col("size") >= least_bytes))
    firsts = durable(sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last"))
    revisits = durable(sizes.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")).distinct()
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def _write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None or at >= ARCHIVE_BYTES:
                    stream and stream.close()
                    name, at = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0
                    system, path = _opened(name)
                    stream = system.open_output_stream(path, compression=None)
                packer = zlib.compressobj(wbits=GZIP)
                member = packer.compress(_record(page_id, url, html, refers_to, date)) + packer.flush()
                stream.write(member)
                rows.append((url_key(url), page_id, url, name, at, len(member)))
                at += len(member)
            yield _captures(rows)
        stream and stream.close()

    system, path = _opened(folder)
    system.create_dir(path)
    return durable(pages.mapInArrow(write, CAPTURE))


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["url_key", "page_id", "url", "archive", "offset", "length"])


def _write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Sorted index files; first key, last key and path of each, in order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/index-{uuid.uuid4().hex}"
        system, path = _opened(name)
        directory, at, waiting = [], 0, []
        with system.open_output_stream(path, compression=None) as out:

            def flush(rows: list[tuple]) -> None:
                nonlocal at
                block = zlib.compress("\n".join(map(json.dumps, rows)).encode())
                out.write(block)
                directory.append((rows[0][0], rows[-1][0], at, len(block)))
                at += len(block)

            for batch in batches:
                waiting += zip(*(c.to_pylist() for c in batch.columns), strict=True)
                while len(waiting) >= BLOCK_CAPTURES:
                    flush(waiting[:BLOCK_CAPTURES])
                    del waiting[:BLOCK_CAPTURES]
            if waiting:
                flush(waiting)
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + struct.pack(">Q", len(tail)))
        if directory:
            yield pa.RecordBatch.from_pydict({"low": [directory[0][0]], "high": [directory[-1][1]], "path": [name]})

    parts = max(1, int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = captures.repartitionByRange(parts, "url_key", "archive", "offset").sortWithinPartitions("url_key", "archive", "offset")
    files = durable(ordered.mapInArrow(write, "low string, high string, path string"))
    return sorted((r.low, r.high, r.path) for r in files.collect())  # a row for each index file


def _read_range(path: str, offset: int, length: int) -> bytes:
    return _file(path).read_at(length, offset)


@functools.lru_cache(maxsize=64)
def _file(path: str) -> pa.NativeFile:
    system, inner = _opened(path)
    return system.open_input_file(inner)


@functools.lru_cache(maxsize=16)
def _directory(path: str) -> list[list]:
    size = _file(path).size()
    [length] = struct.unpack(">Q", _read_range(path, size - 8, 8))
    return json.loads(zlib.decompress(_read_range(path, size - 8 - length, length)))


@functools.lru_cache(maxsize=4)
def _block(path: str, offset: int, length: int) -> list[list]:
    return [json.loads(x) for x in zlib.decompress(_read_range(path, offset, length)).split(b"\n")]


def _between(entries: list, key: str) -> Iterator:
    """Entries (first key, last key, ...), sorted, whose range holds the key."""
    at = bisect.bisect_left(entries, key, key=lambda e: e[1])
    while at < len(entries) and entries[at][0] <= key:
        yield entries[at]
        at += 1


@dataclass(frozen=True)
class WebArchive:
    """Archives in a shared folder; index_files has first key, last key and path of each index file."""

    folder: str
    index_files: list[tuple[str, str, str]]

    def lookup(self, urls: DataFrame) -> DataFrame:
        """All captures of the given URLs (column url): CAPTURE columns.

        A URL with very many captures fills many index blocks; each is read by
        a task of its own choosing, so they never meet in one place.
        """
        files = self.index_files

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(key, path, offset, length) for key in sorted({url_key(u) for u in batch.column(0).to_pylist()})
                         for _, _, path in _between(files, key) for _, _, offset, length in _between(_directory(path), key)]
                columns = list(zip(*found, strict=True)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)], names=["url_key", "path", "offset", "length"])

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    block = _block(path, offset, length)
                    low = bisect.bisect_left(block, key, key=lambda c: c[0])
                    yield _captures(block[low:bisect.bisect_right(block, key, key=lambda c: c[0])])

        blocks = urls.select("url").distinct().mapInArrow(locate, "url_key string, path string, offset long, length long").distinct()
        parts = max(1, int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return blocks.repartitionByRange(parts, "path", "offset", "url_key").sortWithinPartitions("path", "offset", "url_key").mapInArrow(pick, CAPTURE)

    def read(self, captures: DataFrame) -> DataFrame:
        """The records of captures, each by its byte range: page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

        Revisits have no payload of their own; size and digest are those of the full payload.
        """
        schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
        names = [x.split()[0] for x in schema.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string())

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
                for at in range(0, len(places), 500):
                    records = [parse_record(zlib.decompress(_read_range(*x), wbits=GZIP)) for x in places[at:at + 500]]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], k) for n, k in zip(names, kinds, strict=True)], names=names)

        parts = max(1, int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        places = captures.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset")
        return places.mapInArrow(fetch, schema)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0) -> WebArchive:
    """Write a record for each row of pages (page_id, url, html) and index them.

    Of equal payloads of at least `least_revisit_bytes` the one of the smallest
    page_id is stored, the others refer to it.  A null html is an empty page, a
    null url an empty one; rows without a page_id are always stored in full.
    """
    pages = mark_revisits(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), least_revisit_bytes)
    captures = _write_archives(pages, folder, date)
    return WebArchive(folder, _write_index(captures, folder))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the index and read the records back."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    archive = write_archive(pages, new_folder(spark, "archives"))
    return archive.read(archive.lookup(pages)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
