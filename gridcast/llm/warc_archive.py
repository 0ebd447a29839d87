"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed WARC records; a page whose payload equals
another's is a short revisit record that refers to it. The index has a line for
each capture, sorted by the URL with its host reversed (``com,example,www)/path``),
in compressed blocks. Each index file ends with a sparse directory: the first key
and place of every block. A lookup finds the file by its first key, then the
block in the directory, both by binary search, and reads just that block and the
record.

Defined cases: NULL html is an empty payload; a NULL URL has an empty key; of
repeated rows with the largest key all are responses; rows without a key are
written and come back without one; rows that share a URL and a key come back each
with its own payload; an empty table gives an empty table; columns besides key, URL
and html are left out, whatever their names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.shared_files import file_system
from gridcast.session import discard, materialize, scratch_path

RECORD = "urn:capture:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRIES = "capture string, path string, offset long, length long"
BLOCK_LINES = 2000
READ_AHEAD = 4 << 20


def capture_key(url: Column, key: Column, digest: Column) -> Column:
    """Sort key of a capture: reversed host, rest of the URL, its row's key, and the
    payload's digest, which tells captures with one URL and key apart."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)
    surt = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.concat_ws("\n", F.coalesce(surt, F.lit("")), F.coalesce(key.cast("string"), F.lit("")), digest)


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``key``, ``digest`` and ``refers_to`` of every page whose payload of at
    least ``min_bytes`` also comes with a larger key."""
    payloads = pages.select("key", "digest", "size").filter(F.col("size") >= min_bytes)
    last = payloads.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return (payloads.join(last, "digest").filter("key < refers_to")
            .select("key", "digest", "refers_to").distinct())


def record(url: str | None, key: str, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record with an HTTP response as its block, compressed on its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{RECORD}{quote(key)}>"), ("WARC-Date", date),
            ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")),
            ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")]
    if refers_to is not None:
        head += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{RECORD}{quote(refers_to)}>")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str, max_bytes: int) -> DataFrame:
    """Write ``pages`` (capture, url, key, payload, size, digest, refers_to) as
    WARC files of about ``max_bytes``; returns where each capture is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, path, at = None, None, 0
        for batch in batches:
            rows = []
            for capture, *fields in zip(*(batch.column(k) for k in range(batch.num_columns))):
                if out is None:
                    path, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                data = record(*(f.as_py() for f in fields), date)
                out.write(data)
                rows.append((capture.as_py(), path, at, len(data)))
                at += len(data)
                if at > max_bytes:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                ["capture", "path", "offset", "length"])
        if out is not None:
            out.close()

    return materialize(pages.select("capture", "url", "key", "payload", "size", "digest", "refers_to").mapInArrow(run, ENTRIES))


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Sort ``entries`` by capture key into index files; returns the ``first`` key
    and ``path`` of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        out, lines, directory, at = None, [], [], 0

        def flush():
            nonlocal lines, at
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(data)
            directory.append((lines[0][0], at, len(data)))
            lines, at = [], at + len(data)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.idx"
                    out = store.open_output_stream(path)
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + len(tail).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([path])], ["first", "path"])

    ordered = entries.repartitionByRange("capture").sortWithinPartitions("capture")
    return materialize(ordered.mapInArrow(run, "first string, path string"))


class IndexFile:
    """An open index file that keeps its directory and the last block it read."""

    def __init__(self, source):
        self.source, size = source, source.size()
        length = int.from_bytes(source.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(source.read_at(length, size - 8 - length)))
        self.firsts = [d[0] for d in self.directory]
        self.at, self.block = None, {}

    def find(self, capture: str) -> list | None:
        k = bisect_right(self.firsts, capture) - 1
        if k < 0:
            return None
        if k != self.at:
            _, offset, length = self.directory[k]
            lines = zlib.decompress(self.source.read_at(length, offset)).decode().split("\n")
            self.at, self.block = k, {x[0]: x for x in map(json.loads, lines)}
        return self.block.get(capture)


def look_up(captures: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Where the ``capture`` keys of a table lie in the archives. The keys are put
    in order first, so that a task reads each index block once."""
    files = sorted((r["first"], r["path"]) for r in index.collect())  # one row for each index file
    firsts = [f for f, _ in files]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        at, opened = None, None
        for batch in batches:
            found = []
            for capture in batch.column(0).to_pylist():
                k = bisect_right(firsts, capture) - 1
                if k >= 0:
                    if k != at:
                        at, opened = k, IndexFile(store.open_input_file(files[k][1]))
                    found.append(opened.find(capture))
            found = [f for f in found if f]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found) if found else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                ["capture", "path", "offset", "length"])

    ordered = captures.select("capture").repartitionByRange("capture").sortWithinPartitions("capture")
    return ordered.mapInArrow(run, ENTRIES)


def parse(data: bytes) -> tuple:
    """Key, payload size, payload digest, type and referred key of a record."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    key = lambda name: unquote_key(fields[name]) if name in fields else None
    if fields["WARC-Type"] == "response":
        return key("WARC-Record-ID"), len(payload), hashlib.sha1(payload).hexdigest(), "response", None
    size = int(http.decode().rpartition("Content-Length: ")[2].split("\r\n")[0])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return key("WARC-Record-ID"), size, digest, "revisit", key("WARC-Refers-To")


def unquote_key(value: str) -> str | None:
    return unquote(value[1 + len(RECORD):-1]) or None


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """The records at ``places``, read file by file in order of their offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        at, source, have, base = None, None, b"", 0
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != at:
                    at, source, have, base = path, store.open_input_file(path), b"", 0
                if not base <= offset <= offset + length <= base + len(have):
                    base, have = offset, source.read_at(max(length, READ_AHEAD), offset)
                rows.append(parse(have[offset - base:offset - base + length]))
            types = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             ["key", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    ordered = places.select("path", "offset", "length").repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(run, "key string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archive_pages(pages: DataFrame, key: str, url: str = "url", html: str = "html", min_bytes: int = 1000,
                  date: str = "1970-01-01T00:00:00Z", max_bytes: int = 1 << 30, folder: str | None = None) -> DataFrame:
    """Archive ``pages``, index the archives and look every page up again: its key
    with ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and, for a
    revisit, ``refers_to``. Without ``folder`` the files are kept in shared scratch
    storage until the process ends."""
    folder = folder or scratch_path(pages.sparkSession, "archive")
    kind = pages.schema[key].dataType
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")}).withColumn(
        "capture", capture_key(F.col("url"), F.col("key"), F.col("digest")))
    chosen = rows.join(find_revisits(rows, min_bytes), ["key", "digest"], "left").withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    text = {"key": F.coalesce(F.col("key").cast("string"), F.lit("")), "refers_to": F.col("refers_to").cast("string")}
    entries = write_archives(chosen.withColumns(text), folder, date, max_bytes)
    index = write_index(entries, folder)
    places = look_up(rows, index, folder)
    discard(entries)
    found = read_records(places, folder)
    return found.select(F.col("key").cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"))
