"""Web archives with a two-level index of captures.

Pages are sorted by the reversed host and path of their address, so the pages of a site lie
together, and written as gzip members of WARC files. A payload that was stored before becomes a
revisit record that refers to the first capture. Beside each archive lie its index entries in
compressed blocks, in the same order, and a sparse directory with the first key of each block.
A capture is found by binary search in the file ranges, the directory and one block, and takes
two range reads. The archives are read back in the same way: block by block, and a revisit's
payload through the index.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import slices
from tablewright.operators.lookup import broadcast_if_small
from tablewright.session import materialize, new_output_dir

ENTRIES_A_BLOCK = 256
LEAST_REVISIT_BYTES = 100
LEVEL = 4
MANIFEST = "part int, path string, first_key string, last_key string, records long"
CAPTURES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """The sort key of an address: host labels reversed, then path and query, as ``com,example)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # a malformed address keeps its own text as key
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + query


def target_uri(url: str | None) -> str:
    """An address as a header field can hold it: anything but printable ASCII is percent-encoded."""
    return quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(text: str) -> int | None:
    number = text.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "none" else int(number)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str, first: dict | None) -> bytes:
    """One WARC record; ``first`` names the earlier capture (``page_id``, ``url``) that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    named = {
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": target_uri(url), "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if first:
        named |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(first["page_id"]), "WARC-Refers-To-Target-URI": target_uri(first["url"])}
    named |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(named["Content-Length"])]
    return named, block.partition(b"\r\n\r\n")[2]


def first_captures(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``digest, first_id, first_key``: the capture that stays for each payload stored more than once."""
    large = pages.where(F.length("payload") >= least_bytes)
    groups = large.groupBy("digest").agg(F.min(F.struct("page_id", "url_key", "url")).alias("first"), F.count("*").alias("n"))
    return materialize(groups.where("n > 1").select("digest", "first"))


def write_archives(pages: DataFrame, root: str, date: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives with their index under ``root``; returns one row per archive.

    A null html is an empty payload. Of equal payloads of at least ``least_bytes`` the smallest
    page id keeps the payload. A task that runs again writes new files, and only archives in the
    returned table count.
    """
    key = F.udf(lambda url: url_key(target_uri(url)), "string", useArrow=True)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", key("url").alias("url_key"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = first_captures(rows.where("page_id IS NOT NULL"), least_bytes)
    marked = rows.join(broadcast_if_small(firsts, max_rows=200_000), "digest", "left")
    revisits = F.col("first.page_id") != F.col("page_id")
    marked = marked.withColumn("first", F.when(revisits, F.col("first"))).withColumn("payload", F.when(revisits, F.lit(b"")).otherwise(F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(root)
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        writer = None
        for batch in slices(batches, "payload"):
            if writer is None:
                where.create_dir(folder, recursive=True)
                writer = ArchiveWriter(where, path)
            for r in batch.to_pylist():
                writer.add(r["url_key"], r["page_id"], warc_record(r["page_id"], r["url"], r["payload"], r["digest"], date, r["first"]))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "first_key": [writer.directory[0]["key"]], "last_key": [writer.last], "records": [writer.records]})

    ordered = marked.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return materialize(ordered.mapInArrow(write, MANIFEST))


class ArchiveWriter:
    """An archive, the blocks of its index, and their directory."""

    def __init__(self, where: fs.FileSystem, path: str):
        self.where, self.path = where, path
        self.archive, self.index = where.open_output_stream(path, compression=None), where.open_output_stream(f"{path}.cdx", compression=None)
        self.at = self.index_at = self.records = 0
        self.block: list[list] = []
        self.directory: list[dict] = []
        self.last = ""

    def add(self, key: str, page_id: int | None, record: bytes) -> None:
        member = gzip.compress(record, LEVEL, mtime=0)
        self.archive.write(member)
        self.block.append([key, page_id, self.at, len(member)])
        self.at, self.records, self.last = self.at + len(member), self.records + 1, key
        if len(self.block) == ENTRIES_A_BLOCK:
            self._end_block()

    def _end_block(self) -> None:
        if self.block:
            data = gzip.compress("\n".join(map(json.dumps, self.block)).encode(), LEVEL, mtime=0)
            self.index.write(data)
            self.directory.append({"key": self.block[0][0], "offset": self.index_at, "length": len(data)})
            self.index_at, self.block = self.index_at + len(data), []

    def close(self) -> None:
        self._end_block()
        self.archive.close()
        self.index.close()
        with self.where.open_output_stream(f"{self.path}.dir", compression=None) as f:
            f.write(json.dumps(self.directory).encode())


class Archives:
    """Captures by key, through the file ranges, a file's block directory and a block."""

    def __init__(self, root: str, files: list[tuple[str, str, str]]):
        """``files`` has (path, first key, last key) of each archive in key order."""
        self.where, _ = fs.FileSystem.from_uri(root)
        self.files = files
        self.firsts = [f[1] for f in files]
        self.directory = lru_cache(16)(self._directory)
        self.block = lru_cache(16)(self._block)
        self.payload = lru_cache(16)(self._payload)

    def _read(self, path: str, offset: int, length: int) -> bytes:
        with self.where.open_input_file(path) as f:
            return f.read_at(length, offset)

    def _directory(self, path: str) -> list[dict]:
        with self.where.open_input_file(f"{path}.dir") as f:
            return json.loads(f.read())

    def _block(self, path: str, offset: int, length: int) -> list[list]:
        return [json.loads(x) for x in gzip.decompress(self._read(f"{path}.cdx", offset, length)).decode().split("\n")]

    def find(self, key: str) -> Iterator[tuple[str, list]]:
        """The (archive, entry) of each capture with this key."""
        at = bisect_right(self.firsts, key) - 1
        while at > 0 and self.files[at][1] == key:  # its captures may begin in an earlier file
            at -= 1
        for path, first, last in self.files[max(at, 0):]:
            if first > key:
                break
            if last < key:
                continue
            blocks = self.directory(path)
            b = bisect_right(blocks, key, key=lambda x: x["key"]) - 1
            while b > 0 and blocks[b]["key"] == key:
                b -= 1
            for x in blocks[max(b, 0):]:
                if x["key"] > key:
                    break
                entries = self.block(path, x["offset"], x["length"])
                start = bisect_right(entries, key, key=lambda e: e[0])
                first_at = start
                while first_at and entries[first_at - 1][0] == key:
                    first_at -= 1
                yield from ((path, e) for e in entries[first_at:start])

    def _payload(self, key: str, page_id: int | None) -> bytes:
        """The payload of a page's own capture."""
        path, (_, _, offset, length) = next(x for x in self.find(key) if x[1][1] == page_id)
        return parse_record(gzip.decompress(self._read(path, offset, length)))[1]

    def captures(self, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
        """All records of an archive; the records of an index block take one range read."""
        with self.where.open_input_file(path) as f:
            for x in self.directory(path):
                entries = self.block(path, x["offset"], x["length"])
                start = entries[0][2]
                data = f.read_at(entries[-1][2] + entries[-1][3] - start, start)
                for _, _, offset, length in entries:
                    yield parse_record(gzip.decompress(data[offset - start:offset - start + length]))


def archive_files(manifest: DataFrame) -> list[tuple[str, str, str]]:
    """One entry for each archive, in key order: as many as tasks wrote them."""
    return [(r["path"], r["first_key"], r["last_key"]) for r in manifest.orderBy("part").collect()]


def read_archives(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """One row per record: page, size and digest of its full payload, record type, and the page a revisit refers to."""
    files = archive_files(manifest)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(root, files)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            out = []
            for named, payload in archives.captures(path):
                refers = None
                if named["WARC-Type"] == "revisit":
                    refers = _page_id(named["WARC-Refers-To"])
                    payload = archives.payload(url_key(named["WARC-Refers-To-Target-URI"]), refers)
                digest = hashlib.sha256(payload).hexdigest()
                if named["WARC-Payload-Digest"] != f"sha256:{digest}":
                    raise ValueError(f"{path}: the payload of {named['WARC-Record-ID']} has another digest than its record")
                out.append((_page_id(named["WARC-Record-ID"]), len(payload), digest, named["WARC-Type"], refers))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=[c.split()[0] for c in CAPTURES.split(", ")])

    listed = spark.createDataFrame([(f[0],) for f in files], "path string").repartition(max(1, len(files)))
    return listed.mapInArrow(read, CAPTURES)


def find_captures(spark: SparkSession, root: str, manifest: DataFrame, urls: list[str]) -> DataFrame:
    """``url, page_id`` of each capture of the given addresses, each address looked up by its own task."""
    files = archive_files(manifest)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(root, files)
        for url in (u for b in batches for u in b.column("url").to_pylist()):
            ids = [entry[1] for _, entry in archives.find(url_key(target_uri(url)))]
            yield pa.RecordBatch.from_pydict({"url": pa.array([url] * len(ids), pa.string()), "page_id": pa.array(ids, pa.int64())})

    return spark.createDataFrame([(u,) for u in urls], "url string").mapInArrow(look, "url string, page_id long")


def archived_pages(spark: SparkSession, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages as captured at ``date`` and list every record from the archives."""
    root = new_output_dir(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), root, date)
    return read_archives(spark, root, manifest)
