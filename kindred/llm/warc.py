"""Write pages to Zstandard-compressed WARC archives with a shared dictionary, and read them back.

Every record is a Zstandard frame of its own, so a reader can start at any
record. The dictionary that all frames need stands first in each archive, in a
skippable frame (magic 0x184D2A5D). It is trained on ``SAMPLE`` records that a
hash of their id picks; where these are too few to train on, archives have none.

Of pages with the same payload of at least ``REVISIT_BYTES`` bytes only the one with the
largest page_id is stored; the others become revisit records that refer to it,
with the length of the full payload in their HTTP header.

A null html is an empty payload, a null url becomes the record's own URI. Rows
that repeat a page_id are stored each. An empty table makes no archives.
"""

from __future__ import annotations

import hashlib
import os
import struct
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import files
from kindred.llm.spans import pieces
from kindred.llm.tables import Workspace, read_corpus

REVISIT_BYTES = 1000
SAMPLE = 2000
DICTIONARY_BYTES = 64 << 10
#: An archive that has grown to this size is closed and the next begun.
ARCHIVE_BYTES = 1 << 30
LEVEL = 3
_MAGIC = 0x184D2A5D
_CHUNK = 64 << 10
_RECORD = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, payload and refers_to (null for records stored in full)."""
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = (
        pages.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("of_digest")).agg(F.max("page_id").alias("stored_id"), F.min("page_id").alias("least_id"))
        .where("least_id < stored_id")
    )
    return pages.join(stored, F.col("digest") == F.col("of_digest"), "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("stored_id"), F.col("stored_id")).alias("refers_to"))


def train_dictionary(pages: DataFrame, sample: int = SAMPLE) -> bytes:
    """A dictionary for the payloads of ``pages``; empty where they are too few to train on."""
    picked = pages.select("payload").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    payloads = [bytes(r[0])[: 64 << 10] for r in picked.toLocalIterator() if r[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(kind: str, uri: str, target: str, date: str, body: bytes, headers: dict[str, str]) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{uri}>", "WARC-Date": date, "WARC-Target-URI": target, **headers,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def page_record(page: dict, date: str) -> bytes:
    """The WARC record of one page."""
    uri, payload = f"{_RECORD}{page['page_id']}", page["payload"]
    target = quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~") if page["url"] else uri
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"}
    if page["refers_to"] is None:
        return _record("response", uri, target, date, http + payload, headers)
    headers |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_RECORD}{page['refers_to']}>"}
    return _record("revisit", uri, target, date, http, headers)


def write_archives(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives; a row per archive: file, n_records, bytes."""
    marked = mark_revisits(pages)
    trained = pages.select(F.col("page_id"), F.encode(F.col("html").cast("string"), "UTF-8").alias("payload"))
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(trained))
    folder, date = os.path.join(workspace.path, "archives"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary.value
        compressor = zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(words) if words else None)
        archive = None
        for row in (row for batch in pieces(batches, "payload") for row in batch.to_pylist()):
            if archive is None:
                name, archive = files.create(folder, "warc.zst")
                n, size = 0, archive.write(struct.pack("<II", _MAGIC, len(words)) + words if words else b"")
            size += archive.write(compressor.compress(page_record(row, date)))
            n += 1
            if size >= ARCHIVE_BYTES:
                archive.close()
                archive = None
                yield pa.RecordBatch.from_pylist([{"file": name, "n_records": n, "bytes": size}])
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "n_records": n, "bytes": size}])

    return workspace.keep(marked.mapInArrow(write, "file string, n_records long, bytes long"), "archives_written")


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of every record of one archive."""
    head = stream.read(8)
    words = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == _MAGIC:
        words = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", head)[1]))
    else:
        stream.seek(0)
    decompressor = zstandard.ZstdDecompressor(words)
    rest = stream.read(_CHUNK)
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("an archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(_CHUNK)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[: int(headers["Content-Length"])]
        rest = rest or stream.read(_CHUNK)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload (null for revisits)."""
    def number(uri: str | None) -> int | None:
        return int(uri.strip("<>").removeprefix(_RECORD)) if uri else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows: list[dict] = []
            held = 0
            with files.read(name) as stream:
                for headers, body in records(stream):
                    http, _, payload = body.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = b16encode(b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))).decode().lower()
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"a payload in {name} is damaged")
                    rows.append({
                        "page_id": number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
                        "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
                        "payload": None if revisit else payload})
                    held += len(payload)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _READ)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _READ)

    n = archives.count()
    return archives.select("file").repartition(max(n, 1)).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the archives of all pages hold, record by record, read back from them."""
    written = write_archives(read_corpus(spark, source_dir, "pages"), Workspace(spark, "warc"))
    return read_archives(written).drop("payload")
