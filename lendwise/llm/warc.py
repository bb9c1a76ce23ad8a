"""Write pages to web archives in compressed WARC files, and read such files.

A file begins with a skippable frame that holds a compression dictionary, followed
by one Zstandard frame for each record, so that a record can be read on its own.
A page whose payload was stored before is written as a revisit: headers only, and a
reference to the record with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the skippable frame with the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_BYTES = 32_768, 1_000_000
#: Uncompressed bytes after which a new file is begun.
FILE_BYTES = 256_000_000
READ_BYTES = 1_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "key string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path:
        path = re.sub(r"^(file:)?/*", "file:///", path)
    return fs.FileSystem.from_uri(path)


def record_bytes(key: object, url: str | None, payload: bytes, digest: str, size: int, first: object | None,
                 date: str) -> bytes:
    """One WARC record; with ``first`` it is a revisit of that key's payload.

    Characters that would break a header line are escaped in the address; a page
    without one has its record id as address.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
        "WARC-Target-URI: " + (f"urn:page:{key}" if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)),
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if first is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; raises ValueError when its headers, lengths or digest don't hold."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not version.startswith("WARC/1.") or not gap or missing:
        raise ValueError(f"no WARC record: {version[:20]!r}, missing {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where {size} are stated")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?im)^content-length: (\d+)", http)[1])
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its length or digest")
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    return {"key": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": length, "payload_digest": digest, "refers_to": page("warc-refers-to"),
            "payload": payload if kind == "response" else None}


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary, or none when there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_file(path: str, records: Iterator[bytes]) -> tuple[str, int] | None:
    """Write the next records to a file of its own; its name and number of records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size > SAMPLE_BYTES:
            break
    if not first:
        return None
    dictionary = _dictionary(first)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    name, count = f"{path}/{uuid.uuid4().hex}.warc.zst", len(first)
    system, place = _file_system(name)
    with system.open_output_stream(place, compression=None) as out:
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        for record in first:
            out.write(compressor.compress(record))
        while size < FILE_BYTES and (record := next(records, None)) is not None:
            out.write(compressor.compress(record))
            count, size = count + 1, size + len(record)
    return name, count


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", revisit_from: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` to files under ``path``; returns the written files.

    Of the pages with equal html of at least ``revisit_from`` bytes, the one with the
    smallest key holds the payload and the others revisit it.  A null html is an
    empty payload.  A task that is run again writes new files; only files in the
    returned table count.
    """
    spark = pages.sparkSession
    system, place = _file_system(path)
    system.create_dir(place, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sums = pages.select(F.col(key).alias("key"), F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    firsts = (sums.filter(F.col("size") >= revisit_from).groupBy("sha1")
              .agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first <> last"))
    revisits = (sums.filter(F.col("size") >= revisit_from).join(firsts, "sha1").filter("key <> first")
                .select("key", "sha1", "first").distinct())
    # By key and payload: rows that share a key may differ in their html.
    rows = (pages.select(F.col(key).alias("key"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
            .join(revisits, ["key", "sha1"], "left").select("key", "url", "payload", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, html, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    yield record_bytes(page, url, html, _digest(html), len(html), first, date)

        waiting = records()
        while (written := _write_file(path, waiting)) is not None:
            yield pa.record_batch({"file": pa.array([written[0]]), "records": pa.array([written[1]], pa.int64())})

    manifest = f"{path}/files"
    rows.mapInArrow(write, "file string, records long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_records(file: str) -> Iterator[bytes]:
    """The records of one archive, each from a frame of its own."""
    system, place = _file_system(file)
    with system.open_input_stream(place, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{file} doesn't begin with a dictionary frame")
        dictionary = source.read(size)
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        left = source.read(READ_BYTES)
        while left:
            frame, parts = decompressor.decompressobj(), []
            while True:
                parts.append(frame.decompress(left))
                if frame.eof:
                    left = frame.unused_data or source.read(READ_BYTES)
                    break
                left = source.read(READ_BYTES)
                if not left:
                    raise ValueError(f"{file} ends within a record")
            yield b"".join(parts)


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives in the column ``file``, checked against their headers.

    ``payload`` is null for revisits, and for all records without ``payloads``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, size = [], 0
                for record in read_records(file):
                    fields = parse_record(record)
                    rows.append(fields if payloads else fields | {"payload": None})
                    size += len(record) if payloads else 0
                    if size > READ_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    spread = files.select("file").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, RECORD)


_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                     for name, kind in (field.split() for field in RECORD.split(", "))])
