"""WARC captures in ZIP packages: written from pages, read back by byte ranges.

A package is a ZIP file whose members are stored without compression: an archive of WARC
records, each a gzip member of its own, and an index with the place of every record. A
reader finds the members in the ZIP directory and fetches single records where they lie,
without unpacking anything. Pages with equal payloads are captured once; the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGE_BYTES = 8 << 20

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, hdfs, s3 and others), and the path in it."""
    return fs.FileSystem.from_uri(path)


# ---- ZIP directories


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: its data are size bytes from start on."""

    name: str
    start: int
    size: int


def _at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members that are stored as they are, from the central directory of a ZIP or ZIP64 file."""
    tail_start = max(0, size - 22 - 0xFFFF)
    tail = _at(file, tail_start, size - tail_start)
    end = tail.rfind(_END)
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(_END, 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20) : end].startswith(_LOCATOR64):
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        record = _at(file, at, 56)
        if not record.startswith(_END64):
            raise ValueError("the ZIP64 end-of-directory record isn't where its locator says")
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = _at(file, start, length), 0, {}
    while directory[at : at + 4] == _ENTRY:
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # The 64-bit values stand only for those fields that overflow.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + n :]
        if method == 0:
            local = _at(file, header, 30)
            if not local.startswith(_LOCAL):
                raise ValueError(f"the header of {name} isn't where the ZIP directory says")
            members[name] = Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), plain)
        at += 46 + n_name + n_extra + n_comment
    return members


# ---- WARC records


def _header_value(text: str) -> str:
    return "".join(f"%{ord(c):02X}" if ord(c) < 0x21 or ord(c) == 0x7F else c for c in text)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of another record's payload with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if key is None else key}>",
        f"WARC-Target-URI: {_header_value(url or f'urn:page:{key}')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict[str, object]:
    """key, url, record_type, refers_to, payload_bytes, payload_digest and payload (None for revisits).

    A response is measured and digested anew; a revisit has the figures of its headers.
    """
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't have its digest")
    return {
        "key": int(fields["warc-record-id"][len("<urn:page:") : -1]) if fields["warc-record-id"] != "<urn:page:>" else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": int(fields["warc-refers-to"][len("<urn:page:") : -1]) if revisit else None,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


# ---- packages


def _package(records: list[tuple[int, bytes]]) -> bytes:
    archive, index, out = io.BytesIO(), [], io.BytesIO()
    for key, record in records:
        packed = gzip.compress(record, 1, mtime=0)
        index.append(json.dumps({"id": key, "offset": archive.tell(), "length": len(packed)}))
        archive.write(packed)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(ARCHIVE, archive.getvalue())
        package.writestr(INDEX, "\n".join(index))
    return out.getvalue()


def write_packages(
    pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per page into packages in folder; returns their path, bytes and n_records.

    Of the pages with equal payloads of at least min_revisit_bytes, that with the largest key
    has the payload. A null payload is empty. Keys must be whole numbers. Running the returned
    frame writes the packages, so store it once; a task that runs again writes new files, and
    only those of the run that counted are listed.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    content = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), content.alias("content")).withColumn("digest", F.sha1(F.col("content").cast("binary")))
    first = rows.where(F.octet_length("content") >= min_revisit_bytes).groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n"))
    joined = rows.join(first.where("n > 1").select("digest", "original"), "digest", "left")
    refers_to = F.when(F.col("original") != F.col("key"), F.col("original")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)

        def save(records: list[tuple[int, bytes]]) -> pa.RecordBatch:
            name, data = f"{uuid.uuid4().hex}.wacz", _package(records)
            with store.open_output_stream(posixpath.join(root, name)) as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [len(data)], "n_records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    record = warc_record(row["key"], row["url"], row["content"].encode(), row["refers_to"], date)
                    records.append((row["key"], record))
                    size += len(record)
                    if size >= PACKAGE_BYTES:
                        yield save(records)
                        records, size = [], 0
        if records:
            yield save(records)

    return joined.select("key", "url", "content", refers_to).mapInArrow(write, "path string, bytes bigint, n_records bigint")


def read_records(path: str) -> Iterator[dict[str, object]]:
    """The records of one package, each fetched from its own byte range."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        members = stored_members(file, file.size())
        archive, index = members[ARCHIVE], members[INDEX]
        for line in _at(file, index.start, index.size).decode().splitlines():
            place = json.loads(line)
            yield parse_record(gzip.decompress(_at(file, archive.start + place["offset"], place["length"])))


def read_packages(packages: DataFrame, *, payloads: bool = True) -> DataFrame:
    """All records of the packages whose paths a frame lists; payloads can be left out."""
    types = {"key": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    types |= {"payload": pa.binary()} if payloads else {}
    schema = pa.schema(list(types.items()))
    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = [{n: r[n] for n in types} for r in read_records(path)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.select("path").mapInArrow(read, ", ".join(f"{n} {names[t]}" for n, t in types.items()))
