"""WARC records in ZIP packages, read in place.

A package holds an archive member, in which every record is a gzip stream of its
own, and an index member with each record's place. Both are stored, not
compressed again, so a reader needs only the package's directory (with its
ZIP64 fields) and the index to fetch any record by a range read.
"""

from __future__ import annotations

import gzip
import json
import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import uuid4
from zipfile import ZIP_STORED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_NAME = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record: the page's HTTP response, or only its header if it revisits an equal page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _NAME.format(page_id),
              "WARC-Target-URI": url and "".join(c if c.isprintable() else "%20" for c in url),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": None if refers_to is None else _NAME.format(refers_to),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; the payload is None for a revisit."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = (lambda name: None if name in (None, _NAME.format(None)) else int(name[len("<urn:page:"):-1]))
    revisit = fields["WARC-Type"] == "revisit"
    length = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
            "payload_digest": digest, "payload_bytes": length, "payload": None if revisit else payload}


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member of a ZIP package, from its central directory."""
    size = file.size()
    tail_size = min(size, 22 + 0xFFFF + 20)
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while at < len(directory):
        method, packed, full, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        names = directory[at + 46:at + 46 + name].decode()
        more, at = directory[at + 46 + name:at + 46 + name + extra], at + 46 + name + extra + comment
        while len(more) >= 4:
            kind, width = struct.unpack_from("<HH", more)
            if kind == 1:
                # ZIP64: only the numbers that don't fit their 32-bit fields follow, in this order.
                wide = iter(struct.unpack_from(f"<{width // 8}Q", more, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            more = more[4 + width:]
        if method == ZIP_STORED:
            file.seek(offset + 26)
            name, extra = struct.unpack("<HH", file.read(4))
            members[names] = (offset + 30 + name + extra, packed)
    return members


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, entries = f"{folder}/{uuid4().hex}.zip", []
        store, inner = FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        with store.open_output_stream(inner) as out, ZipFile(out, "w", ZIP_STORED) as package:
            offset = 0
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in batches:
                    for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                        record = gzip.compress(warc_record(row[0], row[1], (row[2] or "").encode(), row[3]), 6, mtime=0)
                        archive.write(record)
                        entries.append((offset, len(record)))
                        offset += len(record)
            with package.open(INDEX, "w", force_zip64=True) as index:
                for entry in entries:
                    index.write(json.dumps(entry).encode() + b"\n")
        if entries:
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(entries)]})

    return write


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, inner = FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                members = stored_members(file)
                file.seek(members[INDEX][0])
                places = [json.loads(line) for line in file.read(members[INDEX][1]).splitlines()]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(places), "offset": [members[ARCHIVE][0] + offset for offset, _ in places],
                "length": [length for _, length in places]})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    for batch in batches:
        rows, open_path, file = [], None, None
        for path, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
            if path != open_path:
                store, inner = FileSystem.from_uri(path)
                open_path, file = path, store.open_input_file(inner)
            file.seek(offset)
            rows.append(parse_record(gzip.decompress(file.read(length))))
            if len(rows) == 500:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                rows = []
        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page into ZIP packages under ``folder``; returns their paths and record counts.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at least
    ``least_bytes`` bytes, that with the smallest id is a response and the others
    revisit it. A null html is an empty payload. Pages without an id are
    responses. ``folder`` must be writable from every executor. Packages of
    failed tasks may remain there, but are not in the result.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = scratch.save(pages.where(F.octet_length(payload) >= least_bytes).select(
        "page_id", F.unhex(F.sha1(payload.cast("binary"))).alias("digest")))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = scratch.save(digests.join(repeated.where("refers_to < last"), "digest").where("page_id > refers_to")
                            .select("page_id", "refers_to").distinct())
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    return scratch.save(rows.mapInArrow(_write(folder), "path string, n_records long"))


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in column ``path``: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes and payload (null for revisits).

    The records' places are listed first and then dealt out evenly in ranges, so
    one large package is read by many tasks.
    """
    places = packages.select("path").mapInArrow(_list_records, "path string, offset long, length long")
    return places.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")
