"""Archives read back as they were written."""

from __future__ import annotations

import io
import struct
from base64 import b32encode
from hashlib import sha1
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa

from riskloom.llm.zip_archives import read_archives, stored_members, write_archives


def test_round_trip(spark, odd_texts, tmp_path):
    pages = [(i, f"http://a.example/{i}\n", t) for i, t in enumerate([*odd_texts, "a\r\n\r\nb\0", "one"])] + [(None, None, "one")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = write_archives(table, f"file://{tmp_path}/packages")
    found = {r.page_id: r for r in read_archives(packages).collect()}
    assert len(found) == len(pages)
    first = {}
    for name, _, html in pages[:-1]:
        payload, row = (html or "").encode(), found[name]
        origin = first.setdefault(payload, name)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if origin == name else ("revisit", origin))
        assert row.payload == (payload if origin == name else None)
    assert found[None].record_type == "response"
    assert read_archives(write_archives(table.limit(0), f"file://{tmp_path}/none")).count() == 0
    long_only = write_archives(table, f"file://{tmp_path}/long", least_bytes=100)
    assert read_archives(long_only).where("record_type = 'revisit'").count() == 1


def test_wide_directory_fields_and_other_members():
    data = io.BytesIO()
    with ZipFile(data, "w") as package:
        package.writestr("packed", "x" * 100, ZIP_DEFLATED)
        with package.open("stored", "w", force_zip64=True) as member:
            member.write(b"content")
    plain = data.getvalue()
    # Made up for the test: the same package with its numbers moved to the ZIP64 fields.
    end = plain.rfind(b"PK\x05\x06")
    size, start = struct.unpack_from("<II", plain, end + 12)
    directory = bytearray(plain[start:end])
    at = directory.rfind(b"PK\x01\x02")
    packed, full = struct.unpack_from("<II", directory, at + 20)
    name, extra = struct.unpack_from("<HH", directory, at + 28)
    offset = struct.unpack_from("<I", directory, at + 42)[0]
    wide = struct.pack("<HHQQQ", 1, 24, full, packed, offset)
    struct.pack_into("<II", directory, at + 20, 0xFFFFFFFF, 0xFFFFFFFF)
    struct.pack_into("<H", directory, at + 30, len(wide))
    struct.pack_into("<I", directory, at + 42, 0xFFFFFFFF)
    directory[at + 46 + name:at + 46 + name + extra] = wide
    record = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 2, 2, len(directory), start)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, start + len(directory), 1)
    last = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    for package in (plain, plain[:start] + bytes(directory) + record + locator + last):
        members = stored_members(pa.BufferReader(package))
        place, length = members["stored"]
        assert set(members) == {"stored"} and package[place:place + length] == b"content"
