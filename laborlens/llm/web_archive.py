"""Web pages as WARC records in ZIP-packaged archives, read by range without unpacking.

An archive holds two stored members: the compressed records, one gzip member each, and
an index with the place of every record. Files are reached through Arrow's file
systems (local and mounted paths, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.storage import stored
from laborlens.session import full_uri, work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30
_ID = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


# Writing ---------------------------------------------------------------------

def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, now: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode("ascii") + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{page_id}>",
            "WARC-Date": now, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", url)
    if refers_to is not None:
        head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8") + block + b"\r\n\r\n"


def _writer(folder: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the rows of a task; return the archives' paths. A repeated attempt writes new files."""
        rows = (row for batch in batches for row in batch.to_pylist())
        row, now = next(rows, None), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        while row is not None:
            path, index, size = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            files, place = fs.FileSystem.from_uri(path)
            with files.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and size < archive_bytes:
                        digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode("ascii")
                        data = gzip.compress(_record(row["page_id"], row["url"], row["payload"], digest,
                                                     row["refers_to"], now), 6)
                        member.write(data)
                        index.append(json.dumps({"offset": size, "length": len(data)}))
                        size, row = size + len(data), next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(index)]})
    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into archives under
    ``folder``; return the list of archives (path, n_records).

    Of equal payloads of at least ``min_revisit_bytes``, the row with the smallest
    page_id is a response and others revisit it; shorter ones are all responses. A null
    html is an empty payload; rows without page_id are responses, and so is each of several
    equal rows with the smallest page_id. Only listed archives
    count: files of failed or repeated tasks are in no list.
    """
    rows = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
            .withColumn("sha1", F.sha1("payload")))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    earlier = (F.col("first_id") != F.col("page_id")) & (F.octet_length("payload") >= min_revisit_bytes)
    folder = full_uri(pages.sparkSession, folder)
    files, place = fs.FileSystem.from_uri(folder)
    files.create_dir(place)
    records = rows.join(first, "sha1").select("page_id", "url", "payload", "sha1",
                                              F.when(earlier, F.col("first_id")).alias("refers_to"))
    return stored(records.mapInArrow(_writer(folder, archive_bytes), "path string, n_records bigint"), "archive_lists")


# Reading ---------------------------------------------------------------------

def _at(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name -> (offset, length)."""
    size = file.size()
    tail = _at(file, max(0, size - 65_557), 65_557)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    at = size - len(tail) + end
    locator = _at(file, at - 20, 20) if at >= 20 else b""
    if locator[:4] == b"PK\x06\x07":  # ZIP64: larger numbers stand in a second end record
        length, start = struct.unpack_from("<QQ", _at(file, struct.unpack_from("<Q", locator, 8)[0], 56), 40)
    directory, members, p = _at(file, start, length), {}, 0
    while directory[p:p + 4] == b"PK\x01\x02":
        method, packed, whole = struct.unpack_from("<H8xLL", directory, p + 10)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, p + 28)
        offset, = struct.unpack_from("<L", directory, p + 42)
        name = directory[p + 46:p + 46 + n_name].decode("utf-8")
        extra = directory[p + 46 + n_name:p + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # only the numbers that did not fit above, in this order
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole, packed, offset = (next(large) if v == 0xFFFFFFFF else v for v in (whole, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            members[name] = (offset, packed)
        p += 46 + n_name + n_extra + n_comment
    for name, (offset, packed) in members.items():  # the local header has lengths of its own
        members[name] = (offset + 30 + sum(struct.unpack("<HH", _at(file, offset + 26, 4))), packed)
    return members


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if (v := fields.get(name, "None>")[len(_ID) + 1:-1]) in ("None", "") else int(v)
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii") != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if response else None}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        files, place = fs.FileSystem.from_uri(path)
        with files.open_input_file(place) as file:
            members = stored_members(file)
            start, found, size = members[RECORDS][0], [], 0
            for line in _at(file, *members[INDEX]).splitlines():
                entry = json.loads(line)
                found.append(_parsed(gzip.decompress(_at(file, start + entry["offset"], entry["length"]))))
                size += found[-1]["payload_bytes"]
                if size > 16 << 20 or len(found) >= 10_000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the listed archives; a revisit has no payload but its length and digest."""
    return archives.repartition(max(1, archives.count())).mapInArrow(_read, _READ)


def archived_pages(pages: DataFrame) -> DataFrame:
    """``pages`` written to archives in the shared folder and read back."""
    return read_archives(write_archives(pages, work_dir(pages.sparkSession, "archives")))
