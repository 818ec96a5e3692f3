"""Web archives packaged as ZIP files, read record by record without extraction.

A package holds a WARC file of separately compressed records and an index of where each record
lies. Both are stored uncompressed in the ZIP, so the reader needs only the ZIP's directory, the
index and the byte ranges of the records it is after.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.files import file_system, new_file, remove_folder
from ledgerlens.llm.tables import new_folder, read_table, settle

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once its records take up so many bytes.
PACKAGE_BYTES = 16 << 20
#: Neighbouring records are fetched together, up to so many bytes.
READ_BYTES = 4 << 20
#: Payloads from this size on are stored once; later pages with the same payload refer to the first.
LEAST_SHARED_BYTES = 100

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


# --- ZIP ------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package; ``start`` is where its local header lies."""

    name: str
    stored: bool
    size: int
    start: int


def _directory_place(file: pa.NativeFile) -> tuple[int, int, int]:
    """Offset, size and number of entries of the central directory."""
    total = file.size()
    file.seek(max(0, total - 65_557))  # the end record and the longest comment after it
    tail = file.read()
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and (len(tail) < at + 22 or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, size, offset = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF in (entries,) or 0xFFFFFFFF in (size, offset):
        end = total - len(tail) + at
        file.seek(end - 20)
        locator = file.read(20)
        if locator[:4] == b"PK\x06\x07":
            file.seek(struct.unpack_from("<Q", locator, 8)[0])
            entries, size, offset = struct.unpack_from("<QQQ", file.read(56), 32)
    return offset, size, entries


def members(file: pa.NativeFile) -> dict[str, Member]:
    """The files in a ZIP or ZIP64 package, from its central directory."""
    offset, size, entries = _directory_place(file)
    file.seek(offset)
    directory, at, found = file.read(size), 0, {}
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (start,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that are full
                large = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                start = next(large) if start == 0xFFFFFFFF else start
            extra = extra[4 + length :]
        found[name] = Member(name, method == 0, packed, start)
        at += 46 + n_name + n_extra + n_comment
    return found


def stored_range(file: pa.NativeFile, member: Member) -> tuple[int, int]:
    """Where the bytes of an uncompressed member begin, and how many they are."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed; its records can't be read by range")
    file.seek(member.start)
    n_name, n_extra = struct.unpack_from("<HH", file.read(30), 26)
    return member.start + 30 + n_name + n_extra, member.size


# --- WARC -----------------------------------------------------------------------------------


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that refers to the page with the same one."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"{_PAGE}{page_id}"
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_PAGE}{page_id}>",
        f"WARC-Target-URI: {url}", "WARC-Date: 2000-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def read_record(record: bytes) -> dict:
    """A record's page, type, target and payload; of a revisit, what it says of the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    return {
        "page_id": _page(warc["warc-record-id"]), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
        "refers_to": _page(warc.get("warc-refers-to")), "payload": None if revisit else payload,
        "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": warc["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
    }


# --- Spark ----------------------------------------------------------------------------------


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to packages in ``folder``, a shared folder.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id is stored and the
    others refer to it. A null page is empty. Returns the packages that are complete, as ``path`` and
    ``records``; files that a lost task may leave behind are not among them.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = (pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first")), F.col("first"))
    records = pages.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            package = io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as packed:
                packed.writestr(WARC_MEMBER, archive.getbuffer())
                packed.writestr(INDEX_MEMBER, "".join(index))
            path = new_file(folder, ".wacz")
            system, place = file_system(path)
            with system.open_output_stream(place) as out:
                out.write(package.getbuffer())
            done = pa.record_batch([pa.array([path]), pa.array([len(index)])], names=["path", "records"])
            archive.seek(0)
            archive.truncate()
            index.clear()
            return done

        for batch in batches:
            for page_id, url, payload, digest, first in zip(*(column for column in batch.columns), strict=True):
                record = gzip.compress(warc_record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), first.as_py()), 6, mtime=0)
                where = {"filename": WARC_MEMBER, "offset": archive.tell(), "length": len(record)}
                index.append(f"{_PAGE}{page_id.as_py()} 20000101000000 {json.dumps(where)}\n")
                archive.write(record)
                if archive.tell() >= PACKAGE_BYTES:
                    yield close()
        if index:
            yield close()

    return settle(records.mapInArrow(write, "path string, records long"))


def package_records(path: str) -> Iterator[dict]:
    """All records that a package's index lists, fetched by range."""
    system, place = file_system(path)
    with system.open_input_file(place) as file:
        found = members(file)
        start, size = stored_range(file, found[INDEX_MEMBER])
        file.seek(start)
        lines = file.read(size).decode().splitlines()
        ranges = sorted((e["offset"], e["length"], e["filename"]) for e in (json.loads(line.split(" ", 2)[2]) for line in lines))
        starts = {name: stored_range(file, found[name])[0] for name in {r[2] for r in ranges}}
        held, held_at = b"", 0
        for offset, length, name in ranges:
            at = starts[name] + offset
            if not held_at <= at <= at + length <= held_at + len(held):
                file.seek(at)
                held, held_at = file.read(max(length, READ_BYTES)), at
            yield read_record(gzip.decompress(held[at - held_at : at - held_at + length]))


def read_packages(packages: DataFrame, payload: bool = True) -> DataFrame:
    """The records of the packages at ``path``: one row each, with the payload if wanted.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-256) describe the full payload, also for
    revisits, which have none of their own and name the page that has it in ``refers_to``.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if payload else {})
    schema = pa.schema(list(kinds.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in package_records(path):
                    rows.append(record if payload else record | {"payload": None})
                    size += record["payload_bytes"] if payload else 200
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return packages.select("path").mapInArrow(read, ", ".join(f"{k} {types[v]}" for k, v in kinds.items()))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe the record that each page has there.

    The packages lie in the session's shared folder and are removed once they are read.
    """
    folder = new_folder(spark, "packages")
    records = settle(read_packages(write_packages(read_table(spark, data_dir, "pages"), folder), payload=False))
    remove_folder(folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
