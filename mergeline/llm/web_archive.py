"""Web archives: writing pages as WARC records and reading them back in splits.

Every record is a gzip member of its own, so a file can be read from any byte: a
task looks for the start of a member in its range, makes sure by decoding the
first bytes that a record begins there, and reads on from member to member. It owns
the records that start in its range, the last of which may end beyond it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.llm.files import storage_of, whole_file
from mergeline.session import write_and_reread

_MEMBER = b"\x1f\x8b\x08"
_STEP = 1 << 15
#: Archives are read in as many tasks as they have splits, up to this number.
MOST_TASKS = 20_000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    head = {"WARC-Type": kind} | {k: v for k, v in fields.items() if v is not None} | {"Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _page_name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    fields = {
        "WARC-Record-ID": _page_name(page),
        "WARC-Date": date,
        # Line ends and other control characters would break the header.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": _page_name(refers_to) if revisit else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record("revisit" if revisit else "response", fields, block + (b"" if revisit else payload))


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files.

    Of equal payloads of at least ``min_revisit_bytes`` the one with the largest
    page id is stored, and the others are revisits of it; rows that share this id are
    all stored. Smaller payloads are always stored. A null html is an empty payload;
    a null url is left out. Returns ``file`` and ``size`` of every archive; a task
    without pages writes none. Other columns are ignored.
    """
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    records = pages.select("page_id", F.col("url").cast("string"), html.alias("payload"))
    records = records.withColumn("digest", F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload")))
    # Only payloads that return are looked up, whatever their number of copies.
    repeated = (
        records.filter(F.col("digest").isNotNull()).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("stored_id")).filter("copies > 1").drop("copies")
    )
    repeated = write_and_reread(repeated, "repeated-payloads")
    linked = records.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "stored_id",
        (F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))).alias("revisit"),
    )

    def write(batches):
        rows = (r for b in batches for r in b.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        name, size = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with whole_file(folder, name) as out:
            about = {"WARC-Record-ID": f"<urn:archive:{name}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
            size += out.write(_record("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
            while first is not None:
                r, first = first, next(rows, None)
                size += out.write(_page_record(r["page_id"], r["url"], r["payload"], r["stored_id"], r["revisit"], date))
        yield pa.RecordBatch.from_pylist([{"file": name, "size": size}])

    return write_and_reread(linked.mapInArrow(write, "file string, size bigint"), "archives")


class _Range:
    """Bytes of a file from ``start`` on, read as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.data = file, start, bytearray(file.read_at(end - start, start))

    def part(self, at: int) -> bytes:
        """Up to :data:`_STEP` bytes from ``at``; none at the end of the file."""
        if at - self.start >= len(self.data) - _STEP:
            self.data += self.file.read_at(_STEP, self.start + len(self.data))
        return bytes(self.data[at - self.start : at - self.start + _STEP])

    def find(self, what: bytes, at: int, end: int) -> int:
        """Where ``what`` next starts before ``end``, or -1."""
        self.part(end)
        found = self.data.find(what, at - self.start, end - self.start + len(what) - 1)
        return found if found < 0 else found + self.start


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip member starts from ``start`` to before ``end``."""
    source = _Range(file, start, end)
    at = source.find(_MEMBER, start, end)
    while at >= 0 and not _starts_record(source.part(at)):
        at = source.find(_MEMBER, at + 1, end)
    while 0 <= at < end and (data := source.part(at)):
        member, parts = zlib.decompressobj(31), []
        while data:
            parts.append(member.decompress(data))
            at += len(data) - len(member.unused_data)
            data = b"" if member.eof else source.part(at)
        if not member.eof:
            raise EOFError(f"the record before byte {at} is cut short")
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame, folder: str, *, split_bytes: int = 16 << 20, payloads: bool = False) -> DataFrame:
    """The page records of WARC files, given by ``file`` and ``size``.

    Returns ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``),
    ``refers_to`` (a revisit's stored page), ``payload_bytes`` and ``payload_digest``
    of the full payload, and with ``payloads`` the stored ``payload``.
    """
    splits = archives.select("file", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start"), "size")
    splits = splits.select("file", "start", F.least(F.col("start") + split_bytes, "size").alias("end"))
    # The rows are tiny and their work is not, so the number of tasks must not follow their size.
    splits = splits.repartition(max(1, min(splits.count(), MOST_TASKS)))
    shape = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
    if payloads:
        shape, schema = [*shape, ("payload", pa.binary())], schema + ", payload binary"

    def read_split(storage: fs.FileSystem, path: str, start: int, end: int) -> Iterator[dict]:
        with storage.open_input_file(path) as file:
            for record in records_in(file, start, end):
                head, _, block = record.partition(b"\r\n\r\n")
                fields = _fields(head)
                if (kind := fields["warc-type"]) not in ("response", "revisit"):
                    continue
                http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
                stored = kind == "response"
                yield {
                    "page_id": _page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
                    "refers_to": None if stored else _page_of(fields["warc-refers-to"]),
                    "payload_bytes": len(payload) if stored else int(_fields(http)["content-length"]),
                    "payload_digest": payload_digest(payload) if stored else fields["warc-payload-digest"].removeprefix("sha1:"),
                    "payload": payload,
                }

    def read(batches):
        storage, path = storage_of(folder)
        for split in (r for b in batches for r in b.to_pylist()):
            rows = []
            for row in read_split(storage, f"{path}/{split['file']}", split["start"], split["end"]):
                rows.append(row)
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(shape))
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, pa.schema(shape))

    return splits.mapInArrow(read, schema)
