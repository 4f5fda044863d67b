"""Web archives (WARC): writes pages with repeats as revisits, and reads damaged archives.

Every record is a gzip member of its own, or lies plain in the file. The reader
checks each one; when a check fails it searches for the next valid member or
version line, goes on from there and reports the bytes between as a gap. Files
are read in ranges, each task taking the records that begin in its own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import saved, small_side, table
from ledgerlens.session import new_run_dir

FILE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
MOST_TASKS = 50_000  # beyond that, a task reads several ranges
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
FOUND = "path string, start long, end long, problem string, record_id string, type string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(record_id: str, uri: str | None, payload: bytes, first: str | None) -> bytes:
    """One WARC record; with `first`, a revisit of that record, which keeps the HTTP head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    head = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": " ".join((uri or "").split()),
        "WARC-Payload-Digest": "sha1:" + base32(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": "sha1:" + base32(hashlib.sha1(block).digest()),
        **({"WARC-Refers-To": first, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if first else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write(pages: DataFrame, record_id: Column, uri: Column, payload: Column, order: Column, smallest_revisit: int = 0) -> DataFrame:
    """Writes a record per row and returns the files: `path` and `length`.

    Of equal payloads of at least `smallest_revisit` bytes, the first by
    `order` is a response and the others revisit it. A null payload is empty.
    A task writes files under names of its own, and only files in the returned
    table count, so a repeated task leaves nothing that is read twice.
    """
    rows = pages.select(record_id.alias("id"), uri.alias("uri"), F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"), order.alias("order"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= smallest_revisit, F.sha1("payload")))
    repeats = rows.where("digest is not null").groupBy("digest").agg(F.min_by("id", "order").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    folder = new_run_dir(pages.sparkSession, "warc")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = fs.FileSystem.from_uri(folder)
        disk.create_dir(root)
        out, length, done = None, 0, []
        for b in batches:
            for page, url, data, first in zip(*(b.column(c) for c in ("id", "uri", "payload", "first"))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, length = disk.open_output_stream(f"{root}/{name}", compression=None), 0
                packer = zlib.compressobj(3, wbits=31)
                first = first.as_py() if first.as_py() != page.as_py() else None
                data = packer.compress(record(page.as_py(), url.as_py(), data.as_py(), first)) + packer.flush()
                out.write(data)
                length += len(data)
                if length >= FILE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", length))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", length))
        yield pa.record_batch([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["path", "length"])

    linked = rows.join(small_side(saved(repeats, "repeats")), "digest", "left").select("id", "uri", "payload", "first")
    return saved(linked.mapInArrow(store, "path string, length long"), "archives")


class Window:
    """Bytes of a file from a position on, read as they are needed."""

    def __init__(self, source, start: int):
        self.source, self.start, self.data = source, start, bytearray()

    def reach(self, to: int) -> bool:
        """Reads on until the byte before `to` is there; False at the end of the file."""
        while self.start + len(self.data) < to:
            more = self.source.read_at(max(READ_BYTES, to - self.start - len(self.data)), self.start + len(self.data)) if self.start + len(self.data) < self.source.size() else b""
            if not more:
                return False
            self.data += more
        return True

    def drop(self, to: int) -> None:
        del self.data[: to - self.start]
        self.start = to

    def at(self, start: int, end: int) -> bytes:
        return bytes(memoryview(self.data)[start - self.start : end - self.start])


def _parse(data: bytes) -> tuple[dict, int]:
    """Fields and length of the record at the start of `data`; ValueError says which check failed."""
    head, gap, _ = data.partition(b"\r\n\r\n")
    if not data.startswith(VERSION) or not gap:
        raise ValueError("no record head")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    begin = len(head) + 4
    end = begin + int(fields["content-length"])
    block = data[begin:end]
    if len(data) < end + 4:
        raise EOFError("record is cut short")
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    digest = lambda name: fields.get(name, "").rpartition(":")[2]
    if digest("warc-block-digest") not in ("", base32(hashlib.sha1(block).digest())):
        raise ValueError("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    size, found = len(payload), base32(hashlib.sha1(payload).digest())
    if fields.get("warc-type") == "revisit":
        sizes = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size, found, payload = int(sizes[0]) if sizes and sizes[0].isdigit() else None, digest("warc-payload-digest") or None, None
    elif digest("warc-payload-digest") not in ("", found):
        raise ValueError("payload digest differs")
    get = fields.get
    return {"record_id": get("warc-record-id"), "type": get("warc-type"), "uri": get("warc-target-uri"), "refers_to": get("warc-refers-to"), "payload_bytes": size, "payload_digest": found, "payload": payload}, end + 4


def _read_one(window: Window, at: int) -> tuple[dict, int]:
    """The record at `at` and where it ends."""
    window.reach(at + len(VERSION))
    if window.at(at, at + 3) == MEMBER:
        unpacker, parts, pos = zlib.decompressobj(wbits=31), [], at
        while not unpacker.eof:
            if not window.reach(pos + 1):
                raise ValueError("member is cut short")
            piece = window.at(pos, min(pos + READ_BYTES, window.start + len(window.data)))
            parts.append(unpacker.decompress(piece))
            pos += len(piece)
            if len(parts) == 1 and not parts[0].startswith(VERSION[: len(parts[0])]):
                raise ValueError("member holds no record")
        data = b"".join(parts)
        fields, length = _parse(data)
        if length != len(data):
            raise ValueError("member holds more than its record")
        return fields, pos - len(unpacker.unused_data)
    if window.at(at, at + len(VERSION)) != VERSION:
        raise ValueError("no member or version line")
    size = READ_BYTES
    while True:
        whole = not window.reach(at + size)
        try:
            fields, length = _parse(window.at(at, at + size))
            return fields, at + length
        except EOFError as short:
            if whole:
                raise ValueError(str(short)) from None
            size *= 2


def _next_start(window: Window, at: int) -> int | None:
    """Next place from `at` on where a member or version line could begin."""
    while True:
        more = window.reach(at + READ_BYTES)
        hits = [h for m in (MEMBER, VERSION) if (h := window.data.find(m, at - window.start)) >= 0]
        if hits:
            return window.start + min(hits)
        if not more:
            return None
        at = max(at, window.start + len(window.data) - len(VERSION))


def salvage(source, start: int, end: int) -> Iterator[dict]:
    """Records that begin in [start, end) of an open file, and the gaps that follow them.

    A gap is reported where the record before it began, however far it reaches,
    and one at the start of the file by the first range.
    """
    window, at, bad = Window(source, start), start, None
    inside = start == 0  # else the range may begin within a record of the range before
    while at < source.size() and (at < end or inside):
        try:
            fields, stop = _read_one(window, at)
        except (ValueError, EOFError, zlib.error) as problem:
            if inside and bad is None:
                bad = (at, str(problem))
            following = _next_start(window, at + 1)
            at = source.size() if following is None else following
            window.drop(min(at, window.start + len(window.data)))
            continue
        if bad is not None:
            yield {"start": bad[0], "end": at, "problem": bad[1]}
            bad = None
        if at >= end:
            return
        inside = True
        yield {"start": at, "end": stop, **fields}
        at = stop
        window.drop(at)
    if bad is not None:
        yield {"start": bad[0], "end": source.size(), "problem": bad[1]}


def read(files: DataFrame) -> DataFrame:
    """All records of the files (`path`, `length`), and the quarantined gaps, which have a `problem`.

    `start` and `end` are byte positions in the file. Revisits have no
    payload; its size and digest are those that the record states. An empty
    file has neither records nor gaps.
    """
    names = [f.split()[0] for f in FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([pa.field(n, pa.int64() if n in ("start", "end", "payload_bytes") else pa.binary() if n == "payload" else pa.string()) for n in names])
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                disk, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with disk.open_input_file(name) as source:
                    for found in salvage(source, start, start + RANGE_BYTES):
                        rows.append({"path": path} | found)
                        size += len(found.get("payload") or b"")
                        if size > READ_BYTES * 4:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start"))
    # With a number given, Spark doesn't merge the few bytes that name the ranges into one task.
    return ranges.repartition(max(1, min(MOST_TASKS, ranges.count())), "path", "start").mapInArrow(run, FOUND)


def archive_pages(spark, data_dir: str) -> DataFrame:
    """Writes `pages` as archives and describes every record that is read back.

    A page without an id keeps none. It is never what others refer to.
    """
    urn = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    files = write(table(spark, data_dir, "pages"), urn, F.col("url"), F.col("html"), F.col("page_id"))
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    found = read(files).where("problem is null")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
