"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own.  A reading task gets a byte range,
looks for gzip's magic number, accepts a member only if it decodes to a WARC
header, and reads each record that begins inside its range to the end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir

RANGE_BYTES = 32 << 20
FILE_BYTES = 256 << 20
MOST_TASKS = 50_000  # beyond that, a task reads several ranges
MAGIC = b"\x1f\x8b\x08"
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id long, record_type string, refers_to long, target_uri string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Write one record per page below ``folder``; returns the finished files (``path``, ``size``).

    The payload is the page in UTF-8, empty for a null page.  Of pages with
    equal payloads, the one with the smallest id is a response and the others
    are revisits that name it.  A null address becomes ``urn:page:<id>``.
    Files of failed attempts are never listed.  ``folder`` must be a place
    that every executor can write to.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    repeated = pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    pages = pages.join(repeated.where("n > 1").select("sha1", "first"), "sha1", "left")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, size, done = None, "", 0, []
        for batch in batches:
            for row in batch.select(["page_id", "url", "payload", "first"]).to_pylist():
                if out is None:
                    path, size = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                member = _member(**row)
                out.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    out.close()
                    done, out = [*done, (path, size)], None
        if out is not None:
            out.close()
            done.append((path, size))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())], ["path", "size"]
        )

    # Stored, so that the files are written once and a later read lists the same ones.
    listing = fresh_dir(spark, "archive-files")
    columns = pages.select("page_id", "url", "payload", "first")
    columns.mapInArrow(write, "path string, size long").write.parquet(listing)
    return spark.read.parquet(listing)


def _member(page_id: int, url: str | None, payload: bytes, first: int | None) -> bytes:
    revisit = first is not None and first != page_id
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID}{page_id}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._') if url else f'{ID}{page_id}'}",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the tables keep no time of retrieval
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        header[3:3] = [f"WARC-Refers-To: <{ID}{first}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``files`` (``path``, ``size``), read in ranges of ``range_bytes``.

    A revisit has a null payload; its size and digest are those of the full one.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "size", F.explode(starts).alias("start"))
    # An explicit number keeps adaptive execution from joining these few small rows into one reading task.
    ranges = ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for record in records_in(file, row["start"], min(row["start"] + range_bytes, row["size"])):
                        held.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, SCHEMA)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, SCHEMA)

    return ranges.mapInArrow(read, RECORDS)


SCHEMA = pa.schema(
    [
        ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("target_uri", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]
)


def records_in(file, start: int, end: int, chunk: int = 1 << 20) -> Iterator[dict]:
    """Records whose gzip member begins at ``start`` or later and before ``end``."""
    at, buffer, base = start, b"", start  # buffer holds the file's bytes from base on
    while at < end:
        if at - base + 64 > len(buffer):
            file.seek(at)
            buffer, base = file.read(chunk), at
            if not buffer:
                return
        found = buffer.find(MAGIC, at - base)
        if found < 0:
            # The magic number may straddle the end of the buffer.
            if base + len(buffer) >= end + len(MAGIC) or len(buffer) < len(MAGIC):
                return
            at = base + len(buffer) - len(MAGIC) + 1
            file.seek(at)
            buffer, base = file.read(chunk), at
            if len(buffer) < len(MAGIC):
                return
            continue
        at = base + found
        if at >= end:
            return
        record, length = _decode(file, buffer[found:], at + len(buffer) - found)
        if record is None:
            at += 1
        else:
            yield record
            at += length


def _decode(file, data: bytes, following: int, chunk: int = 1 << 20) -> tuple[dict | None, int]:
    """The record in the gzip member that ``data`` begins with, and the member's length; None if it holds no record."""
    unpacker, parts, used, checked = zlib.decompressobj(31), [], 0, False
    while not unpacker.eof:
        if not data:
            file.seek(following)
            data = file.read(chunk)
            following += len(data)
            if not data:
                return None, 0
        try:
            parts.append(unpacker.decompress(data) if checked else unpacker.decompress(data, 64))
        except zlib.error:
            return None, 0
        rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
        used += len(data) - len(rest)
        data = rest
        if not checked and sum(map(len, parts)) >= 5:
            checked = True
            if not b"".join(parts).startswith(b"WARC/"):
                return None, 0
    return _parse(b"".join(parts)), used


def _parse(text: bytes) -> dict | None:
    head, _, block = text.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    number = lambda name: int(fields[name].strip("<>").removeprefix(ID)) if name in fields else None
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": number("warc-record-id"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_bytes": size,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"), "payload": None if revisit else payload,
    }
