"""Writes crawled pages as web archives and reads the archives in parallel.

Every record is a gzip member of its own, so a file can be split anywhere.  A task scans
its byte range for the gzip magic number, takes a candidate for a record only when it
decodes to a WARC header, and owns the records that start inside its range; compressed
data that happens to hold the magic number is passed over.

Of pages with equal payloads only one is stored in full; the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.files import attempt_file, new_folder, open_input, open_output
from hirescope.llm.store import saved, small_batches

# Equal payloads shorter than this are stored in full each time.
MIN_REVISIT_BYTES = 1000
# Bytes of an archive that one task reads.
SPLIT_BYTES = 16 << 20
# A range is read in pieces of this size.
READ_BYTES = 1 << 20

MAGIC = b"\x1f\x8b\x08"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: int | None) -> str:
    """A page's record id; a page without a key gets one of its own."""
    return f"<urn:uuid:{uuid.uuid4()}>" if key is None else f"<urn:page:{key}>"


def page_key(record: str | None) -> int | None:
    """The key in a record id, if it has one."""
    return int(record[len("<urn:page:"):-1]) if record and record.startswith("<urn:page:") else None


def record_bytes(key: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a response, or a revisit of another page's response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Record-ID: {record_id(key)}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is None:
        head.append("WARC-Type: response")
        block += payload
    else:
        head += ["WARC-Type: revisit", f"WARC-Profile: {_REVISIT_PROFILE}",
                 f"WARC-Refers-To: {record_id(refers_to)}"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Headers and payload of a decoded record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"page": page_key(fields["WARC-Record-ID"]),
            "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(full["Content-Length"]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][len("sha1:"):]).hex(),
            "refers_to": page_key(fields.get("WARC-Refers-To")),
            "payload": payload if fields["WARC-Type"] == "response" else None}


class _Range:
    """Reads a file forward from a byte range's start and keeps what is still needed."""

    def __init__(self, file: object, start: int) -> None:
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        piece = self.file.read(READ_BYTES)
        self.data += piece
        return bool(piece)

    def drop(self, to: int) -> None:
        self.data, self.start = self.data[to - self.start:], to


def _member(window: _Range, at: int) -> tuple[bytes, int] | None:
    """Decode the gzip member at a position: its content and its end, or None."""
    unpacker, parts, checked = zlib.decompressobj(31), [], False
    position = at - window.start
    while not unpacker.eof:
        if position >= len(window.data) and not window.more():
            return None
        fed = window.data[position:position + READ_BYTES // 16]
        position += len(fed)
        try:
            parts.append(unpacker.decompress(fed))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 5:
            checked = True
            if not b"".join(parts).startswith(b"WARC/"):
                return None
    return (b"".join(parts), window.start + position - len(unpacker.unused_data)) if checked else None


def records_in_range(file: object, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose first byte lies in ``[start, end)``."""
    window, at = _Range(file, start), start
    while at < end:
        found = window.data.find(MAGIC, at - window.start)
        if found < 0:
            at = max(at, window.start + len(window.data) - len(MAGIC) + 1)
            if at >= end:
                return
            window.drop(at)
            if not window.more():
                return
            continue
        at = window.start + found
        if at >= end:
            return
        window.drop(at)
        member = _member(window, at)
        if member is None:
            at += 1
        else:
            content, at = member
            yield content


def _written(folder: str) -> Callable:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out = attempt_file(folder, ".warc.gz"), None
        size = 0
        for batch in batches:
            for key, url, payload, refers_to in zip(batch["page"], batch["url"], batch["html"], batch["refers_to"]):
                out = out or open_output(name)
                record = record_bytes(None if pd.isna(key) else int(key), url, (payload or "").encode(),
                                      None if pd.isna(refers_to) else int(refers_to))
                out.write(record)
                size += len(record)
        if out:
            out.close()
            yield pd.DataFrame({"file": [name], "size": [size]})

    return write


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page; returns the archives (``file``, ``size`` in bytes).

    ``key`` is a whole number.  Null pages have an empty payload.  Of equal payloads of at
    least ``MIN_REVISIT_BYTES`` bytes, the page with the largest key is stored and the
    others refer to it; a repeated key is stored each time.  Pages without a key get a
    generated record id; no page refers to them.
    """
    small_batches(pages.sparkSession)
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), F.col(html).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    repeated = saved(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy(digest.alias("of_digest"))
        .agg(F.max("page").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
        .drop("pages"), "repeated-payloads")
    placed = (rows.withColumn("digest", digest)
              .join(repeated, (F.col("digest") == F.col("of_digest")), "left")
              .select(F.col("page").cast("string").alias("page"), "url", "html",
                      F.when(~F.col("stored").eqNullSafe(F.col("page")), F.col("stored"))
                      .cast("string").alias("refers_to")))
    return saved(placed.mapInPandas(_written(new_folder(pages.sparkSession, "archives")),
                                    "file string, size long"), "archive-list")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # As objects, keys may be null and stay exact.
    columns = ["page", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    for batch in batches:
        for name, start, end in zip(batch["file"], batch["start"], batch["end"]):
            with open_input(name) as file:
                rows, held = [], 0
                for record in records_in_range(file, start, end):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > READ_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives, each file read by as many tasks as it has splits."""
    small_batches(archives.sparkSession)
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    splits = archives.where("size > 0").select("file", F.explode(starts).alias("start")).withColumn(
        "end", F.col("start") + split_bytes)
    # A number keeps the few rows apart, so that every split has a task of its own.
    return splits.repartition(max(1, splits.count())).mapInPandas(
        _read, "page long, url string, record_type string, payload_bytes long, payload_digest string, "
               "refers_to long, payload binary")


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled page, written to web archives and read back."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"))
    return read_archives(archives).select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", "refers_to")
