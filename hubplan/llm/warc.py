"""WARC archives of web pages: writing with revisit records, and reading by chains of record boundaries.

Writing needs DataFrame functions only: Spark's text writer puts out each record with the two line
ends that close it, compressed, to any store Spark can write to.

A reader can't trust the bytes "WARC/1.0": a page may contain them. So every place that looks like a
record's head yields a candidate and the offset where its successor would begin. From the start of the
file, pointer jumping marks what the chain of successors reaches (doubling its reach each round), and
only those records are real. Archives are written with a bounded size and each is read by one task.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.session import ship_package

#: Bytes of payload in an archive, on average.
ARCHIVE_BYTES = 32 << 20
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"  # base32


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write a record for every page to gzipped archives in a new folder.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the smallest id is
    stored as a response and the others as revisits that refer to it. A null payload is empty, a null
    address is left out. Rows that repeat an id with the same payload give a record each.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "sha1", F.sha1(F.col("payload").cast("binary")))
    sizes = rows.select("id", "sha1", F.octet_length("payload").cast("long").alias("bytes"))
    first = sizes.filter(F.col("bytes") >= revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first"))
    revisits = sizes.distinct().join(first, "sha1").filter("id > first").select("id", "sha1", "first")
    archives = math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 0) / ARCHIVE_BYTES) or 1
    # dealt out by page, so that copies of one payload spread over all archives
    dealt = rows.repartition(archives, "id", "sha1").join(revisits, ["id", "sha1"], "left")
    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "id"), F.lit(f"WARC-Date: {date}"),
        # a line end in an address would end the field
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32("sha1")),
        F.format_string("WARC-Payload-Length: %d", F.octet_length("payload")),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%d>", "first")),
        F.lit("Content-Type: application/http; msgtype=response"), F.format_string("Content-Length: %d", F.octet_length(block)))
    dealt.select(F.concat(head, F.lit(_END), block)).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """(file, at, id, type, url, digest, payload_bytes, refers_to, intact, payload) of every record reached from a file's start.

    intact tells whether a response's payload has the digest that its head states; it is null for
    revisits, whose payload is null too. Without `payloads` that column is null for all records.
    """
    ship_package(spark)
    schema = ("file string, at long, id long, type string, url string, digest string, payload_bytes long, refers_to long, "
              "intact boolean, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data = content.as_py()
                if data[:2] == b"\x1f\x8b":
                    data = _unzipped(data)
                rows = [{"file": name.as_py(), **r} for r in records(data, payloads)]
                for at in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist(rows[at:at + 1000], schema=_ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


_ARROW = pa.schema([("file", pa.string()), ("at", pa.int64()), ("id", pa.int64()), ("type", pa.string()), ("url", pa.string()),
                    ("digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("intact", pa.bool_()),
                    ("payload", pa.binary())])


def _unzipped(data: bytes) -> bytes:
    parts = []
    while data:  # an archive may have a member for each record
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def records(data: bytes, payloads: bool = True) -> list[dict]:
    """The records of an archive, in order."""
    found = []
    for match in re.finditer(rb"WARC/1\.[01]\r\n", data):
        end = data.find(b"\r\n\r\n", match.start())
        length = re.search(rb"(?i)\r\nContent-Length: *([0-9]{1,18})(?=\r\n)", data[match.start():end + 2]) if end >= 0 else None
        if length:
            found.append((match.start(), end + 4, end + 4 + int(length[1])))
    return [_record(data, *found[i], payloads) for i in reached([f[0] for f in found], [f[2] + 4 for f in found])]


def reached(starts: list[int], successors: list[int]) -> list[int]:
    """Candidates, by index, on the chain from offset 0: each is its predecessor's successor."""
    if not starts or starts[0] != 0:
        return []
    at = np.searchsorted(starts, successors)
    known = np.append(starts, -1)[at] == successors
    jump = np.append(np.where(known, at, len(starts)), len(starts))  # the last place stands for the end
    on_chain = np.zeros(len(starts) + 1, bool)
    on_chain[0] = True
    while (jump[:-1] < len(starts)).any():
        on_chain[jump[on_chain]] = True
        jump = jump[jump]
    return np.flatnonzero(on_chain[:-1]).tolist()


def _record(data: bytes, start: int, block: int, end: int, payloads: bool) -> dict:
    fields = dict(re.findall(r"\r\n([^:\r\n]+): *([^\r\n]*)", data[start:block - 2].decode("utf-8", "replace")))
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?[0-9]+)>", fields.get(name, ""))) else None
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    payload = None
    if fields.get("WARC-Type") == "response":
        payload = data[data.find(b"\r\n\r\n", block) + 4:end]
    return {"at": start, "id": page("WARC-Record-ID"), "type": fields.get("WARC-Type"), "url": fields.get("WARC-Target-URI"),
            "digest": digest, "refers_to": page("WARC-Refers-To"),
            "payload_bytes": len(payload) if payload is not None else int(fields.get("WARC-Payload-Length", 0)),
            "intact": None if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest,
            "payload": payload if payloads else None}


def _base32(sha1: str) -> Column:
    """Base32 of a digest in hexadecimal: each five hexadecimal digits make four characters."""
    groups = [F.conv(F.substring(sha1, 5 * g + 1, 5), 16, 10).cast("int") for g in range(8)]
    return F.concat(*[F.substr(F.lit(_ALPHABET), F.shiftright(v, 5 * k).bitwiseAND(31) + 1, F.lit(1)) for v in groups for k in (3, 2, 1, 0)])
