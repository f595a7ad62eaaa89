"""WARC archives: writing pages as compressed records and reading them back in splits.

Each record is a gzip member of its own.  Readers divide the archives into byte ranges; a
task looks for the magic bytes of gzip members in its range, accepts those that decode to a
WARC header, and returns the records that begin there, wherever they end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.files import open_folder, write_file

MAGIC = b"\x1f\x8b\x08"
BLANK = b"\r\n\r\n"
STEP = 1 << 16
BATCH_BYTES = 8 << 20
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, "
                  "payload_bytes long, payload_digest string, payload binary")


def _member(page_id, url, digest, payload: bytes, refers_to, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header, not the payload."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    gz = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gz.compress("\r\n".join(lines).encode() + BLANK + block + BLANK) + gz.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to gzip archives in ``folder``.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads of at least
    ``min_revisit_bytes`` the one with the largest ``page_id`` is stored and the others are
    revisits of it; rows that also share the id are all stored.  Null ids and urls are kept
    as such; line breaks in a url are left out.  Returns ``file, size``, a row per archive.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    same = (pages.where(F.octet_length("html") >= min_revisit_bytes)
            .groupBy("sha1").agg(F.max("page_id").alias("refers_to")))
    revisits = (pages.select("page_id", "sha1").join(same, "sha1").where("page_id != refers_to")
                .distinct().withColumnsRenamed({"page_id": "id", "sha1": "digest"}))
    pages = pages.join(revisits, (F.col("page_id") == F.col("id")) &
                       (F.col("sha1") == F.col("digest")), "left").drop("id", "digest")

    def write(batches):
        def members():
            for batch in batches:
                for at in range(0, batch.num_rows, 100):
                    for r in batch.slice(at, 100).to_pylist():
                        digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                        yield _member(r["page_id"], r["url"], digest, r["html"].encode(),
                                      r["refers_to"], date)

        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        size = write_file(folder, name, members())
        yield pa.RecordBatch.from_pydict({"file": [name], "size": [size]})

    return pages.mapInArrow(write, "file string, size long")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode(errors="replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _decode(read, at: int) -> tuple[bytes, int] | None:
    """The record whose member starts at ``at`` and where the next one starts; None if the
    bytes there are no member, or not one of a WARC record."""
    gz, start, out = zlib.decompressobj(31), at, []
    try:
        while not gz.eof:
            piece = read(at, STEP)
            if not piece:
                return None
            out.append(gz.decompress(piece))
            at += len(piece)
            if len(out) == 1 and not out[0].startswith(b"WARC/"[:len(out[0])]):
                return None
    except zlib.error:
        return None
    record = b"".join(out)
    return (record, at - len(gz.unused_data)) if record.startswith(b"WARC/") and at > start else None


def _members(read, start: int, end: int) -> Iterator[bytes]:
    """Records whose member starts in ``[start, end)``."""
    at = start
    while at < end:
        found = _decode(read, at) if read(at, 3) == MAGIC else None
        if found:
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:
            hit = read(at, STEP + 2).find(MAGIC)
            if hit >= 0:
                at += hit
                break
            at += STEP


def _record(record: bytes) -> dict:
    head, _, block = record.partition(BLANK)
    h = _headers(head)
    http, _, payload = block[:int(h["content-length"])].partition(BLANK)
    number = lambda key: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", h.get(key, ""))) else None
    digest = h["warc-payload-digest"].removeprefix("sha1:")
    revisit = h["warc-type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {h['warc-record-id']}")
    return {"page_id": number("warc-record-id"), "url": h.get("warc-target-uri"),
            "record_type": h["warc-type"], "refers_to": number("warc-refers-to"),
            "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
            "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(files: DataFrame, folder: str, split_bytes: int = 4 << 20) -> DataFrame:
    """The records of the archives ``files(file, size)`` in ``folder``, a row each.

    Archives are read in ranges of ``split_bytes``, each by any task.  A revisit has no
    payload; its size and digest are those of the record that it refers to.
    """
    def read(batches):
        store, path = open_folder(folder)
        rows, size = [], 0
        for batch in batches:
            for s in batch.to_pylist():
                with store.open_input_file(f"{path}/{s['file']}") as f:
                    ahead = [s["start"], f.read_at(split_bytes + STEP, s["start"])]

                    def part(at, n):
                        if at < ahead[0] or at + n > ahead[0] + len(ahead[1]):
                            return f.read_at(n, at)
                        return ahead[1][at - ahead[0]:at - ahead[0] + n]

                    for record in _members(part, s["start"], min(s["start"] + split_bytes, s["size"])):
                        rows.append(_record(record))
                        size += len(record)
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = files.where("size > 0").select(
        "file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                             F.lit(split_bytes).cast("long"))).alias("start"))
    return splits.repartition(n, "file", "start").mapInArrow(read, RECORD_COLUMNS)
