"""Write web pages to WARC archives and read them back.

Writing: each page is a ``response`` record with the page as chunked HTTP
message.  Of pages with equal content only the one with the largest page_id
is stored; the others are ``revisit`` records that name it.  Long records are
cut into segments, so a record never outgrows a task's memory.

Reading: records are parsed file by file.  Segments are grouped by the record
that they continue, put in order and checked against the total length; then
the HTTP message is parsed and its chunks are joined.

Spark's text writer makes the files: a record ends with two line breaks,
which is the separator it writes after each row.  So archives can lie in any
storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import materialize, run_dir

LEAST_SHARED_BYTES = 0
SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 15
RECORDS_PER_FILE = 4096
LINE, RECORD_END = b"\r\n", b"\r\n\r\n"
PAGE_URN = "urn:page:"

PARSED = ("record_id string, page_id long, record_type string, refers_to long, payload_digest string, "
          "segment int, total_length long, block binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_message(payload: bytes, with_body: bool) -> bytes:
    """An HTTP response; without its body it states the body's length."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if not with_body:
        return head + b"Content-Length: %d" % len(payload) + RECORD_END
    chunks = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join([head, b"Transfer-Encoding: chunked", RECORD_END,
                     *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0", RECORD_END])


def record_urn(page_id: int, copy: int) -> str:
    """The id of a page's record; further rows with one page_id have a ``copy`` above 0."""
    return f"<{PAGE_URN}{page_id}-{copy}>" if copy else f"<{PAGE_URN}{page_id}>"


def page_records(urn: str, url: str | None, payload: bytes, refers_to: str | None):
    """The WARC records of one page, each without the line breaks that end it.

    ``urn`` is the id of the page's record, ``refers_to`` that of the record
    that stores its content.
    """
    block = http_message(payload, refers_to is None)
    own = [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        own.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        own += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                f"WARC-Refers-To: {refers_to}"]
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    for k, part in enumerate(parts, 1):
        kind = "continuation" if k > 1 else "response" if refers_to is None else "revisit"
        lines = ["WARC/1.1", f"WARC-Type: {kind}", "WARC-Date: 1970-01-01T00:00:00Z",
                 f"WARC-Record-ID: {urn if k == 1 else urn[:-1] + f':{k}>'}", f"Content-Length: {len(part)}"]
        lines += own if k == 1 else [f"WARC-Segment-Origin-ID: {urn}"]
        if len(parts) > 1:
            lines.append(f"WARC-Segment-Number: {k}")
        if 1 < k == len(parts):
            lines.append(f"WARC-Segment-Total-Length: {len(block)}")
        yield "\r\n".join(lines).encode() + RECORD_END + part


def number_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy``: 0 for one row of each page_id, another number for each further row."""
    repeated = materialize(rows.groupBy("page_id").count().where("count > 1")
                           .select(F.col("page_id").alias("repeated")))
    same = F.col("page_id").eqNullSafe(F.col("repeated"))
    # Only repeated rows are written, so that their numbers stay the same at each reading.
    again = materialize(rows.join(repeated, same, "left_semi")
                        .withColumn("number", F.monotonically_increasing_id() + 1))
    firsts = again.groupBy(F.col("page_id").alias("repeated")).agg(F.min("number").alias("first"))
    copies = again.join(firsts, same).withColumn(
        "copy", F.when(F.col("number") == F.col("first"), 0).otherwise(F.col("number")))
    return (rows.join(repeated, same, "left_anti").withColumn("copy", F.lit(0).cast("long"))
            .unionByName(copies.select(*rows.columns, "copy")))


def write_archives(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Equal payloads of
    at least ``least_shared`` bytes are stored once; rows that repeat the
    page_id that stores them are stored too.  Every row has a record of its own.
    """
    rows = number_copies(pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")))
    digest = F.when(F.octet_length("html") >= least_shared, F.sha1(F.encode("html", "UTF-8")))
    last = F.max(F.struct("page_id", (-F.col("copy")).alias("copy")))
    stored = materialize(rows.select("page_id", "copy", digest.alias("shared")).where("shared is not null")
                         .groupBy("shared").agg(last.alias("last"), F.count("*").alias("n")).where("n > 1")
                         .select("shared", F.col("last.page_id").alias("stored"),
                                 (-F.col("last.copy")).alias("stored_copy")))
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    linked = (rows.withColumn("shared", digest).join(stored, "shared", "left")
              .select("page_id", "copy", "url", "html", refers_to.alias("refers_to"), "stored_copy"))

    def run(batches):
        for batch in batches:
            records, size = [], 0
            for page_id, copy, url, html, refers, stored_copy in zip(*(batch[c] for c in batch.columns)):
                page_id = None if pd.isna(page_id) else int(page_id)
                refers = None if pd.isna(refers) else record_urn(int(refers), int(stored_copy))
                for record in page_records(record_urn(page_id, copy), url, html.encode(), refers):
                    records.append(record)
                    size += len(record)
                    if size > 1 << 23:
                        yield pd.DataFrame({"record": records})
                        records, size = [], 0
            yield pd.DataFrame({"record": records})

    (linked.mapInPandas(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(content: bytes):
    """(headers, block) of each record of a WARC file, gzipped or not."""
    while content[:2] == b"\x1f\x8b":
        data, rest = [], content
        while rest:
            member = zlib.decompressobj(31)
            data.append(member.decompress(rest))
            rest = member.unused_data
        content = b"".join(data)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(RECORD_END, at)
        lines = content[at:end].decode().split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + len(RECORD_END)
        at = start + int(headers["content-length"])
        yield headers, content[start:at]


def join_chunks(body: bytes) -> bytes:
    """The content of a chunked HTTP body."""
    parts, at = [], 0
    while True:
        end = body.index(LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _page(urn: str | None) -> int | None:
    found = re.search(PAGE_URN + r"(-?\d+)", urn or "")
    return int(found[1]) if found else None


def _parsed_row(headers: dict, block: bytes) -> tuple:
    record_id = headers.get("warc-segment-origin-id") or headers["warc-record-id"]
    return (record_id, _page(record_id), headers["warc-type"], _page(headers.get("warc-refers-to")),
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            int(headers.get("warc-segment-number", 0)),
            int(headers.get("warc-segment-total-length", 0)), block)


def read_archives(spark, path: str) -> DataFrame:
    """One row per page of the archives in ``path``.

    ``page_id``, ``record_type`` (response or revisit), ``refers_to``,
    ``payload_digest``, ``payload_bytes``, ``payload`` (null for a revisit) and
    ``intact``: all segments were there and the content has its digest.
    """
    names = [f.split()[0] for f in PARSED.split(", ")]

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in parse_archive(content):
                    rows.append(_parsed_row(*record))
                    size += len(record[1])
                    if size > 1 << 23:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    records = materialize(spark.read.format("binaryFile").load(path).select("content")
                          .mapInPandas(parse, PARSED))
    segments = (records.where("segment > 0").groupBy("record_id", "page_id").agg(
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
        F.max("refers_to").alias("refers_to"), F.max("payload_digest").alias("payload_digest"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length")))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = segments.select("page_id", "record_type", "refers_to", "payload_digest", "total_length",
                             block.alias("block"))
    whole = records.where("segment = 0").select(
        "page_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("block").cast("long").alias("total_length"), "block")

    def decode(batches):
        for batch in batches:
            rows = []
            for block, digest, kind, total in zip(batch["block"], batch["payload_digest"],
                                                  batch["record_type"], batch["total_length"]):
                head, _, body = block.partition(RECORD_END)
                complete, payload, size = len(block) == total, None, None
                if complete and kind == "revisit":
                    size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
                elif complete:
                    payload = join_chunks(body) if b"chunked" in head else body
                    size, complete = len(payload), payload_digest(payload) == digest
                rows.append((payload, size, complete))
            out = batch[["page_id", "record_type", "refers_to", "payload_digest"]].copy()
            out[["payload", "payload_bytes", "intact"]] = pd.DataFrame(
                rows, columns=["payload", "payload_bytes", "intact"], index=out.index)
            yield out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    return whole.union(joined).mapInPandas(
        decode, "page_id long, record_type string, refers_to long, payload_digest string, "
                "payload binary, payload_bytes long, intact boolean")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new folder of the work folder and read them back."""
    path = run_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
