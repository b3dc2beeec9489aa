"""Web archives (WARC 1.1) written and read by Spark, a chunk of a record at a time.

Pages become rows of a record identifier, a chunk number and at most ``CHUNK`` bytes.  A page
that fits in a chunk is one record; a larger one continues in further records, as the format
provides.  The chunks of a page stay together in one compressed file, which one task reads
from front to back, so the digest of a payload is carried from chunk to chunk and no task
holds a whole payload of any size.

Pages with the same payload are stored once; the others revisit that record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 4 << 20
VERSION = "WARC/1.1\r\n"


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``payload, bytes, digest, refers_to``.

    Among pages with equal payloads of at least ``least_bytes``, all but that with the
    largest id refer to it.  Rows repeated with that id are all stored; a page without an id refers to another
    where it can, and cannot be referred to.
    """
    pages = pages.withColumns({"bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    shared = pages.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    pages = pages.join(shared.where("n > 1").drop("n"), ["digest", "bytes"], "left")
    return pages.withColumn("refers_to", F.when(~F.col("refers_to").eqNullSafe(F.col("page_id")), F.col("refers_to")))


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every row of ``pages`` to compressed files under ``path``.

    The payload is the page in UTF-8; a null page is empty, a null address is left out, and
    line breaks in an address are escaped.  Rows may repeat.
    """
    rows = with_revisits(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("payload")))
    n_chunks = F.when(F.col("refers_to").isNotNull(), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("bytes") / CHUNK))).cast("int")
    rows = rows.withColumn("chunks", n_chunks).withColumn("chunk", F.explode(F.sequence(F.lit(1), "chunks")))
    part = F.when(F.col("refers_to").isNull(), F.when(F.col("chunks") == 1, F.col("payload").cast("binary")).otherwise(F.substring(F.col("payload").cast("binary"), (F.col("chunk") - 1) * CHUNK + 1, F.lit(CHUNK))))
    rows = rows.withColumn("part", F.coalesce(part, F.lit(b"")))
    first = F.col("chunk") == 1
    name = lambda column: F.concat(F.lit("<urn:x-page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    own = F.when(first, name(F.col("page_id"))).otherwise(F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("chunk"), F.lit(">")))
    field = lambda label, value: F.coalesce(F.concat(F.lit(label + ": "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit(VERSION),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")),
        field("WARC-Record-ID", own),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.when(first, F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("Payload-Length", F.col("bytes").cast("string")),
        field("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), name(F.col("refers_to")))),
        field("WARC-Profile", F.when(F.col("refers_to").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Segment-Number", F.when(F.col("chunks") > 1, F.col("chunk").cast("string"))),
        field("WARC-Segment-Origin-ID", F.when(~first, name(F.col("page_id")))),
        field("WARC-Segment-Total-Length", F.when((F.col("chunks") > 1) & (F.col("chunk") == F.col("chunks")), F.col("bytes").cast("string"))),
        field("Content-Length", F.octet_length("part").cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), F.col("part")).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _number(name: bytes | None) -> int | None:
    digits = (name or b"").removeprefix(b"<urn:x-page:").removesuffix(b">").split(b":")[0]
    return int(digits) if digits else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: bytes | None = None
    digest, seen, chunk = hashlib.sha1(), 0, 0
    rows, held = [], 0
    for batch in batches:
        for value in batch.column("value").cast(pa.binary()):
            piece = value.as_py()
            # A payload may hold the line that separates records; its stated length tells.
            text = piece if pending is None else pending + VERSION.encode() + piece
            if not text:
                continue
            head, _, body = text.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n"))
            length = int(fields[b"Content-Length"])
            if len(body) < length + 4:
                pending = text
                continue
            if len(body) > length + 4:
                raise ValueError(f"record {fields[b'WARC-Record-ID']!r} is longer than it says")
            pending, body = None, body[:length]
            kind = fields[b"WARC-Type"]
            if kind != b"continuation":
                digest, seen, chunk = hashlib.sha1(), 0, 0
            digest.update(body)
            seen, chunk, whole = seen + length, chunk + 1, int(fields[b"Payload-Length"])
            stated = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
            last = kind == b"revisit" or seen == whole
            if last and kind != b"revisit" and digest.hexdigest() != stated:
                raise ValueError(f"record {fields[b'WARC-Record-ID']!r} does not match its digest")
            row = {
                "page_id": _number(fields.get(b"WARC-Segment-Origin-ID", fields[b"WARC-Record-ID"])),
                "url": fields.get(b"WARC-Target-URI", b"").decode() or None,
                "record_type": "revisit" if kind == b"revisit" else "response",
                "refers_to": _number(fields.get(b"WARC-Refers-To")),
                "chunk": chunk,
                "data": body,
                "payload_bytes": whole,
                "payload_digest": stated if last else None,
            }
            rows.append(row)
            held += length
            if held >= CHUNK:
                yield pa.RecordBatch.from_pylist(rows, ROWS)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, ROWS)
    if pending is not None:
        raise ValueError("an archive ends inside a record")


ROWS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Chunks of all records under ``path``, in order within each record.

    ``payload_digest`` stands on a record's last chunk alone, once the payload read matches it.
    Broken records raise an error.
    """
    pieces = spark.read.option("lineSep", VERSION).text(path)
    schema = "page_id long, url string, record_type string, refers_to long, chunk int, data binary, payload_bytes long, payload_digest string"
    return pieces.mapInArrow(_parse, schema)
