"""Dropping lines that many documents share, such as menus, notices and footers.

Every document hands out each of its longer lines once, as a 128-bit hash of the line without white
space at its ends and without regard to the case of A-Z.  Documents are counted by hash; lines found
in too many of them go, except in the last of these documents, and the texts are put
together again without the places that were dropped.  Texts themselves are shuffled at most once.

A very common line has a row for each document that holds it.  Rows are therefore counted where they
lie before they are shuffled, and the verdict on the few lines that can be so common is sent to all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored
from stratum.llm.words import small_batches

#: A line counts as very common if it has more than one row in this many.
_ONE_IN = 10_000


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: no white space at the ends, a-z for A-Z."""
    return line.strip(b" \t\n\v\f\r").lower()


def _find_lines(least_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows, keys, places = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate((text or "").encode().split(b"\n")):
                    key = line_key(line)
                    if len(key) >= least_chars and len(key.decode()) >= least_chars:
                        found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(place)
                rows.extend([row] * len(found))
                keys.extend(found)
                places.extend(found.values())
            ids = batch.select(["id", "digest"]).take(pa.array(rows, pa.int64()))
            columns = [*ids.columns, pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "key", "places"])

    return find


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            lines = (text or "").split("\n")
            gone = set(dropped or ())
            texts.append("\n".join([line for place, line in enumerate(lines) if place not in gone]) if gone else text or "")
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        made = [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *made], ["row", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 5, least_chars: int = 40) -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` documents hold.

    Lines end at a line feed.  Only lines with ``least_chars`` characters or more, not counting white
    space at their ends, are dropped; each stays in the document with the largest id among those
    that hold it, as often as it stands there.  All columns stay as they are but for the text; ``n_lines`` (before)
    and ``n_dropped`` are added and replace columns of these names.

    A null or empty text is one empty line and becomes an empty text.  Rows with the same id count as one
    document, and so do all rows with a null id, which come before any other.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    texts = rows.select("id", "digest", "text")
    schema = texts.select("id", "digest", F.lit(b"").alias("key"), F.array(F.lit(0)).alias("places")).schema
    # Equal rows hold the same lines at the same places, so one of them speaks for all.
    lines = texts.mapInArrow(_find_lines(least_chars), schema).groupBy("key", "id", "digest").agg(F.min("places").alias("places"))
    lines = stored(lines, "lines")
    holders = lines.select("key", "id").distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    shared = stored(holders.where(F.col("n") >= least_docs), "shared-lines")
    # At most _ONE_IN lines can be that common, since each row belongs to one line.
    common = F.col("n") * _ONE_IN > lines.count()
    told = lines.join(F.broadcast(shared.where(common).select("key", F.col("last").alias("common_last"))), "key", "left")
    rest = told.where("common_last is null").drop("common_last").join(shared.where(~common).select("key", "last"), "key")
    dropped = told.where("common_last is not null").withColumnRenamed("common_last", "last").unionByName(rest).where(~F.col("id").eqNullSafe(F.col("last")))
    places = dropped.groupBy(F.col("id").alias("of"), F.col("digest").alias("in")).agg(F.flatten(F.collect_list("places")).alias("places"))
    found = rows.join(places, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("in")), "left")
    schema = rows.select("row", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    found = found.select("row", "text", "places").mapInArrow(_without_lines, schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*columns, "n_lines", "n_dropped")
