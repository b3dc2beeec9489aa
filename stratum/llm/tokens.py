"""Byte-pair encoding and decoding of whole texts.

Texts are encoded word by word (see ``word_tokens``); a word too long for one go is cut in
halves that are joined exactly (see ``long_text``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.word_tokens import word_encoder
from stratum.llm.words import small_batches


def _encode(path: str, end_id: int | None):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in small_batches(batches, "text"):
            ids, first = encoder.encode(batch.column("text"))
            if end_id is not None:
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
            column = pa.array([ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "ids"])

    return encode


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = None) -> DataFrame:
    """``(doc_id, ids)`` for every row; ``ids`` are unsigned 32-bit integers, low byte first.

    ``tokenizer`` is a tokenizer file whose words end at white space.  No special tokens are
    added but ``end_id``, if given, after each text.  A null or empty text has no ids of its own.
    Rows keep their number, repeated and null ids included.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_encode(tokenizer, end_id), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text its ids stand for, special tokens included.

    Null ids decode to an empty text.  A column named ``decoded`` is replaced.
    """
    rows = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_encoder(tokenizer).tokenizer
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(x or b"", np.uint32).tolist() for x in part.column(ids_col).to_pylist()]
                yield part.append_column("decoded", pa.array(own.decode_batch(ids, skip_special_tokens=False), pa.string()))

    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit("")).schema)
