"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps, with all
their columns; the last returns the pieces of the packed sequences.  ``run`` applies the stages in
turn to the documents of a folder, writing the result of each before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.line_quality import score_texts, train_line_field
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.packing import pack_documents
from stratum.llm.quality_rules import BASE_RULES, RULES, by_rejection_per_cost, passes
from stratum.llm.tables import read, stored
from stratum.llm.word_tokens import tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are likelier good than bad, by a classifier trained on the folder's labels."""
    field = train_line_field(read(spark, folder, "documents"), read(spark, folder, "labels"))
    others = F.struct(F.lit(0), *[c for c in docs.columns if c != "text"])
    scored = score_texts(docs.select("text", others.alias("row")), field, keep_text=True)
    return scored.where("score >= 0.5").select([F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    ordered = by_rejection_per_cost(docs, (*BASE_RULES, *RULES))
    return docs.where(passes(F.col("text"), ordered))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares at least 80 % of its five-word shingles.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    row = "_".join(["row", *docs.columns])
    # The number is written, as it could change if it were computed again.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    repeated = near_duplicates(numbered, row).where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return numbered.join(repeated, row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents, placed in full sequences beside similar ones."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-stage")
    return docs
