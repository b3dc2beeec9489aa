"""The operators applied to whole tables of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.centroid_clusters import cluster_vectors
from stratum.llm.dataset_manifest import fold_path, prove_rows, row_digest
from stratum.llm.language_model import language_model_scores
from stratum.llm.line_quality import score_texts, train_line_field
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.packing import pack_documents
from stratum.llm.quality_rules import RULES, by_rejection_per_cost, passes, text_statistics
from stratum.llm.repeated_lines import drop_repeated_lines
from stratum.llm.shard_table import place_rows
from stratum.llm.tables import read
from stratum.llm.tokens import decode_ids, encode_texts
from stratum.llm.top_products import top_products
from stratum.llm.web_archive import read_archive, write_archive
from stratum.llm.word_tokens import tokenizer_path
from stratum.session import scratch_dir


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each document among those with 85 % of their five-word shingles in common."""
    return near_duplicates(read(spark, folder, "documents"), percent=85)


def corpus_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model trained on nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model_scores(read(spark, folder, "documents"), held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learnt from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    field = train_line_field(docs, labels)
    scored = score_texts(docs.withColumn("held_out", held_out), field)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = tokenizer_path()
    decoded = decode_ids(encode_texts(read(spark, folder, "documents"), path), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    docs = read(spark, folder, "documents")
    ordered = by_rejection_per_cost(docs, RULES)
    found = docs.select("doc_id", "text", text_statistics(F.col("text")).alias("s")).select("doc_id", "text", "s.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = F.when(failed, False).otherwise(passes(F.col("text"), ordered))
    return found.withColumns({"base_failed": failed, "kept": kept}).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document among 64."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "lang")
    return place_rows(docs, ["doc_id"], [f"shard-{k:02d}" for k in range(64)])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report each record as read back."""
    path = scratch_dir(spark, "web-archive")
    write_archive(read(spark, folder, "pages"), path)
    records = read_archive(spark, path).where("payload_digest is not null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each vector among sixteen, with its distance and the clusters' inertia."""
    return cluster_vectors(read(spark, folder, "embeddings"))


def texts_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the long lines that five documents or more hold."""
    found = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document and its proof, tested on documents of which one in seven is tampered with."""
    docs = read(spark, folder, "documents")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    proven = prove_rows(docs.select("doc_id", "lang", leaf("n_chars").alias("leaf"), leaf(tampered).alias("found")))
    siblings = F.array_join(F.flatten(F.transform("path", lambda step: F.array(step.before, step.after))), "")
    folded = proven.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold_path(F.col("found"), F.col("path"))})
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
