"""Streaming sources and runners.

* ``stream_json`` picks up new JSON-lines files with a declared schema (no
  inference).  A malformed line becomes a row of NULLs; a field of the wrong type
  becomes NULL in an otherwise filled row.
* ``stream_table`` reads a Parquet table as a stream of files.
* ``run_batches`` hands each micro-batch to a batch writer (``foreachBatch``);
  ``run_to_files`` appends to a Parquet table with Spark's file sink, whose
  ``_spark_metadata`` log lets readers see only committed batches.
* Both keep a checkpoint, so a restarted query skips files already processed.
  ``every`` sets a processing-time trigger; by default the query processes what is
  available and stops.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratum.catalog import MONTH_KEY
from stratum.sources.source import table_path
from stratum.streaming.sinks import BatchWriter

# Text layout of timestamps in JSON order files.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def stream_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
    timestamp_format: str = JSON_TIMESTAMP_FORMAT,
) -> DataFrame:
    reader = (
        spark.readStream.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


def stream_json_lines(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    timestamp_format: str = JSON_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Every line of new files, as ``line, file, record``.

    ``record`` holds the fields of ``schema``, a list such as ``id bigint, status int``, and is null unless the line is
    one JSON object in which each of these fields that it has is of its declared type.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    options = {"columnNameOfCorruptRecord": "_malformed", "timestampFormat": timestamp_format, "timestampNTZFormat": timestamp_format}
    # A second object, named by the line's hash, comes second only if nothing follows the first one.
    end = F.xxhash64("line").cast("string")
    alone = F.map_contains_key(F.get(F.from_json(F.concat(F.lit("["), "line", F.lit(',{"'), end, F.lit('":0}]')), "array<map<string,string>>"), F.lit(1)), end)
    parsed = F.from_json("line", f"{schema}, _malformed string", options)
    good = F.coalesce(alone, F.lit(False)) & parsed.isNotNull() & parsed["_malformed"].isNull()
    return lines.withColumn("record", F.when(good, parsed.dropFields("_malformed")))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The source table ``name`` of ``folder`` (a file or a folder of files) as a stream."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def _trigger(writer, every: str | None):
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def run_batches(df: DataFrame, write: BatchWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that passes every micro-batch to ``write``."""
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, every).start()


def run_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (MONTH_KEY,),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends every micro-batch to the Parquet table at ``path``."""
    if partition_by:
        # One task writes a partition, instead of every task a file into each.
        df = df.repartition(*partition_by)
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", path).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, every).start()


def finish(query: StreamingQuery, wait: float = 0.05) -> None:
    """Stop a query that runs on a timed trigger, after the batch at hand.

    Files that it has not picked up yet are read when it is started again on its checkpoint.
    """
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(wait)
    query.stop()
    error = query.exception()
    if error is not None:
        raise error


def drain(query: StreamingQuery) -> None:
    """Wait for a query to finish; a failed batch raises here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
