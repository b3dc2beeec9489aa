"""Streaming jobs over the order tables, drained once and read back.

Each job keeps its output and checkpoint in a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import with_month_key
from stratum.operators.cleansing import cleanse
from stratum.session import scratch_dir
from stratum.sources.lake import read_table
from stratum.streaming.sinks import BatchFolderSink, LatestVersionSink
from stratum.streaming.streams import drain, run_batches, run_to_files, stream_table

HEADER = "sales_salesorderheader"
DETAIL = "sales_salesorderdetail"
BRONZE_SHOWN = ("salesorderid", "status", "customerid", "subtotal", "modifieddate", "month_key", "last_update")
CHANNEL_COLUMNS = ("salesorderid", "status", "totaldue", "modifieddate", "month_key")
LATEST_COLUMNS = ("salesorderid", "status", "revisionnumber", "totaldue", "modifieddate")


def orders_to_bronze(spark: SparkSession, source_dir: str, bronze_path: str, checkpoint: str) -> None:
    """Append the order header stream to bronze, month-partitioned, stamped per batch."""
    stream = stream_table(spark, source_dir, HEADER)
    stamped = with_month_key(stream).withColumn("last_update", F.current_timestamp())
    drain(run_to_files(stamped, bronze_path, checkpoint))


def orders_stream_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers streamed into a month-partitioned bronze table; selected columns shown."""
    root = scratch_dir(spark, "stream-bronze")
    orders_to_bronze(spark, source_dir, f"{root}/bronze_{HEADER}", f"{root}/_checkpoint")
    return read_table(spark, f"{root}/bronze_{HEADER}").select(*BRONZE_SHOWN)


def append_channel(spark: SparkSession, source_dir: str, online: bool, table_path: str, checkpoint: str, max_files: int | None = None) -> BatchFolderSink:
    """Stream the orders of one channel, online or desk, into a table that both share."""
    orders = stream_table(spark, source_dir, HEADER, max_files).where(F.col("onlineorderflag") == online)
    shown = with_month_key(orders).select(F.lit("online" if online else "desk").alias("channel"), *CHANNEL_COLUMNS)
    sink = BatchFolderSink(table_path, ("month_key",))
    drain(run_batches(shown, sink, checkpoint))
    return sink


def order_streams_into_one_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online and desk orders appended to one table by two streams with a checkpoint each."""
    root = scratch_dir(spark, "stream-channels")
    for online in (True, False):
        sink = append_channel(spark, source_dir, online, f"{root}/orders", f"{root}/_checkpoint-{online}")
    return sink.read(spark).select("channel", *CHANNEL_COLUMNS)


def lines_to_silver(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str) -> None:
    """Stream order lines through their cleansing rule into silver."""
    stream = stream_table(spark, source_dir, DETAIL)
    drain(run_to_files(cleanse(stream, DETAIL), silver_path, checkpoint))


def silver_stream_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines streamed through the line rule into a month-partitioned silver table."""
    root = scratch_dir(spark, "stream-silver")
    lines_to_silver(spark, source_dir, f"{root}/silver_{DETAIL}", f"{root}/_checkpoint")
    silver = read_table(spark, f"{root}/silver_{DETAIL}")
    return silver.select(*[c for c in silver.columns if c != "month_key"], "month_key")


def latest_orders(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, max_files: int | None = None) -> LatestVersionSink:
    stream = stream_table(spark, source_dir, HEADER, max_files).select(*LATEST_COLUMNS)
    sink = LatestVersionSink(spark, table_path, ["salesorderid"], "modifieddate")
    drain(run_batches(stream, sink, checkpoint))
    return sink


def stream_upsert_latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order versions streamed and merged per batch into a newest-version-per-order table."""
    root = scratch_dir(spark, "stream-upsert")
    sink = latest_orders(spark, source_dir, f"{root}/latest_orders", f"{root}/_checkpoint")
    return sink.read()
