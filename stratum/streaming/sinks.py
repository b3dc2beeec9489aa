"""Micro-batch sinks that stay correct when a batch is replayed.

Structured Streaming replays a micro-batch with the same id (and the same input)
when the query fails or stops before committing it.  A sink is exactly-once when
writing a batch twice has the effect of writing it once.  Errors are never
swallowed: a failing write stops the query, so the batch is not committed and the
next run writes it again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.latest import latest_per_key
from stratum.operators.versioned import VersionedTable
from stratum.sources.lake import read_table

STREAM_COLUMN = "stream"
BATCH_COLUMN = "batch_id"
APPLIED_BATCH = "stream.last_batch_id"

BatchWriter = Callable[[DataFrame, int], None]


def stream_of(batch: DataFrame) -> str | None:
    """Id of the streaming query that hands over ``batch``; None outside of a stream.

    The id is kept in the query's checkpoint: a restarted query has the same one, a query on
    a new checkpoint, whose batch ids begin again at 0, has another.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


class BatchFolderSink:
    """Appends each micro-batch to a lake table as the folder ``stream=<query>/batch_id=<id>``.

    The batch is written with overwrite into its own folder, so whatever a failed
    attempt of the same batch left there is replaced: writes are idempotent per
    batch id.  Readers see the union of all batch folders.
    """

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)

    def batch_path(self, batch_id: int, stream: str | None = None) -> str:
        return f"{self.path}/{STREAM_COLUMN}={stream or 'none'}/{BATCH_COLUMN}={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stream = stream_of(batch)
        if self.partition_by:
            # One task writes a partition, instead of every task a file into each.
            batch = batch.repartition(*self.partition_by)
        batch.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.batch_path(batch_id, stream))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_table(spark, self.path)


class SortingSink:
    """Hands the accepted lines of a batch to one sink and the rejected ones to another.

    Takes batches of ``streams.stream_json_lines``.  Both sinks write a batch into a folder of its own, so a batch
    that failed between them and is replayed leaves every line once.
    """

    def __init__(self, accepted: BatchWriter, rejected: BatchWriter):
        self.accepted, self.rejected = accepted, rejected

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.accepted(batch.where("record is not null").select("record.*", "file"), batch_id)
        self.rejected(batch.where("record is null").select("line", "file"), batch_id)


class LatestVersionSink:
    """Keeps the newest row per key of a stream in a versioned table, merged on read.

    Each micro-batch is reduced to its newest row per key and appended as a new
    table version, so a batch costs a write of the batch however large the table
    grows; rewriting the table on every batch would not hold up.  ``read`` resolves
    the newest row per key over the stored rows: one shuffle on the key, with a
    partial group limit on the map side, so a key updated in every batch still
    leaves each map task as one row.  A row older than the stored one never wins,
    so late and repeated rows change nothing.

    ``compact``, called between runs, writes the resolved rows back as one version (the
    older versions stay in the history), which keeps the rows a read scans close to one
    per key.  The last applied batch of every stream is kept in the table's properties,
    so a replayed batch is skipped while a stream on a new checkpoint is applied in
    full.  A batch handed over outside of a stream counts as one of the last stream's.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_by: str):
        self.table = VersionedTable(spark, path)
        self.keys = list(keys)
        self.order_by = order_by
        self.stream: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.stream = stream_of(batch) or self.stream
        applied = f"{APPLIED_BATCH}.{self.stream or 'none'}"
        done = self.table.properties().get(applied)
        if done is not None and batch_id <= int(done):
            return
        newest = latest_per_key(batch, self.keys, self.order_by)
        self.table.write(newest, mode="append", properties={applied: str(batch_id)}, operation="merge")

    def read(self) -> DataFrame:
        """The newest stored row of each key."""
        return latest_per_key(self.table.read(), self.keys, self.order_by)

    def compact(self) -> int:
        """Write the resolved rows as a single new version; returns that version."""
        return self.table.write(self.read(), mode="overwrite", operation="compact")


def stamped_batches(writer: BatchWriter, column: str = "last_update") -> BatchWriter:
    """Wrap a batch writer so every row of a batch carries the batch's load time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer(batch.withColumn(column, F.current_timestamp()), batch_id)

    return write
