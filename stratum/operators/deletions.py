"""Marking stored rows whose keys have left the source.

A deleted source row changes no change time, so incremental loads never hear of it.  Comparing keys
alone finds it: the source hands over its keys, not its rows, and only months in which a mark changes are
written again.  Whole rows are shuffled once, by month, and meet the vanished keys of their month there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.catalog import DELETED_AT, MONTH_KEY
from stratum.functions.columns import timestamp_literal
from stratum.sources.lake import in_months, read_table, replace_months

#: Months with more rows are written by several tasks.
ROWS_PER_TASK = 4_000_000


def mark_deleted(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], at: dt.datetime) -> list[str | None]:
    """Stamp all rows of keys that ``source`` no longer holds; returns the months that changed.

    Marked rows stay stored with ``deleted_at``.  A key that is back in the source loses its mark, and marks
    already set keep their time, so running again changes nothing.  Rows with a null key are never
    marked.  If the source cannot be read, the table stays as it is.
    """
    table = read_table(spark, path)
    if table is None:
        return []
    if DELETED_AT not in table.columns:
        table = table.withColumn(DELETED_AT, F.lit(None).cast("timestamp"))
    here = source.select(*keys).distinct().withColumn("_in_source", F.lit(True))
    keyed = F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    gone = keyed & F.col("_in_source").isNull()
    flagged = table.select(*keys, DELETED_AT, MONTH_KEY).join(here, list(keys), "left")
    changed = F.bool_or(gone != F.col(DELETED_AT).isNotNull())
    sizes = {r[0]: r[1] for r in flagged.groupBy(MONTH_KEY).agg(F.count("*"), changed.alias("changed")).where("changed").collect()}
    months = list(sizes)
    if months:
        vanished = flagged.where(gone).select(*keys, MONTH_KEY).distinct().withColumn("_vanished", F.lit(True))
        share = F.pmod(F.hash(*keys), F.lit(1 + max(sizes.values()) // ROWS_PER_TASK))
        rows = table.unionByName(vanished, allowMissingColumns=True).where(in_months(months)).withColumn("_share", share)
        of_key = Window.partitionBy(MONTH_KEY, "_share", *keys)
        rows = rows.repartition(MONTH_KEY, "_share").withColumn("_gone", F.max("_vanished").over(of_key)).where("_vanished is null")
        stamp = F.when(F.col("_gone"), F.coalesce(DELETED_AT, timestamp_literal(at)))
        replace_months(rows.withColumn(DELETED_AT, stamp).select(*table.columns), path, months, allow_new_columns=True, rebalance=False)
    return months


def without_deleted(table: DataFrame) -> DataFrame:
    """The rows whose keys the source still held when it was last compared."""
    return table.where(F.col(DELETED_AT).isNull()).drop(DELETED_AT) if DELETED_AT in table.columns else table
