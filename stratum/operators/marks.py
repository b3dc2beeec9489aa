"""High-water marks and pending rows: what incremental loads resume from.

The mark of a table is its greatest change timestamp.  Both operators read one
column per table and aggregate it; the per-table results are unioned into one small
frame, so a whole layer is inspected in a single Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.catalog import CURSOR, MONTH_KEY
from stratum.functions.columns import month_text, ntz_literal


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def high_water_marks(tables: Mapping[str, DataFrame], cursor: str = CURSOR) -> DataFrame:
    """One row per table: ``table_name``, ``high_water_mark`` and ``row_count``.

    An empty table gives a NULL mark and a count of 0.
    """
    return _union(
        [
            df.agg(
                F.max(cursor).cast(T.TimestampNTZType()).alias("high_water_mark"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(F.lit(name).alias("table_name"), "high_water_mark", "row_count")
            for name, df in tables.items()
        ]
    )


def pending_rows(tables: Mapping[str, DataFrame], mark: dt.datetime | None, cursor: str = CURSOR) -> DataFrame:
    """One row per table: rows changed strictly after ``mark`` and whether there are any.

    Rows equal to the mark are not pending; a NULL mark counts every row.
    """
    frames = []
    for name, df in tables.items():
        if mark is not None and MONTH_KEY in df.columns:
            # Whole month partitions before the mark's month hold nothing newer.
            df = df.where(F.col(MONTH_KEY) >= F.lit(month_text(mark)))
        if mark is not None:
            # A filter reaches the scan, which then skips row groups without newer rows.
            df = df.where(F.col(cursor) > ntz_literal(mark))
        frames.append(
            df.agg(F.count(F.lit(1)).alias("pending_rows")).select(
                F.lit(name).alias("table_name"),
                "pending_rows",
                (F.col("pending_rows") > 0).alias("has_pending"),
            )
        )
    return _union(frames)


def read_mark(df: DataFrame, cursor: str = CURSOR, newest_month: str | None = None) -> dt.datetime | None:
    """The mark as a Python value, for use as a literal in the next filter.

    On a month-partitioned table only the newest month partition is scanned, since
    the greatest timestamp must lie in the greatest month.  Callers that know the
    table's folder pass ``newest_month`` from a listing of its month folders
    (``stratum.sources.lake.newest_partition``); otherwise it is taken from the
    frame's file list.
    """
    if MONTH_KEY in df.columns:
        newest = newest_month or latest_month(df)
        if newest is None:
            return None
        df = df.where(F.col(MONTH_KEY) == F.lit(newest))
    return df.agg(F.max(cursor)).first()[0]


def latest_month(df: DataFrame) -> str | None:
    """Greatest ``month_key`` of a month-partitioned table, from its file listing."""
    months = [
        unquote(part.split("=", 1)[1])
        for path in df.inputFiles()
        for part in path.split("/")
        if part.startswith(f"{MONTH_KEY}=")
    ]
    if months:
        return max(months)
    # Not laid out by month on disk: fall back to reading the column.
    return df.agg(F.max(MONTH_KEY)).first()[0]
