"""Column-level building blocks shared by the cleansing rules, marts and loads.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  None depends on the session's ANSI mode or time zone: timestamps
without zone are compared and formatted as wall-clock values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.catalog import CURSOR, LAST_UPDATE, MONTH_KEY

# Stand-in for an open end date: a NULL end becomes this timestamp.
OPEN_END = dt.datetime(2099, 12, 12)


def ntz_literal(value: dt.datetime | str | None) -> Column:
    """A ``TIMESTAMP_NTZ`` literal with exactly the given wall-clock value.

    Going through text avoids the local-time-zone conversion that a Python
    ``datetime`` literal would get.
    """
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def timestamp_literal(value: dt.datetime) -> Column:
    """A session ``TIMESTAMP`` literal for load stamps such as ``last_update``."""
    return F.lit(value).cast(T.TimestampType())


def month_of(column: str | Column) -> Column:
    """``yyyy-MM`` text of a timestamp, computed from its date part."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_format(c.cast(T.DateType()), "yyyy-MM")


def month_text(value: dt.datetime) -> str:
    return f"{value.year:04d}-{value.month:02d}"


def with_month_key(df: DataFrame, column: str = CURSOR, name: str = MONTH_KEY) -> DataFrame:
    """Add or replace the month partition key of ``column``."""
    return df.withColumn(name, month_of(column))


def stamp_last_update(df: DataFrame, load_ts: dt.datetime, name: str = LAST_UPDATE) -> DataFrame:
    """Add or replace the load stamp; ``load_ts`` is a parameter so loads can be replayed."""
    return df.withColumn(name, timestamp_literal(load_ts))


def _typed_literal(df: DataFrame, column: str, value) -> Column:
    return F.lit(value).cast(df.schema[column].dataType)


def fill_sentinel(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a sentinel per column, keeping each column's type."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), _typed_literal(df, c, v)) for c, v in defaults.items()}
    )


def close_open_end(df: DataFrame, column: str, at: dt.datetime = OPEN_END) -> DataFrame:
    """Replace a NULL end date with ``at``; the column keeps its timestamp type."""
    target = df.schema[column].dataType
    if isinstance(target, T.TimestampNTZType):
        end = ntz_literal(at)
    else:
        end = F.lit(at.isoformat(sep=" ")).cast(target)
    return df.withColumn(column, F.coalesce(F.col(column), end))


def to_decimal(df: DataFrame, targets: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Cast columns to fixed decimals, rounding half up; values that do not fit become NULL.

    ``try_cast`` gives NULL on overflow whatever the session's ANSI setting is.
    """
    return df.withColumns(
        {c: F.col(c).try_cast(T.DecimalType(p, s)) for c, (p, s) in targets.items()}
    )


def keep(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep and order the listed columns."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def utc_wall_clock(df: DataFrame, column: str = CURSOR) -> DataFrame:
    """Turn a timestamp with a time zone into its wall-clock value in UTC; others stay as they are."""
    if not isinstance(df.schema[column].dataType, T.TimestampType):
        return df
    return df.withColumn(column, F.timestamp_add("MICROSECOND", F.unix_micros(column), ntz_literal("1970-01-01 00:00:00")))


def newer_than(
    df: DataFrame,
    mark: dt.datetime | None,
    column: str = CURSOR,
    month_column: str | None = None,
) -> DataFrame:
    """Rows strictly after the high-water mark; no mark keeps every row.

    For a column with a time zone, the mark is a wall-clock value in UTC.
    When the table is partitioned by month, a second predicate on the month key
    lets Spark prune whole partitions older than the mark's month.
    """
    if mark is None:
        return df
    zoned = isinstance(df.schema[column].dataType, T.TimestampType)
    out = df.where(F.col(column) > (F.lit(mark.replace(tzinfo=dt.UTC)) if zoned else ntz_literal(mark)))
    if month_column is not None and month_column in df.columns:
        out = out.where(F.col(month_column) >= F.lit(month_text(mark)))
    return out


def full_upper(column: str | Column) -> Column:
    """Upper case with Unicode full case mapping (``ß`` becomes ``SS``), no trimming."""
    return F.upper(F.col(column) if isinstance(column, str) else column)


def longer_than(start: str, end: str, days: float) -> Column:
    """``end - start`` strictly longer than ``days``; exactly ``days`` is false."""
    return (F.col(end) - F.col(start)) > F.lit(dt.timedelta(days=days))
