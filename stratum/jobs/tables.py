"""Jobs over whole source tables: current versions, marks, pending rows, audits and
join drop-outs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratum.catalog import TABLE_NAMES
from stratum.functions.json import json_total
from stratum.jobs.loads import FURTHER_EXTRACTS
from stratum.operators.audit import cast_overflows
from stratum.operators.dropouts import join_dropouts
from stratum.operators.latest import latest_per_key
from stratum.operators.marks import high_water_marks, pending_rows
from stratum.operators.profile import profile_columns
from stratum.sources.source import read_source, read_sources, silver_from_source

# Mark used by the pending-rows report unless another is given.
DEFAULT_MARK = dt.datetime(2022, 1, 1)


def latest_version_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each order in the accumulated header extract."""
    return latest_per_key(read_source(spark, source_dir, "sales_salesorderheader"), ["salesorderid"])


def high_water_mark_per_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest change timestamp and row count of each of the twelve tables."""
    return high_water_marks(read_sources(spark, source_dir, TABLE_NAMES))


def pending_rows_since_mark(
    spark: SparkSession, source_dir: str, mark: dt.datetime | None = DEFAULT_MARK
) -> DataFrame:
    """Rows changed strictly after ``mark`` per table, and whether a load would write."""
    return pending_rows(read_sources(spark, source_dir, TABLE_NAMES), mark)


def silver_cast_overflow_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-header money values that overflow decimal(10,2) and become NULL in silver."""
    return cast_overflows(read_source(spark, source_dir, "sales_salesorderheader"))


def json_amount_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event, the sum of the amounts in its JSON ``props`` object."""
    events = read_source(spark, source_dir, "events")
    return events.select("event_id", json_total("props").alias("total"))


def join_dropout_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts dropped by each mart's inner joins, by reason."""
    return join_dropouts(silver_from_source(spark, source_dir, TABLE_NAMES))


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, different values and blank texts of every column of the sixteen extracts."""
    return profile_columns(read_sources(spark, source_dir, (*TABLE_NAMES, *FURTHER_EXTRACTS)))
