"""Layer loads: source → landing → bronze → silver → gold, full or incremental.

One function per (layer, mode) loads one table and returns a ``LoadReport``.
The lake is a root folder with one sub-folder per layer; tables are named
``<table>`` in landing, ``bronze_<table>``, ``silver_<table>`` and ``gold_<mart>``.

Full loads replace a table.  Incremental loads read the target's high-water mark
(the greatest ``modifieddate`` it holds; no table or no rows means no mark and
everything loads), keep source rows strictly newer than it, and append them.  When
nothing is newer, nothing is written and the status is ``no_new_rows``.  Counts and
marks in reports are observed on the rows actually written.

Every write is stamped with ``last_update`` (the load time, a parameter) and
partitioned by ``month_key``, in both modes and in every layer.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratum.catalog import CURSOR, LAST_UPDATE, MONTH_KEY, spec
from stratum.functions.columns import newer_than, stamp_last_update, utc_wall_clock, with_month_key
from stratum.operators.cleansing import cleanse, rule_for
from stratum.operators.latest import current, latest_per_key
from stratum.operators.marks import read_mark
from stratum.operators.marts import HEADER, HEADER_COLUMNS, CurrentTables, build_mart, mart
from stratum.sources.lake import SchemaConflict, append_table, metrics_of, newest_partition, observed, overwrite_table, read_table

LAYERS = ("landing", "bronze", "silver", "gold")

REPORT_SCHEMA = "layer string, table_name string, rows_written bigint, high_water_mark timestamp_ntz, status string"


@dataclass(frozen=True)
class LoadReport:
    layer: str
    table_name: str
    rows_written: int
    high_water_mark: dt.datetime | None
    status: str
    error: str | None = None

    def row(self) -> tuple:
        return (self.layer, self.table_name, self.rows_written, self.high_water_mark, self.status)


@dataclass(frozen=True)
class Lake:
    """Folder layout of the four layers under one root URI."""

    root: str

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer: {layer}")
        if layer == "landing" or name.startswith(f"{layer}_"):
            return f"{self.root.rstrip('/')}/{layer}/{name}"
        return f"{self.root.rstrip('/')}/{layer}/{layer}_{name}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame | None:
        return read_table(spark, self.path(layer, name))

    def require(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        df = self.read(spark, layer, name)
        if df is None:
            raise FileNotFoundError(f"no {layer} table for {name} at {self.path(layer, name)}")
        return df


def _write(df: DataFrame, path: str, mode: str, check: bool = True, rebalance: bool = True) -> tuple[int, dt.datetime | None]:
    """Write and observe; rows read from a table that is split by month need no ``rebalance``."""
    df, obs = observed(df)
    if mode == "append":
        append_table(df, path, rebalance=rebalance)
    else:
        overwrite_table(df, path, check=check, rebalance=rebalance)
    metrics = metrics_of(obs)
    return int(metrics.get("rows", 0)), metrics.get("mark")


def _restamp(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Replace the load stamp and keep the month key last, where partitioning puts it."""
    out = stamp_last_update(df.drop(LAST_UPDATE), load_ts)
    if MONTH_KEY not in out.columns:
        out = with_month_key(out)
    cols = [c for c in out.columns if c != MONTH_KEY] + [MONTH_KEY]
    return out.select(*cols)


# Full loads ----------------------------------------------------------------------


def extract_full(source, lake: Lake, table: str, load_ts: dt.datetime) -> LoadReport:
    """Source → landing: every source row, stamped and month-keyed, replacing the table."""
    df = _restamp(with_month_key(utc_wall_clock(source.read(table), spec(table).cursor)), load_ts)
    rows, mark = _write(df, lake.path("landing", table), "overwrite", check=False)
    return LoadReport("landing", table, rows, mark, "ok")


def bronze_full(spark: SparkSession, lake: Lake, table: str, load_ts: dt.datetime) -> LoadReport:
    """Landing → bronze: restamped copy; an existing bronze table of another schema is kept."""
    df = _restamp(lake.require(spark, "landing", table), load_ts)
    try:
        rows, mark = _write(df, lake.path("bronze", table), "overwrite", check=True, rebalance=False)
    except SchemaConflict as e:
        return LoadReport("bronze", table, 0, None, "schema_conflict", str(e))
    return LoadReport("bronze", table, rows, mark, "ok")


def silver_full(spark: SparkSession, lake: Lake, table: str, load_ts: dt.datetime) -> LoadReport:
    """Bronze → silver: the table's cleansing rule over every bronze row, replacing silver."""
    rule_for(table)
    df = _restamp(cleanse(lake.require(spark, "bronze", table), table), load_ts)
    rows, mark = _write(df, lake.path("silver", table), "overwrite", check=False, rebalance=False)
    return LoadReport("silver", table, rows, mark, "ok")


def silver_tables(spark: SparkSession, lake: Lake, names) -> dict[str, DataFrame]:
    return {n: lake.require(spark, "silver", n) for n in names}


def mart_tables(spark: SparkSession, lake: Lake, m) -> dict[str, DataFrame]:
    """The silver tables a mart reads, plus those of its optional tables that exist."""
    tables = silver_tables(spark, lake, m.reads)
    for n in m.optional:
        df = lake.read(spark, "silver", n)
        if df is not None:
            tables[n] = df
    return tables


def gold_full(
    spark: SparkSession, lake: Lake, name: str, load_ts: dt.datetime, tables: CurrentTables | None = None
) -> LoadReport:
    """Silver → gold: build the mart, replacing the gold table's data and schema.

    ``tables`` are current silver tables shared by several marts (``current_silver``);
    without them the mart reads silver and reduces it to current versions itself.
    """
    m = mart(name)
    inputs = tables if tables is not None else mart_tables(spark, lake, m)
    df = _restamp(m.build(inputs), load_ts)
    rows, mark = _write(df, lake.path("gold", name), "overwrite", check=False)
    return LoadReport("gold", name, rows, mark, "ok")


def current_silver(spark: SparkSession, lake: Lake, marts, folder: str, concurrency: int = 8) -> CurrentTables:
    """Every silver table the marts read, growing ones reduced to current versions (``current_tables``)."""
    names = dict.fromkeys(n for m in marts for n in (*m.reads, *m.optional))
    # A table that is missing fails the marts that read it, not the others.
    stored = {n: df for n in names if (df := lake.read(spark, "silver", n)) is not None}
    return current_tables(stored, marts, folder, concurrency)


def current_tables(tables: Mapping[str, DataFrame], marts, folder: str, concurrency: int = 8) -> CurrentTables:
    """The cleansed tables that the marts read, growing ones reduced to current versions.

    A growing table read by many marts (the order headers feed six) is reduced
    once (one shuffle on its key) and written as Parquet under ``folder``, the headers with
    the columns that marts read; each mart then scans only those it needs.  Writing, rather than
    caching, keeps the result when executors are lost.  A growing table read by one or two
    marts stays a lazy reduction: writing it would cost more than a second shuffle of the few
    columns that a mart needs.  So do the small fixed reference tables.
    """
    readers = Counter(n for m in marts for n in (*m.reads, *m.optional) if n in tables)
    out = CurrentTables()
    shared = []
    for n, count in readers.items():
        if not spec(n).growing or count <= 2:
            out[n] = current(tables[n], n)
        else:
            shared.append(n)

    def write(n: str) -> tuple[str, DataFrame]:
        return n, write_current(tables[n], n, folder)

    with ThreadPoolExecutor(max_workers=max(1, concurrency), thread_name_prefix="current-silver") as pool:
        out.update(pool.map(write, shared))
    return out


def write_current(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Current versions of a silver table, written under ``folder`` for several readers."""
    path = f"{folder.rstrip('/')}/{table}"
    needed = df.select(*HEADER_COLUMNS) if table == HEADER else df
    overwrite_table(current(needed, table), path, partition_by=(), check=False)
    return read_table(df.sparkSession, path)


# Incremental loads ---------------------------------------------------------------


def _mark_of(spark: SparkSession, lake: Lake, layer: str, name: str) -> dt.datetime | None:
    """The greatest change time that the table holds; None without a table or rows."""
    target = lake.read(spark, layer, name)
    if target is None:
        return None
    return read_mark(target, newest_month=newest_partition(spark, lake.path(layer, name)))


def _not_stored(
    spark: SparkSession, lake: Lake, layer: str, table: str, rows: DataFrame, mark: dt.datetime | None, lookback: dt.timedelta | None
) -> DataFrame:
    """The rows that an incremental load adds to a layer's table.

    These are the rows changed after its mark.  With ``lookback``, rows changed after
    ``mark - lookback`` are read again and those not yet stored are added too; a row is
    stored when the table holds one with the same key and change timestamp (one stored
    copy covers its repeats).  This picks up late rows that the mark had already passed.
    """
    s = spec(table)
    if lookback is None or mark is None:
        return utc_wall_clock(newer_than(rows, mark, s.cursor, MONTH_KEY), s.cursor)
    since, version = mark - lookback, [*s.keys, s.cursor]
    stored = newer_than(lake.require(spark, layer, table), since, s.cursor, MONTH_KEY)
    return utc_wall_clock(newer_than(rows, since, s.cursor, MONTH_KEY), s.cursor).join(stored.select(*version).distinct(), version, "left_anti")


def _append_new(layer: str, name: str, new: DataFrame, path: str, mark) -> LoadReport:
    if new.isEmpty():
        return LoadReport(layer, name, 0, mark, "no_new_rows")
    rows, _ = _write(new, path, "append", rebalance=layer == "landing")
    return LoadReport(layer, name, rows, mark, "ok" if rows else "no_new_rows")


def extract_incremental(
    spark: SparkSession,
    source,
    lake: Lake,
    table: str,
    load_ts: dt.datetime,
    lookback: dt.timedelta | None = None,
) -> LoadReport:
    """Source → landing: append source rows changed strictly after landing's mark."""
    mark = _mark_of(spark, lake, "landing", table)
    new = _not_stored(spark, lake, "landing", table, source.read(table), mark, lookback)
    return _append_new("landing", table, _restamp(with_month_key(new), load_ts), lake.path("landing", table), mark)


def bronze_incremental(
    spark: SparkSession, lake: Lake, table: str, load_ts: dt.datetime, lookback: dt.timedelta | None = None
) -> LoadReport:
    """Landing → bronze: append landing rows newer than bronze's own mark."""
    mark = _mark_of(spark, lake, "bronze", table)
    new = _not_stored(spark, lake, "bronze", table, lake.require(spark, "landing", table), mark, lookback)
    return _append_new("bronze", table, _restamp(new, load_ts), lake.path("bronze", table), mark)


def silver_incremental(
    spark: SparkSession, lake: Lake, table: str, load_ts: dt.datetime, lookback: dt.timedelta | None = None
) -> LoadReport:
    """Bronze → silver: cleanse bronze rows newer than silver's mark and append them."""
    rule_for(table)
    mark = _mark_of(spark, lake, "silver", table)
    new = _not_stored(spark, lake, "silver", table, lake.require(spark, "bronze", table), mark, lookback)
    return _append_new("silver", table, _restamp(cleanse(new, table), load_ts), lake.path("silver", table), mark)


def gold_incremental(spark: SparkSession, lake: Lake, name: str, load_ts: dt.datetime) -> LoadReport:
    """Silver → gold: append groups built from facts newer than the mart's mark.

    Dimensions are read whole; existing groups are never revised (see
    ``stratum.plans.refresh`` for the refresh that revises them).
    """
    m = mart(name)
    mark = _mark_of(spark, lake, "gold", name)
    tables = mart_tables(spark, lake, m)
    if newer_than(tables[m.fact], mark, CURSOR, MONTH_KEY).isEmpty():
        return LoadReport("gold", name, 0, mark, "no_new_rows")
    new = _restamp(build_mart(name, tables, facts_after=mark), load_ts)
    rows, _ = _write(new, lake.path("gold", name), "append")
    return LoadReport("gold", name, rows, mark, "ok" if rows else "no_new_rows")


def read_silver_current(spark: SparkSession, lake: Lake, table: str, keys=None) -> DataFrame:
    """Silver as readers should see it: with keys, only the newest version of each key."""
    df = lake.require(spark, "silver", table)
    return df if not keys else latest_per_key(df, list(keys))
