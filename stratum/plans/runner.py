"""Runs the four layers in order, several tables at a time, and reports each table.

A layer starts only after the previous layer has finished for every table.  Within
a layer, tables run as concurrent Spark jobs on the same session (threads submit
them; Spark schedules their tasks across the cluster).  A table that fails is
reported with status ``failed`` and does not stop the others; after all layers
have run, ``LoadFailed`` is raised if any table failed, carrying the full report.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stratum.catalog import TABLE_NAMES
from stratum.operators.marts import MARTS, mart
from stratum.plans import layers
from stratum.plans.layers import REPORT_SCHEMA, Lake, LoadReport
from stratum.plans.refresh import Outdated, current_facts, find_outdated, refresh_mart
from stratum.session import scratch_dir
from stratum.sources.lake import remove_own_folder

log = logging.getLogger(__name__)

MART_NAMES: tuple[str, ...] = tuple(m.name for m in MARTS)
GOOD_STATUSES = ("ok", "no_new_rows")
DEFAULT_CONCURRENCY = 8


class LoadFailed(RuntimeError):
    def __init__(self, reports: Sequence[LoadReport]):
        self.reports = list(reports)
        bad = [f"{r.layer}.{r.table_name}: {r.status} {r.error or ''}".strip() for r in reports if r.status not in GOOD_STATUSES]
        super().__init__("load failed for " + "; ".join(bad))


def run_tables(
    layer: str, names: Sequence[str], load: Callable[[str], LoadReport], concurrency: int = DEFAULT_CONCURRENCY
) -> list[LoadReport]:
    """Load each table with ``load``, up to ``concurrency`` at a time, in a stable order."""

    def guarded(name: str) -> LoadReport:
        try:
            return load(name)
        except Exception as e:
            log.exception("%s load of %s failed", layer, name)
            return LoadReport(layer, name, 0, None, "failed", f"{type(e).__name__}: {e}")

    with ThreadPoolExecutor(max_workers=max(1, concurrency), thread_name_prefix=f"load-{layer}") as pool:
        return list(pool.map(guarded, names))


def run_layers(
    spark: SparkSession,
    source,
    lake: Lake,
    load_ts: dt.datetime,
    mode: str = "full",
    tables: Sequence[str] = TABLE_NAMES,
    marts: Sequence[str] = MART_NAMES,
    concurrency: int = DEFAULT_CONCURRENCY,
    raise_on_failure: bool = True,
    lookback: dt.timedelta | None = None,
) -> list[LoadReport]:
    """Landing, bronze, silver and gold loads in that order.

    ``full`` replaces every table; ``incremental`` appends rows newer than each
    table's mark, gold included; ``refresh`` loads the first three layers
    incrementally and then recomputes the gold months that new or updated facts,
    or newly loaded dimension rows, change.  With ``lookback``, the last two also carry
    late rows, up to that much older than a table's mark, through the first three layers.
    """
    if mode == "full":
        steps = [
            ("landing", tables, lambda t: layers.extract_full(source, lake, t, load_ts)),
            ("bronze", tables, lambda t: layers.bronze_full(spark, lake, t, load_ts)),
            ("silver", tables, lambda t: layers.silver_full(spark, lake, t, load_ts)),
            ("gold", marts, None),
        ]
    elif mode == "incremental":
        steps = [
            ("landing", tables, lambda t: layers.extract_incremental(spark, source, lake, t, load_ts, lookback)),
            ("bronze", tables, lambda t: layers.bronze_incremental(spark, lake, t, load_ts, lookback)),
            ("silver", tables, lambda t: layers.silver_incremental(spark, lake, t, load_ts, lookback)),
            ("gold", marts, lambda m: layers.gold_incremental(spark, lake, m, load_ts)),
        ]
    elif mode == "refresh":
        steps = [
            ("landing", tables, lambda t: layers.extract_incremental(spark, source, lake, t, load_ts, lookback)),
            ("bronze", tables, lambda t: layers.bronze_incremental(spark, lake, t, load_ts, lookback)),
            ("silver", tables, lambda t: layers.silver_incremental(spark, lake, t, load_ts, lookback)),
            ("gold", marts, None),
        ]
    else:
        raise ValueError(f"unknown mode: {mode}")
    reports: list[LoadReport] = []
    for layer, names, load in steps:
        if load is None:
            build = run_gold_refresh if mode == "refresh" else run_gold_full
            reports.extend(build(spark, lake, names, load_ts, concurrency))
        else:
            reports.extend(run_tables(layer, names, load, concurrency))
    for r in reports:
        log.info("%s %s: %s rows, mark %s, %s", r.layer, r.table_name, r.rows_written, r.high_water_mark, r.status)
    if raise_on_failure:
        raise_if_failed(reports)
    return reports


def run_gold_full(
    spark: SparkSession, lake: Lake, marts: Sequence[str], load_ts: dt.datetime, concurrency: int = DEFAULT_CONCURRENCY
) -> list[LoadReport]:
    """Full gold layer: current silver tables prepared once, then every mart from them.

    The prepared tables live in a scratch folder under the checkpoint root, removed
    when the marts are written.  If they cannot be prepared, every mart is reported as failed.
    """
    folder = scratch_dir(spark, "current-silver")
    try:
        try:
            shared = layers.current_silver(spark, lake, [mart(m) for m in marts], folder, concurrency)
        except Exception as e:
            log.exception("could not prepare current silver tables")
            return [LoadReport("gold", m, 0, None, "failed", f"{type(e).__name__}: {e}") for m in marts]
        return run_tables("gold", marts, lambda m: layers.gold_full(spark, lake, m, load_ts, shared), concurrency)
    finally:
        remove_own_folder(spark, folder)


def run_gold_refresh(
    spark: SparkSession, lake: Lake, marts: Sequence[str], load_ts: dt.datetime, concurrency: int = DEFAULT_CONCURRENCY
) -> list[LoadReport]:
    """Refreshed gold layer: outdated months of every mart, from current facts that are prepared once.

    Facts that several marts read are written to a scratch folder under the checkpoint root, removed
    when the marts are written.  A mart whose outdated months cannot be found is reported as failed.
    """
    outdated: dict[str, Outdated | None] = {}

    def find(name: str) -> LoadReport:
        outdated[name] = find_outdated(spark, lake, name)
        return LoadReport("gold", name, 0, None, "ok")

    reports = {r.table_name: r for r in run_tables("gold", marts, find, concurrency)}
    found = [m for m in marts if m in outdated]
    folder = scratch_dir(spark, "current-facts")
    try:
        shared = {}
        for fact in {mart(m).fact for m in found}:
            months = [outdated[m].months for m in found if mart(m).fact == fact and outdated[m] and outdated[m].months]
            if len(months) > 1:
                shared[fact] = current_facts(spark, lake, fact, frozenset().union(*months), folder)
        refreshed = run_tables(
            "gold", found, lambda m: refresh_mart(spark, lake, m, load_ts, outdated[m], shared.get(mart(m).fact)), concurrency
        )
    except Exception as e:
        log.exception("could not prepare current facts")
        refreshed = [LoadReport("gold", m, 0, None, "failed", f"{type(e).__name__}: {e}") for m in found]
    finally:
        remove_own_folder(spark, folder)
    reports.update((r.table_name, r) for r in refreshed)
    return [reports[m] for m in marts]


def run_layer(
    layer: str, names: Sequence[str], load: Callable[[str], LoadReport], concurrency: int = DEFAULT_CONCURRENCY
) -> list[LoadReport]:
    """One layer for the given tables; raises ``LoadFailed`` after reporting all of them."""
    reports = run_tables(layer, names, load, concurrency)
    raise_if_failed(reports)
    return reports


def onboard_tables(
    spark: SparkSession, source, lake: Lake, tables: Sequence[str], load_ts: dt.datetime, concurrency: int = DEFAULT_CONCURRENCY
) -> list[LoadReport]:
    """Extend a lake in use by further source tables, and rebuild the marts that read them.

    ``tables`` are all tables of the source.  Those without stored data are loaded whole, the others from their
    marks on.  Marts that the newly stored tables refine are then replaced; the rest stay as they are.
    """
    new = {t for t in tables if lake.read(spark, "silver", t) is None}
    reports = []
    for layer, load in (
        ("landing", lambda t: layers.extract_incremental(spark, source, lake, t, load_ts)),
        ("bronze", lambda t: layers.bronze_incremental(spark, lake, t, load_ts)),
        ("silver", lambda t: layers.silver_incremental(spark, lake, t, load_ts)),
    ):
        reports += run_tables(layer, tables, load, concurrency)
    refined = [m.name for m in MARTS if new & {*m.reads, *m.optional}]
    reports += run_gold_full(spark, lake, refined, load_ts, concurrency)
    raise_if_failed(reports)
    return reports


def raise_if_failed(reports: Sequence[LoadReport]) -> None:
    if any(r.status not in GOOD_STATUSES for r in reports):
        raise LoadFailed(reports)


def report_frame(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """The reports as a small DataFrame (one row per table and layer)."""
    return spark.createDataFrame([r.row() for r in reports], REPORT_SCHEMA)
