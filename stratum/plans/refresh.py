"""Refresh of a gold mart when facts are updated, not only inserted.

Appending groups (``gold_incremental``) is right only for insert-only facts.  When
an order is updated, its new version may land in another group (a new timestamp,
another territory) and its old group must lose it.  This refresh recomputes every
group an updated or new fact enters or leaves, by month:

1. New fact versions are those loaded into silver after the gold table was last
   written: their ``last_update`` is later than gold's.  Load stamps, not the
   gold table's greatest fact timestamp, decide what is new: facts that drop out of
   the mart's joins never reach gold, so a timestamp mark would find them new on
   every run, and late rows loaded through a lookback would never be found.
2. Affected months are their months plus the months of the versions they replace
   (the newest version of the same key among the rows loaded before).
3. The current version of every fact whose current timestamp falls in an affected
   month is found by reading only month partitions from the earliest affected month
   on (a fact's newest version can only be later than any of its versions).
4. The mart is built from those facts and the full dimensions, and one write puts it in
   the place of the affected months of the gold table, also of those without groups now.

Dimension rows change groups too: a customer that arrives after its orders, a
person whose name changed, a product added late.  Every dimension row loaded into
silver after the gold table was last written (its ``last_update`` is later than
gold's) is followed back along the mart's join paths to the fact values that reach
it, and the months of those facts are refreshed as well.  Following a path is a
semi join per step on a small set of changed keys.

Six marts are built from the order headers.  When several of them are refreshed together,
the months of each are found first, and the current facts of all these months are then
written once for all marts (``current_facts``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.catalog import CURSOR, LAST_UPDATE, MONTH_KEY, spec
from stratum.functions.columns import month_of
from stratum.operators.latest import current, latest_per_key
from stratum.operators.marks import read_mark
from stratum.operators.marts import CurrentTables, mart
from stratum.plans.layers import Lake, LoadReport, _restamp, gold_full, mart_tables, write_current
from stratum.sources.lake import metrics_of, newest_partition, observed, replace_months, stored_months


def affected_months(facts: DataFrame, keys: list[str], built_at_micros: int | None) -> list[str]:
    """Months of fact versions loaded after the stamp, and of the versions they replace."""
    if built_at_micros is None:
        return sorted(r.m for r in facts.select(month_of(CURSOR).alias("m")).distinct().collect() if r.m is not None)
    loaded_after = F.col(LAST_UPDATE) > F.timestamp_micros(F.lit(built_at_micros))
    new = facts.where(loaded_after)
    new_months = new.select(month_of(CURSOR).alias("m"))
    changed = new.select(*keys).distinct()
    old = facts.where(~loaded_after).join(changed, keys, "left_semi")
    replaced = latest_per_key(old.select(*keys, CURSOR), keys).select(month_of(CURSOR).alias("m"))
    months = new_months.unionByName(replaced)
    return sorted(r.m for r in months.distinct().collect() if r.m is not None)


def _changed_keys(tables, link, after_micros: int) -> tuple[str, DataFrame] | None:
    """Fact column and its values that reach a dimension row loaded after the stamp."""
    col, table, key = link[-1]
    if tables.get(table) is None:
        return None
    after = F.timestamp_micros(F.lit(after_micros))
    keys = tables[table].where(F.col(LAST_UPDATE) > after).select(F.col(key).alias("_k")).distinct()
    for i in range(len(link) - 2, -1, -1):
        _, prev_table, prev_key = link[i]
        via = link[i + 1][0]
        keys = (
            tables[prev_table]
            .join(keys, F.col(via) == F.col("_k"), "left_semi")
            .select(F.col(prev_key).alias("_k"))
            .distinct()
        )
    return link[0][0], keys


def dimension_months(tables, links, fact: str, after_micros: int | None, known: Iterable[str] = ()) -> list[str]:
    """Months, other than the ``known`` ones, of fact versions that reach a dimension row loaded after the stamp."""
    if after_micros is None:
        return []
    parts = []
    for link in links:
        found = _changed_keys(tables, link, after_micros)
        if found is None:
            continue
        col, keys = found
        # Distinct (key, month) pairs first: a customer owning a third of all orders
        # becomes one row per month on the map side before the semi join shuffles.
        facts = tables[fact].where(~F.col(MONTH_KEY).isin(list(known))).select(col, MONTH_KEY).distinct()
        parts.append(facts.join(keys.withColumnRenamed("_k", col), col, "left_semi").select(F.col(MONTH_KEY).alias("m")))
    if not parts:
        return []
    months = parts[0]
    for p in parts[1:]:
        months = months.unionByName(p)
    return sorted(r.m for r in months.distinct().collect() if r.m is not None)


def versions_of_facts_in_months(facts: DataFrame, keys: list[str], months: Iterable[str], stored: Iterable[str]) -> DataFrame:
    """Fact versions that tell which facts are current in ``months``, of all the months that are ``stored``.

    A fact that is current there has a version there, and none of its later versions is older than that.
    Facts without one are left out first, unless ``months`` are most of those read: hardly any would be.
    """
    months, earliest = set(months), min(months)
    recent = facts.where(F.col(MONTH_KEY) >= F.lit(earliest))
    if 2 * len(months) > sum(m >= earliest for m in stored):
        return recent
    candidates = recent.where(F.col(MONTH_KEY).isin(sorted(months))).select(*keys).distinct()
    return recent.join(candidates, keys, "left_semi")


def current_facts(
    spark: SparkSession, lake: Lake, fact: str, months: Iterable[str], folder: str | None = None
) -> DataFrame:
    """Current versions of facts, all whose current timestamp lies in ``months`` among them.

    With ``folder`` they are written there, for several marts to read.
    """
    stored = stored_months(spark, lake.path("silver", fact))
    versions = versions_of_facts_in_months(lake.require(spark, "silver", fact), list(spec(fact).keys), months, stored)
    return current(versions, fact) if folder is None else write_current(versions, fact, folder)


@dataclass(frozen=True)
class Outdated:
    """Months of a gold table to be computed again, and the greatest fact timestamp it holds."""

    months: frozenset[str]
    mark: dt.datetime | None


def find_outdated(spark: SparkSession, lake: Lake, name: str) -> Outdated | None:
    """What facts and dimension rows loaded since the mart was written change in it; None without a gold table."""
    m = mart(name)
    gold = lake.read(spark, "gold", name)
    if gold is None:
        return None
    mark = read_mark(gold, newest_month=newest_partition(spark, lake.path("gold", name)))
    built_at = gold.agg(F.unix_micros(F.max(LAST_UPDATE))).first()[0]
    tables = mart_tables(spark, lake, m)
    months = affected_months(tables[m.fact], list(spec(m.fact).keys), built_at)
    return Outdated(frozenset(months) | frozenset(dimension_months(tables, m.links, m.fact, built_at, months)), mark)


def refresh_mart(
    spark: SparkSession,
    lake: Lake,
    name: str,
    load_ts: dt.datetime,
    outdated: Outdated | None = None,
    facts: DataFrame | None = None,
) -> LoadReport:
    """Compute the outdated months of a mart again; ``facts`` are current ones shared by several marts."""
    m = mart(name)
    outdated = outdated or find_outdated(spark, lake, name)
    if outdated is None:
        return gold_full(spark, lake, name, load_ts)
    if not outdated.months:
        return LoadReport("gold", name, 0, outdated.mark, "no_new_rows")
    months = sorted(outdated.months)
    inputs = CurrentTables({n: current(df, n) for n, df in mart_tables(spark, lake, m).items() if n != m.fact})
    facts = current_facts(spark, lake, m.fact, months) if facts is None else facts
    inputs[m.fact] = facts.where(month_of(CURSOR).isin(months))
    refreshed, obs = observed(_restamp(m.build(inputs), load_ts))
    replace_months(refreshed, lake.path("gold", name), months)
    return LoadReport("gold", name, int(metrics_of(obs).get("rows", 0)), outdated.mark, "ok")
