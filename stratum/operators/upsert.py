"""Upsert (merge) of a source frame into a target frame on key columns.

Matched rows take the source's values in the update columns (a NULL source value
overwrites: presence is tracked with flags, not ``coalesce``); unmatched source rows
are inserted; unmatched target rows stay; nothing is deleted.  NULL keys never
match, so such source rows are inserted.  A source holding a key twice is rejected
before anything is written.

The target is read once for its rows and once for its keys.  When the source is small (the usual case:
a batch of changes against a large table), Spark's size check broadcasts it into both joins, so the
target is never shuffled; new keys are those of the source without the few that matched.

``upsert_table`` merges into a stored lake table and rewrites only the months that hold a matched key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.catalog import MONTH_KEY
from stratum.operators.latest import latest_per_key
from stratum.sources.lake import in_months, read_table, replace_months


class DuplicateSourceKeys(ValueError):
    pass


def _not_null(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def check_unique_keys(source: DataFrame, on: Sequence[str]) -> None:
    dup = (
        source.where(_not_null(on))
        .groupBy(*on)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateSourceKeys(f"source holds key {tuple(dup[0])[:-1]} {dup[0]['_n']} times")


def upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Sequence[str] | None = None,
    insert: bool = True,
    only_if_newer: str | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``on``; returns the merged rows.

    ``update`` lists the columns a match overwrites (default: every non-key column).
    With ``only_if_newer``, a match updates only when the source's value of that
    column is greater than the target's, so late rows never overwrite newer ones.
    """
    on = list(on)
    cols = target.columns
    update = [c for c in (update if update is not None else cols) if c not in on]
    if check_keys:
        check_unique_keys(source, on)
    src = source.select(*cols)
    keyed_src = src.where(_not_null(on))

    t = target.alias("t")
    s = keyed_src.withColumn("_in_source", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in on])
    wins = F.col("s._in_source").isNotNull()
    if only_if_newer is not None:
        wins = wins & (F.col(f"s.{only_if_newer}") > F.col(f"t.{only_if_newer}"))
    merged = t.join(s, cond, "left").select(
        *[(F.when(wins, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in update else F.col(f"t.{c}")).alias(c) for c in cols]
    )
    if not insert:
        return merged
    matched = target.select(*on).join(keyed_src.select(*on), on, "left_semi").distinct()
    new_keys = keyed_src.join(matched, on, "left_anti").select(*cols)
    return merged.unionByName(new_keys).unionByName(src.where(~_not_null(on)))


def upsert_table(
    spark: SparkSession, path: str, source: DataFrame, on: Sequence[str], update: Sequence[str] | None = None, insert: bool = True, only_if_newer: str | None = None
) -> list[str | None]:
    """Merge ``source`` into the lake table at ``path``; returns the months that were rewritten.

    As ``upsert``, but months without a matched key keep their files, and rows that enter such a month are
    added to it.  The merge becomes visible in one step or, if it fails, not at all.
    """
    check_unique_keys(source, on)
    target = read_table(spark, path)
    keys = source.where(_not_null(on)).select(*on)
    months = [r[0] for r in target.join(keys, list(on), "left_semi").select(MONTH_KEY).distinct().collect()]
    merged = upsert(target.where(in_months(months)), source, on, update, insert, only_if_newer, check_keys=False)
    replace_months(merged, path, months)
    return months


def upsert_latest(target: DataFrame, batch: DataFrame, on: Sequence[str], order_by: str) -> DataFrame:
    """Merge a batch of row versions, keeping per key the version greatest in ``order_by``.

    Repeats inside the batch collapse first, so the batch has one row per key; a row
    older than the stored one changes nothing.  Applying the same batch twice gives
    the same result as applying it once.
    """
    newest = latest_per_key(batch, list(on), order_by)
    return upsert(target, newest, on, only_if_newer=order_by, check_keys=False)
