"""Current version of each key in an accumulated extract.

Growing tables hold every version a source row ever had, plus exact repeats.  The
current state keeps, per key, the row with the greatest change timestamp.  The
window is ``row_number() = 1``, which Spark plans with a partial group limit before
the shuffle: every map task keeps only its own newest row per key, so a key with a
huge number of versions or repeats cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.catalog import CURSOR, spec

_RANK = "__version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str = CURSOR) -> DataFrame:
    """One row per key: the one with the greatest ``order_by``; exact repeats collapse."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current(df: DataFrame, table: str) -> DataFrame:
    """Current state of a source table.

    Fixed reference tables are reduced too: they rarely change, but when a row does,
    an incremental load appends its new version beside the old one.  They are small,
    so the reduction is one small shuffle.
    """
    s = spec(table)
    return latest_per_key(df, s.keys, s.cursor)
