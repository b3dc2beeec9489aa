"""Placing rows on shards through a lookup table that changes little when shards do.

Every shard has an order of preference over the slots of a table of prime size.  The shards
take turns in claiming their next free slot until the table is full, so each gets an equal
part of it, and adding or removing a shard moves few other slots.  A row's key hashes to a
slot, and the table, of a fixed size, is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, so that every step visits all slots.
SLOTS = 65_537


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that holds each slot; ``slots`` is a prime above their number."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and no more than there are slots")
    at, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    owner, left = [-1] * slots, slots
    while left:
        for k in range(len(shards)):
            if not left:
                break
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            owner[at[k]] = k
            left -= 1
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)``, one row for each slot."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place_rows(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; columns of these names are replaced.

    Rows with equal keys share a shard, null keys included.  Keys should be fine enough that
    none holds a large part of the rows.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    placed = rows.withColumn("__slot", slot).drop(*(c for c in ("slot", "shard") if c in rows.columns))
    return placed.withColumnRenamed("__slot", "slot").join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot")
