"""Compare two tables row for row, repeats included.

Used to check that two ways of loading a layer (full against incremental, a refreshed
mart against a full build) give the same rows, which they mostly do.  Both sides are tagged,
unioned and dealt into a few buckets by a digest of every column.  Each task sums up the digests
of a bucket, so buckets that hold the same rows on both sides are told without a shuffle of rows.
Only the rows of other buckets are grouped by their digest, with partial aggregation on the map
side, so a row repeated a million times travels as one row per task.  NULLs count as equal, as in
a row comparison they must.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.catalog import CURSOR

_LEFT, _RIGHT = "__left_rows", "__right_rows"
_BUCKET, _DIFFERS = "__bucket", "__differing_bucket"
#: Each task sends one short row a bucket; one differing row makes the rows of its bucket travel.
BUCKETS = 64
_NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def row_digest(df: DataFrame, columns: list[str]) -> list[Column]:
    """What tells rows apart: 128 bits over all flat columns, and nested columns as they are.

    Even among a trillion different rows, the odds that any two share a digest are below one in 10**14.
    """
    nested = [c for c in columns if isinstance(df.schema[c].dataType, _NESTED)]
    # Hashes pass over NULLs, so each value is followed by whether it is one.
    values = [v for c in columns if c not in nested for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(0), *values).alias("__digest_0"), F.xxhash64(F.lit(1), *values).alias("__digest_1"), *nested]


def compare_rows(left: DataFrame, right: DataFrame, left_name: str = "left", right_name: str = "right") -> DataFrame:
    """One row: each side's row count and the rows each side holds more often than the other.

    Columns are matched by name.  Output columns are ``rows_<left_name>``,
    ``rows_<right_name>``, ``only_in_<left_name>`` and ``only_in_<right_name>``.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias(_LEFT), F.lit(0).alias(_RIGHT)).unionByName(
        right.select(*cols, F.lit(0).alias(_LEFT), F.lit(1).alias(_RIGHT))
    )
    digests = tagged.select(*row_digest(tagged, cols), _LEFT, _RIGHT)
    digests = digests.withColumn(_BUCKET, F.pmod("__digest_0", F.lit(BUCKETS)))
    buckets = _compare_buckets(digests)
    open_buckets = buckets.where(F.col(_DIFFERS).isNotNull()).select(F.col(_DIFFERS).alias(_BUCKET))
    same_row = [c for c in digests.columns if c not in (_LEFT, _RIGHT, _BUCKET)]
    per_row = (
        digests.join(F.broadcast(open_buckets), _BUCKET, "left_semi")
        .groupBy(*same_row)
        .agg(F.sum(_LEFT).alias(_LEFT), F.sum(_RIGHT).alias(_RIGHT))
    )
    zero = F.lit(0).cast("bigint")
    only_in = per_row.groupBy(F.pmod("__digest_0", F.lit(BUCKETS)).alias(_DIFFERS)).agg(
        F.sum(F.greatest(F.col(_LEFT) - F.col(_RIGHT), zero)).alias("__only_left"),
        F.sum(F.greatest(F.col(_RIGHT) - F.col(_LEFT), zero)).alias("__only_right"),
    )
    return buckets.join(only_in, _DIFFERS, "left").agg(
        F.coalesce(F.sum(_LEFT), zero).alias(f"rows_{left_name}"),
        F.coalesce(F.sum(_RIGHT), zero).alias(f"rows_{right_name}"),
        F.coalesce(F.sum("__only_left"), zero).alias(f"only_in_{left_name}"),
        F.coalesce(F.sum("__only_right"), zero).alias(f"only_in_{right_name}"),
    )


def _compare_buckets(digests: DataFrame) -> DataFrame:
    """Each bucket's rows on both sides, and its number again where the sides may hold different rows.

    Digests are summed in halves of 32 bits, which leaves room for two billion rows a bucket.
    Nested columns are not part of the digests, so with them every bucket has to be looked into.
    """
    side = F.col(_LEFT) - F.col(_RIGHT)
    halves = [half for d in ("__digest_0", "__digest_1") for half in (F.shiftrightunsigned(d, 32), F.col(d).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = {f"__sum_{i}": F.sum(side * half) for i, half in enumerate(halves)}
    nested = len(digests.columns) > len(("__digest_0", "__digest_1", _LEFT, _RIGHT, _BUCKET))
    found = digests.groupBy(_BUCKET).agg(F.sum(_LEFT).alias(_LEFT), F.sum(_RIGHT).alias(_RIGHT), *(v.alias(k) for k, v in sums.items()))
    differs = reduce(Column.__or__, (F.col(k) != 0 for k in sums), (F.col(_LEFT) != F.col(_RIGHT)) | F.lit(nested))
    return found.select(_LEFT, _RIGHT, F.when(differs, F.col(_BUCKET)).alias(_DIFFERS))


def compare_groups(appended: DataFrame, refreshed: DataFrame, measure: str, at: str = CURSOR) -> DataFrame:
    """Rows and summed ``measure`` of an append-only mart and a refreshed one, per fact timestamp.

    Timestamps that only the refreshed mart holds are left out.
    """
    def summed(df: DataFrame, side: str) -> DataFrame:
        amount = F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(38,0)")
        return df.groupBy(at).agg(F.count("*").alias(f"groups_{side}"), amount.alias(f"amount_{side}"))

    return (
        summed(appended, "appended")
        .join(summed(refreshed, "refreshed"), at, "left")
        .fillna(0, ["groups_refreshed", "amount_refreshed"])
        .select(at, "groups_appended", "groups_refreshed", "amount_appended", "amount_refreshed")
    )
