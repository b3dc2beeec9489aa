"""Column profiles: how many values each column lacks, repeats or leaves blank."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField) -> F.Column:
    """Text that differs wherever the values differ."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        # Two instants can read alike on the clock when summer time ends.
        column = F.unix_micros(column)
    elif isinstance(field.dataType, T.BinaryType):
        column = F.hex(column)
    return column.cast("string").alias(field.name)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, different values and blank texts of each column of each table.

    Every row is turned into (column, value) pairs, which are counted before and after
    one shuffle.  A value that fills much of a column thus reaches it once for each map task, and
    each table is read once for all its columns.  An empty table has a row of zeros for each column.
    Columns must hold plain values, not arrays, maps or structs.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, cells = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        columns += [(name, f.name, isinstance(f.dataType, T.StringType)) for f in fields]
        values = df.select(*map(_as_text, fields)).unpivot([], [F.col(f"`{f.name}`") for f in fields], "column_name", "value")
        cells.append(values.select(F.lit(name).alias("table_name"), "column_name", "value"))
    key = ["table_name", "column_name"]
    blank = F.rtrim("value") == ""
    found = (
        reduce(DataFrame.unionByName, cells)
        .groupBy(*key, "value")
        .agg(F.count("*").alias("n"))
        .groupBy(*key)
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("values"),
            F.sum(F.when(blank, F.col("n"))).alias("blanks"),
        )
    )
    known = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    zero = F.lit(0).cast("bigint")
    return known.join(found, key, "left").select(
        *key,
        F.coalesce("rows", zero).alias("row_count"),
        F.coalesce("nulls", zero).alias("null_count"),
        F.coalesce("values", zero).alias("distinct_count"),
        F.when(F.col("is_text"), F.coalesce("blanks", zero)).alias("blank_count"),
    )
