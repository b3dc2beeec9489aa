"""Audit of money values that the silver decimal casts turn into NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_COLUMNS = ("subtotal", "taxamt", "freight", "totaldue")


def cast_overflows(
    df: DataFrame,
    key: str = "salesorderid",
    columns: Sequence[str] = MONEY_COLUMNS,
    precision: int = 10,
    scale: int = 2,
    cursor: str = "modifieddate",
) -> DataFrame:
    """One row per (row, column) whose value is set but does not fit decimal(p, s).

    A value overflows exactly when the silver cast (``try_cast``, half-up rounding)
    gives NULL for it.  The columns are unpivoted with ``stack`` so one scan checks
    them all; repeated rows give repeated output rows.
    """
    source_type = df.schema[columns[0]].dataType
    pairs = ", ".join(f"'{c.lower()}', CAST(`{c}` AS {source_type.simpleString()})" for c in columns)
    target = T.DecimalType(precision, scale)
    return (
        df.select(key, cursor, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, original_value)"))
        .where(F.col("original_value").isNotNull() & F.col("original_value").try_cast(target).isNull())
    )
