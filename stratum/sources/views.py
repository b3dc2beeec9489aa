"""Making lake tables queryable by name in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stratum.sources.lake import read_table


def register_tables(spark: SparkSession, tables: Mapping[str, str]) -> list[str]:
    """Register each ``view name -> table path`` as a temporary view.

    Partition folders are discovered on read, so ``month_key`` is a column of the
    view.  Registering again replaces a view rather than adding a second one.
    Tables with no data are skipped; the names registered are returned.
    """
    names = []
    for view, path in tables.items():
        df = read_table(spark, path)
        if df is not None:
            df.createOrReplaceTempView(view)
            names.append(view)
    return names


def register_layer(spark: SparkSession, lake, layer: str, names: Iterable[str]) -> list[str]:
    """Register every table of a lake layer as ``<layer>_<table>``."""
    return register_tables(spark, {f"{layer}_{n}" if not n.startswith(f"{layer}_") else n: lake.path(layer, n) for n in names})


def sql(spark: SparkSession, text: str, views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over named frames, registering each as a temporary view first."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
