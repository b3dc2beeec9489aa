"""Reading the source tables handed to the landing layer.

A source folder holds one Parquet file (or directory) per table, named after the
table.  Reads are lazy: Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stratum.catalog import TABLE_NAMES
from stratum.operators.cleansing import cleanse


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: read_source(spark, folder, n) for n in names}


def silver_from_source(
    spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES, as_written: bool = False
) -> dict[str, DataFrame]:
    """Each table passed through its cleansing rule, without writing anything."""
    return {n: cleanse(read_source(spark, folder, n), n, as_written=as_written) for n in names}


class ParquetSource:
    """Source tables kept as one Parquet file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)
