"""Tables written midway, so that a lost executor costs one stage and not the whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.session import scratch_dir


def stored(df: DataFrame, purpose: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, cutting its lineage.

    ``options`` are those of the Parquet writer.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
