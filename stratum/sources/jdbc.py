"""Source database access over JDBC.

Reads can be split into parallel range partitions on a numeric column; filters
written as ``Column`` expressions (such as the high-water mark) are pushed into the
database by Spark, so only changed rows travel.  Timestamps without time zone are read
as such, so no machine's or session's zone shifts them.  Writes append in parallel batches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangeSplit:
    """Parallel read of a table on a numeric column between two bounds."""

    column: str
    lower: int
    upper: int
    partitions: int


@dataclass
class JdbcSource:
    """Source tables in a database reached by a JDBC URL.

    ``schema_of`` maps a lake table name (``schema_table``) to its qualified database
    name (``schema.table``); by default the first underscore is the schema dot.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    splits: Mapping[str, RangeSplit] = field(default_factory=dict)
    fetch_size: int = 10_000

    def qualified(self, name: str) -> str:
        schema, _, table = name.partition("_")
        return f"{schema}.{table}" if table else name

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.qualified(name))
            .option("fetchsize", str(self.fetch_size))
            .option("preferTimestampNTZ", "true")
            .options(**dict(self.properties))
        )
        split = self.splits.get(name)
        if split is not None:
            reader = (
                reader.option("partitionColumn", split.column)
                .option("lowerBound", str(split.lower))
                .option("upperBound", str(split.upper))
                .option("numPartitions", str(split.partitions))
            )
        return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**dict(properties or {}))
        .mode("append")
        .save()
    )
