"""Jobs that write lake tables and read them back: appends and table properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.versioned import VersionedTable
from stratum.session import scratch_dir
from stratum.sources.lake import append_table, read_table
from stratum.sources.source import read_source

# Properties the card table is written with.
CARD_PROPERTIES = {"change_feed": "true", "owner": "sales", "layer": "bronze"}


def append_creates_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the credit cards twice to a new table; read it back with every row twice."""
    path = f"{scratch_dir(spark, 'append')}/sales_creditcard"
    cards = read_source(spark, source_dir, "sales_creditcard")
    append_table(cards, path, partition_by=())
    append_table(cards, path, partition_by=())
    return read_table(spark, path).select(*cards.columns)


def table_property_lookup(spark: SparkSession, source_dir: str, key: str = "change_feed") -> DataFrame:
    """Write the cards as a table with properties; return the property named ``key``."""
    table = VersionedTable(spark, f"{scratch_dir(spark, 'properties')}/sales_creditcard")
    table.write(read_source(spark, source_dir, "sales_creditcard"), mode="overwrite", properties=CARD_PROPERTIES)
    return table.property_rows(key)
