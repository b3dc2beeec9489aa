"""Publishing lake tables in Spark's catalogue, under names that every session can query.

Each layer is a database and each table an external one, whose partitions are exactly the folders that make up
the lake table at that time.  Spark prunes them by month without listing anything else.  After further loads
or a compaction a table is published again under the same name.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

from stratum.catalog import MONTH_KEY
from stratum.sources.lake import LOAD, live_folders, read_table

#: Partitions that one statement adds.
_AT_ONCE = 500


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(spark: SparkSession, path: str, database: str, name: str) -> bool:
    """Publish the lake table at ``path`` as ``database.name``; False if there is no table.

    An earlier entry of that name is replaced; its files stay.  The number of the load that wrote a row
    appears as the column ``_load``.
    """
    table = read_table(spark, path)
    if table is None:
        return False
    full = f"{_quoted(database)}.{_quoted(name)}"
    columns = [f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in table.schema.fields if f.name != MONTH_KEY]
    by = [f"{LOAD} INT", *([f"{MONTH_KEY} STRING"] if MONTH_KEY in table.columns else [])]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION {_text(path.rstrip('/').rsplit('/', 1)[0])}")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} ({', '.join([*columns, *by])}) USING parquet PARTITIONED BY ({', '.join(c.split()[0] for c in by)}) LOCATION {_text(path)}")
    parts = []
    for folder, months in live_folders(spark, path).items():
        load = f"{LOAD}={folder.rsplit('=', 1)[1]}"
        for month in months:
            parts.append(f"PARTITION ({load}, {MONTH_KEY}={_text(unquote(month.split('=', 1)[1]))}) LOCATION {_text(f'{folder}/{month}')}")
        if not months:
            parts.append(f"PARTITION ({load}) LOCATION {_text(folder)}")
    for at in range(0, len(parts), _AT_ONCE):
        spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {' '.join(parts[at : at + _AT_ONCE])}")
    return True


def publish_layer(spark: SparkSession, lake, layer: str, names: Iterable[str]) -> list[str]:
    """Publish tables of a lake layer in the database named after it; returns those that exist."""
    return [n for n in names if publish_table(spark, lake.path(layer, n), layer, n)]
