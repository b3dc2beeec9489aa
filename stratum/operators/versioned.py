"""Versioned lake tables: history, reads as of a version, restore, change feed, properties.

Layout under the table folder:

* ``_version=<n>/`` holds the rows written by version ``n`` (Parquet).  Spark sees
  ``_version`` as a partition column, so reading some versions prunes the others.
* ``_history/`` is a small Parquet table with one row per committed version:
  ``version``, ``operation``, ``num_rows`` (rows that write added), ``written_at``,
  ``snapshot`` (the data versions that make up the table as of this version), the
  table ``properties`` and the ``schema`` as JSON.

A version becomes visible only when its history row is written, after its data;
a write that dies half way leaves files no snapshot refers to, and the next write
of that version number replaces them.  Appends add their version to the previous
snapshot; overwrites start a new one; a restore writes no data at all and points
its snapshot at the restored version's data.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.lake import SchemaConflict, fs_path, has_data, metrics_of, observed, schema_conflicts

VERSION = "_version"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("snapshot", T.ArrayType(T.LongType())),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("schema", T.StringType()),
    ]
)
CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP = "_change_type", "_commit_version", "_commit_timestamp"


class VersionNotFound(LookupError):
    pass


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history_path = f"{self.path}/_history"

    # History ---------------------------------------------------------------------

    def _entry_path(self, version: int) -> str:
        return f"{self.history_path}/v={version:020d}"

    def _versions(self) -> list[int]:
        """Committed version numbers, ascending.

        One listing of the history folder (folder names only; no file is read).  Only
        the newest folder can hold a commit that died half way, since the next write
        reuses its number, so only the newest folders are checked for data.
        """
        fs, p = fs_path(self.spark, self.history_path)
        if not fs.exists(p):
            return []
        found = sorted(
            int(name[2:])
            for name in (st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
            if name.startswith("v=") and name[2:].isdigit()
        )
        while found and not has_data(self.spark, self._entry_path(found[-1])):
            found.pop()
        return found

    def _read_entries(self, versions: Sequence[int]) -> list:
        """History rows of the given committed versions, ascending."""
        if not versions:
            return []
        paths = [self._entry_path(v) for v in versions]
        return sorted(self.spark.read.schema(HISTORY_SCHEMA).parquet(*paths).collect(), key=lambda r: r.version)

    def _latest(self):
        versions = self._versions()
        return self._read_entries(versions[-1:])[0] if versions else None

    def history(self) -> DataFrame:
        """One row per write, newest first: version, operation, num_rows, written_at."""
        if not has_data(self.spark, self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA).select("version", "operation", "num_rows", "written_at")
        return (
            self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
            .select("version", "operation", "num_rows", "written_at")
            .orderBy(F.col("version").desc())
        )

    def data_versions(self, version: int | None = None) -> list[int]:
        """The written versions whose data make up ``version`` (default: the newest)."""
        entry = self._latest() if version is None else self._entry(version)
        return [] if entry is None else list(entry.snapshot)

    def latest_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def _entry(self, version: int):
        if version not in self._versions():
            raise VersionNotFound(f"{self.path} has no version {version}")
        return self._read_entries([version])[0]

    def _commit(self, version, operation, num_rows, snapshot, properties, schema_json) -> None:
        row = (version, operation, num_rows, dt.datetime.now(), list(snapshot), dict(properties), schema_json)
        entry = self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1)
        entry.write.mode("overwrite").parquet(f"{self.history_path}/v={version:020d}")

    # Reads -----------------------------------------------------------------------

    def _read_snapshot(self, entry, data_versions: Sequence[int] | None = None) -> DataFrame:
        """The rows that make up a version, or those that some of its writes added."""
        schema = T.StructType.fromJson(json.loads(entry.schema))
        data_versions = list(entry.snapshot if data_versions is None else data_versions)
        if not data_versions:
            return self.spark.createDataFrame([], schema)
        read_schema = T.StructType(list(schema.fields) + [T.StructField(VERSION, T.LongType())])
        folders = [f"{self.path}/{VERSION}={v}" for v in data_versions]
        return self.spark.read.schema(read_schema).option("basePath", self.path).parquet(*folders).select(*schema.fieldNames())

    def as_of(self, version: int) -> DataFrame:
        """The table as it stood at ``version``; an unknown version is an error."""
        return self._read_snapshot(self._entry(version))

    def read(self) -> DataFrame:
        """The current table (as of the newest version)."""
        latest = self._latest()
        if latest is None:
            raise VersionNotFound(f"no table at {self.path}")
        return self._read_snapshot(latest)

    def properties(self) -> dict[str, str]:
        latest = self._latest()
        return dict(latest.properties) if latest is not None else {}

    def property_rows(self, key: str | None = None) -> DataFrame:
        """The table's property map as key/value rows, optionally only one (case-sensitive) key."""
        latest = self.latest_version()
        if latest is None:
            raise VersionNotFound(f"no table at {self.path}")
        hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(self._entry_path(latest))
        kv = hist.select(F.explode("properties").alias("key", "value"))
        return kv if key is None else kv.where(F.col("key") == F.lit(key))

    # Writes ----------------------------------------------------------------------

    def write(
        self,
        df: DataFrame,
        mode: str = "append",
        properties: Mapping[str, str] | None = None,
        allow_new_columns: bool = False,
        operation: str | None = None,
    ) -> int:
        """Write ``df`` as the next version (``append`` or ``overwrite``); returns the version."""
        if mode not in ("append", "overwrite"):
            raise ValueError(f"unknown mode: {mode}")
        last = self._latest()
        schema = df.schema
        if last is not None:
            old = T.StructType.fromJson(json.loads(last.schema))
            if mode == "append":
                problems = [p for p in schema_conflicts(schema, old, allow_new_columns) if "missing from data" not in p or not allow_new_columns]
                if problems:
                    raise SchemaConflict(f"schema conflict appending to {self.path}: " + "; ".join(problems))
                extra = [f for f in schema.fields if f.name.lower() not in {o.name.lower() for o in old.fields}]
                schema = T.StructType(list(old.fields) + extra)
                df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        version = 0 if last is None else last.version + 1
        written, obs = observed(df, cursor=None)
        written.write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}")
        num_rows = int(metrics_of(obs).get("rows", 0))
        snapshot = [version] if (mode == "overwrite" or last is None) else list(last.snapshot) + [version]
        props = dict(last.properties) if last is not None else {}
        props.update(properties or {})
        self._commit(version, operation or mode, num_rows, snapshot, props, schema.json())
        return version

    def restore(self, version: int) -> int:
        """Make the content of ``version`` current again, as a new version; history is kept."""
        target = self._entry(version)
        latest = self._latest()
        new_version = latest.version + 1
        num_rows = sum(r.num_rows for r in self._read_entries(list(target.snapshot)))
        self._commit(new_version, "restore", num_rows, target.snapshot, latest.properties, target.schema)
        return new_version

    # Change feed -----------------------------------------------------------------

    def changes(self, starting_version: int, keys: Sequence[str] | None = None) -> DataFrame:
        """Row-level changes from ``starting_version`` (inclusive) to the newest version.

        The rows of an append are its changes, all ``insert``, and no other rows are read for it.  Any other
        version is compared with the one before it (nothing before version 0).
        With ``keys``, new keys are ``insert``, vanished keys ``delete`` (old values),
        and keys whose row differs in any column (NULL-safe) give an
        ``update_preimage`` and an ``update_postimage`` row; unchanged keys give
        nothing.  Without keys, the multiset difference gives inserts and deletes.
        """
        versions = self._versions()
        if not versions:
            raise VersionNotFound(f"no table at {self.path}")
        if starting_version not in versions:
            raise VersionNotFound(f"{self.path} has no version {starting_version}")
        # The version before the start is the base of the first comparison.
        rows = self._read_entries([v for v in versions if v >= starting_version - 1])
        frames = []
        previous = None
        for r in rows:
            if r.version >= starting_version:
                before = list(previous.snapshot) if previous is not None else []
                if r.snapshot[:-1] == before and r.snapshot[-1:] == [r.version]:
                    changed = _diff(None, self._read_snapshot(r, r.snapshot[-1:]), keys)
                else:
                    changed = _diff(self._read_snapshot(previous) if previous is not None else None, self._read_snapshot(r), keys)
                frames.append(
                    changed.withColumns(
                        {
                            COMMIT_VERSION: F.lit(r.version).cast(T.LongType()),
                            COMMIT_TIMESTAMP: F.lit(r.written_at).cast(T.TimestampType()),
                        }
                    )
                )
            previous = r
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _diff(before: DataFrame | None, after: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    cols = after.columns
    if before is None:
        return after.withColumn(CHANGE_TYPE, F.lit("insert"))
    before = before.select(
        *[F.col(c) if c in before.columns else F.lit(None).cast(after.schema[c].dataType).alias(c) for c in cols]
    )
    if not keys:
        inserted = after.exceptAll(before).withColumn(CHANGE_TYPE, F.lit("insert"))
        deleted = before.exceptAll(after).withColumn(CHANGE_TYPE, F.lit("delete"))
        return inserted.unionByName(deleted)
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in before.columns]).withColumn("_in_b", F.lit(True))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols]).withColumn("_in_a", F.lit(True))
    on = reduce(lambda x, y: x & y, [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys])
    j = a.join(b, on, "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in cols])
    a_row = F.struct(*[F.col(f"a_{c}").alias(c) for c in cols])
    b_row = F.struct(*[F.col(f"b_{c}").alias(c) for c in cols])
    change = F.when(F.col("_in_b").isNull(), F.array(F.struct(a_row.alias("row"), F.lit("insert").alias("t")))).when(
        F.col("_in_a").isNull(), F.array(F.struct(b_row.alias("row"), F.lit("delete").alias("t")))
    ).when(
        ~same,
        F.array(
            F.struct(b_row.alias("row"), F.lit("update_preimage").alias("t")),
            F.struct(a_row.alias("row"), F.lit("update_postimage").alias("t")),
        ),
    )
    return (
        j.select(F.explode(change).alias("c"))
        .select(*[F.col(f"c.row.{c}").alias(c) for c in cols], F.col("c.t").alias(CHANGE_TYPE))
    )


def apply_changes(before: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a keyed change feed to ``before``: the inverse check of ``changes``."""
    cols = before.columns
    removed = changes.where(F.col(CHANGE_TYPE).isin("delete", "update_preimage")).select(*keys)
    added = changes.where(F.col(CHANGE_TYPE).isin("insert", "update_postimage")).select(*cols)
    return before.join(removed, list(keys), "left_anti").select(*cols).unionByName(added)

