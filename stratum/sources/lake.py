"""Lake tables: month-partitioned Parquet folders, read and written with schema checks.

A lake table is a folder of loads, ``_load=<n>/month_key=<yyyy-MM>/``.  Every write goes into a load folder of
its own and counts once the empty file ``_ready`` stands there, so a write that dies half way
stays invisible, and the next one takes its number and replaces what it left.  No file is ever moved.

A load usually adds rows.  One that rewrites months (a refresh, an upsert, a compaction) names them in ``_ready``;
readers then leave out what earlier loads hold for these months.  One writer at a time is assumed.

* ``overwrite_table`` replaces the contents; with ``check=True`` it rejects data whose
  column names or types differ from the existing table (column order may differ),
  and with ``check=False`` it replaces data and schema.
* ``append_table`` adds rows, creating the table when absent.  Duplicates are kept.
  Conflicting types are rejected; extra columns are rejected unless
  ``allow_new_columns`` widens the table, in which case older rows read NULL there.
* ``replace_months`` puts new rows in the place of all rows of some months.
* All rebalance rows by month before writing, so each month is written by one task
  (or a few, when adaptive execution splits a very large month) instead of every task
  writing a small file into every month.

Reads are lazy, keep ``month_key`` a string, and also take a plain folder of Parquet files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.catalog import DELETED_AT, MONTH_KEY, ROW_ID


class SchemaConflict(ValueError):
    """New data does not fit the schema of the table it is written to."""


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible file.

    As in Spark's own file listing, names starting with ``.``, or with ``_`` unless
    they are ``name=value`` partition folders, are not part of the table (uncommitted
    job output, sidecar metadata).  The listing stops at the first hit.
    """
    if not path_exists(spark, path):
        return False
    fs, p = fs_path(spark, path)
    root = fs.makeQualified(p).toString().rstrip("/")
    files = fs.listFiles(p, True)
    while files.hasNext():
        rel = files.next().getPath().toString()[len(root) :].strip("/")
        if all(is_visible(part) for part in rel.split("/")):
            return True
    return False


#: Partition column of the load folders, and the file that makes a load part of its table.
LOAD, READY = "_load", "_ready"
#: Names the folder that keeps the schema of a load without rows; sorts before every month.
NO_MONTH = "0000-00"
#: Spark's name for the folder of rows whose month is null.
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


def ready_loads(spark: SparkSession, path: str) -> list[tuple[int, list[str], set[str]]]:
    """Number, month folders and replaced months of each complete load, oldest first."""
    fs, root = fs_path(spark, path)
    loads = []
    for load in fs.listStatus(root) if fs.exists(root) else []:
        name = load.getPath().getName()
        if name.startswith(f"{LOAD}="):
            files = {st.getPath().getName(): st for st in fs.listStatus(load.getPath())}
            if READY in files:
                months = sorted(n for n, st in files.items() if st.isDirectory() and "=" in n)
                loads.append((int(name.split("=")[1]), months, _replaced(spark, files[READY])))
    return sorted(loads)


def _replaced(spark: SparkSession, ready) -> set[str]:
    if not ready.getLen():
        return set()
    fs, p = fs_path(spark, ready.getPath().toString())
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return set(text.split("\n"))


def live_folders(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Load folders that hold rows of the table, each with the month folders that count in it.

    A load that is not split by month has none.  Folders that are not listed, of stopped writes or
    replaced months, are never opened and may be deleted while nobody reads or writes the table.
    """
    found, replaced = {}, set()
    for number, months, own in reversed(ready_loads(spark, path)):
        live = [m for m in months if m not in replaced]
        if live or not months:
            found[f"{path.rstrip('/')}/{LOAD}={number}"] = live
        replaced |= own
    return found


def stored_months(spark: SparkSession, path: str, column: str = MONTH_KEY) -> set[str]:
    """Months that hold rows of the table, from the names of its folders alone.

    Rows without a month, whose change time is null, do not count.
    """
    months = {unquote(m.removeprefix(f"{column}=")) for live in live_folders(spark, path).values() for m in live}
    return months - {NO_MONTH, NULL_MONTH}


def newest_partition(spark: SparkSession, path: str, column: str = MONTH_KEY) -> str | None:
    """Greatest month that holds rows of the table; None when it has no month."""
    return max(stored_months(spark, path, column), default=None)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, p = fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_visible(name: str) -> bool:
    """Whether Spark takes a file or folder of this name for data."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


# Marker left in a table folder by an append that added columns.  Its name starts
# with an underscore, so Spark's file listing never takes it for data.
WIDENED_MARKER = "_widened"


def is_widened(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{WIDENED_MARKER}")


def _mark_widened(spark: SparkSession, path: str) -> None:
    fs, p = fs_path(spark, f"{path.rstrip('/')}/{WIDENED_MARKER}")
    fs.create(p, True).close()


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when there is no table (or no data) there.

    A table whose files all share one schema takes it from one file footer.  Only a
    table widened by appends (it carries the ``_widened`` marker) merges the schemas
    of all its files, so older files read NULL in newer columns; merging reads every
    footer, which is too costly to do for every read of a large table.  An overwrite
    replaces the folder and with it the marker.  ``month_key`` is always a string.
    """
    loads = live_folders(spark, path)
    if not loads and (_has_loads(spark, path) or not has_data(spark, path)):
        return None
    # A load of which only some months count is read month by month.
    folders = [f for load, months in loads.items() for f in ([f"{load}/{m}" for m in months] or [load])] or [path]
    return _read(spark, path, folders, schema)


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true" if is_widened(spark, path) else "false").option("basePath", path)
    if schema is not None:
        return reader.schema(schema).parquet(*folders).drop(LOAD)
    df = reader.parquet(*folders)
    if MONTH_KEY in df.columns and not isinstance(df.schema[MONTH_KEY].dataType, T.StringType):
        fixed = T.StructType(
            [T.StructField(f.name, T.StringType(), True) if f.name == MONTH_KEY else f for f in df.schema.fields]
        )
        df = reader.schema(fixed).parquet(*folders)
    return df.drop(LOAD)


def _has_loads(spark: SparkSession, path: str) -> bool:
    fs, root = fs_path(spark, path)
    return fs.exists(root) and any(st.getPath().getName().startswith(f"{LOAD}=") for st in fs.listStatus(root))


def schema_conflicts(new: T.StructType, old: T.StructType, allow_new_columns: bool = False) -> list[str]:
    """Human-readable differences between two schemas, matched by column name."""
    old_types = {f.name.lower(): f.dataType for f in old.fields}
    new_types = {f.name.lower(): f.dataType for f in new.fields}
    problems = []
    for name, dtype in new_types.items():
        if name in old_types and old_types[name] != dtype:
            problems.append(f"column {name}: table has {old_types[name].simpleString()}, data has {dtype.simpleString()}")
        elif name not in old_types and not allow_new_columns:
            problems.append(f"column {name}: not in table")
    for name in old_types:
        if name not in new_types:
            problems.append(f"column {name}: missing from data")
    return problems


def _check(df: DataFrame, path: str, existing: DataFrame | None, allow_new_columns: bool = False) -> None:
    if existing is None:
        return
    problems = schema_conflicts(df.schema, existing.schema, allow_new_columns)
    if allow_new_columns:
        problems = [p for p in problems if "missing from data" not in p]
    if problems:
        raise SchemaConflict(f"schema conflict writing {path}: " + "; ".join(problems))


_PACKED_ID = "__packed_row_id"


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows dealt out by the ``by`` columns.

    Row ids, half of what an order line weighs, travel as 16 bytes instead of 36 characters;
    ids that would not come back exactly as they were travel as text.
    """
    if ROW_ID not in df.columns or df.schema[ROW_ID].dataType != T.StringType():
        return df.hint("rebalance", *by)
    packed = F.unhex(F.replace(ROW_ID, F.lit("-")))
    fits = F.coalesce(_id_text(packed) == F.col(ROW_ID), F.lit(False))
    sent = df.withColumns({_PACKED_ID: F.when(fits, packed), ROW_ID: F.when(~fits, F.col(ROW_ID))})
    restored = F.coalesce(_id_text(F.col(_PACKED_ID)), F.col(ROW_ID))
    return sent.hint("rebalance", *by).withColumn(ROW_ID, restored).drop(_PACKED_ID)


def _id_text(packed: Column) -> Column:
    digits = F.lower(F.hex(packed))
    first, *others = (F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return F.concat(first, *(part for group in others for part in (F.lit("-"), group)))


def _writer(df: DataFrame, partition_by: Sequence[str], rebalance: bool):
    if partition_by and rebalance:
        df = _rebalanced(df, partition_by)
    # Row ids are random text, which only an entropy coder makes smaller.
    w = df.write.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (MONTH_KEY,),
    check: bool = True,
    rebalance: bool = True,
) -> None:
    """Replace the table's contents (static overwrite of the whole folder)."""
    spark = df.sparkSession
    if check:
        existing = read_table(spark, path)
        _check(df, path, existing)
        if existing is not None:
            df = df.select(*existing.columns)
    loads = _writer(df.withColumn(LOAD, F.lit(0)), partition_by, rebalance).partitionBy(LOAD, *partition_by)
    loads.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    _finish(df, f"{path.rstrip('/')}/{LOAD}=0", partition_by)


def _finish(df: DataFrame, folder: str, partition_by: Sequence[str], replaced: Iterable[str] = ()) -> None:
    """Make a written load part of its table."""
    spark = df.sparkSession
    if not has_data(spark, folder):
        # A partitioned write of no rows leaves no file; later readers need the schema.
        home = f"{folder}/{partition_by[0]}={NO_MONTH}" if partition_by else folder
        df.limit(0).drop(*partition_by).write.mode("overwrite").parquet(home)
    fs, marker = fs_path(spark, f"{folder}/{READY}")
    out = fs.create(marker, True)
    out.write(bytearray("\n".join(replaced).encode()))
    out.close()


def _write_load(df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True, replaced: Iterable[str] = ()) -> None:
    """Write the table's next load; what a stopped write left under the same number is replaced."""
    spark = df.sparkSession
    if not _has_loads(spark, path) and has_data(spark, path):
        raise ValueError(f"{path} holds files that were not written as loads; copy them with overwrite_table first")
    number = max((n for n, _, _ in ready_loads(spark, path)), default=-1) + 1
    folder = f"{path.rstrip('/')}/{LOAD}={number}"
    _writer(df, partition_by, rebalance).mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    _finish(df, folder, partition_by, replaced)


def month_folder(month: str | None) -> str:
    return f"{MONTH_KEY}={NULL_MONTH if month is None else quote(month)}"


def in_months(months: Iterable[str | None]) -> Column:
    """Whether a row lies in one of ``months``, of which None stands for rows without a change time."""
    months = set(months)
    found = F.col(MONTH_KEY).isin(sorted(months - {None}))
    return found | F.col(MONTH_KEY).isNull() if None in months else found


def replace_months(
    df: DataFrame, path: str, months: Iterable[str | None], allow_new_columns: bool = False, rebalance: bool = True
) -> None:
    """Put ``df`` in the place of all rows of ``months``; ``df`` may be read from the table itself.

    Months without new rows become empty; rows of other months are added to what these hold.
    """
    _write_load(_fit(df, path, allow_new_columns), path, (MONTH_KEY,), rebalance, map(month_folder, months))


def _fit(df: DataFrame, path: str, allow_new_columns: bool) -> DataFrame:
    """Rows to add with the table's columns in its order, and new ones behind them."""
    spark = df.sparkSession
    existing = read_table(spark, path)
    if existing is None:
        return df
    if DELETED_AT in existing.columns and DELETED_AT not in df.columns:
        # Rows arrive unmarked in a table that marks deleted ones.
        df = df.withColumn(DELETED_AT, F.lit(None).cast(existing.schema[DELETED_AT].dataType))
    _check(df, path, existing, allow_new_columns)
    ordered = [c for c in existing.columns if c in df.columns]
    added = [c for c in df.columns if c not in ordered]
    if added:
        # Marked before the write: a reader that sees the new files must merge schemas.
        _mark_widened(spark, path)
    return df.select(*ordered, *added)


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (MONTH_KEY,),
    allow_new_columns: bool = False,
    rebalance: bool = True,
) -> None:
    """Append rows, creating the table when absent; duplicates are kept."""
    _write_load(_fit(df, path, allow_new_columns), path, partition_by, rebalance)


def observed(df: DataFrame, cursor: str | None = "modifieddate") -> tuple[DataFrame, Observation]:
    """Attach a row count (and greatest ``cursor``) that the next action fills in.

    Counting during the write itself means the reported count is the count of the
    rows written, with no second evaluation of the input.
    """
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if cursor is not None and cursor in df.columns:
        metrics.append(F.max(cursor).alias("mark"))
    return df.observe(obs, *metrics), obs


def metrics_of(obs: Observation) -> dict:
    """What a finished action observed; nothing where Spark found the input to be empty.

    Adaptive execution replaces such an input by no rows at all, and the observation with it.
    """
    try:
        return obs.get
    except Py4JJavaError:
        return {}
