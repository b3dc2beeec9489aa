from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from stratum.operators.upsert import DuplicateSourceKeys, upsert, upsert_latest
from stratum.operators.versioned import VersionedTable, VersionNotFound, apply_changes
from stratum.sources.lake import SchemaConflict, append_table, overwrite_table, read_table

# Small made-up rows standing in for a staff list and a price list.
STAFF = [("Ana", "Lima", "F", 4000), ("Bo", "Berg", "M", 4500), ("Cy", "Moss", "M", 6000), ("Di", "Park", "F", 5000)]
STAFF_SCHEMA = "first_name string, last_name string, gender string, salary int"
PRICES = [("A", 300), ("B", 250), ("C", 150)]
PRICE_CHANGES = [("B", 280), ("D", 250)]


def fresh(name: str) -> str:
    return f"{tempfile.gettempdir()}/stratum-unit-{uuid.uuid4().hex[:10]}/{name}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_time_travel_and_rollback(spark):
    staff = spark.createDataFrame(STAFF, STAFF_SCHEMA)
    t = VersionedTable(spark, fresh("staff"))
    assert t.write(staff) == 0
    assert t.write(staff) == 1
    assert t.as_of(0).count() == 4 and t.as_of(1).count() == 8
    assert t.restore(0) == 2
    assert t.read().count() == 4
    hist = t.history().collect()
    assert [(r.version, r.operation, r.num_rows) for r in hist] == [(2, "restore", 4), (1, "append", 4), (0, "append", 4)]
    assert t.as_of(1).count() == 8
    with pytest.raises(VersionNotFound):
        t.as_of(7)


def test_change_feed_inserts_and_properties(spark):
    staff = spark.createDataFrame(STAFF, STAFF_SCHEMA)
    t = VersionedTable(spark, fresh("staff_feed"))
    t.write(staff, properties={"change_feed": "true"})
    feed = t.changes(0, keys=["first_name"]).collect()
    assert len(feed) == 4 and {r._change_type for r in feed} == {"insert"} and {r._commit_version for r in feed} == {0}
    assert [tuple(r) for r in t.property_rows("change_feed").collect()] == [("change_feed", "true")]
    assert t.property_rows("Change_Feed").count() == 0


def test_keyed_change_feed_reproduces_next_version(spark):
    v0 = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "k int, v string")
    v1 = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c"), (5, "e")], "k int, v string")
    t = VersionedTable(spark, fresh("feed"))
    t.write(v0, mode="overwrite")
    t.write(v1, mode="overwrite")
    changes = t.changes(1, keys=["k"])
    kinds = sorted((r.k, r._change_type) for r in changes.collect())
    assert kinds == [
        (2, "update_postimage"), (2, "update_preimage"), (3, "update_postimage"), (3, "update_preimage"),
        (4, "delete"), (5, "insert"),
    ]
    assert rows(apply_changes(t.as_of(0), changes, ["k"])) == rows(v1)


def test_schema_widening_append(spark):
    v1 = spark.createDataFrame([("A", "B", "F", 3000)], "firstName string, lastName string, gender string, salary int")
    v2 = spark.createDataFrame([("C", "D", "M", 4500, 30)], "firstName string, lastName string, gender string, salary int, age int")
    t = VersionedTable(spark, fresh("evolve"))
    t.write(v1)
    with pytest.raises(SchemaConflict):
        t.write(v2)
    assert t.read().columns == v1.columns
    t.write(v2, allow_new_columns=True)
    out = t.read()
    assert out.columns == v1.columns + ["age"]
    assert sorted((r.firstName, r.age) for r in out.collect()) == [("A", None), ("C", 30)]


def test_lake_append_creates_and_rejects_conflicts(spark):
    path = fresh("append")
    df = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, s string")
    append_table(df, path, partition_by=())
    append_table(df, path, partition_by=())
    assert read_table(spark, path).count() == 4
    with pytest.raises(SchemaConflict):
        append_table(df.withColumn("id", F.col("id").cast("string")), path, partition_by=())
    assert read_table(spark, path).count() == 4


def test_checked_overwrite_matches_by_name(spark):
    path = fresh("checked")
    df = spark.createDataFrame([(1, "x", "2020-01")], "id bigint, s string, month_key string")
    overwrite_table(df, path)
    overwrite_table(df.select("s", "id", "month_key"), path)
    with pytest.raises(SchemaConflict, match="s"):
        overwrite_table(df.withColumn("s", F.lit(1)), path)
    assert [tuple(r) for r in read_table(spark, path).select("id", "s").collect()] == [(1, "x")]


def test_upsert_prices(spark):
    target = spark.createDataFrame(PRICES, "product_name string, price int")
    source = spark.createDataFrame(PRICE_CHANGES, "product_name string, price int")
    merged = upsert(target, source, ["product_name"])
    assert rows(merged) == sorted([("A", 300), ("B", 280), ("C", 150), ("D", 250)], key=repr)
    assert rows(upsert(merged, source, ["product_name"])) == rows(merged)


def test_upsert_edges(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, s string, n int")
    source = spark.createDataFrame([(1, None, 11), (None, "z", 0), (None, "y", 1)], "k int, s string, n int")
    merged = rows(upsert(target, source, ["k"]))
    assert merged == sorted([(1, None, 11), (2, "b", 20), (None, "z", 0), (None, "y", 1)], key=repr)
    dup = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "k int, s string, n int")
    with pytest.raises(DuplicateSourceKeys):
        upsert(target, dup, ["k"])


def test_upsert_latest_ignores_late_and_repeated_rows(spark):
    stored = spark.createDataFrame([(1, 5, "new"), (2, 1, "old")], "k int, v int, s string")
    batch = spark.createDataFrame([(1, 3, "late"), (2, 4, "newer"), (2, 4, "newer"), (3, 1, "first")], "k int, v int, s string")
    once = upsert_latest(stored, batch, ["k"], "v")
    assert rows(once) == sorted([(1, 5, "new"), (2, 4, "newer"), (3, 1, "first")], key=repr)
    assert rows(upsert_latest(once, batch, ["k"], "v")) == rows(once)


def test_commit_that_died_half_way_is_invisible_and_its_number_reused(spark):
    t = VersionedTable(spark, fresh("staff"))
    staff = spark.createDataFrame(STAFF, STAFF_SCHEMA)
    t.write(staff, mode="overwrite", properties={"owner": "hr"})
    t.write(staff.limit(1), mode="append")
    # A writer died while committing version 2: its history folder holds only uncommitted files.
    staff.limit(1).write.parquet(f"{t.history_path}/v={2:020d}/_temporary/0/attempt_0")
    assert t.latest_version() == 1
    assert t.read().count() == len(STAFF) + 1
    with pytest.raises(VersionNotFound):
        t.as_of(2)
    assert t.write(staff, mode="overwrite") == 2
    assert t.data_versions() == [2] and t.data_versions(1) == [0, 1]
    assert t.restore(1) == 3
    assert t.read().count() == len(STAFF) + 1
    assert t.properties() == {"owner": "hr"}
    assert [r.version for r in t.history().collect()] == [3, 2, 1, 0]
