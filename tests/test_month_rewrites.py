"""Compaction, merges and deletion marks rewrite only the months they change."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from stratum.catalog import DELETED_AT
from stratum.operators.deletions import mark_deleted, without_deleted
from stratum.operators.upsert import DuplicateSourceKeys, upsert, upsert_table
from stratum.sources.compaction import compact_table, month_files
from stratum.sources.lake import append_table, read_table

SCHEMA = "id BIGINT, v STRING, modifieddate TIMESTAMP_NTZ, month_key STRING"


def row(i, v, month):
    return (i, v, dt.datetime(2023, month, 3) if month else None, f"2023-{month:02d}" if month else None)


@pytest.fixture
def path():
    return tempfile.mkdtemp(prefix="stratum-months-") + "/t"


def stored(spark, path):
    return Counter(tuple(r) for r in read_table(spark, path).select("id", "v", "modifieddate", "month_key").collect())


def files_of(spark, path, month):
    return {f for f in read_table(spark, path).inputFiles() if f"month_key={month}" in f}


def test_compaction_merges_small_files_once(spark, path):
    rows = [row(i, "x" * i, 1 + i % 3) for i in range(30)] + [row(99, "y", None)]
    for k in range(4):
        append_table(spark.createDataFrame(rows if k else rows[:1], SCHEMA), path)
    before, alone = stored(spark, path), files_of(spark, path, "2023-02")
    assert len(alone) == 3 and len(month_files(spark, path)) == 4
    assert set(compact_table(spark, path)) == {"2023-01", "2023-02", "2023-03", None}
    assert stored(spark, path) == before
    assert [len(f.sizes) for f in month_files(spark, path).values()] == [1] * 4
    assert compact_table(spark, path) == []
    # Later rows lie beside the merged files, and only their month is merged again.
    append_table(spark.createDataFrame([row(5, "new", 2)], SCHEMA), path)
    kept = files_of(spark, path, "2023-01")
    assert compact_table(spark, path) == ["2023-02"] and files_of(spark, path, "2023-01") == kept
    assert stored(spark, path) == before + Counter([row(5, "new", 2)])


def test_compaction_splits_a_large_month_and_leaves_it(spark, path):
    rows = spark.range(4000).selectExpr("id", "sha2(string(id), 256) v", "timestamp_ntz '2023-01-03' modifieddate", "'2023-01' month_key")
    for k in range(6):
        append_table(rows.where(f"id % 6 = {k}"), path)
    size = sum(month_files(spark, path)["month_key=2023-01"].sizes)
    assert compact_table(spark, path, target_bytes=size // 3 + 1) == ["2023-01"]
    assert 1 < len(files_of(spark, path, "2023-01")) <= 3 and read_table(spark, path).count() == 4000
    assert compact_table(spark, path, target_bytes=size // 3 + 1) == []


def test_merge_rewrites_only_months_with_matched_keys(spark, path):
    append_table(spark.createDataFrame([row(1, "a", 1), row(2, "b", 1), row(3, "c", 2), row(4, "d", 3), row(None, "n", 3)], SCHEMA), path)
    kept = files_of(spark, path, "2023-02") | files_of(spark, path, "2023-03")
    changes = spark.createDataFrame([row(1, None, 3), row(9, "new", 2), row(None, "null", 1)], SCHEMA)
    assert upsert_table(spark, path, changes, ["id"]) == ["2023-01"]
    want = [row(1, None, 3), row(2, "b", 1), row(3, "c", 2), row(4, "d", 3), row(None, "n", 3), row(9, "new", 2), row(None, "null", 1)]
    assert stored(spark, path) == Counter(want)
    assert kept < set(read_table(spark, path).inputFiles())
    with pytest.raises(DuplicateSourceKeys):
        upsert_table(spark, path, changes.union(changes), ["id"])
    assert stored(spark, path) == Counter(want)


def test_small_merges_do_not_shuffle_the_target(spark, path):
    spark.range(1000).selectExpr("id", "string(id) v").write.parquet(path)
    spark.range(1).selectExpr("id", "'x' v").write.parquet(f"{path}-changes")
    merged = upsert(spark.read.parquet(path), spark.read.parquet(f"{path}-changes"), ["id"], check_keys=False)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 3


def test_keys_that_leave_the_source_are_marked_until_they_return(spark, path):
    append_table(spark.createDataFrame([row(1, "a", 1), row(1, "b", 2), row(2, "c", 2), row(3, "d", 3), row(None, "n", 1)], SCHEMA), path)
    kept = files_of(spark, path, "2023-03")
    source = spark.createDataFrame([(2,), (3,), (3,)], "id BIGINT")
    at = dt.datetime(2024, 1, 1)
    assert set(mark_deleted(spark, path, source, ["id"], at)) == {"2023-01", "2023-02"}
    marked = {(r.id, r.v): r[DELETED_AT] for r in read_table(spark, path).collect()}
    assert marked == {(1, "a"): at, (1, "b"): at, (2, "c"): None, (3, "d"): None, (None, "n"): None}
    assert files_of(spark, path, "2023-03") == kept
    assert mark_deleted(spark, path, source, ["id"], dt.datetime(2025, 1, 1)) == []
    # New rows arrive without the mark's column.
    append_table(spark.createDataFrame([row(5, "e", 3)], SCHEMA), path)
    assert sorted(r.id or 0 for r in without_deleted(read_table(spark, path)).collect()) == [0, 2, 3, 5]
    back = spark.createDataFrame([(1,), (2,), (3,), (5,)], "id BIGINT")
    assert set(mark_deleted(spark, path, back, ["id"], at)) == {"2023-01", "2023-02"}
    assert read_table(spark, path).where(f"{DELETED_AT} is not null").count() == 0
    with pytest.raises(Exception, match="gone"):
        mark_deleted(spark, path, back.where("id = raise_error('gone')"), ["id"], at)
    assert read_table(spark, path).count() == 6
