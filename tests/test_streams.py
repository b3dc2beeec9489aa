from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from stratum.jobs import streams
from stratum.sources.lake import read_table
from stratum.sources.source import read_source
from tests.conftest import assert_same_rows


def fresh() -> str:
    return f"{tempfile.gettempdir()}/stratum-stream-{uuid.uuid4().hex[:10]}"


def test_bronze_stream_keeps_every_row_and_restart_adds_nothing(spark, sf001):
    root = fresh()
    bronze, checkpoint = f"{root}/bronze", f"{root}/_checkpoint"
    streams.orders_to_bronze(spark, sf001, bronze, checkpoint)
    first = read_table(spark, bronze)
    source = read_source(spark, sf001, "sales_salesorderheader")
    assert first.count() == source.count()
    assert set(source.columns) <= set(first.columns) and {"month_key", "last_update"} <= set(first.columns)
    assert first.where(F.col("last_update").isNull()).count() == 0
    assert_same_rows(first.select(*source.columns), [tuple(r) for r in source.collect()])
    streams.orders_to_bronze(spark, sf001, bronze, checkpoint)
    assert read_table(spark, bronze).count() == source.count()


def test_silver_stream_restart_adds_nothing(spark, sf001):
    root = fresh()
    silver, checkpoint = f"{root}/silver", f"{root}/_checkpoint"
    streams.lines_to_silver(spark, sf001, silver, checkpoint)
    n = read_table(spark, silver).count()
    streams.lines_to_silver(spark, sf001, silver, checkpoint)
    assert read_table(spark, silver).count() == n == read_source(spark, sf001, "sales_salesorderdetail").count()


def test_upsert_stream_replay_changes_nothing(spark, sf001):
    root = fresh()
    sink = streams.latest_orders(spark, sf001, f"{root}/latest", f"{root}/_checkpoint")
    before = sorted(tuple(r) for r in sink.read().collect())
    version = sink.table.latest_version()
    frame = read_source(spark, sf001, "sales_salesorderheader").select(*streams.LATEST_COLUMNS)
    sink(frame, 0)
    assert sink.table.latest_version() == version
    assert sorted(tuple(r) for r in sink.read().collect()) == before


def test_latest_version_sink_appends_batches_and_compacts(spark):
    import datetime as dt

    from stratum.streaming.sinks import LatestVersionSink

    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    batches = [
        [(1, "new", t[0]), (2, "new", t[0]), (2, "new", t[0])],
        [(1, "paid", t[2]), (3, "new", t[1]), (2, "late", t[0])],
        [(1, "late", t[1]), (4, None, t[3]), (3, "paid", t[4])],
    ]
    schema = "orderid BIGINT, status STRING, modifieddate TIMESTAMP_NTZ"
    sink = LatestVersionSink(spark, fresh() + "/latest", ["orderid"], "modifieddate")
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, schema), i)
        if i == 1:
            # A compaction leaves one data version that holds every key once.
            sink.compact()
            assert len(sink.table.data_versions()) == 1
            assert sink.table.read().count() == 3
    newest = {}
    for rows in batches:
        for k, status, ts in rows:
            if k not in newest or ts > newest[k][2]:
                newest[k] = (k, status, ts)
    assert sorted(tuple(r) for r in sink.read().collect()) == sorted(newest.values())
    assert len(sink.table.data_versions()) == 2


def test_two_checkpoints_feed_one_table_without_losing_batches(spark, tmp_path):
    from stratum.streaming.sinks import BatchFolderSink, LatestVersionSink
    from stratum.streaming.streams import drain, run_batches

    folders = BatchFolderSink(str(tmp_path / "folders"))
    latest = LatestVersionSink(spark, str(tmp_path / "latest"), ["k"], "t")
    for n in (0, 1):
        # Ten made-up rows for each stream, in two files and so in two batches.
        for half in (0, 1):
            spark.range(10 * n + 5 * half, 10 * n + 5 * half + 5, 1, 1).selectExpr("id k", "id t").write.mode("append").parquet(str(tmp_path / f"in{n}"))
        for name, sink in (("a", folders), ("b", latest), ("a", folders), ("b", latest)):
            stream = spark.readStream.schema("k long, t long").option("maxFilesPerTrigger", "1").parquet(str(tmp_path / f"in{n}"))
            drain(run_batches(stream, sink, str(tmp_path / f"checkpoint-{name}{n}")))
    assert sorted(r.k for r in folders.read(spark).collect()) == list(range(20))
    assert sorted(r.k for r in latest.read().collect()) == list(range(20))
