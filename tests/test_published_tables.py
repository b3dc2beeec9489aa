"""Published lake tables as another session finds them."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from stratum.sources.compaction import compact_table
from stratum.sources.lake import append_table, replace_months
from stratum.sources.published import publish_table

SCHEMA = "id BIGINT, v STRING, modifieddate TIMESTAMP_NTZ, month_key STRING"


def test_another_session_reads_the_table_by_name(spark):
    root, database = tempfile.mkdtemp(prefix="stratum-published-"), f"layer_{uuid.uuid4().hex[:8]}"
    path = f"{root}/{database}/t's"
    assert not publish_table(spark, path, database, "t")
    rows = [(1, "a", dt.datetime(2023, 1, 2), "2023-01"), (2, "b", dt.datetime(2023, 2, 2), "2023-02"), (3, None, None, None)]
    later = [(4, "d", dt.datetime(2023, 3, 2), "2023-03"), (5, "e", dt.datetime(2023, 1, 3), "2023-01")]

    def found():
        assert publish_table(spark, path, database, "t")
        other = spark.newSession()
        assert [r.tableName for r in other.sql(f"SHOW TABLES IN {database}").collect()] == ["t"]
        return sorted(tuple(r) for r in other.sql(f"SELECT id, v, modifieddate, month_key FROM {database}.t").collect())

    append_table(spark.createDataFrame(rows, SCHEMA), path)
    assert found() == rows
    append_table(spark.createDataFrame(later, SCHEMA), path)
    assert found() == sorted(rows + later)
    compact_table(spark, path)
    assert found() == sorted(rows + later)
    replace_months(spark.createDataFrame(rows[:1], SCHEMA), path, ["2023-01", "2023-02"])
    assert found() == [rows[0], rows[2], later[0]]


def test_tables_that_are_not_split_by_month(spark):
    path, database = tempfile.mkdtemp(prefix="stratum-published-") + "/t", f"layer_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        append_table(spark.range(3), path, partition_by=())
    assert publish_table(spark, path, database, "t") and spark.newSession().table(f"{database}.t").count() == 6
