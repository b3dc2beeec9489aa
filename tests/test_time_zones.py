"""Change timestamps with a time zone load completely, whatever zones machine and session are in."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from stratum.plans.layers import Lake, extract_full, extract_incremental
from stratum.session import scratch_dir


class ZonedSource:
    """A source whose rows change at the given hours, UTC, of one made-up day."""

    def __init__(self, spark, hours):
        self.spark, self.hours = spark, hours

    def read(self, table):
        rows = [(k, "Visa", dt.datetime(2024, 3, 1, h, tzinfo=dt.UTC)) for k, h in enumerate(self.hours)]
        return self.spark.createDataFrame(rows, "creditcardid int, cardtype string, modifieddate timestamp")


@pytest.fixture
def machine_and_session_apart(spark):
    zone, machine = spark.conf.get("spark.sql.session.timeZone"), os.environ.get("TZ")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)
    if machine is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = machine
    time.tzset()


@pytest.mark.parametrize("lookback", [None, dt.timedelta(hours=2)])
def test_every_new_row_is_loaded_once(spark, machine_and_session_apart, lookback):
    lake, load = Lake(scratch_dir(spark, "test-zones")), dt.datetime(2025, 1, 1)
    extract_full(ZonedSource(spark, [3, 5]), lake, "sales_creditcard", load)
    report = extract_incremental(spark, ZonedSource(spark, [3, 5, 6, 7, 8, 20]), lake, "sales_creditcard", load, lookback)
    assert report.rows_written == 4
    stored = lake.require(spark, "landing", "sales_creditcard").orderBy("creditcardid").collect()
    assert [r.modifieddate for r in stored] == [dt.datetime(2024, 3, 1, h) for h in (3, 5, 6, 7, 8, 20)]
