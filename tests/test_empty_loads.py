"""Tables and marts without rows pass through every layer like any other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum.plans.layers import Lake
from stratum.plans.runner import run_layers
from stratum.session import scratch_dir
from stratum.sources.source import ParquetSource


class EmptyTable:
    """A source in which one table has no rows yet."""

    def __init__(self, source, name):
        self.source, self.name = source, name

    def __getattr__(self, attribute):
        return getattr(self.source, attribute)

    def read(self, table):
        df = self.source.read(table)
        return df.limit(0) if table == self.name else df


def test_an_empty_table_and_its_marts_are_written(spark, odd):
    lake = Lake(scratch_dir(spark, "test-empty"))
    reports = run_layers(spark, EmptyTable(ParquetSource(spark, odd), "sales_creditcard"), lake, dt.datetime(2025, 1, 1), mode="full")
    assert {r.status for r in reports} == {"ok"}
    rows = {(r.layer, r.table_name): (r.rows_written, r.high_water_mark) for r in reports}
    for layer in ("landing", "bronze", "silver"):
        assert rows[layer, "sales_creditcard"] == (0, None)
        assert lake.require(spark, layer, "sales_creditcard").count() == 0
    card_marts = [r for r in reports if r.layer == "gold" and "card" in r.table_name]
    assert [r.rows_written for r in card_marts] == [0]
    assert lake.require(spark, "gold", card_marts[0].table_name).count() == 0
    # The table's first rows arrive: the next run takes them in.
    later = run_layers(spark, ParquetSource(spark, odd), lake, dt.datetime(2025, 1, 2), mode="refresh")
    assert {r.status for r in later} <= {"ok", "no_new_rows"}
    assert lake.require(spark, "silver", "sales_creditcard").count() == ParquetSource(spark, odd).read("sales_creditcard").count()
    assert lake.require(spark, "gold", card_marts[0].table_name).where(F.col("month_key") > "0000-00").count() > 0
