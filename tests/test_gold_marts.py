from __future__ import annotations

import pytest

from stratum.jobs import gold, loads, reference_sql
from tests.conftest import assert_same_rows, duck
from tests.plain_marts import plain_mart

ORDER_MARTS = [
    "gold_sales_by_country",
    "gold_sales_per_customer",
    "gold_sales_per_employee",
    "gold_sales_per_city_country",
    "gold_quantity_sales_per_ship_method",
    "gold_sales_per_card_type",
]


@pytest.mark.parametrize("name", ORDER_MARTS)
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_order_mart_matches_plain_python(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(gold, name)(spark, folder), plain_mart(folder, name))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_product_mart_matches_reference_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = duck(folder).sql(reference_sql("gold_quantity_sales_per_product")).fetchall()
    assert_same_rows(gold.gold_quantity_sales_per_product(spark, folder), want)


@pytest.mark.parametrize("job", [loads.full_build_gold, loads.run_all_layers_full])
def test_full_runs_report_the_rows_of_every_layer(spark, odd, job):
    reports = {(r.layer, r.table_name): r for r in job(spark, odd).collect()}
    assert {r.status for r in reports.values()} == {"ok"}
    for name in ORDER_MARTS:
        rows = plain_mart(odd, name)
        report = reports["gold", name]
        assert (report.rows_written, report.high_water_mark) == (len(rows), max(r[-1] for r in rows))
    for (layer, table), report in reports.items():
        if layer != "gold":
            source = spark.read.parquet(f"{odd}/{table}.parquet")
            assert (report.rows_written, report.high_water_mark) == (source.count(), source.agg({"modifieddate": "max"}).first()[0])


def test_full_gold_layer_matches_marts_built_from_source(spark, odd):
    """Gold written by the full runner (current tables shared by the marts) equals each mart."""
    import datetime as dt

    from stratum.operators.marts import MARTS
    from stratum.plans.layers import Lake
    from stratum.plans.runner import run_layers
    from stratum.session import scratch_dir
    from stratum.sources.source import ParquetSource, silver_from_source

    lake = Lake(scratch_dir(spark, "test-lake"))
    run_layers(spark, ParquetSource(spark, odd), lake, dt.datetime(2025, 1, 1), mode="full")
    for m in MARTS:
        written = lake.require(spark, "gold", m.name).drop("last_update", "month_key")
        expected = m.build(silver_from_source(spark, odd, m.reads))
        assert_same_rows(written.select(*expected.columns), [tuple(r) for r in expected.collect()])


def test_changed_reference_row_counts_once_under_its_newest_version(spark):
    """A territory moved to another country arrives as a second version; orders count once."""
    import datetime as dt
    from decimal import Decimal

    from stratum.operators.marts import sales_by_country

    t0, t1 = dt.datetime(2022, 1, 1), dt.datetime(2022, 6, 1)
    header = spark.createDataFrame(
        [(1, 1, Decimal("10.40"), t0), (2, 1, Decimal("5.20"), t0), (3, 2, Decimal("1.00"), t0), (4, None, Decimal("2.00"), t0)],
        "salesorderid BIGINT, territoryid INT, subtotal DECIMAL(10,2), modifieddate TIMESTAMP_NTZ",
    )
    territory = spark.createDataFrame(
        [(1, "AA", t0), (1, "BB", t1), (2, "AA", t0), (2, "AA", t0)],
        "territoryid INT, countryregioncode STRING, modifieddate TIMESTAMP_NTZ",
    )
    country = spark.createDataFrame(
        [("AA", "Avalon", t0), ("BB", "Brisa", t0), ("BB", "Brisa Nova", t1)],
        "countryregioncode STRING, name STRING, modifieddate TIMESTAMP_NTZ",
    )
    tables = {"sales_salesorderheader": header, "sales_salesterritory": territory, "person_countryregion": country}
    got = {tuple(r) for r in sales_by_country(tables).collect()}
    assert got == {("BRISA NOVA", 2, Decimal("16"), t0), ("AVALON", 1, Decimal("1"), t0)}


def test_refresh_run_after_a_full_load_writes_nothing(spark, odd):
    import datetime as dt

    from stratum.plans.layers import Lake
    from stratum.plans.runner import run_layers
    from stratum.session import scratch_dir
    from stratum.sources.source import ParquetSource

    lake = Lake(scratch_dir(spark, "test-refresh-noop"))
    source = ParquetSource(spark, odd)
    run_layers(spark, source, lake, dt.datetime(2025, 1, 1), mode="full")
    reports = run_layers(spark, source, lake, dt.datetime(2025, 1, 2), mode="refresh")
    assert {(r.layer, r.status) for r in reports} == {
        ("landing", "no_new_rows"), ("bronze", "no_new_rows"), ("silver", "no_new_rows"), ("gold", "no_new_rows")
    }
    assert sum(r.rows_written for r in reports) == 0


def test_marts_refreshed_together_reduce_the_order_headers_once(spark, odd, monkeypatch):
    import datetime as dt

    from pyspark.sql import functions as F

    from stratum.operators.marts import HEADER, MARTS
    from stratum.plans import refresh, runner
    from stratum.plans.layers import Lake
    from stratum.session import scratch_dir
    from stratum.sources.source import ParquetSource, silver_from_source

    class Earlier(ParquetSource):
        def read(self, name):
            return super().read(name).where(F.col("modifieddate") <= F.lit("2022-01-01").cast("timestamp_ntz"))

    reduced = []

    def current(df, table):
        reduced.append(table)
        return current_versions(df, table)

    current_versions = refresh.current
    lake = Lake(scratch_dir(spark, "test-refresh-together"))
    runner.run_layers(spark, Earlier(spark, odd), lake, dt.datetime(2025, 1, 1), mode="full")
    monkeypatch.setattr(refresh, "current", current)
    monkeypatch.setattr("stratum.plans.layers.current", current)
    runner.run_layers(spark, ParquetSource(spark, odd), lake, dt.datetime(2025, 1, 2), mode="refresh")
    assert reduced.count(HEADER) == 1
    for m in MARTS:
        want = m.build(silver_from_source(spark, odd, m.reads))
        assert_same_rows(lake.require(spark, "gold", m.name).select(*want.columns), [tuple(r) for r in want.collect()])
