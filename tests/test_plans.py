"""Plan checks: what reaches the Parquet scan, and what stays out of Python.

Plans are read through ``DataFrame.explain``, as a user would read them.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from stratum.catalog import CURSOR, MONTH_KEY
from stratum.functions.columns import newer_than
from stratum.jobs import gold
from stratum.operators.latest import latest_per_key
from stratum.operators.marts import MARTS
from stratum.plans import layers
from stratum.plans.layers import Lake
from stratum.session import scratch_dir
from stratum.sources.source import ParquetSource, read_source
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "InPandas", "MapInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_incremental_read_prunes_months_and_pushes_the_mark(spark, capsys):
    lake = Lake(scratch_dir(spark, "plan-lake"))
    source = ParquetSource(spark, data_dir("sf0.001"))
    layers.extract_full(source, lake, "sales_salesorderheader", dt.datetime(2025, 1, 1))
    table = lake.require(spark, "landing", "sales_salesorderheader")
    plan = plan_of(newer_than(table, dt.datetime(2022, 1, 1), CURSOR, MONTH_KEY), capsys)
    partition_filters = re.search(r"PartitionFilters: \[([^\n]*)\]", plan).group(1)
    assert MONTH_KEY in partition_filters and "2022-01" in partition_filters
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert f"GreaterThan({CURSOR}" in pushed


@pytest.mark.parametrize("name", [m.name for m in MARTS])
def test_marts_stay_in_the_jvm_and_read_only_needed_columns(spark, capsys, name):
    plan = plan_of(getattr(gold, name)(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    schemas = read_schemas(plan)
    assert schemas
    # Wide text columns no mart uses never leave the files.
    for unused in ("comment:", "demographics:", "purchaseordernumber:", "carriertrackingnumber:", "addressline2:"):
        assert not any(unused in s for s in schemas), (unused, schemas)


def test_current_version_limits_each_key_before_the_shuffle(spark, capsys):
    header = read_source(spark, data_dir("sf0.001"), "sales_salesorderheader")
    capsys.readouterr()
    latest_per_key(header, ["salesorderid"]).explain()
    lines = capsys.readouterr().out.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(salesorderid" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and line.rstrip().endswith("Partial"))
    # The tree prints top-down: the partial limit sits below the shuffle, on the map side.
    assert partial > exchange


def test_marts_on_shared_current_tables_do_not_reduce_the_headers_again(spark, capsys):
    from stratum.operators.marts import mart
    from stratum.plans.runner import run_layers

    lake = Lake(scratch_dir(spark, "plan-shared"))
    run_layers(spark, ParquetSource(spark, data_dir("sf0.001")), lake, dt.datetime(2025, 1, 1), mode="full", marts=())
    header_marts = [m for m in MARTS if m.fact == "sales_salesorderheader"]
    shared = layers.current_silver(spark, lake, header_marts, scratch_dir(spark, "plan-shared-current"))

    assert "rowguid" not in shared["sales_salesorderheader"].columns

    def simple_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    reduces = "Exchange hashpartitioning(salesorderid"
    # Reading silver directly, a mart shuffles the headers on their key to reduce them.
    own = header_marts[0]
    assert reduces in simple_plan(own.build(layers.mart_tables(spark, lake, own)))
    for m in header_marts:
        assert reduces not in simple_plan(mart(m.name).build(shared)), m.name


@pytest.mark.parametrize("name, key", [("gold_sales_per_employee", "salespersonid"), ("gold_sales_per_card_type", "creditcardid")])
def test_orders_without_a_partner_are_dropped_before_the_join(spark, capsys, name, key):
    plan = plan_of(getattr(gold, name)(spark, data_dir("sf0.001")), capsys)
    assert re.search(rf"NOT \(\w*{key}#?\d* = -1\)|NOT \(.*= -1\)", plan)
