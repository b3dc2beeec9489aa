"""Cleansing rules of the tables the marts do not read, on small rows built here.

These tables are not among the shared test tables, so each test builds a handful of
rows (with NULLs and a repeated row) and compares the rule with the expected rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from stratum.catalog import ALL_TABLE_NAMES, TABLE_NAMES, spec
from stratum.operators.cleansing import RULES, cleanse, rule_for
from stratum.operators.marts import sales_per_employee

TS = dt.datetime(2023, 5, 31, 23, 59, 59)
OPEN_END = dt.datetime(2099, 12, 12)


def test_every_table_has_a_rule_and_a_key():
    assert set(RULES) == set(ALL_TABLE_NAMES)
    assert len(ALL_TABLE_NAMES) == 27
    assert set(TABLE_NAMES) < set(ALL_TABLE_NAMES)
    for name in ALL_TABLE_NAMES:
        assert spec(name).keys
    with pytest.raises(ValueError):
        rule_for("sales_nothing")


def test_territory_history_closes_open_end(spark):
    schema = "businessentityid BIGINT, territoryid INT, startdate TIMESTAMP_NTZ, enddate TIMESTAMP_NTZ, rowguid STRING, modifieddate TIMESTAMP_NTZ"
    rows = [
        (275, 2, dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1), "g1", TS),
        (275, 3, dt.datetime(2022, 1, 1), None, "g2", TS),
        (275, 3, dt.datetime(2022, 1, 1), None, "g2", TS),
    ]
    out = cleanse(spark.createDataFrame(rows, schema), "sales_salesterritoryhistory")
    assert out.columns == [
        "businessentityid", "territoryid", "startdate", "enddate", "rowguid", "modifieddate", "month_key",
    ]
    assert isinstance(out.schema["enddate"].dataType, T.TimestampNTZType)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(
        [
            (275, 2, dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1), "g1", TS, "2023-05"),
            (275, 3, dt.datetime(2022, 1, 1), OPEN_END, "g2", TS, "2023-05"),
            (275, 3, dt.datetime(2022, 1, 1), OPEN_END, "g2", TS, "2023-05"),
        ]
    )


SPECIAL_OFFER = (
    "specialofferid INT, description STRING, discountpct DECIMAL(10,4), type STRING, category STRING, "
    "minqty INT, maxqty INT, startdate TIMESTAMP_NTZ, enddate TIMESTAMP_NTZ, rowguid STRING, "
    "modifieddate TIMESTAMP_NTZ"
)


def test_special_offer_fills_max_quantity(spark):
    start, end = dt.datetime(2020, 1, 1), dt.datetime(2025, 1, 1)
    rows = [
        (1, "No Discount", Decimal("0"), "No Discount", "No Discount", 0, None, start, end, "a", TS),
        (2, "Volume Discount", Decimal("0.02"), "Volume Discount", "Reseller", 11, 14, start, end, "b", TS),
        (3, None, None, None, None, 0, None, start, None, "c", TS),
    ]
    df = spark.createDataFrame(rows, SPECIAL_OFFER)
    out = cleanse(df, "sales_specialoffer")
    assert out.columns[-1] == "month_key"
    got = {r.specialofferid: (r.type, r.maxqty, r.enddate) for r in out.collect()}
    assert got == {1: ("No Discount", 0, end), 2: ("Volume Discount", 14, end), 3: (None, 0, None)}
    # The original rule's quoting turned the type column into the text "type".
    as_written = cleanse(df, "sales_specialoffer", as_written=True)
    assert {r.type for r in as_written.collect()} == {"type"}


def test_store_and_employee_projections(spark):
    stores = spark.createDataFrame(
        [(1, "Bike Shop", 279, "demo", "s1", TS), (2, None, None, None, "s2", TS)],
        "businessentityid BIGINT, name STRING, salespersonid BIGINT, demographics STRING, rowguid STRING, modifieddate TIMESTAMP_NTZ",
    )
    out = cleanse(stores, "sales_store")
    assert out.columns == ["businessentityid", "name", "salespersonid", "rowguid", "modifieddate", "month_key"]
    assert sorted((r.businessentityid, r.name, r.salespersonid) for r in out.collect()) == [
        (1, "Bike Shop", 279),
        (2, None, None),
    ]
    employees = spark.createDataFrame(
        [(280, "NI1", "login", "Sales Rep", dt.date(1980, 2, 1), "F", dt.date(2019, 1, 1), "e1", TS)],
        "businessentityid BIGINT, nationalidnumber STRING, loginid STRING, jobtitle STRING, birthdate DATE, "
        "gender STRING, hiredate DATE, rowguid STRING, modifieddate TIMESTAMP_NTZ",
    )
    out = cleanse(employees, "humanresources_employee")
    assert out.columns == [
        "businessentityid", "nationalidnumber", "jobtitle", "gender", "hiredate", "rowguid", "modifieddate", "month_key",
    ]
    assert [tuple(r) for r in out.collect()] == [
        (280, "NI1", "Sales Rep", "F", dt.date(2019, 1, 1), "e1", TS, "2023-05")
    ]


@pytest.mark.parametrize(
    "table",
    [
        "sales_countryregioncurrency", "sales_currency", "sales_currencyrate", "sales_personcreditcard",
        "sales_salesorderheadersalesreason", "sales_salespersonquotahistory", "sales_salesreason",
        "sales_salestaxrate", "sales_shoppingcartitem", "sales_specialofferproduct", "humanresources_department",
    ],
)
def test_pass_through_rules_keep_every_row_and_column(spark, table):
    rows = [(1, "x", None, TS), (1, "x", None, TS), (2, None, Decimal("1.5"), dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id BIGINT, label STRING, amount DECIMAL(19,4), modifieddate TIMESTAMP_NTZ")
    out = cleanse(df, table)
    assert out.columns == ["id", "label", "amount", "modifieddate", "month_key"]
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: (r[0], r[3]))
    assert got == [(1, "x", None, TS, "2023-05"), (1, "x", None, TS, "2023-05"), (2, None, Decimal("1.5"), dt.datetime(2020, 1, 1), "2020-01")]


def test_employee_table_limits_the_employee_mart(spark):
    t0, t1 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    header = spark.createDataFrame(
        [(1, 279, t0), (2, 279, t0), (3, 280, t0), (3, 280, t1), (4, -1, t0), (5, 281, t1)],
        "salesorderid BIGINT, salespersonid BIGINT, modifieddate TIMESTAMP_NTZ",
    )
    salesperson = spark.createDataFrame([(279, t0), (280, t0), (281, t0)], "businessentityid BIGINT, modifieddate TIMESTAMP_NTZ")
    person = spark.createDataFrame(
        [(279, "Ann", "Lee", t0), (280, "Bo", None, t0), (281, "Cy", "Ng", t0), (281, "Cy", "Ngo", t1)],
        "businessentityid BIGINT, firstname STRING, lastname STRING, modifieddate TIMESTAMP_NTZ",
    )
    tables = {"sales_salesorderheader": header, "sales_salesperson": salesperson, "person_person": person}
    # Order 3's newest version is at t1; person 281's newest name is "Cy Ngo".
    every = {tuple(r) for r in sales_per_employee(tables).collect()}
    assert every == {(279, "ANN LEE", 2, t0), (280, None, 1, t1), (281, "CY NGO", 1, t1)}
    employee = spark.createDataFrame([(279, t0), (281, t0), (281, t0)], "businessentityid BIGINT, modifieddate TIMESTAMP_NTZ")
    limited = {tuple(r) for r in sales_per_employee({**tables, "humanresources_employee": employee}).collect()}
    assert limited == {(279, "ANN LEE", 2, t0), (281, "CY NGO", 1, t1)}
