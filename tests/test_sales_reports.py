"""Sales reports and column profiles on rows small enough to check by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from stratum.jobs.tables import profile_source_columns
from stratum.operators import sales_reports as reports
from stratum.operators.profile import profile_columns
from tests.conftest import duck

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
MAY, JUNE = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
ORDER = (
    "salesorderid bigint, customerid bigint, salespersonid bigint, territoryid int, creditcardid bigint, currencyrateid bigint,"
    " subtotal decimal(19,4), totaldue decimal(19,4), orderdate timestamp_ntz, modifieddate timestamp_ntz"
)


@pytest.fixture(scope="module")
def orders(spark):
    def order(number, customer, seller, card, rate, amount, day=MAY, changed=NEW):
        return (number, customer, seller, 3, card, rate, Decimal(amount), Decimal(amount), day, changed)

    rows = [
        order(1, 10, 7, 100, 1, "5", changed=OLD),  # replaced by the next
        order(1, 10, 7, 100, 1, "10"),
        order(1, 10, 7, 100, 1, "10"),  # repeated
        order(2, 11, 8, 101, 2, "20", JUNE),
        order(3, 11, None, None, None, "40", JUNE),
        order(4, 12, 7, 102, 9, "80"),
        order(5, 99, 7, 100, 1, "160"),  # no such customer
    ]
    return spark.createDataFrame(rows, ORDER)


@pytest.fixture(scope="module")
def customers(spark):
    # Customers 10 and 11 share store 1; customer 12 left store 1 and is a person now.
    rows = [(10, None, 1, NEW), (11, 501, 1, NEW), (12, None, 1, OLD), (12, 502, None, NEW)]
    return spark.createDataFrame(rows, "customerid bigint, personid bigint, storeid bigint, modifieddate timestamp_ntz")


def table(spark, columns, *rows):
    return spark.createDataFrame([(*r, NEW) for r in rows], f"{columns}, modifieddate timestamp_ntz")


def rows(df):
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()}


def test_store_accounts(spark, orders, customers):
    stores = table(spark, "businessentityid bigint, name string, salespersonid bigint", (1, "Hill", 7), (2, "Hill", None))
    assert rows(reports.store_accounts(orders, customers, stores)) == {
        (1, "Hill", 7, 3, 70.0, JUNE, 1, 1),
        (2, "Hill", None, 0, 0.0, None, 0, 0),
    }


def test_a_store_without_a_salesperson_owns_no_order(spark, orders, customers):
    stores = table(spark, "businessentityid bigint, name string, salespersonid bigint", (1, "Hill", None))
    assert rows(reports.store_accounts(orders, customers, stores)) == {(1, "Hill", None, 3, 70.0, JUNE, 0, 2)}


def test_sales_in_currency(spark, orders):
    rates = table(spark, "currencyrateid bigint, tocurrencycode string, averagerate decimal(19,4)", (1, "EUR", Decimal("1.5")), (2, "XXX", Decimal(2)))
    currencies = table(spark, "currencycode string, name string", ("EUR", "Euro"))
    assert rows(reports.sales_in_currency(orders, rates, currencies)) == {
        ("EUR", "2024-05", "Euro", 2, 170.0, 255.0),
        ("XXX", "2024-06", None, 1, 20.0, 40.0),
        (None, "2024-05", None, 1, 80.0, None),
        (None, "2024-06", None, 1, 40.0, None),
    }


def test_sales_by_reason(spark, orders):
    given = table(spark, "salesorderid bigint, salesreasonid bigint", (1, 1), (1, 2), (1, 2), (2, 1), (3, 5), (4, None), (77, 3))
    reasons = table(spark, "salesreasonid bigint, name string, reasontype string", (1, "Price", "Other"), (2, "Review", "Press"), (3, "Advert", "Press"))
    assert rows(reports.sales_by_reason(orders, given, reasons)) == {
        (1, "Price", "Other", 2, 30.0, 25.0),
        (2, "Review", "Press", 1, 10.0, 5.0),
        (3, "Advert", "Press", 0, 0.0, 0.0),
        (5, None, None, 1, 40.0, 40.0),
        (None, None, None, 2, 240.0, 240.0),
    }


def test_sales_by_assignment(spark, orders):
    columns = "businessentityid bigint, territoryid bigint, startdate timestamp_ntz, enddate timestamp_ntz"
    # Salesperson 7 has two assignments that meet on the order date; that of 8 starts too late.
    assigned = table(spark, columns, (7, 1, OLD, MAY), (7, 2, MAY, None), (8, 3, dt.datetime(2024, 6, 2), None))
    assert rows(reports.sales_by_assignment(orders, assigned)) == {(7, 2, 3, 3, 250.0), (8, None, 3, 1, 20.0)}


def test_orders_on_foreign_cards(spark, orders, customers):
    holders = table(spark, "businessentityid bigint, creditcardid bigint", (501, 101), (600, 102), (601, 102), (601, 102))
    assert rows(reports.orders_on_foreign_cards(orders, customers, holders)) == {(4, 12, 502, 102, 2, MAY, 80.0)}
    assert {(r.salesorderid, r.holders) for r in reports.orders_on_foreign_cards(orders, customers, holders.limit(0)).collect()} == {(2, 0), (4, 0)}


def test_reports_on_no_orders(spark, orders, customers):
    none = orders.limit(0)
    stores = table(spark, "businessentityid bigint, name string, salespersonid bigint", (1, "Hill", 7))
    assert rows(reports.store_accounts(none, customers, stores)) == {(1, "Hill", 7, 0, 0.0, None, 0, 0)}
    holders = table(spark, "businessentityid bigint, creditcardid bigint", (501, 101))
    assert rows(reports.orders_on_foreign_cards(none, customers, holders)) == set()


def test_profile_tells_texts_apart_by_anything(spark):
    values = [("a", 1), ("A", 1), ("a ", None), ("é", 2), ("é", 2), ("", None), ("  ", None), ("\t", None), (None, 1)]
    df = spark.createDataFrame(values, "`a text` string, number int")
    found = {r.column_name: tuple(r)[2:] for r in profile_columns({"t": df}).collect()}
    assert found == {"a text": (9, 1, 8, 2), "number": (9, 4, 2, None)}
    twice = {r.column_name: tuple(r)[2:] for r in profile_columns({"t": df.union(df)}).collect()}
    assert twice == {"a text": (18, 2, 8, 4), "number": (18, 8, 2, None)}
    empty = {r.column_name: tuple(r)[2:] for r in profile_columns({"t": df.limit(0)}).collect()}
    assert empty == {"a text": (0, 0, 0, 0), "number": (0, 0, 0, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_of_all_extracts_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con, want = duck(folder), set()
    for name in sorted(f.removesuffix(".parquet") for f in os.listdir(folder) if f.startswith(("sales_", "person_", "production_", "purchasing_", "human"))):
        for column, kind, *_ in con.sql(f"DESCRIBE {name}").fetchall():
            blank = f"count(*) FILTER (trim(\"{column}\", ' ') = '')" if kind == "VARCHAR" else "NULL"
            counts = con.sql(f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}"), {blank} FROM {name}').fetchall()
            want.add((name, column, *counts[0]))
    got = [tuple(r) for r in profile_source_columns(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
