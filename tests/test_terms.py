"""Customer histories, quota attainment and special-offer terms on rows small enough to check by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stratum.functions.columns import OPEN_END
from stratum.jobs import terms

JAN, FEB, MAR, APR = (dt.datetime(2024, month, 1) for month in (1, 2, 3, 4))


def write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_each_customer_version_holds_until_the_next(spark, tmp_path):
    schema = "customerid bigint, personid bigint, storeid bigint, territoryid int, rowguid string, modifieddate timestamp_ntz"
    second = (1, 5, 8, 2, "a", MAR)
    write(spark, tmp_path, "sales_customer", schema, [second, (1, 5, None, 1, "a", JAN), second, (2, None, 9, None, "b", FEB)])
    assert {tuple(r) for r in terms.customer_version_history(spark, str(tmp_path)).collect()} == {
        (1, JAN, MAR, False, 5, -1, 1),
        (1, MAR, OPEN_END, True, 5, 8, 2),
        (2, FEB, OPEN_END, True, -1, 9, None),
    }


def test_sales_count_towards_the_quota_in_force(spark, tmp_path):
    quota = "businessentityid bigint, quotadate timestamp_ntz, salesquota decimal(19,4), modifieddate timestamp_ntz"
    quotas = [(7, JAN, Decimal(50), JAN), (7, JAN, Decimal(100), FEB), (7, MAR, Decimal(0), MAR), (8, JAN, Decimal(10), JAN)]
    write(spark, tmp_path, "sales_salespersonquotahistory", quota, quotas)
    order = "salesorderid bigint, salespersonid bigint, orderdate timestamp_ntz, subtotal decimal(19,4), modifieddate timestamp_ntz"
    orders = [
        (1, 7, JAN, Decimal(999), JAN),  # replaced by the next
        (1, 7, JAN, Decimal(20), FEB),
        (2, 7, FEB, Decimal(5), FEB),
        (3, 7, MAR, Decimal(40), MAR),  # on the day that the next quota begins
        (4, 7, dt.datetime(2023, 12, 31), Decimal(80), JAN),  # before any quota
        (5, None, FEB, Decimal(160), FEB),
    ]
    write(spark, tmp_path, "sales_salesorderheader", order, orders)
    assert {tuple(r) for r in terms.quota_attainment_per_period(spark, str(tmp_path)).collect()} == {
        (7, JAN, MAR, Decimal(100), 2, Decimal(25), 0.25),
        (7, MAR, OPEN_END, Decimal(0), 1, Decimal(40), None),
        (8, JAN, OPEN_END, Decimal(10), 0, Decimal(0), 0.0),
    }


def test_every_broken_term_is_named(spark, tmp_path):
    offer = "specialofferid bigint, discountpct decimal(19,4), minqty int, maxqty int, startdate timestamp_ntz, enddate timestamp_ntz"
    write(spark, tmp_path, "sales_specialoffer", offer, [(1, Decimal("0.1"), 2, 5, FEB, MAR), (2, Decimal(0), 0, None, JAN, APR)])
    write(spark, tmp_path, "sales_specialofferproduct", "specialofferid bigint, productid bigint", [(1, 70), (2, 70)])
    dates = [(1, FEB, FEB), (2, APR, APR)]
    write(spark, tmp_path, "sales_salesorderheader", "salesorderid bigint, orderdate timestamp_ntz, modifieddate timestamp_ntz", dates)
    line = (
        "salesorderdetailid bigint, salesorderid bigint, specialofferid int, productid int, orderqty smallint,"
        " unitpricediscount decimal(19,4), modifieddate timestamp_ntz"
    )
    tenth, none = Decimal("0.1"), Decimal(0)
    lines = [
        (1, 1, 1, 70, 5, tenth, FEB),  # keeps every term
        (2, 2, 1, 71, 6, none, FEB),  # breaks all four
        (3, 1, 1, 70, 1, tenth, FEB),  # too few
        (4, 99, 2, 70, 900, none, FEB),  # no such order, no greatest quantity
        (5, 2, 3, 71, 6, tenth, FEB),
    ]
    write(spark, tmp_path, "sales_salesorderdetail", line, lines)
    found = {(r.salesorderdetailid, r.breach) for r in terms.special_offer_terms_audit(spark, str(tmp_path)).collect()}
    assert found == {(2, "product"), (2, "dates"), (2, "quantity"), (2, "discount"), (3, "quantity"), (5, "unknown_offer")}
