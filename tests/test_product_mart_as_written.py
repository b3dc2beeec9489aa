"""The product mart with its original defects, on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from stratum.operators.marts import BRIDGE, quantity_sales_per_product_as_written


def test_lines_repeat_per_offer_and_every_offer_counts_as_discount(spark):
    day = dt.datetime(2024, 1, 1)
    lines = [(1, 7, 1, 2, day), (2, 7, 3, 5, day), (3, 8, 1, 4, day), (4, 9, 1, 1, day)]
    tables = {
        "sales_salesorderdetail": spark.createDataFrame(
            lines, "salesorderdetailid long, productid int, specialofferid int, orderqty int, modifieddate timestamp_ntz"
        ),
        "production_product": spark.createDataFrame([(7, "Lamp"), (8, "Bell")], "productid int, name string"),
        BRIDGE: spark.createDataFrame([(1, 7), (3, 7), (4, 7), (1, 8), (1, 9)], "specialofferid long, productid long"),
    }
    rows = {tuple(r) for r in quantity_sales_per_product_as_written(tables).collect()}
    # Product 7: two lines of 7 units in all, three offers.  Product 9 is unknown.
    assert rows == {(7, "NAME", 21, 6, day), (8, "NAME", 4, 1, day)}
