"""Sales reports over tables that no mart reads: stores, currencies, reasons, territories, card holders.

Each report takes the tables as the source delivers them, with all their versions, and
works on the current version of each key.  Orders are summed on the columns that a
lookup needs before they meet it, so an account, salesperson or currency that holds
much of all orders enters the join as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.catalog import CURSOR
from stratum.functions.columns import close_open_end, month_of
from stratum.operators.latest import current

AMOUNT = "decimal(29,4)"


def _orders(headers: DataFrame, *columns: str) -> DataFrame:
    return current(headers.select("salesorderid", *columns, CURSOR), "sales_salesorderheader").drop(CURSOR)


def _total(column: str, kind: str = AMOUNT) -> F.Column:
    """Sum of a column, 0 where there is nothing to sum."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def store_accounts(headers: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and sales of each store, and how many its own salesperson took.

    A store's orders are those of all customers that name it.  Orders without a salesperson
    count in neither ``own_orders`` nor ``other_orders``.
    """
    taken = (
        _orders(headers, "customerid", "salespersonid", "subtotal", "orderdate")
        .groupBy("customerid", F.col("salespersonid").alias("seller"))
        .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("amount"), F.max("orderdate").alias("last"))
    )
    accounts = current(customers.select("customerid", "storeid", CURSOR), "sales_customer").where("storeid is not null").drop(CURSOR)
    known = current(stores, "sales_store").select(F.col("businessentityid").alias("storeid"), F.col("name").alias("store_name"), "salespersonid")
    own = F.col("seller").eqNullSafe(F.col("salespersonid")) & F.col("seller").isNotNull()
    return (
        known.join(taken.join(accounts, "customerid"), "storeid", "left")
        .withColumns({"own": F.when(own, F.col("orders")), "other": F.when(F.col("seller").isNotNull() & ~own, F.col("orders"))})
        .groupBy(*known.columns)
        .agg(
            _total("orders", "bigint").alias("order_count"),
            _total("amount").alias("sales"),
            F.max("last").alias("last_orderdate"),
            _total("own", "bigint").alias("own_orders"),
            _total("other", "bigint").alias("other_orders"),
        )
    )


def sales_in_currency(headers: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Sales per order month in the currency that each order was charged in.

    Orders without a known rate form rows of their own, with NULL for the currency and
    its amount.
    """
    charged = (
        _orders(headers, "currencyrateid", "orderdate", "subtotal")
        .groupBy("currencyrateid", month_of("orderdate").alias("order_month"))
        .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("amount"))
    )
    rate = current(rates, "sales_currencyrate").select("currencyrateid", F.col("tocurrencycode").alias("currencycode"), "averagerate")
    names = current(currencies, "sales_currency").select("currencycode", F.col("name").alias("currency_name"))
    return (
        charged.join(rate, "currencyrateid", "left")
        .withColumn("local", F.col("amount").cast("double") * F.col("averagerate").cast("double"))
        .groupBy("currencycode", "order_month")
        .agg(F.sum("orders").alias("order_count"), F.sum("amount").cast(AMOUNT).alias("sales"), F.sum("local").alias("local_sales"))
        .join(names, "currencycode", "left")
        .select("currencycode", "order_month", "currency_name", "order_count", "sales", "local_sales")
    )


def sales_by_reason(headers: DataFrame, given: DataFrame, reasons: DataFrame) -> DataFrame:
    """Sales per reason for buying; ``shared_sales`` splits an order evenly among its reasons.

    Orders without a reason share one row with a NULL id.  Reasons that no order names
    have zeros, and reasons that only orders know have no name.
    """
    named = given.where("salesreasonid is not null").groupBy("salesorderid").agg(F.collect_set("salesreasonid").alias("named"))
    # Orders with equally many reasons are summed exactly before the sum is divided.
    sums = (
        _orders(headers, "subtotal")
        .join(named, "salesorderid", "left")
        .select("subtotal", F.greatest(F.size("named"), F.lit(1)).alias("shares"), F.explode_outer("named").alias("salesreasonid"))
        .groupBy("salesreasonid", "shares")
        .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("amount"))
        .withColumn("shared", F.col("amount").cast("double") / F.col("shares"))
        .groupBy("salesreasonid")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"), F.sum("shared").alias("shared"))
    )
    known = current(reasons, "sales_salesreason").select("salesreasonid", F.col("name").alias("reason_name"), "reasontype")
    return sums.join(known, "salesreasonid", "full").select(
        "salesreasonid",
        "reason_name",
        "reasontype",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("sales"),
        F.coalesce("shared", F.lit(0.0)).alias("shared_sales"),
    )


def sales_by_assignment(headers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sales by the territory a salesperson was assigned to on the order date and the one booked.

    Both ends of an assignment count.  Of several in force, the one that started last applies.
    """
    days = (
        _orders(headers, "salespersonid", "orderdate", "territoryid", "subtotal")
        .where("salespersonid is not null")
        .groupBy("salespersonid", "orderdate", F.col("territoryid").alias("booked_territoryid"))
        .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("amount"))
    )
    terms = close_open_end(current(assignments, "sales_salesterritoryhistory"), "enddate").select(
        "businessentityid", "startdate", "enddate", "territoryid"
    )
    in_force = (F.col("salespersonid") == F.col("businessentityid")) & F.col("orderdate").between(F.col("startdate"), F.col("enddate"))
    newest = F.max(F.when(F.col("startdate").isNotNull(), F.struct("startdate", "territoryid")))
    return (
        days.join(terms, in_force, "left")
        .groupBy(*days.columns)
        .agg(newest["territoryid"].alias("assigned_territoryid"))
        .groupBy("salespersonid", "assigned_territoryid", "booked_territoryid")
        .agg(F.sum("orders").alias("order_count"), F.sum("amount").cast(AMOUNT).alias("sales"))
    )


def orders_on_foreign_cards(headers: DataFrame, customers: DataFrame, holders: DataFrame) -> DataFrame:
    """Orders of persons who paid with a card that is not registered to them, with the card's number of holders.

    Registered payments leave first, so only the few others look up their holders.
    """
    paid = _orders(headers, "customerid", "creditcardid", "orderdate", "totaldue").where("creditcardid is not null")
    persons = current(customers.select("customerid", "personid", CURSOR), "sales_customer").where("personid is not null").drop(CURSOR)
    register = holders.select("creditcardid", F.col("businessentityid").alias("personid")).distinct()
    counts = register.groupBy("creditcardid").agg(F.count("personid").alias("holders"))
    return (
        paid.join(persons, "customerid")
        .join(register, ["creditcardid", "personid"], "left_anti")
        .join(counts, "creditcardid", "left")
        .select(
            "salesorderid", "customerid", "personid", "creditcardid", F.coalesce("holders", F.lit(0)).alias("holders"), "orderdate", "totaldue"
        )
    )
