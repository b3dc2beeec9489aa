"""Reports on periods and terms: customer histories, quota attainment, special offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.catalog import CURSOR
from stratum.functions.columns import OPEN_END, ntz_literal
from stratum.operators.cleansing import cleanse
from stratum.operators.latest import current
from stratum.sources.source import read_source


def next_start(key: str, start: str) -> F.Column:
    """Start of the period that follows a row's own, among the rows with its key."""
    return F.lead(start).over(Window.partitionBy(key).orderBy(start))


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer version with the period in which it held, to look up any date.

    Repeated versions are folded before the window, so it sorts versions, not copies.
    """
    customers = cleanse(read_source(spark, source_dir, "sales_customer"), "sales_customer")
    versions = customers.dropDuplicates(["customerid", CURSOR]).withColumn("next", next_start("customerid", CURSOR))
    return versions.select(
        "customerid",
        F.col(CURSOR).alias("valid_from"),
        F.coalesce("next", ntz_literal(OPEN_END)).alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        "personid",
        "storeid",
        "territoryid",
    )


def quota_attainment_per_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each salesperson while a quota was in force, and their share of the quota.

    Orders are summed per salesperson and order date before they meet the quotas, which
    are few, so a salesperson with many orders does not overload a task.
    """
    quotas = current(read_source(spark, source_dir, "sales_salespersonquotahistory"), "sales_salespersonquotahistory")
    periods = quotas.select(
        "businessentityid",
        "quotadate",
        F.coalesce(next_start("businessentityid", "quotadate"), ntz_literal(OPEN_END)).alias("period_end"),
        "salesquota",
    )
    orders = read_source(spark, source_dir, "sales_salesorderheader").select("salesorderid", "salespersonid", "orderdate", "subtotal", CURSOR)
    days = (
        current(orders, "sales_salesorderheader")
        .where("salespersonid is not null")
        .groupBy("salespersonid", "orderdate")
        .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("amount"))
    )
    in_force = (
        (F.col("salespersonid") == F.col("businessentityid"))
        & (F.col("orderdate") >= F.col("quotadate"))
        & (F.col("orderdate") < F.col("period_end"))
    )
    sums = periods.join(days, in_force, "left").groupBy(*periods.columns).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(29,4)").alias("sales"),
    )
    share = F.col("sales").cast("double") / F.col("salesquota").cast("double")
    return sums.select(*periods.columns, "order_count", "sales", F.when(F.col("salesquota") != 0, share).alias("attainment"))


def special_offer_terms_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line that breaks a term of its special offer, one row per broken term.

    A line under an unknown offer is reported for that alone.  Dates are checked where
    the order is known; a maximum quantity of NULL or 0 sets no limit.
    """
    lines = read_source(spark, source_dir, "sales_salesorderdetail").select(
        "salesorderdetailid", "salesorderid", "specialofferid", "productid", "orderqty", "unitpricediscount", CURSOR
    )
    orders = read_source(spark, source_dir, "sales_salesorderheader").select("salesorderid", "orderdate", CURSOR)
    offers = read_source(spark, source_dir, "sales_specialoffer").select(
        "specialofferid", "discountpct", "minqty", "maxqty", "startdate", "enddate", F.lit(True).alias("known")
    )
    pairs = read_source(spark, source_dir, "sales_specialofferproduct").select("specialofferid", "productid").distinct()
    sold = (
        current(lines, "sales_salesorderdetail")
        .drop(CURSOR)
        .join(offers, "specialofferid", "left")
        .join(pairs.withColumn("listed", F.lit(True)), ["specialofferid", "productid"], "left")
        .join(current(orders, "sales_salesorderheader").drop(CURSOR), "salesorderid", "left")
    )
    broken = {
        "product": F.col("listed").isNull(),
        "dates": (F.col("orderdate") < F.col("startdate")) | (F.col("orderdate") > F.col("enddate")),
        "quantity": (F.col("orderqty") < F.col("minqty")) | ((F.col("maxqty") != 0) & (F.col("orderqty") > F.col("maxqty"))),
        "discount": F.col("unitpricediscount") != F.col("discountpct"),
    }
    terms = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in broken.items()]))
    breaches = F.when(F.col("known").isNull(), F.array(F.lit("unknown_offer"))).otherwise(terms)
    return sold.select(
        "salesorderdetailid",
        F.explode(breaches).alias("breach"),
        "salesorderid",
        F.col("specialofferid").cast("int").alias("specialofferid"),
        "productid",
    )
