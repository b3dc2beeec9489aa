"""The seven gold sales marts.

Each mart is a function of silver tables (a mapping of table name to frame).  It
first reduces every table to the current version of each key, then joins
the fact to its dimension chain with inner joins and aggregates.  One output row
per entity **and fact timestamp** (``modifieddate`` of the fact is a grouping key).

Plan shape, chosen for data far larger than memory:

* The fact is reduced to its current versions with a shuffle on its key (there is
  no way around that: versions of one order can be in any file).
* The fact joins its dimensions directly and is aggregated once, after the join.
  Hardly any orders share a foreign key and a timestamp, so aggregating them before
  the join as well would cost a shuffle and remove next to nothing.
* Orders without a salesperson, card or person carry the sentinel ``-1``, which no
  dimension holds.  They are dropped before the join, where they would all meet in
  one task.  A customer who owns much of the orders is left to Spark's skew join.
* Each reference table is reduced to its current versions (a shuffle of a few
  hundred rows), Spark's size check broadcasts it, and the aggregation runs map-side
  right after the join.

Totals follow the rounding of the original marts: each ``subtotal`` is cast to
decimal(10,2) in silver (half up, overflow to NULL) and each group's sum is rounded
half away from zero to scale 0.  Upper-casing uses Spark's ``upper``, which applies
Unicode full case mapping; grouping uses the stored text, so names that differ only
in case or spaces stay separate rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.catalog import CURSOR
from stratum.functions.columns import full_upper, longer_than, newer_than
from stratum.operators.latest import current

Tables = Mapping[str, DataFrame]

HEADER = "sales_salesorderheader"
DETAIL = "sales_salesorderdetail"
BRIDGE = "sales_specialofferproduct"
EMPLOYEE = "humanresources_employee"
#: The columns of the order headers that marts read.
HEADER_COLUMNS = (
    "salesorderid",
    "orderdate",
    "duedate",
    "customerid",
    "salespersonid",
    "territoryid",
    "shiptoaddressid",
    "shipmethodid",
    "creditcardid",
    "subtotal",
    CURSOR,
)
ROUNDED = T.DecimalType(19, 0)
DELAY_DAYS = 14
#: Stands for a missing foreign key in silver tables; no dimension row has it.
MISSING = -1


class CurrentTables(dict):
    """Tables already reduced to the current version of each key.

    Marts read these as they are.  Several marts read the same growing tables (six
    of them the order headers), so a gold layer reduces each table once, writes it,
    and hands every mart the written copy instead of letting each mart shuffle the
    full version history again.
    """


def _cur(tables: Tables, name: str) -> DataFrame:
    if isinstance(tables, CurrentTables):
        return tables[name]
    return current(tables[name], name)


def _rounded_total(column: str) -> F.Column:
    return F.round(F.sum(column)).cast(ROUNDED)


def _name_of(first: str, last: str) -> F.Column:
    # concat, not concat_ws: NULL when either part is NULL.
    return full_upper(F.concat(F.col(first), F.lit(" "), F.col(last)))


def sales_by_country(tables: Tables) -> DataFrame:
    """Orders and rounded sales per country name and header timestamp."""
    header = _cur(tables, HEADER).select("territoryid", "subtotal", CURSOR)
    territory = _cur(tables, "sales_salesterritory").select("territoryid", "countryregioncode")
    country = _cur(tables, "person_countryregion").select("countryregioncode", F.col("name").alias("_country"))
    return (
        header.join(territory, "territoryid")
        .join(country, "countryregioncode")
        .groupBy("_country", CURSOR)
        .agg(F.count(F.lit(1)).alias("sales_quantity"), _rounded_total("subtotal").alias("total_sales"))
        .select(full_upper("_country").alias("country"), "sales_quantity", "total_sales", CURSOR)
    )


def sales_per_customer(tables: Tables) -> DataFrame:
    """Rounded sales per person customer and header timestamp."""
    facts = _cur(tables, HEADER).select("customerid", "subtotal", CURSOR)
    customer = _cur(tables, "sales_customer").where(F.col("personid") != MISSING).select("customerid", F.col("personid").alias("businessentityid"))
    person = _cur(tables, "person_person").select("businessentityid", "firstname", "lastname")
    dim = customer.join(person, "businessentityid")
    return (
        facts.join(dim, "customerid")
        .groupBy("businessentityid", "firstname", "lastname", CURSOR)
        .agg(_rounded_total("subtotal").alias("total"))
        .select(
            F.col("businessentityid").alias("customer_id"),
            _name_of("firstname", "lastname").alias("customer_name"),
            "total",
            CURSOR,
        )
    )


def sales_per_employee(tables: Tables) -> DataFrame:
    """Order count per salesperson and header timestamp.

    A salesperson counts when the employee table lists them too; without an employee
    table every salesperson counts.  Salesperson, employee and person are joined
    first, so the fact meets a dimension of at most one row per salesperson.
    """
    facts = _cur(tables, HEADER).where(F.col("salespersonid") != MISSING).select(F.col("salespersonid").alias("businessentityid"), CURSOR)
    salesperson = _cur(tables, "sales_salesperson").select("businessentityid")
    if tables.get(EMPLOYEE) is not None:
        salesperson = salesperson.join(_cur(tables, EMPLOYEE).select("businessentityid"), "businessentityid")
    person = _cur(tables, "person_person").select("businessentityid", "firstname", "lastname")
    employee = salesperson.join(person, "businessentityid")
    return (
        facts.join(employee, "businessentityid")
        .groupBy("businessentityid", "firstname", "lastname", CURSOR)
        .agg(F.count(F.lit(1)).alias("quantity_sales"))
        .select(
            F.col("businessentityid").alias("employee_id"),
            _name_of("firstname", "lastname").alias("employee_name"),
            "quantity_sales",
            CURSOR,
        )
    )


def sales_per_city_country(tables: Tables) -> DataFrame:
    """Orders and rounded sales per country, ship-to city and header timestamp."""
    facts = _cur(tables, HEADER).select(F.col("shiptoaddressid").alias("addressid"), "subtotal", CURSOR)
    address = _cur(tables, "person_address").select("addressid", "stateprovinceid", "city")
    state = _cur(tables, "person_stateprovince").select("stateprovinceid", "countryregioncode")
    country = _cur(tables, "person_countryregion").select("countryregioncode", F.col("name").alias("_country"))
    place = address.join(state, "stateprovinceid").join(country, "countryregioncode")
    return (
        facts.join(place, "addressid")
        .groupBy("_country", "city", CURSOR)
        .agg(F.count(F.lit(1)).alias("quantity_sales"), _rounded_total("subtotal").alias("total_sales"))
        .select(
            full_upper("_country").alias("country_sale"),
            full_upper("city").alias("city_sale"),
            "quantity_sales",
            "total_sales",
            CURSOR,
        )
    )


def quantity_sales_per_ship_method(tables: Tables, delay_days: float = DELAY_DAYS) -> DataFrame:
    """Orders, and orders promised more than ``delay_days`` after ordering, per ship method.

    The delay looks at the promised lead time ``duedate - orderdate`` only; exactly
    ``delay_days`` is not delayed, one second more is.
    """
    header = _cur(tables, HEADER).select("shipmethodid", "orderdate", "duedate", CURSOR)
    method = _cur(tables, "purchasing_shipmethod").select("shipmethodid", "name", "shipbase", "shiprate")
    return (
        header.join(method, "shipmethodid")
        .groupBy("name", "shipbase", "shiprate", CURSOR)
        .agg(
            F.count(F.lit(1)).alias("quantity"),
            F.count_if(longer_than("orderdate", "duedate", delay_days)).alias("delayed_deliveries"),
        )
        .select(
            full_upper("name").alias("ship_name"),
            F.col("shipbase").alias("ship_base"),
            F.col("shiprate").alias("ship_rate"),
            "quantity",
            "delayed_deliveries",
            CURSOR,
        )
    )


def sales_per_card_type(tables: Tables) -> DataFrame:
    """Order count per credit card type and header timestamp."""
    facts = _cur(tables, HEADER).where(F.col("creditcardid") != MISSING).select("creditcardid", CURSOR)
    card = _cur(tables, "sales_creditcard").select("creditcardid", "cardtype")
    return (
        facts.join(card, "creditcardid")
        .groupBy("cardtype", CURSOR)
        .agg(F.count(F.lit(1)).alias("sales_quantity"))
        .select(full_upper("cardtype").alias("card_type"), "sales_quantity", CURSOR)
    )


def _line_facts(tables: Tables, discounted: F.Column) -> DataFrame:
    return (
        _cur(tables, DETAIL)
        .groupBy("productid", CURSOR)
        .agg(F.sum("orderqty").alias("_qty"), discounted.alias("_disc"))
    )


def quantity_sales_per_product(tables: Tables) -> DataFrame:
    """Units sold and discounted lines per product and line timestamp.

    Each line counts once.  With a table of the products on each special offer, only lines whose offer and
    product occur together there count.  A line is discounted when its ``specialofferid`` is not 1;
    NULL counts as not discounted.  Lines are summed per (product, timestamp) before
    the product lookup, which keeps the hot product's lines on the map side.
    """
    if tables.get(BRIDGE) is not None:
        offered = _cur(tables, BRIDGE).select("specialofferid", "productid")
        tables = CurrentTables(tables) | {DETAIL: _cur(tables, DETAIL).join(offered, ["specialofferid", "productid"], "left_semi")}
    facts = _line_facts(tables, F.count_if(F.col("specialofferid") != 1))
    product = _cur(tables, "production_product").select("productid", "name")
    return facts.join(product, "productid").select(
        F.col("productid").alias("product_id"),
        full_upper("name").alias("product_name"),
        F.col("_qty").alias("quantity_sales"),
        F.col("_disc").alias("quantity_sales_discount"),
        CURSOR,
    )


def quantity_sales_per_product_as_written(tables: Tables) -> DataFrame:
    """The product mart with the original's three defects, for comparison.

    * the product name is the quoted literal ``"name"``, so every row reads ``NAME``;
    * ``COUNT(specialofferid != 1)`` counts every non-NULL comparison, true or false;
    * lines join the offer bridge on ``productid`` alone, so each line repeats once per
      offer row of its product.

    Instead of materialising the repetition, per-(product, timestamp) sums are
    multiplied by the number of bridge rows of the product, which gives the same
    totals.  ``tables`` must hold the offer bridge under ``sales_specialofferproduct``
    (columns ``specialofferid``, ``productid``).
    """
    facts = _line_facts(tables, F.count("specialofferid"))
    offers = tables[BRIDGE].groupBy("productid").agg(F.count(F.lit(1)).alias("_offers"))
    product = tables["production_product"].select("productid")
    return (
        facts.join(offers, "productid")
        .join(product, "productid")
        .select(
            F.col("productid").alias("product_id"),
            full_upper(F.lit("name")).alias("product_name"),
            (F.col("_qty") * F.col("_offers")).alias("quantity_sales"),
            (F.col("_disc") * F.col("_offers")).alias("quantity_sales_discount"),
            CURSOR,
        )
    )


# One step from a table to a dimension: (column of the previous table, dimension
# table, key column of the dimension).
Hop = tuple[str, str, str]


@dataclass(frozen=True)
class Mart:
    """A gold mart: its table name, fact table, the tables it reads, and its builder.

    ``optional`` tables are read when the layer holds them and refine the mart.
    ``links`` are the join paths from the fact to each dimension table, one path
    per dimension; a refresh follows them back from changed dimension rows to the
    facts whose groups those rows change.
    """

    name: str
    fact: str
    reads: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    optional: tuple[str, ...] = ()
    links: tuple[tuple[Hop, ...], ...] = ()


_TERRITORY: Hop = ("territoryid", "sales_salesterritory", "territoryid")
_ADDRESS: Hop = ("shiptoaddressid", "person_address", "addressid")
_STATE: Hop = ("stateprovinceid", "person_stateprovince", "stateprovinceid")
_CUSTOMER: Hop = ("customerid", "sales_customer", "customerid")

MARTS: tuple[Mart, ...] = (
    Mart(
        "gold_sales_by_country",
        HEADER,
        (HEADER, "sales_salesterritory", "person_countryregion"),
        sales_by_country,
        links=((_TERRITORY,), (_TERRITORY, ("countryregioncode", "person_countryregion", "countryregioncode"))),
    ),
    Mart(
        "gold_sales_per_customer",
        HEADER,
        (HEADER, "sales_customer", "person_person"),
        sales_per_customer,
        links=((_CUSTOMER,), (_CUSTOMER, ("personid", "person_person", "businessentityid"))),
    ),
    Mart(
        "gold_sales_per_employee",
        HEADER,
        (HEADER, "sales_salesperson", "person_person"),
        sales_per_employee,
        optional=(EMPLOYEE,),
        links=(
            (("salespersonid", "sales_salesperson", "businessentityid"),),
            (("salespersonid", "person_person", "businessentityid"),),
            (("salespersonid", EMPLOYEE, "businessentityid"),),
        ),
    ),
    Mart(
        "gold_sales_per_city_country",
        HEADER,
        (HEADER, "person_address", "person_stateprovince", "person_countryregion"),
        sales_per_city_country,
        links=(
            (_ADDRESS,),
            (_ADDRESS, _STATE),
            (_ADDRESS, _STATE, ("countryregioncode", "person_countryregion", "countryregioncode")),
        ),
    ),
    Mart(
        "gold_quantity_sales_per_ship_method",
        HEADER,
        (HEADER, "purchasing_shipmethod"),
        quantity_sales_per_ship_method,
        links=((("shipmethodid", "purchasing_shipmethod", "shipmethodid"),),),
    ),
    Mart(
        "gold_sales_per_card_type",
        HEADER,
        (HEADER, "sales_creditcard"),
        sales_per_card_type,
        links=((("creditcardid", "sales_creditcard", "creditcardid"),),),
    ),
    Mart(
        "gold_quantity_sales_per_product",
        DETAIL,
        (DETAIL, "production_product"),
        quantity_sales_per_product,
        optional=(BRIDGE,),
        links=((("productid", "production_product", "productid"),), (("productid", BRIDGE, "productid"),)),
    ),
)

MARTS_BY_NAME: dict[str, Mart] = {m.name: m for m in MARTS}


def mart(name: str) -> Mart:
    try:
        return MARTS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown mart: {name}") from None


def build_mart(name: str, tables: Tables, facts_after: dt.datetime | None = None) -> DataFrame:
    """Build a mart; with ``facts_after`` only facts newer than that mark take part."""
    m = mart(name)
    if facts_after is None:
        return m.build(tables)
    if isinstance(tables, CurrentTables):
        raise ValueError("facts_after needs the version history of the fact table, not its current rows")
    inputs = dict(tables)
    inputs[m.fact] = newer_than(inputs[m.fact], facts_after, CURSOR, "month_key")
    return m.build(inputs)
