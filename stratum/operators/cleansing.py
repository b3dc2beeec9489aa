"""Silver cleansing rules, one per source table, declared as data.

A rule reads one table and keeps every row, repeats included.  It keeps and orders
a list of columns (or all source columns), replaces NULL foreign keys and quotas
with sentinels, closes open end dates, and casts money to fixed decimals.  Every
rule keeps ``rowguid`` (where the table has one) and ``modifieddate`` and adds
``month_key``.

``as_written=True`` reproduces the original rules' quoting mistake, where
double-quoted ``"name"``, ``"group"`` and ``"type"`` were string literals rather
than column references, so those columns became constant text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.catalog import LAST_UPDATE, MONTH_KEY
from stratum.functions.columns import close_open_end, fill_sentinel, to_decimal, with_month_key

_CONTROL = (MONTH_KEY, LAST_UPDATE)


@dataclass(frozen=True)
class CleansingRule:
    table: str
    columns: tuple[str, ...] | None = None
    sentinels: Mapping[str, object] = field(default_factory=dict)
    decimals: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    open_ends: tuple[str, ...] = ()
    quoted_literals: tuple[str, ...] = ()

    def apply(self, df: DataFrame, as_written: bool = False) -> DataFrame:
        cols = list(self.columns) if self.columns else [c for c in df.columns if c not in _CONTROL]
        out = df.select(*[F.col(f"`{c}`") for c in cols])
        out = fill_sentinel(out, self.sentinels)
        for c in self.open_ends:
            out = close_open_end(out, c)
        out = to_decimal(out, self.decimals)
        if as_written:
            out = out.withColumns({c: F.lit(c) for c in self.quoted_literals})
        return with_month_key(out)


# The cleansing rule of each source table.
RULES: dict[str, CleansingRule] = {
    r.table: r
    for r in (
        CleansingRule(
            "sales_customer",
            ("customerid", "personid", "storeid", "territoryid", "rowguid", "modifieddate"),
            sentinels={"personid": -1, "storeid": -1},
        ),
        CleansingRule(
            "sales_salesorderheader",
            (
                "salesorderid", "customerid", "salespersonid", "territoryid",
                "billtoaddressid", "shiptoaddressid", "shipmethodid", "creditcardid",
                "currencyrateid", "subtotal", "taxamt", "freight", "totaldue",
                "orderdate", "shipdate", "duedate", "rowguid", "modifieddate",
            ),
            sentinels={"salespersonid": -1, "creditcardid": -1, "currencyrateid": -1},
            decimals={"subtotal": (10, 2), "taxamt": (10, 2), "freight": (10, 2), "totaldue": (10, 2)},
        ),
        CleansingRule("sales_salesorderdetail"),
        CleansingRule(
            "sales_salesperson",
            (
                "businessentityid", "territoryid", "salesquota", "bonus", "commissionpct",
                "salesytd", "saleslastyear", "rowguid", "modifieddate",
            ),
            sentinels={"territoryid": -1, "salesquota": -1},
            decimals={"commissionpct": (10, 3), "salesytd": (10, 2), "saleslastyear": (10, 2)},
        ),
        CleansingRule(
            "sales_salesterritory",
            (
                "territoryid", "name", "countryregioncode", "group", "salesytd",
                "saleslastyear", "costytd", "costlastyear", "rowguid", "modifieddate",
            ),
            decimals={"salesytd": (10, 2), "saleslastyear": (10, 2)},
            quoted_literals=("name", "group"),
        ),
        CleansingRule(
            "person_person",
            ("businessentityid", "persontype", "firstname", "lastname", "rowguid", "modifieddate"),
        ),
        CleansingRule(
            "person_stateprovince",
            (
                "stateprovinceid", "stateprovincecode", "countryregioncode", "name",
                "territoryid", "rowguid", "modifieddate",
            ),
            quoted_literals=("name",),
        ),
        CleansingRule(
            "person_address",
            ("addressid", "stateprovinceid", "addressline1", "city", "postalcode", "rowguid", "modifieddate"),
        ),
        CleansingRule(
            "production_product",
            ("productid", "name", "sellstartdate", "sellenddate", "rowguid", "modifieddate"),
            open_ends=("sellenddate",),
            quoted_literals=("name",),
        ),
        CleansingRule("sales_creditcard"),
        CleansingRule("person_countryregion"),
        CleansingRule("purchasing_shipmethod"),
        # The rest of the sales database.
        CleansingRule("sales_countryregioncurrency"),
        CleansingRule("sales_currency"),
        CleansingRule("sales_currencyrate"),
        CleansingRule("sales_personcreditcard"),
        CleansingRule("sales_salesorderheadersalesreason"),
        CleansingRule("sales_salespersonquotahistory"),
        CleansingRule("sales_salesreason"),
        CleansingRule("sales_salestaxrate"),
        CleansingRule(
            "sales_salesterritoryhistory",
            ("businessentityid", "territoryid", "startdate", "enddate", "rowguid", "modifieddate"),
            open_ends=("enddate",),
        ),
        CleansingRule("sales_shoppingcartitem"),
        CleansingRule(
            "sales_specialoffer",
            (
                "specialofferid", "description", "discountpct", "type", "category",
                "minqty", "maxqty", "startdate", "enddate", "rowguid", "modifieddate",
            ),
            sentinels={"maxqty": 0},
            quoted_literals=("type",),
        ),
        CleansingRule("sales_specialofferproduct"),
        CleansingRule(
            "sales_store",
            ("businessentityid", "name", "salespersonid", "rowguid", "modifieddate"),
            quoted_literals=("name",),
        ),
        CleansingRule(
            "humanresources_employee",
            ("businessentityid", "nationalidnumber", "jobtitle", "gender", "hiredate", "rowguid", "modifieddate"),
        ),
        CleansingRule("humanresources_department"),
    )
}


def rule_for(table: str) -> CleansingRule:
    """The rule of a table; an unknown table name is an error."""
    try:
        return RULES[table]
    except KeyError:
        raise ValueError(f"no cleansing rule for table: {table}") from None


def cleanse(df: DataFrame, table: str, as_written: bool = False) -> DataFrame:
    """Apply ``table``'s rule to a bronze (or source) frame."""
    return rule_for(table).apply(df, as_written=as_written)
