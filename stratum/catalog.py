"""Descriptions of the source tables of the sales database.

A table is described by data, not by SQL templates: its name, its business key,
whether it grows with the business (and so accumulates versions of a key), and the
change-cursor column that incremental loads resume from.
"""

from __future__ import annotations

from dataclasses import dataclass

CURSOR = "modifieddate"
MONTH_KEY = "month_key"
LAST_UPDATE = "last_update"
#: Random id of a source row, as text of 32 hexadecimal digits and four hyphens.
ROW_ID = "rowguid"
#: When a row's key was found missing from the source; only in tables that were checked for it.
DELETED_AT = "deleted_at"


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    growing: bool
    cursor: str = CURSOR


def convert_table_name(qualified: str) -> str:
    """Turn ``schema.table`` into the lake name ``schema_table``."""
    return qualified.replace(".", "_")


# The twelve source tables of the sales database, with their business keys.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    TableSpec("sales_salesorderheader", ("salesorderid",), True),
    TableSpec("sales_salesorderdetail", ("salesorderdetailid",), True),
    TableSpec("sales_customer", ("customerid",), True),
    TableSpec("person_person", ("businessentityid",), True),
    TableSpec("person_address", ("addressid",), True),
    TableSpec("sales_creditcard", ("creditcardid",), True),
    TableSpec("sales_salesterritory", ("territoryid",), False),
    TableSpec("person_countryregion", ("countryregioncode",), False),
    TableSpec("person_stateprovince", ("stateprovinceid",), False),
    TableSpec("purchasing_shipmethod", ("shipmethodid",), False),
    TableSpec("production_product", ("productid",), False),
    TableSpec("sales_salesperson", ("businessentityid",), False),
)

# The rest of the sales database: currencies, rates, reasons, quotas, tax rates,
# territory assignments, carts, special offers, stores, employees and departments.
# No mart reads them (the employee table is optional to the employee mart), so the
# default load set is the twelve tables above; pass ``ALL_TABLE_NAMES`` to a run
# whose source holds all of them.
FURTHER_TABLES: tuple[TableSpec, ...] = (
    TableSpec("sales_countryregioncurrency", ("countryregioncode", "currencycode"), False),
    TableSpec("sales_currency", ("currencycode",), False),
    TableSpec("sales_currencyrate", ("currencyrateid",), True),
    TableSpec("sales_personcreditcard", ("businessentityid", "creditcardid"), True),
    TableSpec("sales_salesorderheadersalesreason", ("salesorderid", "salesreasonid"), True),
    TableSpec("sales_salespersonquotahistory", ("businessentityid", "quotadate"), True),
    TableSpec("sales_salesreason", ("salesreasonid",), False),
    TableSpec("sales_salestaxrate", ("salestaxrateid",), False),
    TableSpec("sales_salesterritoryhistory", ("businessentityid", "territoryid", "startdate"), True),
    TableSpec("sales_shoppingcartitem", ("shoppingcartitemid",), True),
    TableSpec("sales_specialoffer", ("specialofferid",), False),
    TableSpec("sales_specialofferproduct", ("specialofferid", "productid"), False),
    TableSpec("sales_store", ("businessentityid",), True),
    TableSpec("humanresources_employee", ("businessentityid",), True),
    TableSpec("humanresources_department", ("departmentid",), False),
)

TABLES: dict[str, TableSpec] = {t.name: t for t in SOURCE_TABLES + FURTHER_TABLES}
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in SOURCE_TABLES)
ALL_TABLE_NAMES: tuple[str, ...] = TABLE_NAMES + tuple(t.name for t in FURTHER_TABLES)
GROWING_TABLES: tuple[str, ...] = tuple(t.name for t in SOURCE_TABLES if t.growing)


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table: {name}") from None
