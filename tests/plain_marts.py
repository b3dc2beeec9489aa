"""The order marts worked out row by row in plain Python, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def newest(folder: str, table: str, key: str) -> dict:
    """Current row of every key: the one changed last."""
    rows: dict = {}
    for row in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
        if row[key] not in rows or row["modifieddate"] > rows[row[key]]["modifieddate"]:
            rows[row[key]] = row
    return rows


def upper(text: str | None) -> str | None:
    return None if text is None else text.upper()


def money(value: Decimal | None) -> Decimal | None:
    value = None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if value is not None and abs(value) < 10**8 else None


def sales(orders: list[dict]) -> Decimal | None:
    known = [m for m in (money(o["subtotal"]) for o in orders) if m is not None]
    return sum(known).quantize(Decimal(1), ROUND_HALF_UP) if known else None


def full_name(person: dict) -> str | None:
    parts = (person["firstname"], person["lastname"])
    return None if None in parts else " ".join(parts).upper()


def plain_mart(folder: str, name: str) -> list[tuple]:
    """Rows of one of the six marts over orders, as their columns are ordered."""
    read = lambda table, key: newest(folder, table, key)
    if name in ("gold_sales_by_country", "gold_sales_per_city_country"):
        countries = read("person_countryregion", "countryregioncode")
    if name == "gold_sales_by_country":
        territories = read("sales_salesterritory", "territoryid")

        def entity(order):
            country = countries.get(territories.get(order["territoryid"], {}).get("countryregioncode"))
            return country and (country["name"],)

        show = lambda e, at, orders: (upper(e[0]), len(orders), sales(orders), at)
    elif name == "gold_sales_per_city_country":
        addresses, states = read("person_address", "addressid"), read("person_stateprovince", "stateprovinceid")

        def entity(order):
            address = addresses.get(order["shiptoaddressid"], {})
            country = countries.get(states.get(address.get("stateprovinceid"), {}).get("countryregioncode"))
            return country and (country["name"], address["city"])

        show = lambda e, at, orders: (upper(e[0]), upper(e[1]), len(orders), sales(orders), at)
    elif name == "gold_sales_per_customer":
        customers, persons = read("sales_customer", "customerid"), read("person_person", "businessentityid")

        def entity(order):
            person = customers.get(order["customerid"], {}).get("personid")
            return (person,) if person in persons else None

        show = lambda e, at, orders: (e[0], full_name(persons[e[0]]), sales(orders), at)
    elif name == "gold_sales_per_employee":
        sellers, persons = read("sales_salesperson", "businessentityid"), read("person_person", "businessentityid")
        entity = lambda order: (order["salespersonid"],) if order["salespersonid"] in sellers and order["salespersonid"] in persons else None
        show = lambda e, at, orders: (e[0], full_name(persons[e[0]]), len(orders), at)
    elif name == "gold_sales_per_card_type":
        cards = read("sales_creditcard", "creditcardid")
        entity = lambda order: (cards[order["creditcardid"]]["cardtype"],) if order["creditcardid"] in cards else None
        show = lambda e, at, orders: (upper(e[0]), len(orders), at)
    else:
        methods = read("purchasing_shipmethod", "shipmethodid")
        entity = lambda order: (order["shipmethodid"],) if order["shipmethodid"] in methods else None
        late = lambda order: order["duedate"] - order["orderdate"] > dt.timedelta(days=14)

        def show(e, at, orders):
            method = methods[e[0]]
            return upper(method["name"]), method["shipbase"], method["shiprate"], len(orders), sum(map(late, orders)), at

    groups = defaultdict(list)
    for order in read("sales_salesorderheader", "salesorderid").values():
        if found := entity(order):
            groups[found, order["modifieddate"]].append(order)
    return [show(found, at, orders) for (found, at), orders in groups.items()]
