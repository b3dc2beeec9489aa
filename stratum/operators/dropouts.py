"""Counts of the facts each mart's inner joins drop, by reason.

A fact drops out with reason ``null_key`` when its first join column is NULL or the
``-1`` sentinel, and with ``no_match`` when some join of the chain finds no row.
Facts are first counted per first join key (a map-side partial aggregation, so a
hot key or the sentinel collapses early).  Those without a key are done; the others follow
the chain with left joins against the current version of each dimension, so only
distinct keys meet the dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.latest import current
from stratum.operators.marts import MISSING


@dataclass(frozen=True)
class Hop:
    """One join of a chain: ``table.key`` matched, then ``table.next`` carried on."""

    table: str
    key: str
    next: str | None = None


@dataclass(frozen=True)
class Chain:
    mart: str
    fact: str
    fact_key: str
    hops: tuple[Hop, ...]


H, D = "sales_salesorderheader", "sales_salesorderdetail"

# The join chain of each gold mart, from the fact's first join column outwards.
CHAINS: tuple[Chain, ...] = (
    Chain("gold_sales_by_country", H, "territoryid",
          (Hop("sales_salesterritory", "territoryid", "countryregioncode"),
           Hop("person_countryregion", "countryregioncode"))),
    Chain("gold_sales_per_customer", H, "customerid",
          (Hop("sales_customer", "customerid", "personid"), Hop("person_person", "businessentityid"))),
    Chain("gold_sales_per_employee", H, "salespersonid",
          (Hop("sales_salesperson", "businessentityid", "businessentityid"),
           Hop("person_person", "businessentityid"))),
    Chain("gold_sales_per_city_country", H, "shiptoaddressid",
          (Hop("person_address", "addressid", "stateprovinceid"),
           Hop("person_stateprovince", "stateprovinceid", "countryregioncode"),
           Hop("person_countryregion", "countryregioncode"))),
    Chain("gold_quantity_sales_per_ship_method", H, "shipmethodid", (Hop("purchasing_shipmethod", "shipmethodid"),)),
    Chain("gold_sales_per_card_type", H, "creditcardid", (Hop("sales_creditcard", "creditcardid"),)),
    Chain("gold_quantity_sales_per_product", D, "productid", (Hop("production_product", "productid"),)),
)


def _key_counts(fact: str, chains: list[Chain], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Facts counted per (mart, first join key), for every mart of one fact table.

    Each current fact is exploded into one (mart, key) pair per mart, so all marts
    share one deduplication of the fact table (one shuffle, reused by every
    branch); the counting aggregates partially on the map side.
    """
    pairs = F.array(
        *[F.struct(F.lit(c.mart).alias("mart"), F.col(c.fact_key).cast("bigint").alias("_k0")) for c in chains]
    )
    keys = sorted({c.fact_key for c in chains})
    facts = current(tables[fact], fact).select(*keys)
    return (
        facts.select(F.explode(pairs).alias("_p"))
        .select("_p.mart", "_p._k0")
        .groupBy("mart", "_k0")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _unmatched(chain: Chain, counts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    facts = counts.where(F.col("mart") == F.lit(chain.mart)).select("_k0", "_n")
    for i, hop in enumerate(chain.hops):
        if i:
            # Facts that carry the same key on, or none, enter the next join as one row.
            facts = facts.groupBy(f"_k{i}").agg(F.sum("_n").alias("_n"))
        carried = F.col(hop.next) if hop.next else F.lit(True)
        dim = current(tables[hop.table], hop.table).select(
            F.col(hop.key).cast("bigint" if i == 0 else tables[hop.table].schema[hop.key].dataType).alias(f"_k{i}"),
            carried.alias(f"_k{i + 1}"),
        )
        facts = facts.join(dim, f"_k{i}", "left")
    lost = facts.where(F.col(f"_k{len(chain.hops)}").isNull())
    return lost.select(F.lit(chain.mart).alias("mart"), F.lit("no_match").alias("reason"), "_n")


def join_dropouts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (mart, reason) with the number of facts dropped; zero counts omitted."""
    frames = []
    for fact in dict.fromkeys(c.fact for c in CHAINS):
        chains = [c for c in CHAINS if c.fact == fact]
        counts = _key_counts(fact, chains, tables)
        has_key = F.coalesce(F.col("_k0") != MISSING, F.lit(False))
        frames.append(counts.where(~has_key).select("mart", F.lit("null_key").alias("reason"), "_n"))
        frames += [_unmatched(c, counts.where(has_key), tables) for c in chains]
    return reduce(DataFrame.unionByName, frames).groupBy("mart", "reason").agg(F.sum("_n").alias("dropped"))
