"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node.

    Nodes are numbers; edges with a null end or joining a node to itself are ignored,
    repeated edges count once.  Each turn hangs the larger neighbours of a node on its
    smallest one, then the smaller neighbours, until every component is a star.  Only
    minima are aggregated, so a node with very many neighbours never gathers in one
    task, and each turn's edges are written so that a lost executor costs one turn.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links = stored(links, "components")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = stored(small.select("e.*").where("u <> v").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    star = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return star.union(star.select("component", "component").distinct())
