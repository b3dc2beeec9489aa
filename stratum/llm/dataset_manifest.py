"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves.  Each group of rows has a tree, whose nodes are digests of two neighbouring nodes
below (or of a last one alone), and the roots of these trees are the leaves of a tree of their own.  Nodes are kept as
records of a digest and the children it stands for.  One record spans ten levels of two
children each, so that even a very large dataset has few levels of records, and a task handles no more
than 1,024 children at once.

Proofs are found from the root down.  The digits of a leaf's rank say which child to follow in each record;
the children passed by on the way, reversed, are the proof.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import stored

#: Digests that stand before and after a node where its parent is computed, from leaf to root.
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns as text, each after its length in bytes; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat_ws("", step.before, node, step.after), 256))


def levels_above(children: pa.Table, span: int) -> list[list[str]]:
    """The nodes of a record from its children up: ``span`` levels above them, or as many as lead to the tree's root."""
    levels = [children.column("digest").to_pylist()]
    goes_on = children.column("size")[0].as_py() > 1 << span
    while len(levels) <= span if goes_on else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def paths_down(levels: list[list[str]], above: list[dict]) -> pa.Array:
    """Path of every node of the lowest level, given the path of the highest."""
    n = len(levels[0])
    nodes = pa.array([d for level in levels[:-1] for d in level] + [d for step in above for d in (step["before"], step["after"])], pa.string())
    before = np.full((n, len(levels) - 1 + len(above)), -1)
    after = before.copy()
    begin = 0
    for k, level in enumerate(levels[:-1]):
        # The digit of the rank that chooses between two children is its k-th bit.
        at = np.arange(n) >> k
        passed = np.where(at ^ 1 < len(level), begin + (at ^ 1), -1)
        before[:, k], after[:, k] = np.where(at & 1, passed, -1), np.where(at & 1, -1, passed)
        begin += len(level)
    before[:, len(levels) - 1 :] = begin + 2 * np.arange(len(above))
    after[:, len(levels) - 1 :] = begin + 2 * np.arange(len(above)) + 1
    sides = [nodes.take(pa.array(side.ravel(), mask=side.ravel() < 0)) for side in (before, after)]
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * before.shape[1], pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))


def _with_parent(span: int):
    def with_parent(children: pa.Table) -> pa.Table:
        children = children.sort_by("place")
        return children.append_column("parent", pa.array(levels_above(children, span)[-1] * len(children), pa.string()))

    return with_parent


def _follow(span: int):
    def follow(children: pa.Table, request: pa.Table) -> pa.Table:
        children = children.sort_by("place")
        subroot = pa.array(request.column("subroot").to_pylist() * len(children), pa.string())
        path = paths_down(levels_above(children, span), request.column("path")[0].as_py())
        return children.select(["digest", "row"]).append_column("subroot", subroot).append_column("path", path)

    return follow


def number_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in the order of their tree, from 0, and the tree's ``size``.

    Tasks number the rows of one range each; only the counts of the ranges are added up, so a tree may hold
    any share of all rows.
    """
    order = ["tree", "order", "digest", "number"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("number")
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33).alias("part")
    ranges = rows.groupBy("tree", part).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "part", (before - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size"))
    numbered = rows.withColumn("part", part).join(ranges, ["tree", "part"])
    return numbered.select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "row")


def grow(leaves: DataFrame, span: int) -> tuple[list[DataFrame], DataFrame]:
    """Records of all trees from the leaves up, and the root of each tree.

    Takes ``tree, order, digest, row``; names of trees are not null.
    """
    leaves = stored(leaves.withColumn("number", F.monotonically_increasing_id()), "leaf-digests")
    nodes, records = number_leaves(leaves), []
    while True:
        nodes = nodes.withColumn("record", F.shiftright("place", span))
        schema = nodes.withColumn("parent", F.lit("")).schema
        records.append(stored(nodes.groupBy("tree", "record").applyInArrow(_with_parent(span), schema), "manifest"))
        # Every record is a node of the next level, and its number leads back to it.
        nodes = records[-1].where(F.col("place") % (1 << span) == 0).select(
            "tree", F.ceil(F.col("size") / (1 << span)).alias("size"), F.col("record").alias("place"), F.col("parent").alias("digest"), F.struct("tree", "record").alias("row")
        )
        if nodes.where("size > 1").isEmpty():
            return records, nodes.select("tree", "digest")


def descend(records: list[DataFrame], roots: DataFrame, span: int) -> DataFrame:
    """``digest, row, subroot, path`` of every leaf below the roots, given as ``tree, digest, subroot, path``."""
    requests, keys = roots.withColumn("record", F.lit(0).cast("long")), ["tree", "record", "parent"]
    for level in reversed(range(len(records))):
        schema = records[level].select("digest", "row", F.lit("").alias("subroot"), F.lit(None).cast(PATH).alias("path")).schema
        asked = requests.withColumnRenamed("digest", "parent").groupBy(*keys)
        found = records[level].groupBy(*keys).cogroup(asked).applyInArrow(_follow(span), schema)
        requests = found.select("row.*", "digest", "subroot", "path") if level else found
    return requests


def prove_rows(rows: DataFrame, leaf_col: str = "leaf", order_col: str = "doc_id", tree_col: str = "lang", span: int = 10) -> DataFrame:
    """``rows`` with ``subroot, root, path``: the digest of their tree, that of all rows, and the way there.

    ``leaf_col`` holds each row's digest (``row_digest``).  A value of ``tree_col``, null included, has a tree of
    its own, in which rows are ordered by ``order_col`` and then by digest, nulls first; trees are ordered by their name.
    ``fold_path`` computes the root from a leaf and its path, so it shows whether a row is unchanged.
    A record holds ``2 ** span`` children at most.

    Repeated rows are leaves of their own.  Columns named as the new ones are replaced, and without rows the result is empty.
    """
    rows = rows.drop("subroot", "root", "path")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order_col).alias("order"), F.col(leaf_col).alias("digest"), F.struct(*rows.columns).alias("row"))
    trees, subroots = grow(leaves, span)
    top, root = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row")), span)
    start = root.select("tree", "digest", F.lit("").alias("subroot"), F.array().cast(PATH).alias("path"))
    found = descend(top, start, span).select("row.tree", "digest", F.col("digest").alias("subroot"), "path")
    of_all = root.first()
    proven = descend(trees, found, span).withColumn("root", F.lit(of_all.digest if of_all else None).cast("string"))
    return proven.select("row.*", "subroot", "root", "path")
