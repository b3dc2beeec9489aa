"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document is the set of its distinct word shingles.  Documents with equal sets are
folded into one.  A signature of 60 minima is read in several rotated orders; each
order is one tree of the forest, kept as a sorted list.  The neighbours of a document in
a sorted list share its longest prefix, so the depth at which it finds candidates adapts
to how crowded its region is.  Neighbours whose signatures agree well enough form
families, and within a family every pair of full shingle sets is compared exactly.

With the default of 15 trees and at least 4 common minima, a pair at a similarity of
0.85 shares a region in all but about one case in 60,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.tables import stored
from stratum.llm.words import blobs, mix, small_batches, word_hashes

TREES = 15
LEAST_DEPTH = 4
LABEL = 8
SIGNATURE = TREES * LEAST_DEPTH


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of every text."""
    words, first = word_hashes(column)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:  # too short for a shingle: its whole sequence is one
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole]) * np.uint64(0xD6E8FEB86659FD93) + w)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _sketcher(id_col: str, text_col: str, width: int):
    factors = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, 1 << 20):
            sets = shingle_sets(batch.column(text_col), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), SIGNATURE), ">u4")
            keys = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                at = np.r_[0, np.cumsum(sizes[full])[:-1]]
                keys[full, 0] = np.add.reduceat(flat, at)
                keys[full, 1] = np.add.reduceat(mix(flat), at)
                for k, f in enumerate(factors):
                    signature[full, k] = np.minimum.reduceat(flat * f, at) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).cast(pa.int64()), pa.array(sizes), blobs(list(keys)), blobs(list(signature))],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return sketch


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows next to each other with a common region, and the rows at either edge."""
    last: tuple | None = None
    edges, names = [], ["a", "b", "region"]
    for batch in batches:
        ids = np.r_[[last[0]] if last else [], batch.column("rep").to_numpy()].astype(np.int64)
        regions = ([last[1]] if last else []) + batch.column("region").to_pylist()
        if last is None and len(ids):
            edges.append((int(ids[0]), regions[0]))
        same = [k for k in range(len(ids) - 1) if regions[k] == regions[k + 1]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array(ids[[k + 1 for k in same]] if same else ids[:0]), pa.nulls(len(same), pa.binary())], names)
        if len(ids):
            last = (int(ids[-1]), regions[-1])
    if last:
        edges.append(last)
        yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in edges], pa.int64()), pa.nulls(len(edges), pa.int64()), pa.array([e[1] for e in edges], pa.binary())], names)


def candidate_pairs(reps: DataFrame) -> DataFrame:
    """``(a, b)``: neighbours in the sorted order of any tree with a common region.

    ``reps`` has ``rep`` and ``signature``.  The orders are sorted by range over the whole
    cluster, so a crowded region spreads over many tasks; rows that face each other across
    a task boundary are paired afterwards.
    """
    doubled = F.concat("signature", "signature")
    trees = reps.select("rep", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), doubled.alias("s")).select(
        "rep", F.concat(F.expr("unhex(lpad(hex(tree), 2, '0'))"), F.expr(f"substring(s, 4 * {LEAST_DEPTH} * tree + 1, {4 * LABEL})")).alias("label")
    )
    crowded = trees.groupBy(F.expr(f"substring(label, 1, {1 + 4 * LEAST_DEPTH})").alias("region")).agg(F.count("*").alias("n")).where("n > 1").select("region")
    trees = trees.withColumn("region", F.expr(f"substring(label, 1, {1 + 4 * LEAST_DEPTH})")).join(crowded, "region")
    ordered = trees.repartitionByRange("label", "rep").sortWithinPartitions("label", "rep").select("rep", "region")
    found = stored(ordered.mapInArrow(_neighbours, "a long, b long, region binary"), "neighbours")
    facing = found.where("b is null").select("region", "a")
    across = facing.select("a", F.lead("a").over(Window.partitionBy("region").orderBy("a")).alias("b")).where("b is not null")
    pairs = found.where("b is not null").select("a", "b").union(across)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _agreeing(least: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, SIGNATURE) for c in ("x", "y"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    return keep


def family_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span every group of ``sets`` joined by pairs of at least ``percent`` similarity.

    Shared members are counted by matrix products, a block of columns at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    members, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = often > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    step = max(256, (8 << 20) // n)
    for lo in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [lo, lo + step])
        block = np.zeros((n, step), np.float32)
        block[row[a:b], column[a:b] - lo] = 1
        common += block @ block.T
    links, left = [], np.ones(n, bool)
    for start in range(n):
        if not left[start]:
            continue
        left[start] = False
        stack = [start]
        while stack:
            p = stack.pop()
            near = np.flatnonzero(left & (100 * common[p].astype(np.int64) >= percent * (sizes[p] + sizes - common[p].astype(np.int64))))
            left[near] = False
            links += [(p, int(q)) for q in near]
            stack += near.tolist()
    return links


def _confirm(text_col: str, width: int, percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_pylist()
        sets: list[np.ndarray] = []
        for batch in small_batches(iter(table.select([text_col]).to_batches()), text_col):
            sets += shingle_sets(batch.column(text_col), width)
        links = family_links(sets, percent)
        return pa.table({"a": pa.array([ids[p] for p, _ in links], pa.int64()), "b": pa.array([ids[q] for _, q in links], pa.int64())})

    return confirm


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, block: int = 1500
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Words lose the case of A-Z.  Two documents are linked if their shingle sets have at
    least ``percent`` per cent of their union in common; a component is all documents
    reachable over links, named by its smallest id, and that document is the one kept.
    Documents with fewer than ``width`` words count as one shingle; a null, empty or blank
    text has no shingles and stands alone.  Rows with a null id are left out.  A repeated
    id belongs to the components of all its rows.

    Families larger than ``block`` documents are compared block by block, each pair of
    blocks in a task of its own, so that a task's memory does not grow with a family.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("rep"), F.col(text_col).alias("text")).where("rep is not null")
    sketched = stored(docs.mapInArrow(_sketcher("rep", "text", width), "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches")
    filled = sketched.where("n_shingles > 0")
    reps = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "representatives")
    same = reps.select("set_key", "rep")
    pairs = candidate_pairs(reps)
    left = pairs.join(reps.select(F.col("rep").alias("a"), F.col("signature").alias("x")), "a")
    alike = left.join(reps.select(F.col("rep").alias("b"), F.col("signature").alias("y")), "b").select("a", "b", "x", "y")
    # 13 of 60 below the expected agreement: five standard deviations.
    least = max(LEAST_DEPTH, int(SIGNATURE * percent / 100) - 13)
    families = connected_components(alike.mapInArrow(_agreeing(least), "a long, b long"))
    families = stored(families.select(F.col("node").alias("rep"), F.col("component").alias("family")), "families")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("own", F.expr("cast(pmod(xxhash64(rep), blocks) as int)"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    # The list of family members grows with the corpus, so it is never broadcast.
    texts = placed.hint("merge").join(docs, "rep").select("rep", "text", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = texts.groupBy("family", "i", "j").applyInArrow(_confirm("text", width, percent), "a long, b long")
    joined = connected_components(links.union(repeated_ids(filled, same)))
    named = same.join(joined, F.col("node") == F.col("rep"), "left").select("set_key", F.coalesce("component", "rep").alias("component_id"))
    out = sketched.join(named, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_ids(filled: DataFrame, same: DataFrame) -> DataFrame:
    """Links between the sets of rows that share an id."""
    sets = filled.join(same, "set_key").groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b"))
    return sets.where("a <> b").select("a", "b")
