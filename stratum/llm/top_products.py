"""Exact nearest vectors by inner product, reading sorted lists without random access.

The candidates of a block are kept as one sorted list for each dimension.  The lists are read from
the end that favours a query, all to the same depth.  What has been read bounds every
candidate's product from below and above.  Once few candidates can still reach the best
``k``, reading stops and only their products are worked out.  Queries and candidates meet
block by block, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import stored

BLOCK = 2048


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of equal length, up to ``BLOCK`` together, as matrices of doubles."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("vector").to_pylist()], np.int64)
        ids = batch.column("id").to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), BLOCK):
                part = rows[at : at + BLOCK]
                values = batch.column("vector").take(pa.array(part)).flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([int(size)]), pa.array([ids[part].tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())], ["size", "ids", "matrix"])


def best_products(queries: np.ndarray, rows: np.ndarray, k: int, skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, product)`` of all rows that reach a query's ``k`` highest products, ties included.

    ``skip`` marks pairs that take no part.
    """
    n = len(rows)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    order = np.argsort(-rows, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    low, high = rows.min(axis=0), rows.max(axis=0)
    k_own = min(n, k + (0 if skip is None else int(skip.sum(axis=1).max(initial=0))))
    depth = max(1, n // 16)
    while True:
        from_top, from_end = rank < depth, rank >= n - depth
        next_top, next_end = (np.take_along_axis(rows, order[[d]], axis=0)[0] for d in (depth - 1, n - depth))
        least = np.where(from_top, rows, low) @ up + np.where(from_end, rows, high) @ down
        most = np.where(from_top, rows, next_top) @ up + np.where(from_end, rows, next_end) @ down
        bar = np.partition(least, n - k_own, axis=0)[n - k_own]
        able = most >= bar
        if depth == n or able.sum() <= 8 * k * len(queries):
            break
        depth = min(n, 4 * depth)
    row, query = np.nonzero(able)
    if skip is not None:
        keep = ~skip[query, row]
        row, query = row[keep], query[keep]
    return query, row, np.einsum("nd,nd->n", queries[query], rows[row])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                if pair["size"] != pair["q_size"]:
                    continue
                ids, own = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["q_ids"], np.int64)
                rows, queries = (np.frombuffer(pair[m], np.float64).reshape(len(i), -1) for m, i in (("matrix", ids), ("q_matrix", own)))
                query, row, product = best_products(queries, rows, k, own[:, None] == ids[None, :])
                order = np.lexsort((ids[row], -product, query))
                query, row, product = query[order], row[order], product[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays([pa.array(own[query[best]]), pa.array(ids[row[best]]), pa.array(product[best].astype(np.int64))], ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of every query.

    Components become ``floor(scale * x)``; products are whole numbers and exact below 2**53.  A
    query is compared with every vector of its length but those with its own id; equal scores
    go to the smaller id.  Vectors that are null, empty or hold a null or non-finite component take
    no part, nor do null ids.  Repeated rows count each as a candidate, and as one query.
    """
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    schema = "size long, ids binary, matrix binary"
    candidates = stored(rows.select("id", "vector").mapInArrow(_blocks, schema), "candidates")
    queries = rows.where("asks").select("id", "vector").dropDuplicates(["id"]).mapInArrow(_blocks, schema)
    queries = stored(queries.toDF("q_size", "q_ids", "q_matrix"), "queries")
    found = candidates.crossJoin(queries).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
