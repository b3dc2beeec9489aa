"""Clustering whole-number vectors around centroids, with an exact coarse-to-fine search.

Vectors and centroids are carried over by the Walsh-Hadamard transform, which keeps whole numbers
whole and multiplies every squared distance by the number of components.  Its coefficients are compared a few at a
time, from the one that changes sign least to the one that does most.  The sum so far can
only grow, so a centroid leaves the search once it is strictly farther than one whose distance is
known in full.  Those that stay go through all coefficients, which gives their exact distance.

Every task sums its own vectors by centroid; only these sums, one row for each centroid, reach the
application between turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored

SIZE = 64
#: Coefficients compared so far after each step of the search.
STEPS = (4, 8, 16, 32, SIZE)
#: Components of this size or more would give squared distances beyond 64 bits.
TOO_LARGE = 2.0**18


def _by_changes_of_sign() -> np.ndarray:
    """Places of the transform's coefficients from coarse to fine."""
    rows = transform(np.eye(SIZE, dtype=np.int64))
    return np.argsort((np.diff(rows, axis=0) != 0).sum(axis=0))


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, in whole numbers."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        half *= 2
    return x


ORDER = _by_changes_of_sign()


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector (of equals, the first) and its squared distance."""
    x, c = transform(vectors)[:, ORDER], transform(centroids)[:, ORDER]
    n, k = len(x), len(c)
    row, near = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    sums = ((x[:, None, : STEPS[0]] - c[None, :, : STEPS[0]]) ** 2).sum(axis=2)
    # The distance of the likeliest centroid is known in full from the start.
    guess = sums.argmin(axis=1)
    limit = ((x - c[guess]) ** 2).sum(axis=1)
    sums = sums.ravel()
    for done, upto in zip(STEPS, STEPS[1:]):
        stays = sums <= limit[row]
        row, near, sums = row[stays], near[stays], sums[stays]
        sums = sums + ((x[row, done:upto] - c[near, done:upto]) ** 2).sum(axis=1)
    order = np.lexsort((near, sums, row))
    first = order[np.searchsorted(row[order], np.arange(n))]
    return near[first].astype(np.int32), sums[first] // SIZE


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, SIZE)


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("vector")), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def _sum_up(centroids: np.ndarray):
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            cluster, _ = nearest(vectors, centroids)
            n += np.bincount(cluster, minlength=len(n))
            np.add.at(sums, cluster, vectors)
        rows = [pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "n", "sums"])

    return sum_up


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part, with components ``floor(scale * x)``."""
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    # Nulls and NaN are not smaller than the limit either.
    fits = F.forall("vector", lambda x: F.coalesce(x.between(-TOO_LARGE, TOO_LARGE), F.lit(False)))
    rows = rows.where((F.size("vector") == SIZE) & fits)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 after ``seed``, in that order."""
    key = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    rows = vectors.where(F.col("id").isNotNull()).orderBy(key, "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64).reshape(-1, SIZE)


def cluster_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16, turns: int = 3, scale: int = 64, seed: str = "1:"
) -> DataFrame:
    """Cluster of each vector after ``turns`` moves of ``k`` centroids.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all), and ``centroid_sha256``, the digest of the cluster's
    final centroid as decimal numbers joined by commas.  A centroid moves to the rounded-down mean of its
    vectors and stays where it is without any; of equally near ones the first counts.

    Vectors that are null, do not have 64 components, or hold a null, a non-finite number or one
    beyond 2**18 in size take no part.  Rows with the same id are vectors of their own; those with
    a null id cannot start a centroid.  Other columns are ignored.  With fewer vectors than ``k`` there are fewer
    centroids, and without any the result is empty.
    """
    vectors = whole_vectors(table, id_col, vector_col, scale)
    schema = vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    centroids = first_centroids(vectors, k, seed)
    if len(centroids):
        for _ in range(turns):
            parts = vectors.mapInArrow(_sum_up(centroids), "cluster int, n long, sums array<long>")
            totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(SIZE)]).alias("sums"))
            for row in totals.where("n > 0").collect():
                centroids[row.cluster] = np.array(row.sums, np.int64) // row.n
    else:
        vectors, centroids = vectors.limit(0), np.zeros((1, SIZE), np.int64)
    assigned = stored(vectors.mapInArrow(_assign(centroids), schema), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row for each centroid.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia")).first()[0]
    about = inertia.join(assigned.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    found = assigned.join(F.broadcast(about), "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return found.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
