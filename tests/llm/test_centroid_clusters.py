"""Clusters compared with plain squared distances to every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from stratum.llm import queries
from stratum.llm.centroid_clusters import ORDER, cluster_vectors, nearest, transform
from tests.conftest import data_dir


def plain_clusters(rows, k=16, turns=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and abs(x) < 2**18 for x in v)]
    start = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    centroids = [list(v) for _, v in start]

    def assign():
        found = []
        for i, v in kept:
            distance, cluster = min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
            found.append((i, cluster, distance, v))
        return found

    for _ in range(turns):
        found = assign()
        for n in range(len(centroids)):
            own = [v for _, cluster, _, v in found if cluster == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = assign() if centroids else []
    total = sum(d for _, _, d, _ in found)
    inertia = [sum(d for _, c, d, _ in found if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], total, digests[c]) for i, c, d, _ in found), key=str)


def test_transform_keeps_distances_and_orders_coefficients_by_fineness():
    rng = np.random.default_rng(1)
    x = rng.integers(-1000, 1000, (50, 64))
    assert ((transform(x) ** 2).sum(axis=1) == 64 * (x**2).sum(axis=1)).all()
    rows = transform(np.eye(64, dtype=np.int64))[:, ORDER]
    assert (np.diff(rows, axis=0) != 0).sum(axis=0).tolist() == list(range(64))


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(2)
    x, c = rng.integers(-3, 3, (400, 64)), rng.integers(-3, 3, (9, 64))
    c[7], c[8], x[0] = c[2], c[0], c[2]
    x[1] = -(1 << 24)
    distance = ((x[:, None] - c) ** 2).sum(axis=2)
    cluster, found = nearest(x, c)
    assert (cluster == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_clusters_match_plain_distances_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=64) + 3 * (i % 5)).round(2).tolist()) for i in range(200)]
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    rows += [(200 + n, v) for n, v in enumerate(odd)]
    rows += [(3, rows[3][1]), (4, [0.5] * 64), (None, [-0.25] * 64), (None, None), (300, [2.0**17] * 64)]
    table = spark.createDataFrame([(*r, 1, 2.5) for r in rows], "vec_id long, embedding array<double>, cluster int, distance double").repartition(3)
    assert sorted((tuple(r) for r in cluster_vectors(table).collect()), key=str) == plain_clusters(rows)
    few = table.where("vec_id < 4 and cluster = 1")
    assert sorted((tuple(r) for r in cluster_vectors(few).collect()), key=str) == plain_clusters([r for r in rows if r[0] is not None and r[0] < 4])
    assert cluster_vectors(table.limit(0)).collect() == []


def test_all_vectors_of_a_folder_are_clustered(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert sorted((tuple(r) for r in queries.vector_clusters(spark, folder).collect()), key=str) == plain_clusters(rows)
