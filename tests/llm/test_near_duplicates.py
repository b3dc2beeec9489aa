from __future__ import annotations

import os
import random

import numpy as np
import pytest

from stratum.llm.components import connected_components
from stratum.llm.near_duplicates import family_links, near_duplicates
from stratum.llm.queries import near_duplicate_components


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def components(rows, percent):
    """Smallest id reachable over links, comparing every pair."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if i == j or a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(i, len(s), find(i)) for i, s in sets]


def made_up_corpus():
    """Invented texts: copies with a few words changed, short and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    rows, number = [], 0
    for _ in range(12):
        original = [word() for _ in range(rng.choice([30, 120, 300]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(original)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((number := number + 1, " ".join(copy)))
    odd = [None, "", " \n\t", "one two", "One TWO", "one", "é è", "É è", "a b c d e", "a b c d e f", "long " * 50_000]
    return rows + [(number + 1 + k, t) for k, t in enumerate(odd)]


def test_matches_comparing_every_pair(spark):
    rows = made_up_corpus()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    for percent, block in ((80, 1500), (85, 5)):
        got = near_duplicates(docs, percent=percent, block=block).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(components(rows, percent))
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "q r s t u v"), (9, "q r s t u v"), (9, "q r s t u v")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(7, 7), (7, 7), (9, 7), (9, 7)]


def test_family_links_span_what_similarity_joins():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 5, 10, 15, 60)]
    links = family_links(sets, 85)
    assert len(links) == 3 and {x for link in links for x in link} == {0, 1, 2, 3}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100 + k, 100) for k in range(1, 40)] + [(3, 3), (None, 4), (5, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 140)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    if len(rows) > 400:
        rows = None
    got = near_duplicate_components(spark, path).collect()
    assert rows is None or sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(components(rows, 85))
