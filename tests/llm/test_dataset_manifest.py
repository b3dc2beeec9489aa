"""Manifests compared with trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from stratum.llm import queries
from stratum.llm.dataset_manifest import fold_path, prove_rows, row_digest
from tests.conftest import data_dir


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_digest(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of ``nodes`` and, for each, the digests before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            run = place // 2 * 2
            path.append((nodes[run:place], nodes[place + 1 : run + 2]))
        nodes, at = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], paths


def plain_proofs(rows):
    """Of ``(id, tree, leaf)``: the same with subroot, root and the digests of the proof."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = [climb([leaf for _, _, leaf in trees[name]]) for name in names]
    root, tops = climb([subroot for subroot, _ in grown]) if grown else (None, [])
    out = []
    for name, (subroot, paths), top in zip(names, grown, tops):
        for (i, _, leaf), path in zip(trees[name], paths):
            out.append((i, name, leaf, subroot, root, [("".join(a), "".join(b)) for a, b in path + top]))
    return sorted(out, key=str)


# Records of two levels show many levels of records on few rows.
@pytest.mark.parametrize("span", [2, 10])
def test_proofs_match_plain_trees_with_odd_rows(spark, span):
    sizes = {"de": 16, "en": 17, "é": 1, "": 3, None: 5, "z": 4} | {f"l{k}": 1 for k in range(7)}
    rows = [(k, name, f"text {k} {name}") for name, n in sizes.items() for k in range(n)]
    rows += [(None, "en", None), (None, "en", ""), (3, "en", "text 3 en"), (3, "en", "other")]
    table = spark.createDataFrame([(*r, "old", 1) for r in rows], "doc_id long, lang string, text string, root string, place int").repartition(3)
    proven = prove_rows(table.withColumn("leaf", row_digest("doc_id", "text")), span=span)
    assert proven.columns == ["doc_id", "lang", "text", "place", "leaf", "subroot", "root", "path"]
    got = [(r.doc_id, r.lang, r.leaf, r.subroot, r.root, [(s.before or "", s.after or "") for s in r.path]) for r in proven.collect()]
    assert sorted(got, key=str) == plain_proofs([(i, name, plain_digest(i, text)) for i, name, text in rows])
    assert proven.where(fold_path(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert proven.where(fold_path(F.sha2("leaf", 256), F.col("path")) == F.col("root")).count() == 0


def test_no_rows_have_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], "doc_id long, lang string, leaf string")).collect() == []


def test_proofs_of_all_documents_of_a_folder(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        leaf = lambda r, more: plain_digest(r.doc_id, r.source, r.lang, r.n_chars if r.n_chars is None else r.n_chars + more, r.text)
        tampered = {r.doc_id: leaf(r, zlib.crc32(str(r.doc_id).encode()) % 7 == 0) for r in docs}
        want = []
        for i, _, digest, subroot, root, path in plain_proofs([(r.doc_id, r.lang, leaf(r, 0)) for r in docs]):
            node = tampered[i]
            for before, after in path:
                node = sha(before, node, after)
            want.append((i, digest, subroot, root, sha(*(a + b for a, b in path)), node, node == root))
        got = [tuple(r) for r in queries.dataset_proofs(spark, folder).collect()]
        assert sorted(got) == sorted(want) and {r[-1] for r in got} == {True, False}
