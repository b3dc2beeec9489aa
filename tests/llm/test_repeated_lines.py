"""Texts without shared lines compared with a plain count over all documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from stratum.llm import queries
from stratum.llm.repeated_lines import drop_repeated_lines
from tests.conftest import data_dir

SPACE = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_lines(rows, least_docs=5):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(SPACE).translate(LOWER), set()).add(i)
    gone = {k: max(ids - {None}, default=None) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= least_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys) if k not in gone or gone[k] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines_stay_in_the_last_document_only(spark):
    # All lines are made up for the test.
    notice, short, accent = "All rights reserved by the makers of this page.", "x" * 39, "É" + "b" * 39
    rows = [(i, f"own line {i}\n  {notice.upper() if i % 2 else notice}\t\r\n{short}\n{notice}\n\n{accent if i % 2 else accent.lower()}") for i in range(6)]
    rows += [(6, None), (7, ""), (8, "\n"), (9, "word " * 200_000), (10, "\n".join([accent] * 3)), (None, notice), (None, accent), (3, notice), (3, rows[3][1])]
    rows += [(20 + i, f"{'y' * 40}\n{i}") for i in range(4)] + [(20, "y" * 40)]
    table = spark.createDataFrame([(*r, "old", 7) for r in rows], "doc_id long, text string, row string, n_lines int").repartition(3)
    got = drop_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"] and got.where("row <> 'old'").count() == 0
    assert sorted((tuple(r) for r in got.drop("row").collect()), key=str) == plain_lines(rows)
    assert drop_repeated_lines(table.limit(0)).collect() == []


def test_lines_of_all_documents_of_a_folder(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, gone in plain_lines(rows)]
        got = [tuple(r) for r in queries.texts_without_shared_lines(spark, folder).collect()]
        assert sorted(got, key=str) == sorted(want, key=str) and any(n for _, _, n, _ in got)
