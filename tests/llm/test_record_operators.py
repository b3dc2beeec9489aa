from __future__ import annotations

import hashlib
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import queries, web_archive
from stratum.llm.licenses import full_texts, scan_licences
from stratum.llm.shard_table import claim_slots, place_rows
from stratum.llm.top_products import best_products, top_products
from tests.conftest import data_dir


def test_slots_are_even_and_stay_when_a_shard_leaves():
    names = [f"s{k}" for k in range(10)]
    before, after = claim_slots(names), claim_slots(names[:-1])
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            claim_slots(wrong)


def test_rows_keep_their_number_and_equal_keys_their_shard(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, None)], "k long, shard string")
    got = place_rows(rows, ["k"], ["x", "y", "z"]).collect()
    assert len(got) == 5 and len({(r.k, r.shard) for r in got}) == 3 and {r.shard for r in got} <= {"x", "y", "z"}
    assert place_rows(rows.limit(0), ["k"], ["x"]).count() == 0
    folder = data_dir("sf0.01")
    assert queries.document_shards(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def nearest(rows, asks, k):
    use = [(i, np.floor(256 * np.array(v, np.float64))) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, v in use:
        if asks(i):
            found = sorted((-int(v @ w), j) for j, w in use if j != i and len(w) == len(v))[:k]
            out |= {(i, n, j, -s) for n, (s, j) in enumerate(found, 1)}
    return out


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, None] * 3), (303, [float("nan")] * 6), (304, [float("inf")] * 6), (305, [1.0] * 3), (306, [2.0] * 3), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {tuple(r) for r in top_products(table, F.col("vec_id") % 5 == 0).collect()}
    assert got == nearest(rows, lambda i: i % 5 == 0, 5)
    assert top_products(table.limit(0), F.lit(True)).count() == 0
    folder = data_dir("odd")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == nearest(rows, lambda i: i % 50 == 0, 5)


def test_reading_stops_early_on_clear_winners():
    rows = np.r_[np.full((5, 4), 1000.0), np.random.default_rng(0).integers(0, 9, (2000, 4))]
    query, row, product = best_products(np.ones((1, 4)), rows, 5)
    assert set(row[np.argsort(-product)[:5]]) == set(range(5)) and len(row) < 200


def test_pages_come_back_from_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK", 5000)
    # Invented pages, among them one that quotes an archive and several with the same payload.
    quote = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/\r\nX: y", "é" * 700), (2, None, "é" * 700), (7, "u", "é" * 700), (3, "u", None), (4, "u", ""), (5, "u", quote), (6, "u", "ü\r\n" * 9000), (8, "u", "x"), (9, "u", "x"), (None, "u", "y" * 5000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    web_archive.write_archive(table, path)
    chunks = web_archive.read_archive(spark, path).collect()
    last = {r.page_id: r for r in chunks if r.payload_digest}
    assert len(last) == len(pages) and max(len(r.data) for r in chunks) <= 5000
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), last[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
        if r.record_type == "response":
            assert b"".join(c.data for c in sorted((c for c in chunks if c.page_id == page_id), key=lambda c: c.chunk)) == payload
    web_archive.write_archive(table.limit(0), str(tmp_path / "none"))
    assert web_archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_a_page_without_an_id_revisits_but_is_never_revisited(spark):
    # Invented pages.
    pages = spark.createDataFrame([(None, "a" * 1000), (3, "a" * 1000), (None, "b" * 1000), (None, "b" * 1000)], "page_id long, payload string")
    assert {(r.page_id, r.payload[0], r.refers_to) for r in web_archive.with_revisits(pages).collect()} == {(None, "a", 3), (3, "a", None), (None, "b", None)}


def test_licences_from_headers_and_folders(spark):
    # Files and folders invented for the test.
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain text"), ("a/b/y.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        ("a/b/c/z.txt", None), ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/d/e.txt", "they had no licence to do so, said the judge"),
        ("q/r.txt", "plain"), ("top.txt", ""), (None, "Released under the MIT License."), ("a/x.txt", "plain text"),
    ]
    table = spark.createDataFrame(files, "path string, text string")
    got = {r.path: (r.licence, r.licence_from) for r in scan_licences(table).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x.txt": ("MIT", "a/LICENSE"), "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"), "a/b/c/z.txt": ("GPL-3.0", "a/b/c/COPYING"),
        "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"), "a/b/c/d/e.txt": ("GPL-3.0", "a/b/c/COPYING"), "q/r.txt": (None, None), "top.txt": (None, None),
    }
    assert scan_licences(table.limit(0)).count() == 0


def test_full_licence_files_and_wrapped_headers(spark):
    # Holders and code are invented for the test; the licences are wrapped anew.
    wrap = lambda text: "\n\n".join(textwrap.fill(part, 64) for part in text.split("\n\n"))
    files = [(f"{name}/LICENSE", f"Copyright (c) 2021 Some Body and others\n\n{wrap(text)}") for name, text in full_texts()]
    files += [(f"{name}/src/code.py", "x = 1") for name, _ in full_texts()]
    expected = {path: path.split("/")[0] for path, _ in files}
    gpl = ["Copyright (C) 2020  Some Body", "", "This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by", "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.", "", "This program is distributed in the hope that it will be useful,", "but WITHOUT ANY WARRANTY."]
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n#include <stdio.h>\nint main(void) { return printf(\"a\"); }\n"
    bsd = dict(full_texts())["BSD-2-Clause"]
    headers = {
        "h/gpl.py": ("GPL-3.0", "".join(f"# {line}\n" for line in gpl) + "import os\nprint(os.name)\n"),
        "h/gpl2.c": ("GPL-2.0", "/*\n" + "".join(f" * {line}\n" for line in gpl).replace("version 3", "version 2") + " */\nint x;\n"),
        "h/mpl.c": ("MPL-2.0", mpl),
        "h/bsd.go": ("BSD-2-Clause", "".join(f"// {line}\n" for line in wrap(bsd).split("\n")) + "package main\n"),
        "h/a.rs": ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}\n"),
        "h/b.c": ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-only */\nint y;\n"),
    }
    expected |= {path: licence for path, (licence, _) in headers.items()}
    files += [(path, text) for path, (_, text) in headers.items()]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == expected
