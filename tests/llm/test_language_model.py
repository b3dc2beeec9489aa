from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import language_model
from stratum.llm.language_model import Model, Part, contexts, language_model_scores, totals_by_part
from stratum.llm.queries import corpus_language_model
from stratum.llm.tables import stored
from tests.conftest import data_dir


def test_counts_and_base_score_match_plain_python(spark):
    # Texts invented for the test.
    rows = [(1, "The cat sat"), (2, "the DOG sat on the cat"), (3, None), (4, ""), (5, "unseen cat"), (5, "unseen cat"), (6, "x " * 3000)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    got = language_model_scores(docs, F.col("doc_id") == 5, passes=1).collect()
    tokens = lambda t: (t or "").lower().split() + [None]
    c = Counter(w for i, t in rows if i != 5 for w in tokens(t))
    total = sum(c.values())
    want = [
        (i, i == 5, len(tokens(t)), sum(c[w] > 0 for w in tokens(t)), total, round(sum(math.log10((c[w] + 0.1) / (total + 0.1 * (len(c) + 1))) for w in tokens(t)), 6))
        for i, t in rows
    ]
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)


def test_no_rows_and_no_training_rows(spark):
    schema = "doc_id long, text string"
    assert language_model_scores(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    got = language_model_scores(spark.createDataFrame([(1, "a b"), (None, None)], schema), F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * 2 and all(math.isfinite(r.score) for r in got)


def test_every_context_has_a_distribution():
    rng = np.random.default_rng(3)
    n = 7
    model = Model(np.arange(3, dtype=np.uint64), rng.normal(size=(n + 1, 4)), rng.normal(size=(n, 4)), rng.normal(size=(2, 4)), rng.normal(size=n), np.ones(n) / n)
    near, far = model.tables()
    logs = near[:, None, :] + far[None, :, :] - model.normalisers()[:, :, None]
    assert np.allclose(np.exp(logs).sum(axis=2), 1, atol=1e-4)


def test_contexts_stay_within_a_text():
    near, far = contexts(np.array([1, 2, 3, 4, 5]), np.array([1, 3, 1]), 9)
    assert near.tolist() == [9, 9, 2, 3, 9] and far.tolist() == [9, 9, 9, 2, 9]


def test_order_of_words_is_learnt(spark):
    # Invented text in which each word decides the next.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        at = rng.randrange(20)
        rows.append((i, " ".join(f"w{(at + k) % 20}" for k in range(60))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = language_model_scores(docs, F.col("doc_id") % 10 == 0, passes=8).where("held_out").collect()
    assert sum(r.score for r in got) > 0.6 * sum(r.base_score for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_texts_are_likelier_than_under_single_words(spark, folder):
    got = corpus_language_model(spark, data_dir(folder)).where("held_out").collect()
    assert sum(r.score for r in got) > 0.9 * sum(r.base_score for r in got)


def test_large_tables_are_kept_in_small_rows(spark, monkeypatch):
    # Texts invented for the test; ten megabytes in one partition.
    texts = [" ".join(f"w{(i * 37 + k) % 5000}" for k in range(1700)) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kept = {}

    def keep(df, purpose, *options):
        kept[purpose] = stored(df, purpose, *options)
        return kept[purpose]

    monkeypatch.setattr(language_model, "stored", keep)
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") % 10 == 0, passes=1).collect()}
    assert kept["encoded"].agg(F.max(F.octet_length("tokens") + F.octet_length("words"))).first()[0] < 2 << 20
    c = Counter(w for i, t in enumerate(texts) if i % 10 for w in [*t.split(), None])
    total = sum(c.values())
    want = lambda t: sum(math.log10((c[w] + 0.1) / (total + 0.1 * (len(c) + 1))) for w in [*t.split(), None])
    assert len(got) == 1000 and all(got[i].base_score == pytest.approx(want(texts[i])) for i in (0, 1, 500, 999))


def test_counts_return_to_chunks_read_by_two_tasks():
    part = lambda number, words: Part(number, None, None, None, np.array(words, np.uint64), None, None)
    parts = [part(18, [3, 5]), part(16, [2, 9]), part(17, [2, 3])]
    # Parts 16 and 17 were counted together, part 18 alone.
    first, place, total = np.array([18, 16, 16, 18, 16]), np.array([1, 0, 2, 0, 1]), np.array([50, 20, 90, 30, 30])
    got = {p.number: n.tolist() for p, n in totals_by_part(parts, first, place, total)}
    assert got == {16: [20, 90], 17: [20, 30], 18: [30, 50]}
