from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stratum.llm import queries
from stratum.llm.line_quality import marginals, score_texts, train_line_field
from stratum.llm.long_text import encode_long
from stratum.llm.packing import Index, pack_documents
from stratum.llm.quality_rules import BASE_RULES, RULES, by_rejection_per_cost, passes, text_statistics
from stratum.llm.tokens import encode_texts
from stratum.llm.word_tokens import WordEncoder, tokenizer_path
from tests.conftest import data_dir

#: Invented texts: empty, blank, repeating, with other scripts, special strings and one long word.
TEXTS = [
    None, "", " \n\t", "one", "a b\n\na b\n \na b\n", "x y " * 40, "é İΣ ΑΣ. b c ﷺ", "don't <|endoftext|>!!'s 12.5%",
    "ab" * 15_000, "word " * 9_000, "the end. " * 3 + "\n" + "The End.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_equal_the_tokenizers(docs, nothing, tokenizer):
    rows = encode_texts(docs, tokenizer_path()).collect()
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert np.frombuffer(r.ids, np.uint32).tolist() == tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
    assert encode_texts(nothing, tokenizer_path()).count() == 0


def test_known_words_keep_their_ids_in_any_company(tokenizer):
    # Made-up mixtures of letters, marks and signs that tokenizers treat specially.
    parts = ["a", "B", "'", "s", "'S", "'re", "\u00e9", "e\u0301", "\u0130", "\u0301", ",", "|", "<|endoftext|>", "<|ENDOFTEXT|>"]
    parts += ["<|", " ", "\n", "\x01", "1", "\u2014", "\u00d7", "\u00f7", "\u03a3", "\u4e2d", "\u00a0", "\x85", "!!", "_"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    encoder = WordEncoder(tokenizer_path())
    for at in range(0, len(texts), 500):
        ids, first = encoder.encode(pa.array(texts[at : at + 500]))
        for k, text in enumerate(texts[at : at + 500]):
            assert ids[first[k] : first[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_joined_halves_equal_the_whole(tokenizer):
    rng = random.Random(4)
    for alphabet in ("ab", "abcdefghij", "aaaa'st!?…", "éèüÖİΣσς한글漢字́x12", "<|endoftext|>a"):
        for _ in range(25):
            text = "".join(rng.choice(alphabet) for _ in range(rng.choice([1, 40, 700])))
            assert encode_long(tokenizer, text, leaf=rng.choice([8, 100])) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_long(tokenizer, "") == []


def test_digests(spark, tokenizer):
    folder = data_dir("odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.token_digests(spark, folder).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packing_places_every_id_once(docs, nothing, tokenizer):
    whole = sorted(r.ids for r in encode_texts(docs, tokenizer_path(), end_id=2).collect())
    rows = pack_documents(docs, tokenizer_path(), window=256, shard_tokens=20_000).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    full = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
        full += at == 256
    assert full >= len(sequences) - 4
    once = [r for r in rows if r.doc_id not in (None, 4)]
    joined = {d: b"".join(r.ids for r in sorted((r for r in once if r.doc_id == d), key=lambda r: r.start)) for d in {r.doc_id for r in once}}
    assert all(i in whole for i in joined.values()) and sum(r.length for r in rows) == sum(map(len, whole)) // 4
    assert pack_documents(nothing, tokenizer_path()).count() == 0


def test_neighbours_follow_plain_bm25():
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 60, 150)
    docs = [(rng.zipf(1.3, n) % 90).astype(np.uint32) for n in lengths]
    docs[7] = docs[3][: lengths[7]] if lengths[7] <= lengths[3] else docs[7]
    counts, mean = [Counter(d.tolist()) for d in docs], float(np.mean(lengths))
    held = np.array([sum(t in c for c in counts) for t in range(90)])
    idf = np.maximum(0, np.log((len(docs) - held + 0.5) / (held + 0.5)))
    index, unused = Index(np.concatenate(docs), np.array([len(d) for d in docs]), idf, mean), np.ones(len(docs), bool)
    for seed in range(0, 150, 3):
        unused[seed] = False
        found = list(index.closest(seed, unused))
        score = [sum(idf[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for t in counts[seed] if c[t]) for c in counts]
        assert sorted(found) == np.flatnonzero(unused).tolist()
        assert np.allclose([score[d] for d in found], sorted((score[d] for d in found), reverse=True))
        unused[found[:2]] = False


def test_similar_documents_share_a_sequence(spark):
    rng = random.Random(3)
    topics = [[f"{a}{b}" for b in "bcdfghjk"] for a in ("xa", "ze", "qu", "vi")]
    rows = [(i, " ".join(rng.choice(topics[i % 4]) for _ in range(60))) for i in range(80)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path(), window=1024).collect()
    by_sequence: dict[int, Counter] = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, Counter())[r.doc_id % 4] += r.length
    assert sum(max(c.values()) for c in by_sequence.values()) > 0.7 * sum(r.length for r in packed)


def test_similar_documents_meet_in_one_of_many_shards(spark):
    # Texts invented for the test: 40 topics, each with words of its own.
    rng = random.Random(5)
    rows = [(i, " ".join(f"{'bcdfghjklm'[i % 10]}{'aeio'[i // 10 % 4]}{rng.choice('bcdfghjk')}" for _ in range(60))) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_documents(docs, tokenizer_path(), window=1024, shard_tokens=8_000).collect()
    by_sequence: dict[int, Counter] = {}
    tokens: Counter = Counter()
    for r in packed:
        by_sequence.setdefault(r.sequence_id, Counter())[r.doc_id % 40] += r.length
        tokens[r.sequence_id >> 32] += r.length
    assert len(tokens) > 15 and max(tokens.values()) < 2 * 8_000
    assert sum(max(c.values()) for c in by_sequence.values()) > 0.6 * sum(tokens.values())


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(spark, docs):
    got = docs.select("text", text_statistics(F.col("text")).alias("s")).collect()
    assert all(tuple(r.s) == statistics(r.text) for r in got)
    folder = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.rule_verdicts(spark, folder).collect():
        own = statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0]) and not (r.base_failed and r.kept)


def test_order_of_rules_does_not_change_the_verdict(docs, nothing):
    rules = (*BASE_RULES, *RULES)
    ordered = by_rejection_per_cost(docs, rules)
    assert set(ordered) == set(rules) == set(by_rejection_per_cost(nothing, rules))
    got = docs.select(passes(F.col("text"), ordered).alias("a"), passes(F.col("text"), rules[::-1]).alias("b")).collect()
    assert all(r.a == r.b for r in got) and not all(r.a for r in got)


def test_line_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    score, steps = rng.normal(size=4), rng.normal(size=(2, 2))
    weight = np.zeros((2,) * 4)
    for y in np.ndindex(weight.shape):
        weight[y] = np.exp(sum(s for s, v in zip(score, y) if v) + sum(steps[a, b] for a, b in zip(y, y[1:])))
    want = [weight.take(1, axis=k).sum() / weight.sum() for k in range(4)]
    got, _ = marginals(np.r_[score, 0.3], steps, np.array([0, 4, 5]))
    assert np.allclose(got, [*want, 1 / (1 + np.exp(-0.3))])


def test_quality_of_held_out_documents(spark, docs, nothing):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = [r for r in queries.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in got)
    assert np.mean([r.predicted == labels[r.doc_id] for r in got]) > 0.97
    untrained = train_line_field(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r.score for r in score_texts(docs, untrained).collect()} == {0.5}
    assert score_texts(nothing, untrained).count() == 0


def test_quality_learnt_from_repeated_ids_and_labels(spark):
    # Good texts are prose and bad ones are signs, all invented; some ids repeat or are null and one text is very long.
    good, bad = "The cat sat on the mat.\nIt was warm and the day was long.", "$$$ ### !!!\n*** %%% ||| <<<"
    rows = [(i, good if i % 2 else bad) for i in range(60)] + [(1, good), (1, None), (None, bad), (100, good * 5_000), (101, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(1, 1), (2, 1), (None, 1), (3, None), (4, 7), (999, 0)], "doc_id long, quality int")
    scores = {}
    for r in score_texts(docs, train_line_field(docs, labels)).collect():
        scores.setdefault(r.doc_id, []).append(r.score)
    assert sum(map(len, scores.values())) == len(rows) and all(0 <= s <= 1 for found in scores.values() for s in found)
    assert all((scores[i][0] > 0.5) == (i % 2 == 1) for i in range(50, 60)) and scores[100][0] > 0.5


def test_pipeline_keeps_clean_columns_and_one_of_each_group(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
        assert docs.where("score = 'own'").count() == docs.count() > 500
    assert os.path.exists(folder) and docs.groupBy("text").count().where("count > 1").count() == 0


def test_one_of_each_group_stays_with_repeated_or_null_ids(spark):
    # Texts invented for the test.
    long = lambda word: " ".join(f"{word}{k}" for k in range(60))
    rows = [(1, long("a")), (1, long("a")), (None, long("b")), (None, long("b") + " end"), (2, long("c")), (2, long("d")), (3, long("d")), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "-")[0] for r in kept.collect()) == ["-", "a", "b", "c", "d"]
