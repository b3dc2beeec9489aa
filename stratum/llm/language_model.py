"""Scoring text with a log-bilinear neural language model.

The model predicts a word from the two before it.  The most frequent words have an
embedding of their own; all others share classes by the letters they end in, and a word
within its class follows its count.  Embeddings are trained with noise-contrastive
estimation on every training document: each task walks through its share of the corpus,
and the tasks' parameters are averaged after every pass.  As there are at most about
a thousand classes, matrix products give the normaliser of every context beforehand, so
each token's log-probability is exactly normalised.

Word counts cover the whole training corpus and are never gathered anywhere whole: texts
are encoded once into parts of about a megabyte, and every sixteen parts, a chunk, get the
counts of their own words back from one shuffle.  Rows stay small, since Spark and Arrow
hold several of them, and copies, in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import stored
from stratum.llm.words import LOWER, small_batches, span_hashes, text_bytes, word_spans

#: Stands for the end of a text among word hashes.
END = np.uint64(1)
KINDS = 64
LARGEST_SHORTLIST = 960
PART_BYTES = 1 << 20
#: Parts of a chunk, as a power of two.
_CHUNK_BITS = 4
#: Row groups of a few parts, as a task reads and writes a row group at once.  Numbers of tokens
#: do not repeat in runs, so only entropy coding makes them smaller.
_SMALL_ROW_GROUPS = {"compression": "zstd", "parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 4}
_PART = "part long, doc_ids array<long>, lengths array<long>, training array<boolean>, words binary, kinds binary, tokens binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the texts: their distinct words, and every token as a number among these."""
    task, turn = TaskContext.get().partitionId(), 0
    for batch in small_batches(batches, "text", PART_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        # Each text's end is a token after its last word.
        place = np.arange(len(starts)) + np.repeat(np.arange(batch.num_rows), np.diff(first))
        hashes = np.full(len(starts) + batch.num_rows, END, np.uint64)
        hashes[place] = span_hashes(data, starts, ends)
        suffix = np.zeros(len(hashes), np.int64)
        suffix[place] = LOWER[data[ends - 1]] + 257 * np.where(ends - starts > 1, LOWER[data[np.maximum(ends - 2, 0)]], 0).astype(np.int64)
        words, one, tokens = np.unique(hashes, return_index=True, return_inverse=True)
        kinds = (suffix[one] * 40503 >> 4) % KINDS
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(task << 32) + turn], pa.int64()),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([(np.diff(first) + 1).tolist()], pa.list_(pa.int64())),
                pa.array([batch.column("training").to_pylist()], pa.list_(pa.bool_())),
                pa.array([words.tobytes()], pa.binary()),
                pa.array([kinds.astype(np.uint8).tobytes()], pa.binary()),
                pa.array([tokens.astype(np.uint32).tobytes()], pa.binary()),
            ],
            ["part", "doc_ids", "lengths", "training", "words", "kinds", "tokens"],
        )
        turn += 1


@dataclass
class Part:
    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    training: np.ndarray
    words: np.ndarray
    kinds: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table, i: int = 0) -> Part:
        get = lambda name: row.column(name)[i]
        blob = lambda name, kind: np.frombuffer(get(name).as_py(), kind)
        return cls(
            get("part").as_py(),
            get("doc_ids").values,
            get("lengths").values.to_numpy(),
            get("training").values.to_numpy(zero_copy_only=False),
            blob("words", np.uint64),
            blob("kinds", np.uint8),
            blob("tokens", np.uint32),
        )

    @property
    def trained_tokens(self) -> np.ndarray:
        return np.repeat(self.training, self.lengths)

    @property
    def trained_words(self) -> np.ndarray:
        """How often each word occurs in training texts."""
        return np.bincount(self.tokens[self.trained_tokens], minlength=len(self.words))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each chunk, or of the parts of it that this task reads.

    They carry the number of the first part, and each word's place among all words of these parts.
    """
    parts = (Part.of(batch, i) for batch in batches for i in range(batch.num_rows))
    counted = ((p.number, p.words, p.kinds, p.trained_words) for p in parts)
    for _, run in groupby(counted, lambda p: p[0] >> _CHUNK_BITS):
        numbers, words, kinds, n = zip(*run)
        words, one, place = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        size = len(words)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(words.view(np.int64)),
                pa.array(np.concatenate(kinds)[one].astype(np.int16)),
                pa.array(np.full(size, numbers[0])),
                pa.array(np.arange(size, dtype=np.int32)),
                pa.array(np.bincount(place, np.concatenate(n), size).astype(np.int64)),
            ],
            ["word", "kind", "part", "place", "n"],
        )


def totals_by_part(parts: list[Part], first: np.ndarray, place: np.ndarray, total: np.ndarray) -> Iterator[tuple[Part, np.ndarray]]:
    """Each part with the corpus counts of its words, from the rows that ``_count`` made of its chunk."""
    parts = sorted(parts, key=lambda p: p.number)
    starts = np.unique(first)
    for start, run in groupby(parts, lambda p: int(np.searchsorted(starts, p.number, "right"))):
        run = list(run)
        words, at = np.unique(np.concatenate([p.words for p in run]), return_inverse=True)
        n = np.zeros(len(words), np.int64)
        if start:
            own = first == starts[start - 1]
            n[place[own]] = total[own]
        yield from zip(run, np.split(n[at], np.cumsum([len(p.words) for p in run])[:-1]))


@dataclass
class Model:
    """Parameters and the tables derived from them; ``shortlist`` is sorted."""

    shortlist: np.ndarray
    context: np.ndarray  # embedding of each class as a context, and of the start of a text
    target: np.ndarray
    weight: np.ndarray  # of the last word's and the word before's embedding, by dimension
    bias: np.ndarray
    noise: np.ndarray

    def classes(self, part: Part) -> np.ndarray:
        """Class of every word of a part's vocabulary: shortlisted words first, then kinds."""
        at = np.minimum(np.searchsorted(self.shortlist, part.words), len(self.shortlist) - 1)
        return np.where(self.shortlist[at] == part.words, at, len(self.shortlist) + part.kinds.astype(np.int64))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Score of each class after each last and each second-last class."""
        near = (self.context * self.weight[0]) @ self.target.T + self.bias
        far = (self.context * self.weight[1]) @ self.target.T
        return near.astype(np.float32), far.astype(np.float32)

    def normalisers(self) -> np.ndarray:
        """Log of the summed exponentials for every pair of context classes.

        The exponential of a sum is a product, so one matrix product covers all pairs.
        """
        near, far = (t.astype(np.float64) for t in self.tables())
        top, low = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        return (np.log(np.exp(near - top) @ np.exp(far - low).T) + top + low.T).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.target, self.weight, self.bias]


def contexts(classes: np.ndarray, lengths: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token and the one before that; ``start`` outside its text."""
    firsts = np.r_[0, np.cumsum(lengths)[:-1]]
    near, far = np.r_[start, classes[:-1]], np.r_[start, start, classes[:-2]][: len(classes)]
    near[firsts] = start
    far[firsts] = start
    seconds = firsts[lengths > 1] + 1
    far[seconds] = start
    return near, far


def _events(model: Model, part: Part) -> list[np.ndarray]:
    """Class before, class before that and class of each training token."""
    classes = model.classes(part)[part.tokens]
    trained = part.trained_tokens
    return [x[trained].astype(np.uint16) for x in (*contexts(classes, part.lengths, len(model.bias)), classes)]


def _trainer(model: Model, noises: int, batch_size: int, rate: float):
    """One pass over a task's parts; gives its parameters times its number of tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        size = len(model.bias)
        own = Model(model.shortlist, *(p.astype(np.float32).copy() for p in model.parameters()), model.noise)
        squares = [np.full_like(p, 1e-2) for p in own.parameters()]
        log_noise = np.log(noises * model.noise).astype(np.float32)
        total = 0
        parts = (Part.of(batch, i) for batch in batches for i in range(batch.num_rows))
        events = ((p.number, *_events(model, p)) for p in parts)
        for _, chunk in groupby(events, lambda e: e[0] >> _CHUNK_BITS):
            # Tokens are mixed across a whole chunk, so that its last texts do not weigh most.
            near, far, classes = map(np.concatenate, list(zip(*chunk))[1:])
            keep = rng.permutation(len(classes))
            total += len(keep)
            draws = rng.choice(size, (-(-len(keep) // batch_size), noises), p=model.noise)
            for drawn, lo in zip(draws, range(0, len(keep), batch_size)):
                part = keep[lo : lo + batch_size]
                a, b, w = near[part], far[part], classes[part]
                near_row, far_row, target = own.context[a], own.context[b], own.target[w]
                hidden = near_row * own.weight[0] + far_row * own.weight[1]
                true = np.einsum("nd,nd->n", hidden, target) + own.bias[w] - log_noise[w]
                false = hidden @ own.target[drawn].T + own.bias[drawn] - log_noise[drawn]
                up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
                down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
                # Sums over equal classes are products with sparse indicator rows, done by sorting.
                g_hidden = up[:, None] * target + down @ own.target[drawn]
                g_target = _sum_by(w, up[:, None] * hidden, size)
                np.add.at(g_target, drawn, down.T @ hidden)
                g_bias = np.bincount(w, up, size) + np.bincount(drawn, down.sum(axis=0), size)
                g_context = _sum_by(a, g_hidden * own.weight[0], size + 1) + _sum_by(b, g_hidden * own.weight[1], size + 1)
                g_weight = np.stack([np.einsum("nd,nd->d", g_hidden, x) for x in (near_row, far_row)])
                for p, s, g in zip(own.parameters(), squares, (g_context, g_target, g_weight, g_bias)):
                    g = (g / len(part)).astype(np.float32)
                    s += g * g
                    p += rate * g / np.sqrt(s)
        if total:
            flat = np.concatenate([p.ravel() for p in own.parameters()]).astype(np.float64) * total
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat), pa.array(np.full(len(flat), total))], ["place", "value", "n"])

    return train


def _sum_by(group: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    # Numbers of 16 bits are sorted by counting.
    order = np.argsort(group, kind="stable")
    group = group[order]
    at = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[group[at]] = np.add.reduceat(rows[order], at)
    return out


def _scorer(model: Model, within: np.ndarray, discount: float, total: int, distinct: int):
    start = len(model.bias)
    near_score, far_score = model.tables()

    def score_part(part: Part, n: np.ndarray) -> pa.Table:
        kinds = model.classes(part)
        in_class = np.zeros(len(n))
        rare = kinds >= len(model.shortlist)
        tokens_of, words_of = within[:, part.kinds[rare]]
        known = np.where(n[rare] > 0, n[rare] - discount, discount * words_of)
        in_class[rare] = np.log(np.where(tokens_of > 0, known, 1) / np.maximum(tokens_of, 1))
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        classes = kinds[part.tokens]
        near, far = contexts(classes, part.lengths, start)
        logs = near_score[near, classes] + far_score[far, classes] - normalisers[near, far] + in_class[part.tokens]
        firsts = np.r_[0, np.cumsum(part.lengths)[:-1]]
        return pa.table(
            {
                "doc_id": part.doc_ids,
                "held_out": ~part.training,
                "n_tokens": part.lengths,
                "n_known": np.add.reduceat((n > 0)[part.tokens].astype(np.int64), firsts),
                "train_tokens": np.full(len(firsts), total, np.int64),
                "base_score": np.add.reduceat(base[part.tokens], firsts),
                "score": np.add.reduceat(logs.astype(np.float64), firsts) / np.log(10),
            }
        )

    def score(parts: pa.Table, counts: pa.Table) -> pa.Table:
        found = [Part.of(parts, i) for i in range(parts.num_rows)]
        return pa.concat_tables(score_part(*p) for p in totals_by_part(found, *(counts.column(c).to_numpy() for c in ("part", "place", "total"))))

    normalisers = model.normalisers()
    return score


def language_model_scores(
    docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", dimensions: int = 16, passes: int = 2, noises: int = 32, batch_size: int = 512, rate: float = 0.1
) -> DataFrame:
    """Score every text with a model trained on the texts for which ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Words
    lose the case of A-Z; each text ends with one more token.  ``base_score`` is the log10
    probability under counts of single words plus 0.1 each, ``score`` that of the model.  In
    both, all words that training has not seen count as one further word.  An empty or null
    text is its end alone.  Repeated rows are scored each; null ids are kept.  Without any
    training text every word is unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("training"))
    parts = stored(texts.mapInArrow(_encode, _PART), "encoded", _SMALL_ROW_GROUPS)
    of_word = Window.partitionBy("word")
    counted = parts.mapInArrow(_count, "word long, kind short, part long, place int, n long")
    counts = counted.select("*", F.sum("n").over(of_word).alias("total"), (F.min("part").over(of_word) == F.col("part")).alias("one")).where("total > 0")
    counts = stored(counts.select("part", "place", "total", "kind", F.when(F.col("one"), F.col("word")).alias("word")), "counts")
    words = counts.where("word is not null")
    top = [(int(r.word), r.total, r.kind) for r in words.orderBy(F.desc("total"), "word").limit(LARGEST_SHORTLIST).collect()]
    by_kind = words.groupBy("kind").agg(F.sum("total"), F.count("*"), F.expr("count_if(total = 1)"), F.expr("count_if(total = 2)")).collect()
    within = np.zeros((2, KINDS))
    for kind, tokens, distinct, _, _ in by_kind:
        within[:, kind] = tokens, distinct
    total, distinct = int(within[0].sum()), int(within[1].sum())
    once, twice = sum(r[3] for r in by_kind), sum(r[4] for r in by_kind)
    for _, n, kind in top:
        within[:, kind] -= n, 1
    top.sort(key=lambda r: r[0] % (1 << 64))
    shortlist = np.array([r[0] % (1 << 64) for r in top] or [0], np.uint64)
    often = np.r_[[r[1] for r in top] or [0], within[0]] + 0.5
    noise = often / often.sum()
    rng = np.random.default_rng(0)
    draw = lambda n: rng.normal(0, 0.1, (n, dimensions))
    model = Model(shortlist, draw(len(noise) + 1), draw(len(noise)), np.ones((2, dimensions)), np.log(noise), noise)
    for _ in range(passes):
        trained = parts.mapInArrow(_trainer(model, noises, batch_size, rate), "place int, value double, n long")
        rows = trained.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("place").toPandas()
        if len(rows):
            shapes = [p.shape for p in model.parameters()]
            values = np.split(rows["value"].to_numpy(), np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
            model = Model(shortlist, *(p.reshape(s) for p, s in zip(values, shapes)), noise)
    discount = once / (once + 2 * twice) if twice else 0.5
    chunk = F.shiftright("part", _CHUNK_BITS).alias("chunk")
    scored = parts.select("*", chunk).groupBy("chunk").cogroup(counts.select("part", "place", "total", chunk).groupBy("chunk"))
    return scored.applyInArrow(
        _scorer(model, within, discount, total, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
