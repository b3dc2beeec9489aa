"""Text quality from the labels of lines in their context.

A linear-chain conditional random field marks every line of a document as good or bad.  A
line is described by its letters, signs and repetitions and by those of the lines
next to it.  Forward and backward passes give each line's probability of being good, and
the document's score is their mean, weighted by the length of the lines.  A logistic curve
fitted to the same sample maps that mean to the probability that the document is good.

Only documents are labelled, so in training each line takes the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import small_batches, span_hashes, text_bytes, word_spans

#: Kinds of bytes whose shares describe a line; bytes outside ASCII are the last kind.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".,;:'\"()-?", b"!", b"|", b"#*$%&", b"<>{}[]=\\^~`_", b"@/+"]
KIND_OF = np.zeros(256, np.int64)
KIND_OF[128:] = len(KINDS) + 1
for _number, _bytes in enumerate(KINDS, 1):
    KIND_OF[list(_bytes)] = _number
OWN = len(KINDS) + 8


def describe_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a column of texts, the lines' lengths, and each text's first line."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    # A text's first line begins with it, each other one after a line feed inside it.
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    text_of = np.sort(np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1]), kind="stable")
    first = np.searchsorted(text_of, np.arange(len(offsets)))
    ends = np.r_[begins[1:], len(data)]
    closed = np.r_[text_of[1:] == text_of[:-1], False] if len(text_of) else np.zeros(0, bool)
    n_lines, size = len(begins), ends - begins
    counts = np.bincount(np.repeat(np.arange(n_lines), size) * (len(KINDS) + 2) + KIND_OF[data], minlength=n_lines * (len(KINDS) + 2))
    length = size - closed
    share = counts.reshape(n_lines, -1)[:, 1:] / np.maximum(length, 1)[:, None]
    starts, stops, _ = word_spans(data, offsets)
    words = span_hashes(data, starts, stops)
    line = np.searchsorted(begins, starts, "right") - 1
    n_words = np.bincount(line, minlength=n_lines)
    echoes = np.zeros(len(words), bool)
    echoes[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line, echoes, n_lines) / np.maximum(n_words, 1)
    content = np.zeros(n_lines, np.uint64)
    np.add.at(content, line, words * (np.arange(len(words), dtype=np.uint64) - np.searchsorted(line, line).astype(np.uint64) + np.uint64(1)))
    order = np.lexsort((np.arange(n_lines), content, text_of))
    seen = np.zeros(n_lines, bool)
    seen[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (text_of[order[1:]] == text_of[order[:-1]]) & (n_words[order[1:]] > 0)
    in_text = np.add.reduceat(n_words, first[:-1])[text_of] if n_lines else n_words
    extra = [
        np.log1p(n_words) / 4, np.log1p(in_text) / 8, (in_text < 20).astype(float), length / np.maximum(n_words, 1) / 20,
        repeated, seen.astype(float), (n_words == 0).astype(float),
    ]
    return np.column_stack([share, *[np.minimum(x, 5) for x in extra]]).astype(np.float32), length + 1, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of each line, the one before and the one after it in its text, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own), np.float32)])


@dataclass
class Field:
    """Weights of a line's features for "good", and of the step from one line's label to the next."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    def lines(self, own: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of "good" for every line."""
        return marginals(with_neighbours(own, first) @ self.weights, self.steps, first)[0]

    def texts(self, own: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of "good" for every text."""
        odds = log_odds(weighted_mean(self.lines(own, first), length, first))
        return 1 / (1 + np.exp(-(self.slope * odds + self.level)))


def weighted_mean(value: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(value * length, first[:-1]) / np.add.reduceat(length, first[:-1])


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def calibrate(odds: np.ndarray, good: np.ndarray, turns: int = 50) -> tuple[float, float]:
    """Slope and level of the logistic curve from a text's odds to its label, by Newton steps."""
    x, at = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = x.T @ (good - p) - 0.1 * (at - [1, 0])
        at = at + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), pull), -1, 1)
    return max(float(at[0]), 0.05), float(at[1])


def marginals(score: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for every line, and expected steps summed over all texts.

    All texts advance together, line by line; the longest come first so that those still
    running are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin = first[:-1][order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    emit, move = np.column_stack([1 - good, good]), np.exp(steps)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(running):
        at = begin[:n] + t
        a = emit[at] * (ahead[at - 1] @ move if t else 1)
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        b = (emit[at] * behind[at]) @ move.T
        behind[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = ahead * behind
    both /= both.sum(axis=1, keepdims=True)
    later = np.ones(len(score), bool)
    later[first[:-1]] = False
    later = np.flatnonzero(later)
    pairs = ahead[later - 1][:, :, None] * move * (emit[later] * behind[later])[:, None, :]
    return both[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(own: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray, turns: int = 120, rate: float = 0.05, decay: float = 1e-4) -> Field:
    """Maximum likelihood by gradient steps; ``good`` has the label of each text."""
    x = with_neighbours(own, first)
    lengths = np.diff(first)
    # Every text counts alike, however many lines it has.
    labels = np.repeat(good.astype(float), lengths)
    share = np.repeat(1 / lengths, lengths)[:, None] / len(good)
    field = Field(np.zeros(x.shape[1]), np.zeros((2, 2)))
    steps_seen = np.zeros((2, 2))
    steps_seen[0, 0], steps_seen[1, 1] = ((lengths - 1)[good == g].sum() for g in (0, 1))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (field.weights, field.steps)]
    for turn in range(1, turns + 1):
        p, steps = marginals(x @ field.weights, field.steps, first)
        slopes = ((labels - p) @ (x * share) - decay * field.weights, (steps_seen - steps) / len(labels) - decay * field.steps)
        for value, slope, (mean, square) in zip((field.weights, field.steps), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-9)
    field.slope, field.level = calibrate(log_odds(weighted_mean(field.lines(own, first), length, first)), good)
    return field


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", 2 << 20):
        own, length, first = describe_lines(batch.column("text"))
        rows = np.column_stack([own, length]).astype(np.float32)
        parts = [rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), pa.array(parts, pa.binary())], ["id", "good", "lines"])


def _score(field: Field, keep_text: bool):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            own, length, first = describe_lines(batch.column("text"))
            kept = [(name, batch.column(name)) for name in batch.schema.names if keep_text or name != "text"]
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), pa.array(field.texts(own, length, first))], [*(n for n, _ in kept), "score"])

    return score


def train_line_field(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_texts: int = 8_000, most_bytes: int = 50_000
) -> Field:
    """Fit on a bounded sample: the texts of ``most_texts`` labelled ids, by hash order, that have ``most_bytes`` at most.

    The ids are chosen from ``labels`` alone and looked up where ``docs`` lie, so no text is shuffled.  Labels that
    are null or neither 0 nor 1 are left out; where an id has several labels or texts, one of them is
    used.  Without any labelled text, every line is as likely good as bad.
    """
    rated = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
    chosen = rated.orderBy(F.xxhash64("id"), "good").limit(most_texts).groupBy("id").agg(F.min("good").alias("good"))
    short = docs.where(F.coalesce(F.octet_length(text_col), F.lit(0)) <= most_bytes).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = short.join(F.broadcast(chosen), "id")
    lines = sample.mapInArrow(_describe, sample.select("id", "good", F.lit(b"").alias("lines")).schema)
    found = lines.groupBy("id", "good").agg(F.min("lines").alias("lines")).toPandas().sort_values("id")
    if found.empty:
        return Field(np.zeros(3 * OWN + 1), np.zeros((2, 2)))
    lines = [np.frombuffer(x, np.float32).reshape(-1, OWN + 1) for x in found["lines"]]
    rows = np.concatenate(lines)
    return fit(rows[:, :-1], rows[:, -1], np.r_[0, np.cumsum([len(x) for x in lines])], found["good"].to_numpy(bool))


def score_texts(docs: DataFrame, field: Field, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that it is good, and with ``text`` only if it is to be kept.

    A null or empty text is one blank line.  A column named ``score`` or ``text`` besides the
    text itself is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "score", "text")]
    rows = docs.select(*rest, F.col(text_col).alias("text"))
    schema = (rows if keep_text else rows.drop("text")).withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(_score(field, keep_text), schema)
