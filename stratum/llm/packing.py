"""Packing documents into full training sequences beside the documents they resemble.

Documents are dealt over shards by content, so that similar ones meet in a shard however many
there are: a weighted MinHash of their BM25 terms puts them in order, and the order is cut into
shards of about equal size.  Each shard has an inverted index of its documents' tokens,
weighted by BM25 with frequencies from the whole corpus.  A sequence starts with a
seed document; the index returns the unused documents closest to it, and these fill the
window in order.  The one that runs over the end is cut and seeds the next sequence with what
is left of it, so only a shard's last sequence can stay short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored
from stratum.llm.tokens import encode_texts
from stratum.llm.words import mix

#: Terms of a seed whose postings are read at once.
_TERMS = 500
_NEAR = 50
#: Places in the order of documents that are looked at for each shard to cut it.
_SAMPLES = 200


def _term_counts(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every distinct term of each document."""
    bits = int(ids.max(initial=0)).bit_length()
    # Half as wide numbers sort twice as fast.
    kind = np.uint32 if len(lengths) << bits <= 1 << 32 else np.uint64
    pairs = np.repeat(np.arange(len(lengths), dtype=kind) << kind(bits), lengths)
    pairs |= ids
    pairs.sort()
    new = np.ones(len(pairs), bool)
    np.not_equal(pairs[1:], pairs[:-1], out=new[1:])
    first = np.flatnonzero(new)
    pairs = pairs[first]
    return (pairs >> kind(bits)).astype(np.int32), (pairs & kind((1 << bits) - 1)).astype(np.int32), np.diff(first, append=len(new)).astype(np.int32)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each term occurs."""
    found = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.column("ids").slice(at, 500).to_pylist()
            ids = np.frombuffer(b"".join(rows), np.uint32)
            n = np.bincount(_term_counts(ids, np.array([len(r) // 4 for r in rows]))[1])
            if len(n) > len(found):
                found, n = n, found
            found[: len(n)] += n
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])


def _weights(ids: np.ndarray, lengths: np.ndarray, idf: np.ndarray, mean_length: float, k: float = 1.2, b: float = 0.75) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and BM25 weight of every telling term of each document."""
    doc, term, n = _term_counts(ids, lengths)
    telling = idf[term] > 0
    doc, term, n = doc[telling], term[telling], n[telling]
    return doc, term, idf[term] * n * (k + 1) / (n + k * (1 - b + b * lengths[doc] / mean_length))


def content_keys(ids: np.ndarray, lengths: np.ndarray, idf: np.ndarray, mean_length: float, salt: np.ndarray) -> np.ndarray:
    """A number for each document by which similar documents come close to each other.

    Two documents agree in their first term about as often as their weighted terms overlap; the
    second orders those with the same first, and ``salt`` parts documents that agree in both.
    """
    doc, term, weight = _weights(ids, lengths, idf, mean_length)
    keys = salt >> np.uint64(41)
    if len(doc):
        chance = ((mix(np.arange(1, len(idf) + 1, dtype=np.uint64)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        score = weight * (-1 / np.log(chance))[term]
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        for shift in (43, 23):
            best = np.repeat(np.maximum.reduceat(score, first), np.diff(first, append=len(doc)))
            at = np.flatnonzero(score == best)
            at = at[np.diff(doc[at], prepend=-1) > 0]
            keys[doc[at]] |= (term[at].astype(np.uint64) & np.uint64(0xFFFFF)) << np.uint64(shift)
            score[at] = 0
    return keys.astype(np.int64)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with the lengths of their ids and a random number for each."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            lengths = pc.binary_length(part.column("ids")).to_numpy().astype(np.int64) // 4
            yield part, lengths, rng.integers(0, 1 << 64, part.num_rows, np.uint64)


def _keys(part: pa.RecordBatch, lengths: np.ndarray, idf: np.ndarray, mean_length: float, salt: np.ndarray) -> np.ndarray:
    ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), np.uint32)
    return content_keys(ids, lengths, idf, mean_length, salt)


def _sampler(idf: np.ndarray, mean_length: float, step: float):
    """Keys of the documents that hold every ``step``-th token, and how many of these each holds."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.random.default_rng([TaskContext.get().partitionId(), 1]).uniform(0, step)
        for part, lengths, salt in _documents(batches):
            ends = before + np.cumsum(lengths)
            n = np.diff(ends // step, prepend=before // step).astype(np.int64)
            before = ends[-1]
            at = np.flatnonzero(n)
            keys = _keys(part.take(pa.array(at)), lengths[at], idf, mean_length, salt[at])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n[at])], ["key", "n"])

    return sample


def _placer(idf: np.ndarray, mean_length: float, cuts: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lengths, salt in _documents(batches):
            shard = np.searchsorted(cuts, _keys(part, lengths, idf, mean_length, salt), "right")
            yield part.append_column("shard", pa.array(shard, pa.int64()))

    return place


def deal_by_content(encoded: DataFrame, idf: np.ndarray, mean_length: float, n_tokens: float, shards: int) -> DataFrame:
    """``encoded`` with ``shard``: similar documents together, about as many tokens in each."""
    if shards == 1:
        return encoded.withColumn("shard", F.lit(0).cast("long"))
    step = max(1.0, n_tokens / shards / _SAMPLES)
    seen = encoded.mapInArrow(_sampler(idf, mean_length, step), "key long, n long").toPandas().sort_values("key")
    keys, upto = seen["key"].to_numpy(), np.cumsum(seen["n"].to_numpy())
    cuts = keys[np.searchsorted(upto, upto[-1] * np.arange(1, shards) / shards)]
    return encoded.mapInArrow(_placer(idf, mean_length, cuts), "doc_id long, ids binary, shard long")


class Index:
    """BM25 weights of a shard's unused documents, by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, idf: np.ndarray, mean_length: float):
        doc, term, weight = _weights(ids, lengths, idf, mean_length)
        ends = np.searchsorted(doc, np.arange(len(lengths) + 1))
        self.terms = [term[a:b] for a, b in zip(ends[:-1], ends[1:])]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight, self.term = doc[order].astype(np.intp), weight[order], term[order]
        self.places = np.arange(len(idf) + 1)
        self.first = np.searchsorted(self.term, self.places)
        self.listed = len(lengths)

    def forget_used(self, unused: np.ndarray) -> None:
        """Leave out the postings of used documents, which no seed asks for any more."""
        kept = unused[self.doc]
        self.doc, self.weight, self.term = self.doc[kept], self.weight[kept], self.term[kept]
        self.first = np.searchsorted(self.term, self.places)
        self.listed = int(unused.sum())

    def closest(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents from the most similar to the least; equals by their place."""
        rest = np.flatnonzero(unused)
        if len(rest) < 0.85 * self.listed:
            self.forget_used(unused)
        score, terms = np.zeros(len(unused)), self.terms[seed]
        # A long seed has most terms of the shard, so its postings are read some at a time.
        for at in range(0, len(terms), _TERMS):
            spans = list(map(slice, self.first[terms[at : at + _TERMS]].tolist(), self.first[terms[at : at + _TERMS] + 1].tolist()))
            docs = np.concatenate([self.doc[s] for s in spans])
            score += np.bincount(docs, np.concatenate([self.weight[s] for s in spans]), len(score))
        far = -score[rest]
        # Few neighbours fill a window, so the others are put in order only when they are asked for.
        edge = np.partition(far, _NEAR)[_NEAR] if len(far) > _NEAR else np.inf
        for part in (far <= edge, far > edge):
            yield from rest[part][np.argsort(far[part], kind="stable")].tolist()


def fill_windows(index: Index, lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece."""
    unused = np.ones(len(lengths), bool)
    pieces, sequence, offset, seed, done = [], 0, 0, 0, 0
    following: Iterator[int] = iter(())
    while True:
        # What is left of the seed fills as many windows as it can.
        while done < lengths[seed]:
            take = int(min(window - offset, lengths[seed] - done))
            pieces.append((seed, int(done), take, sequence, offset))
            unused[seed] = False
            done, offset = done + take, offset + take
            if offset == window:
                sequence, offset = sequence + 1, 0
                following = iter(())
        unused[seed] = False
        if not unused.any():
            return pieces
        chosen = next(following, None)
        if chosen is None:
            following = index.closest(seed, unused)
            chosen = next(following)
        seed, done = chosen, 0


def _pack(idf: np.ndarray, mean_length: float, window: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])
        rows = table.column("ids").to_pylist()
        lengths = np.array([len(r) // 4 for r in rows], np.int64)
        index = Index(np.frombuffer(b"".join(rows), np.uint32), lengths, idf, mean_length)
        pieces = np.array(fill_windows(index, lengths, window), np.int64).reshape(-1, 5)
        shard = table.column("shard")[0].as_py()
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(pa.array(pieces[:, 0])),
                "start": pieces[:, 1],
                "length": pieces[:, 2],
                "ids": pa.array([rows[d][4 * s : 4 * (s + n)] for d, s, n in pieces[:, :3].tolist()], pa.binary()),
                "doc_tokens": lengths[pieces[:, 0]],
                "sequence_id": (shard << 32) + pieces[:, 3],
                "offset": pieces[:, 4],
            }
        )

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2, window: int = 4096, shard_tokens: int = 4_000_000
) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``window`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``start`` counts the
    document's ids before the piece, ``offset`` those before it in the sequence.  Every document
    ends with ``end_id``; a null or empty text is that id alone.  Every id lies in one piece.
    Rows with the same or a null id are packed as documents of their own.  A shard holds about
    ``shard_tokens``, so the number of shards follows the corpus; one sequence in each is short.
    """
    encoded = stored(encode_texts(docs, tokenizer, id_col, text_col, end_id), "token-ids")
    total = encoded.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0)) / 4).first()
    n_docs, n_tokens = total[0], float(total[1])
    # One row for each token of the vocabulary at most.
    found = encoded.mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    idf = np.zeros(int(found["term"].max()) + 1 if len(found) else 1)
    idf[found["term"]] = np.maximum(0, np.log((n_docs - found["n"] + 0.5) / (found["n"] + 0.5)))
    shards = max(1, math.ceil(n_tokens / shard_tokens))
    mean_length = n_tokens / max(n_docs, 1)
    return deal_by_content(encoded, idf, mean_length, n_tokens, shards).groupBy("shard").applyInArrow(
        _pack(idf, mean_length, window),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
