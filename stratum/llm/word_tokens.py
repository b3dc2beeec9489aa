"""Token ids of texts, encoding every distinct word once.

Tokenizers that split on white space give a word the same ids wherever it stands.  Most
words of a corpus recur, so a worker keeps the ids of those it has met, up to a fixed
number, and only hands new ones to the tokenizer, many in one call.  Where the tokenizer
ignores case or splits off punctuation behind a letter, so does the store of known words.
A word too long to encode in one go is left to ``long_text``.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stratum.llm.long_text import encode_long
from stratum.llm.words import span_hashes, text_bytes, word_spans

LONG_WORD = 20_000
_MOST_WORDS = 1_500_000
#: Stands between words that are encoded in one call.
_MARK = "\x01"
#: Begins a special token, whose case counts and which is never split.
_SPECIAL = b"<|"
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "|"]] = True
_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ignores_case = self._ids("A b") == self._ids("a B")
        splits = self.tokenizer.pre_tokenizer
        self.splits_punctuation = splits is not None and len(splits.pre_tokenize_str("a,")) == 2
        self.mark = self._ids(_MARK)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has."""
        if len(self.mark) == 1 and not any(_MARK in w or len(w) > LONG_WORD for w in words):
            joined = [f" {_MARK} ".join([*words[k : k + 200], ""]) for k in range(0, len(words), 200)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            between = ids == self.mark[0]
            return ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1
        found = [encode_long(self.tokenizer, w) if len(w) > LONG_WORD else self._ids(w) for w in words]
        return np.array([i for f in found for i in f], np.uint32), np.array([len(f) for f in found], np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        odd = np.array([_MARK in w or len(w) > LONG_WORD for w in words])
        for chosen in (np.flatnonzero(~odd), np.flatnonzero(odd)):
            if len(chosen):
                ids, count = self._encode_words([words[k] for k in chosen])
                begin = np.cumsum(count) - count + len(self.ids)
                self.ids = np.concatenate([self.ids, ids])
                order = np.argsort(np.concatenate([self.words, hashes[chosen]]), kind="stable")
                self.words = np.concatenate([self.words, hashes[chosen]])[order]
                self.begin = np.concatenate([self.begin, begin])[order]
                self.count = np.concatenate([self.count, count])[order]

    def _spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``word_spans``, with punctuation behind a letter as a word of its own where the tokenizer splits there."""
        starts, ends, first = word_spans(data, offsets)
        if not self.splits_punctuation or not len(data):
            return starts, ends, first
        letter = _LETTERS[data]
        # Two-byte Latin letters; the two left out are the signs for times and division.
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cuts = np.flatnonzero(letter[:-1] & _PUNCTUATION[data[1:]]) + 1
        starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
        filled = starts < ends
        starts, ends = starts[filled], ends[filled]
        return starts, ends, np.searchsorted(starts, offsets)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column in one array, and where each text's begin."""
        data, offsets = text_bytes(column)
        raw = data.tobytes()
        starts, ends, first = self._spans(data, offsets)
        hashes = span_hashes(data, starts, ends, fold_case=self.ignores_case and _SPECIAL not in raw)
        words, one, number = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.words, words)
        new = np.flatnonzero(self.words[np.minimum(place, len(self.words) - 1)] != words) if len(self.words) else np.arange(len(words))
        if len(new):
            if len(self.words) + len(new) > _MOST_WORDS:
                self._forget()
                new = np.arange(len(words))
            self._learn(words[new], [raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            place = np.searchsorted(self.words, words)
        begin, count = self.begin[place][number], self.count[place][number]
        before = np.r_[0, np.cumsum(count)]
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])] if len(count) else np.zeros(0, np.uint32)
        return ids, before[first]
