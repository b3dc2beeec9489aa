"""Encoding very long text without white space by joining the encodings of its halves.

The text is halved until the parts are short, the parts are encoded side by side, and
neighbouring encodings are joined in pairs up the tree.  A cut may fall inside a token or a
word, so a window around each join is encoded anew and grows until it agrees with both
sides: from a token that the window shares with the left side on, the window's ids are taken, up to
a token that it shares with the right side.  Byte-pair encoding decides on neighbouring
tokens alone, so ids that agree at both seams are those of the whole text.
"""

from __future__ import annotations

import unicodedata

from tokenizers import Tokenizer

#: Ids with the characters each covers.
Pieces = list[tuple[int, int, int]]
#: Tokens in a row that must agree at a seam; more than one guards against a word's end.
SEAM = 4


def _encode(tokenizer: Tokenizer, text: str, at: int) -> Pieces:
    found = tokenizer.encode(text, add_special_tokens=False)
    return [(i, a + at, b + at) for i, (a, b) in zip(found.ids, found.offsets)]


def _cut(text: str, at: int, end: int) -> int:
    """The next place from ``at`` on where no character combines with the one before."""
    while at < end and (unicodedata.combining(text[at]) or len(unicodedata.normalize("NFC", text[at - 1 : at + 1])) < 2):
        at += 1
    return at


def _agree(side: Pieces, window: Pieces, last: bool) -> tuple[int, int] | None:
    """Where ``SEAM`` tokens in a row are the same in both: first place, or the last one."""
    places = {p: k for k, p in enumerate(side)}
    turns = range(len(window) - SEAM, -1, -1) if last else range(len(window) - SEAM + 1)
    for k in turns:
        at = places.get(window[k])
        if at is not None and side[at : at + SEAM] == window[k : k + SEAM]:
            return at, k
    return None


def _join(tokenizer: Tokenizer, text: str, left: Pieces, right: Pieces, at: int, reach: int = 64) -> Pieces:
    while True:
        a = next((k for k in range(len(left) - 1, -1, -1) if left[k][1] <= at - reach), 0)
        b = next((k for k in range(len(right)) if right[k][2] >= at + reach), len(right) - 1)
        lo, hi = (left[a][1] if a else text_start(left, at)), (right[b][2] if right else at)
        window = _encode(tokenizer, text[lo:hi], lo)
        head, tail = _agree(left[a:], window, False), _agree(right[: b + 1], window, True)
        whole_left, whole_right = a == 0, b >= len(right) - 1
        if (head or whole_left) and (tail or whole_right):
            keep = left[: a + head[0]] if head and not whole_left else []
            start = head[1] if head and not whole_left else 0
            if whole_right:
                return keep + window[start:]
            if tail[1] >= start:
                return keep + window[start : tail[1]] + right[tail[0] :]
        reach *= 2


def text_start(left: Pieces, at: int) -> int:
    return left[0][1] if left else at


def encode_long(tokenizer: Tokenizer, text: str, leaf: int = 4096) -> list[int]:
    """Ids of ``text``, equal to encoding it in one go."""
    cuts = [0]
    while cuts[-1] < len(text):
        cuts.append(_cut(text, min(len(text), cuts[-1] + leaf), len(text)))
    spans = list(zip(cuts, cuts[1:]))
    found = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    parts = [([(i, x + a, y + a) for i, (x, y) in zip(e.ids, e.offsets)], a) for e, (a, _) in zip(found, spans)]
    while len(parts) > 1:
        pairs = [(_join(tokenizer, text, parts[k][0], parts[k + 1][0], parts[k + 1][1]), parts[k][1]) for k in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(parts) - len(parts) % 2 :]
    return [i for i, _, _ in parts[0][0]] if parts else []
