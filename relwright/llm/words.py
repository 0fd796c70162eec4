"""Hashes of words and word n-grams, taken over a whole text at once with numpy.

A word is hashed as a polynomial of its UTF-8 bytes modulo 2**64, so a text costs a few
vector operations, whatever its length, and equal words have equal hashes in every task.
"""

from __future__ import annotations

import numpy as np

#: Which bytes belong to words: all but ASCII blanks, or letters, digits and all non-ASCII bytes.
NOT_BLANK = np.array([not (b in b" \t\n\r\x0b\x0c") for b in range(256)])
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Bytes hashed at once.
PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = _inverses = np.empty(0, np.uint64)
_ODD = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used."""
    h = (h ^ (h >> np.uint64(32))) * _ODD[0]
    h = (h ^ (h >> np.uint64(29))) * _ODD[1]
    return h ^ (h >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None, inside: np.ndarray = NOT_BLANK) -> np.ndarray:
    """One hash per word of the lower-cased text, in order; none for a null or empty text."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    out, start = [], 0
    while start < len(data):
        piece = data[start : start + PIECE]
        if start + PIECE < len(data):  # cut long texts after the last gap between words, if there is one
            gaps = np.flatnonzero(~inside[piece[::-1]][:PIECE])
            piece = data[start:] if not len(gaps) else piece[: len(piece) - gaps[0]]
        out.append(_piece_hashes(piece, inside))
        start += len(piece)
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _piece_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Differences of running sums of byte * base**place, set back to the word's own start."""
    global _powers, _inverses
    if len(_powers) < len(data):
        size = 1 << len(data).bit_length()
        _powers, _inverses = powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)
    edge = np.empty(len(data) + 1, bool)
    word = inside[data]
    edge[0], edge[-1] = word[0], word[-1]
    np.not_equal(word[1:], word[:-1], out=edge[1:-1])
    edges = np.flatnonzero(edge)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers[: len(data)], out=total[1:])
    return mix((total[edges[1::2]] - total[edges[::2]]) * _inverses[edges[::2]])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words, in order; a shorter text is one run of all its words."""
    n = min(n, len(words))
    if not n:
        return words
    factors = powers(_BASE, n)
    return mix(sum(words[i : len(words) - n + 1 + i] * factors[i] for i in range(n)))
