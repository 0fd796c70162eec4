"""Word hashes: equal for equal words, wherever they stand."""

import random

import numpy as np
import pytest

from relwright.llm import words as W


def test_words_and_pieces(monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcé ß-x"[:k]) for _ in range(k)).replace(" ", "q") for k in (1, 2, 3, 5, 8, 8, 8) for _ in range(20)]
    text = " ".join(rng.choice(vocabulary) + rng.choice(["", "\n", "\t "]) for _ in range(3000))
    whole = W.word_hashes(text)
    names = text.lower().split()
    assert len(whole) == len(names)
    assert len(set(zip(names, whole.tolist(), strict=True))) == len(set(names)) == len(set(whole.tolist()))
    monkeypatch.setattr(W, "PIECE", 50)
    assert (W.word_hashes(text) == whole).all()
    assert (W.word_hashes("x" * 500) == W.word_hashes(" " + "X" * 500)).all()


@pytest.mark.parametrize("text", [None, "", " \n "])
def test_no_words(text):
    assert len(W.word_hashes(text)) == len(W.ngram_hashes(W.word_hashes(text), 5)) == 0


def test_ngrams():
    a, b = W.word_hashes("one two three four five six"), W.word_hashes("zero two three four")
    assert len(W.ngram_hashes(a, 5)) == 2 and len(W.ngram_hashes(b, 5)) == 1
    assert len(np.intersect1d(W.ngram_hashes(a, 3), W.ngram_hashes(b, 3))) == 1
    assert len(W.word_hashes("don't-stop", W.ALNUM)) == 3
