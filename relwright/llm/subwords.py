"""Texts as bags of subwords: learned vectors of hashed n-grams, averaged, under a linear softmax.

Vectors and softmax are trained together by stochastic gradient descent in numpy. Because
the softmax is linear in the average, a trained model folds into one number per bucket,
so a text of any length is scored by one lookup and one sum over all its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relwright.llm.words import NOT_BLANK, ngram_hashes, word_hashes

BITS = 18
DIMENSION = 12
#: Labelled rows of either class that a training run takes, give or take chance, chosen by
#: hash, and the longest text it takes, in bytes. Scoring has no such bounds.
LABELLED, LONGEST = 2500, 1 << 16


@dataclass
class Subwords:
    """How a text becomes buckets: character n-grams within words (in UTF-8 bytes, word ends
    marked), and with ``word_grams`` also whole words and pairs of neighbours."""

    grams: tuple[int, ...] = (4, 5, 6)
    lower: bool = True
    word_grams: bool = False

    def buckets(self, text: str | None) -> np.ndarray:
        text = text or ""
        data = np.frombuffer(f" {text.lower() if self.lower else text} ".encode("utf-8", "replace"), np.uint8)
        blank = ~NOT_BLANK[data]
        value = np.where(blank, 1, data).astype(np.uint32) + np.uint32(1)
        h = value.copy()
        inner = np.zeros(len(data), bool)  # whether a blank lies within, first and last place aside
        out, factor = [], 1
        for n in range(2, max(self.grams) + 1):
            factor = factor * 0x01000193 & 0xFFFFFFFF
            if n > len(data):
                break
            h = h[:-1] + value[n - 1 :] * np.uint32(factor)
            inner = inner[:-1] | blank[n - 2 : -1] if n > 2 else inner[:-1]
            if n in self.grams:
                out.append(h[~inner] * np.uint32(0x9E3779B1 + 2 * n) >> np.uint32(32 - BITS))
        if self.word_grams:
            words = word_hashes(text)
            pairs = ngram_hashes(words, 2)[: max(0, len(words) - 1)]
            pairs = np.where(words[1:] == words[:-1], np.uint64(7 << 50), pairs)  # any word said twice
            out += [(x >> np.uint64(64 - BITS)).astype(np.uint32) for x in (words, pairs)]
        return np.concatenate(out) if out else np.empty(0, np.uint32)


@dataclass
class Model:
    """A trained model, folded: what each bucket adds to the log odds of label 1, and their start."""

    subwords: Subwords
    table: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS, np.float32))
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without n-grams gets that of the bias alone."""
        found = self.table[self.subwords.buckets(text)]
        odds = self.bias + (float(found.mean(dtype=np.float64)) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(subwords: Subwords, texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.3, seed: int = 0) -> Model:
    """Train vectors and softmax together, one text at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSION)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (2, DIMENSION)).astype(np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        found, counts = np.unique(subwords.buckets(text), return_counts=True)
        bags.append((found.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            found, share = bags[i]
            mean = share @ vectors[found]
            odds = softmax @ mean + bias
            slope = np.exp(odds - odds.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            back = slope @ softmax
            softmax -= step * np.outer(slope, mean)
            bias -= 0.1 * step * slope
            vectors[found] -= step * np.outer(share * len(share) ** 0.5, back) * 20
    fold = softmax[1] - softmax[0]
    return Model(subwords, vectors @ fold, float(bias[1] - bias[0]))


def is_held_out(key: str) -> Column:
    """Whether a row is kept for testing: a fifth of the keys, by checksum; null keys are not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_evenly(rows: DataFrame, label: str, key: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each label, chosen by the hash of ``key``, and the rows each label has.

    A row is chosen by itself, so nothing is sorted or shuffled. Null labels are left out.
    The labels pass through the driver, as a model has a part for each of them anyway.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count()
    shares = {r[label]: r["count"] for r in counts.collect()}
    kind = rows.schema[label].dataType.simpleString()
    bounds = rows.sparkSession.createDataFrame([(x, most / n) for x, n in shares.items()], f"`{label}` {kind}, _share double")
    place = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(bounds), label).filter(place < F.col("_share")).select(*rows.columns), shares


def train(docs: DataFrame, labels: DataFrame, label: str, subwords: Subwords, most: int = LABELLED) -> Model:
    """Fit a model to the texts of ``docs`` that ``labels`` (doc_id, and ``label`` 0 or 1) marks, without those held out.

    The labels are sampled first, so only a bounded number of texts leaves its place. Left
    out are null texts and texts over LONGEST bytes. The odds are set back to the labels'
    true shares afterwards. Without texts of both labels every text scores what the one
    label says, or 0.5 when there is none.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(~is_held_out("doc_id") & F.col("label").isin(0, 1))
    picked, shares = sample_evenly(marked, "label", "doc_id", most)
    short = docs.select("doc_id", "text").filter(F.octet_length("text") <= LONGEST)
    rows = short.join(F.broadcast(picked), "doc_id").select("text", "label").collect()
    rows.sort(key=lambda r: (r["label"], r["text"]))
    ones = sum(r["label"] for r in rows)
    if ones in (0, len(rows)):
        return Model(subwords, bias=0.0 if not rows else 10.0 if ones else -10.0)
    model = fit(subwords, [r["text"] for r in rows], [r["label"] for r in rows])
    model.bias += float(np.log(shares[1] / shares[0]) - np.log(ones / (len(rows) - ones)))
    return model


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The model's probability of label 1 for each whole text; null and empty texts get that of its bias."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 2**BITS numbers

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.score).astype(float)

    return score(text)
