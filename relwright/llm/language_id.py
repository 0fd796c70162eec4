"""Language of texts, by a bidirectional gated recurrent network over their bytes.

The network reads windows of bytes from both ends and labels every position; a document's
probabilities are the mean over all its positions. It is trained in numpy by
backpropagation through time, on windows from a bounded sample of labelled texts. In
scoring, the windows of many texts run side by side, so a step is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.llm.subwords import is_held_out, sample_evenly
from relwright.sources.tables import read_table

HIDDEN = 4
#: Bytes in a window and windows run at once: in training, and in scoring.
TRAINED, BATCH, STEPS = 64, 96, 400
SCORED, LANES = 256, 1024
#: Labelled texts taken for each language, give or take chance, chosen by hash, and the longest taken, in bytes.
LABELLED, LONGEST = 150, 1 << 16
UNKNOWN = "und"


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: between -1 and 1 like tanh, at a fraction of the cost."""
    return np.divide(x, 1 + np.abs(x), out=x)


@dataclass
class Reader:
    """One direction: what a byte adds to the three gates, what the state adds, and the candidate's offset."""

    byte: np.ndarray
    state: np.ndarray
    offset: np.ndarray

    def read(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, (time, hidden, lanes), for bytes (time, lanes); ``keep`` collects what training needs."""
        n = len(self.offset)
        h = np.zeros((n, data.shape[1]), np.float32)
        out = np.empty((len(data), *h.shape), np.float32)
        for t, now in enumerate(data):
            a, u = np.take(self.byte, now, axis=1, mode="clip"), self.state @ h
            gates = squash(a[: 2 * n] + u[: 2 * n])
            gates += 1
            gates *= 0.5
            z, r, inner = gates[:n], gates[n:], u[2 * n :] + self.offset
            new = squash(a[2 * n :] + r * inner)
            if keep is not None:
                keep.append((now, h, z, r, inner, new))
            h = new + z * (h - new)
            out[t] = h
        return out

    def learn(self, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of byte, state and offset, given the slopes at all states: back through time."""
        byte, state, offset = np.zeros_like(self.byte), np.zeros_like(self.state), np.zeros_like(self.offset)
        back = np.zeros_like(slopes[0])
        for (now, h, z, r, inner, new), slope in zip(reversed(kept), slopes[::-1], strict=True):
            back = back + slope
            to_new = back * (1 - z) * (1 - np.abs(new)) ** 2
            to_z = back * (h - new) * (1 - np.abs(2 * z - 1)) ** 2 / 2
            to_r = to_new * inner * (1 - np.abs(2 * r - 1)) ** 2 / 2
            through = np.concatenate([to_z, to_r, to_new * r])
            byte += np.concatenate([to_z, to_r, to_new]) @ np.eye(256, dtype=np.float32)[now]
            state += through @ h.T
            offset += (to_new * r).sum(axis=1, keepdims=True)
            back = back * z + self.state.T @ through
        return [byte, state, offset]


@dataclass
class Network:
    languages: list[str]
    ahead: Reader
    behind: Reader
    weights: np.ndarray
    bias: np.ndarray

    def label(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each language at each position, (time, languages, lanes), and the states behind them."""
        states = np.concatenate([self.ahead.read(data, keep and keep[0]), self.behind.read(data[::-1], keep and keep[1])[::-1]], axis=1)
        odds = self.weights @ states + self.bias
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds, states

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, float]]:
        """(language, mean probability, share of positions where it is over one half) for each text, over all its bytes.

        A null text or one without letters is ``und``, with score 0.
        """
        rows = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) if t and any(map(str.isalpha, t)) else np.empty(0, np.uint8) for t in texts]
        total, chosen = np.zeros((len(rows), len(self.languages))), np.zeros((len(rows), len(self.languages)))
        owner = np.repeat(np.arange(len(rows)), [-(-len(r) // SCORED) for r in rows])
        windows = [r[a : a + SCORED] for r in rows for a in range(0, len(r), SCORED)]
        order = np.argsort([-len(w) for w in windows], kind="stable") if self.languages else []
        for at in range(0, len(order), LANES):  # windows of like length together
            part = order[at : at + LANES]
            sizes = np.array([len(windows[i]) for i in part])
            data = np.full((len(part), sizes[0]), 32, np.uint8)
            for lane, i in enumerate(part):
                data[lane, : sizes[lane]] = windows[i]
            odds, _ = self.label(np.ascontiguousarray(data.T))
            if sizes[-1] < sizes[0]:
                odds *= (np.arange(sizes[0])[:, None] < sizes)[:, None]
            np.add.at(total, owner[part], odds.sum(axis=0).T)
            np.add.at(chosen, owner[part], (odds > 0.5).sum(axis=0).T)
        for row, sums, votes in zip(rows, total, chosen, strict=True):
            if len(row) and self.languages:
                k = int(sums.argmax())
                yield self.languages[k], float(min(1.0, sums[k] / len(row))), float(min(1.0, votes[k] / len(row)))
            else:
                yield UNKNOWN, 0.0, 0.0


def fit(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 0) -> Network:
    """Train on windows drawn evenly from the languages, by Adam."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    reader = lambda: Reader(draw(3 * HIDDEN, 256), draw(3 * HIDDEN, HIDDEN), np.zeros((HIDDEN, 1), np.float32))
    net = Network(names, reader(), reader(), draw(len(names), 2 * HIDDEN), np.zeros((len(names), 1), np.float32))
    stock = {n: np.frombuffer(" ".join(t for t, x in zip(texts, languages, strict=True) if x == n).encode("utf-8", "replace").ljust(TRAINED + 1), np.uint8) for n in names}
    values = [net.ahead.byte, net.ahead.state, net.ahead.offset, net.behind.byte, net.behind.state, net.behind.offset, net.weights, net.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1 if names else 1):
        label = rng.integers(len(names), size=BATCH)
        starts = [rng.integers(len(stock[names[k]]) - TRAINED) for k in label]
        data = np.stack([stock[names[k]][a : a + TRAINED] for k, a in zip(label, starts, strict=True)], axis=1)
        kept: tuple[list, list] = ([], [])
        slope, states = net.label(data, kept)
        slope[:, label, np.arange(BATCH)] -= 1
        slope /= TRAINED * BATCH
        back = net.weights.T @ slope
        grads = net.ahead.learn(kept[0], back[:, :HIDDEN]) + net.behind.learn(kept[1], back[::-1, HIDDEN:])
        grads += [np.einsum("tlb,thb->lh", slope, states), slope.sum(axis=(0, 2))[:, None]]
        for value, grad, mean, square in zip(values, grads, means, squares, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            value -= 0.02 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def train(labelled: DataFrame, most: int = LABELLED) -> Network:
    """Fit to rows (doc_id, text, lang), about ``most`` texts of each language and none over LONGEST bytes; nulls are left out."""
    rows, _ = sample_evenly(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", most)
    rows = rows.filter((F.octet_length("text") <= LONGEST) & F.col("text").rlike(r"\p{L}")).select("text", "lang").collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: struct(lang, score, share), replacing an input column of that name.

    ``score`` is the mean probability of the language over all positions of the whole
    text, ``share`` the part of the positions where its own probability is over one half.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double, share double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found, start, size = [], 0, 0
        rows = list(texts)
        for i, t in enumerate(rows):  # a few MB of text at a time
            size += len(t or "")
            if size > 1 << 21 or i == len(rows) - 1:
                found += sent.value.predict(rows[start : i + 1])
                start, size = i + 1, 0
        return pd.DataFrame(found, columns=["lang", "score", "share"])

    return docs.withColumn("language", predict(text))


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, and whether it was kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = train(docs.filter(~is_held_out("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.share")
