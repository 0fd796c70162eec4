"""SentencePiece encoding and decoding over a lattice of pieces.

Each distinct word of a batch is cut into all substrings that can begin a piece, these are
joined to the piece table, and the matches form the edges of a lattice over the word's
characters. A forward pass as in Viterbi's algorithm keeps one edge for each end: the one
that byte-pair merging would leave there. That is a question about neighbours only, as a
sequence of pieces is the merged one exactly if merging each neighbouring pair's text
gives that pair again. The ids are those of the SentencePiece library for the same model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.llm.words import mix
from relwright.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = 1 << 30
#: Words whose pieces a worker remembers between batches.
REMEMBERED = 200_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """A piece table, and for each piece when byte-pair merging makes it, and from which two."""

    texts: list[str]
    bytes_from: int
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    starts: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def load(path: str) -> Pieces:
        """Read a byte-pair model with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        usual = [i for i in range(len(texts)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {texts[i]: i for i in usual}
        order = sorted((i for i in usual if len(texts[i]) > 1), key=lambda i: (-model.get_score(i), i))
        rank = np.zeros(len(texts) + 1, np.int64)  # the last entry stands for a character without a piece
        rank[order] = np.arange(1, len(order) + 1)
        left, right = np.full(len(rank), -1), np.full(len(rank), -1)
        for i in order:
            parts = list(texts[i])
            while len(parts) > 2:
                made = [(rank[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids]
                if not made:
                    break
                k = min(made)[1]
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2 and all(p in ids for p in parts):
                left[i], right[i] = ids[parts[0]], ids[parts[1]]
        reached = np.array([i for i in order if left[i] >= 0], np.int64)
        pairs = left[reached] << 32 | right[reached]
        by = np.argsort(pairs)
        starts = []
        usable = [texts[i] for i in usual if len(texts[i]) == 1 or left[i] >= 0]
        for n in range(1, max(map(len, usable)) + 1):
            heads = sorted({t[:n] for t in usable if len(t) >= n})
            keys = np.array([hash_of(h) for h in heads], np.uint64)
            found = np.array([ids[h] if h in ids and (n == 1 or left[ids[h]] >= 0) else -1 for h in heads], np.int64)
            by_key = np.argsort(keys)
            starts.append((keys[by_key], found[by_key]))
        first_byte = next(i for i in range(len(texts)) if model.is_byte(i))
        return Pieces(texts, first_byte, rank, left, right, pairs[by], rank[reached[by]], starts)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of each pair of pieces gives that pair again.

        Takes back the merges next to the border, latest first. If the pieces that then
        meet there could have merged before the merge taken back, the pair never arises.
        """
        apart, live = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NEVER)
        while len(live):
            pair = a << 32 | b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joins = (self.pairs[at] == pair) & (self.merged[at] < limit)
            apart[live[joins]] = False
            ra, rb = self.rank[a], self.rank[b]
            on = ~joins & ((ra > 0) | (rb > 0))
            live, a, b, ra, rb = live[on], a[on], b[on], ra[on], rb[on]
            later = ra > rb  # of equal merges the left one comes first
            limit = np.where(later, ra, rb + 1)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return apart

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word's pieces, as 32-bit integers."""
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        room = begin + np.repeat(sizes, sizes)
        # Edges: substrings grow while they can still begin a piece.
        at, hashed, edges = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for n, (keys, found) in enumerate(self.starts):
            fits = at + n < room[at]
            at, hashed = at[fits], hashed[fits]
            hashed = mix((hashed + codes[at + n] + np.uint64(1)) * _FACTOR)
            spot = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            known = keys[spot] == hashed
            if n == 0:
                edges.append((at[~known], at[~known] + 1, np.full((~known).sum(), len(self.texts))))
            at, hashed, piece = at[known], hashed[known], found[spot[known]]
            edges.append((at[piece >= 0], at[piece >= 0] + n + 1, piece[piece >= 0]))
        start, end, piece = (np.concatenate(x) for x in zip(*edges, strict=True))
        reach = end - begin[start]
        order = np.argsort(reach, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        last, back = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
        cuts = np.searchsorted(reach[order], np.arange(1, sizes.max() + 2))
        for a, b in zip(cuts, cuts[1:], strict=False):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            inner = s > begin[s]
            good = ~inner
            good[inner] = self.stay_apart(last[s[inner] - 1], p[inner])
            last[e[good] - 1], back[e[good] - 1] = p[good], s[good]
        return self.follow(words, sizes, last, back)

    def follow(self, words: list[str], sizes: np.ndarray, last: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Read the kept edges of all words from their ends to their starts."""
        stop = np.cumsum(sizes)
        place, owner, steps = stop.copy(), np.arange(len(words)), []
        first = stop - sizes
        while len(owner):
            steps.append((owner, last[place - 1], back[place - 1]))
            place = back[place - 1]
            on = place > first[owner]
            place, owner = place[on], owner[on]
        owner, piece, start = (np.concatenate(x[::-1]) for x in zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, piece, start = owner[order], piece[order].astype(np.int32), start[order]
        cuts = np.searchsorted(owner, np.arange(len(words) + 1))
        ids = [piece[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        for i in np.unique(owner[piece == len(self.texts)]):  # characters without a piece become bytes
            spelt = []
            for p, s in zip(piece[cuts[i] : cuts[i + 1]], start[cuts[i] : cuts[i + 1]] - first[i], strict=True):
                spelt += [p] if p < len(self.texts) else [self.bytes_from + x for x in words[i][s].encode("utf-8", "replace")]
            ids[i] = np.array(spelt, np.int32).tobytes()
        return ids

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[np.ndarray | None]:
        """Ids for each text; ``known`` holds the words encoded before."""
        cut = [None if t is None else WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in cut if words for w in words if w not in known})
        for at in range(0, len(new), 40_000):
            known.update(zip(new[at : at + 40_000], self.encode_words(new[at : at + 40_000]), strict=True))
        return [None if words is None else np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in cut]

    def spellings(self) -> list[bytes]:
        """The UTF-8 bytes that each id stands for; none for control pieces."""
        out = [t.replace(SPACE, " ").encode() for t in self.texts]
        for i in range(self.bytes_from + 256):
            out[i] = bytes([i - self.bytes_from]) if i >= self.bytes_from else b""
        return out


def hash_of(text: str) -> int:
    h = np.zeros(1, np.uint64)
    for c in text:
        h = mix((h + np.uint64(ord(c) + 1)) * _FACTOR)
    return int(h[0])


_known: dict[str, bytes] = {}


def encoder(spark: SparkSession, path: str | None = None):
    """A function from a text column to its piece ids: null for null, empty for an empty text."""
    sent = spark.sparkContext.broadcast(Pieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))  # one row a piece

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        rows, out, start, size = list(texts), [], 0, 0
        for i, t in enumerate(rows):  # a few MB of text at a time
            size += len(t or "")
            if size > 1 << 21 or i == len(rows) - 1:
                if len(_known) > REMEMBERED:
                    _known.clear()
                out += sent.value.encode(rows[start : i + 1], _known)
                start, size = i + 1, 0
        return pd.Series(out, dtype=object)

    return encode


def decoder(spark: SparkSession, path: str | None = None):
    """A function from a column of piece ids to text: null for null. A text's own U+2581 comes back as a blank."""
    sent = spark.sparkContext.broadcast(Pieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).spellings())

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        spelt = sent.value
        return ids.map(lambda x: None if x is None else b"".join([spelt[i] for i in x.tolist()]).decode("utf-8", "replace")[1:])

    return decode


def encode_texts(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text; an input column of that name is replaced."""
    return docs.withColumn("pieces", encoder(docs.sparkSession, path)(text))


def decoded(docs: DataFrame, path: str | None = None, pieces: str = "pieces") -> Column:
    return decoder(docs.sparkSession, path)(pieces)


def encode_checked(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces`` and ``round_trip`` in place of the text: its ids, and whether they spell it again.

    Each text is encoded once, and a task hands on a few MB of text at a time. A null text
    has null pieces and counts as spelt.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Pieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))  # one row a piece
    kept = [c for c in docs.columns if c not in (text, "pieces", "round_trip")]
    rows = docs.select(F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *kept).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        spelt = sent.value.spellings()
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(sizes >> 21)) + 1).tolist(), len(batch)] if len(batch) else []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if len(known) > REMEMBERED:
                    known.clear()
                texts = batch["text"].slice(a, b - a).to_pylist()
                ids = sent.value.encode(texts, known)
                same = [t is None or b"".join(map(spelt.__getitem__, x.tolist()))[1:] == t.encode() for t, x in zip(texts, ids, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(same), batch["row"].slice(a, b - a)], ["pieces", "round_trip", "row"])

    schema = T.StructType([T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType()), rows.schema["row"]])
    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in kept], "pieces", "round_trip")


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives the text again."""
    coded = encode_checked(read_table(spark, folder, "documents").select("doc_id", "text"))
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")
