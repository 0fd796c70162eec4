"""Which tokens of two tokenizers cover the same text: a byte-level and a SentencePiece model.

Whole texts are encoded by both. Where a token marked with a blank starts at the same byte
in both, the tokens before it end together; these anchors cut a text into short windows of
token ids, about a word each. Windows repeat, so each worker aligns a pair of id tuples once
and remembers the result.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.llm.byte_tokens import ByteTokens
from relwright.sources.tables import read_table, stage

MODEL = "piece_bpe_32k.model"
#: Bytes of text aligned at once, and links that a worker remembers before it starts afresh.
SLICE, REMEMBERED = 1 << 18, 1 << 20
#: Linked pairs of ids that are sent to all tasks; more are joined by a shuffle.
SENT = 1 << 21
PAIR = T.StructType([T.StructField(c, T.IntegerType()) for c in ("a", "b", "links")])
ALIGNED = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    + [T.StructField("groups", T.StringType()), T.StructField("pairs", T.ArrayType(PAIR))]
)


class PieceTokens:
    """A SentencePiece model that can be sent to tasks, with the bytes that each piece stands for."""

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
            self.model = file.read()
        self._processor = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_processor": None}

    @property
    def processor(self):
        if self._processor is None:
            from sentencepiece import SentencePieceProcessor

            self._processor = SentencePieceProcessor(model_proto=self.model)
        return self._processor

    def spellings(self) -> list[bytes]:
        p = self.processor
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        return [bytes([int(x[3:5], 16)]) if p.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]


class Aligner:
    """Aligns texts and remembers windows; one for each Python worker."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        spelt_a = dict(sorted((i, t) for t, i in a.ranks.items()))
        self.spelt_b = b.spellings()
        self.sizes_a = np.zeros(max(spelt_a) + 1, np.int64)
        self.sizes_a[list(spelt_a)] = [len(t) for t in spelt_a.values()]
        self.sizes_b = np.array([len(t) for t in self.spelt_b])
        # Each id as text, followed by what can come after it in ``groups``.
        self.named = {end: np.array([f"{i}{end}" for i in range(max(len(self.sizes_a), len(self.sizes_b)))], object) for end in ",|;"}
        self.marked_a = np.zeros(len(self.sizes_a), bool)
        self.marked_a[list(spelt_a)] = [t[:1] == b" " for t in spelt_a.values()]
        self.marked_b = np.array([t[:1] == b" " for t in self.spelt_b])
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple, int] = {}
        self.texts: list[str] = []
        self.groups, self.first, self.links = np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64)

    def learn(self, keys: list[tuple[tuple[int, ...], tuple[int, ...]]]) -> None:
        """Align new windows, laid end to end: between two neighbouring ends of tokens lies one link."""
        self.known.update(zip(keys, range(len(self.texts), len(self.texts) + len(keys)), strict=True))
        a, b = (np.array(list(chain.from_iterable(k[side] for k in keys))) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        windows = ends_a[np.cumsum([len(k[0]) for k in keys]) - 1]
        cuts = np.union1d(ends_a, ends_b)
        starts = np.concatenate([[0], cuts[:-1]])
        links = a[np.searchsorted(ends_a, starts, "right")] * len(self.sizes_b) + b[np.searchsorted(ends_b, starts, "right")]
        self.first = np.append(self.first, len(self.links) + np.searchsorted(cuts, windows) + 1)
        self.links = np.append(self.links, links)
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        self.groups = np.append(self.groups, np.diff(np.searchsorted(shared, windows), prepend=-1))
        names = np.concatenate([
            np.where(shared[group_a] == ends_a, self.named["|"][a], self.named[","][a]),
            np.where(shared[group_b] == ends_b, self.named[";"][b], self.named[","][b])])
        names = names[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        start = 0
        for ids_a, ids_b in keys:
            end = start + len(ids_a) + len(ids_b)
            self.texts.append("".join(names[start:end]))
            start = end

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """ALIGNED for each text: all zero or empty for a text that is null or empty, or whose pieces do not spell it."""
        if len(self.links) > REMEMBERED:
            self.forget()
        rows = [i for i, t in enumerate(texts) if t]
        pieces = self.b.processor.encode([texts[i] for i in rows], num_threads=1)
        spelt = [b"".join(map(self.spelt_b.__getitem__, ids)) == b" " + texts[i].encode() for i, ids in zip(rows, pieces, strict=True)]
        rows, pieces = [i for i, ok in zip(rows, spelt, strict=True) if ok], [ids for ids, ok in zip(pieces, spelt, strict=True) if ok]
        tokens = [self.a.encode(" " + texts[i]) for i in rows]
        n_a, n_b, n_groups, n_links = np.zeros((4, len(texts)), np.int64)
        n_a[rows], n_b[rows] = list(map(len, tokens)), list(map(len, pieces))
        groups, sizes = [""] * len(texts), np.zeros(len(texts), np.int64)
        found = links = np.empty(0, np.int64)
        all_pairs = len(self.sizes_a) * len(self.sizes_b)
        if rows:
            all_a, all_b = tuple(chain.from_iterable(tokens)), tuple(chain.from_iterable(pieces))
            cuts_a, cuts_b = self.anchors(np.fromiter(all_a, np.int64, len(all_a)), np.fromiter(all_b, np.int64, len(all_b)))
            windows = np.array(self.windows(all_a, all_b, cuts_a.tolist(), cuts_b.tolist()))
            edges = np.searchsorted(cuts_a, np.concatenate([[0], np.cumsum(n_a[rows])]))
            row_of = np.repeat(rows, np.diff(edges))
            first = self.first
            counts = first[windows + 1] - first[windows]
            n_groups, n_links = (np.bincount(row_of, x, len(texts)).astype(np.int64) for x in (self.groups[windows], counts))
            for row, a, b in zip(rows, edges.tolist(), edges[1:].tolist(), strict=False):
                groups[row] = "".join(map(self.texts.__getitem__, windows[a:b].tolist()))[:-1]
            at = np.repeat(first[windows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found, links = np.unique(np.repeat(row_of, counts) * all_pairs + self.links[at], return_counts=True)
            sizes = np.bincount(found // all_pairs, minlength=len(texts))
            found %= all_pairs
        pair = pa.StructArray.from_arrays([pa.array(x, "int32") for x in (found // len(self.sizes_b), found % len(self.sizes_b), links)], PAIR.fieldNames())
        pairs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), "int32"), pair)
        return pa.StructArray.from_arrays([*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, "string"), pairs], ALIGNED.fieldNames())

    def anchors(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start among the tokens of each: both have a marked token there, at the same byte. The ends come last."""
        starts_a, starts_b = np.cumsum(self.sizes_a[a]) - self.sizes_a[a], np.cumsum(self.sizes_b[b]) - self.sizes_b[b]
        marked_a, marked_b = np.flatnonzero(self.marked_a[a]), np.flatnonzero(self.marked_b[b])
        found = np.searchsorted(starts_b[marked_b], starts_a[marked_a])
        shared = starts_b[marked_b[np.minimum(found, len(marked_b) - 1)]] == starts_a[marked_a]
        return np.append(marked_a[shared], len(a)), np.append(marked_b[found[shared]], len(b))

    def windows(self, a: tuple, b: tuple, cuts_a: list[int], cuts_b: list[int]) -> list[int]:
        """The remembered window at each cut, aligned now if it is new."""
        parts = [map(ids.__getitem__, map(slice, cuts, cuts[1:])) for ids, cuts in ((a, cuts_a), (b, cuts_b))]
        keys = list(zip(*parts, strict=True))
        found = list(map(self.known.get, keys))
        if new := [i for i, at in enumerate(found) if at is None]:
            self.learn(list(dict.fromkeys(keys[i] for i in new)))
            for i in new:
                found[i] = self.known[keys[i]]
        return found


def align(docs: DataFrame, path_a: str | None = None, path_b: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``aligned`` in place of the text and of any column of that name.

    The text starts with a blank for both. ``groups`` lists the ids between shared ends as
    ``a1,a2|b1;a3|b2,b3``, ``pairs`` the distinct ids that overlap and how often. A text that
    is null or empty, or that the pieces do not spell, has no tokens. Repeated rows are
    aligned one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast((ByteTokens(path_a), PieceTokens(path_b)))
    kept = [c for c in docs.columns if c not in (text, "aligned")]
    rows = docs.select(F.col(text).alias("aligned"), F.struct(F.lit(0).alias("_"), *kept).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*sent.value)
        gc.disable()  # remembered windows hold no cycles, and searching them for some takes long
        try:
            for batch in batches:
                sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["aligned"]), 0).to_numpy())
                cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE)) + 1).tolist(), len(batch)] if len(batch) else []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    part = batch.slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([aligner.align(part["aligned"].to_pylist()), part["row"]], ["aligned", "row"])
        finally:
            gc.enable()

    schema = T.StructType([T.StructField("aligned", ALIGNED), rows.schema["row"]])
    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in kept], "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, docs, best): the documents that link each pair, and whether no other b has more for this a."""
    counts = stage(aligned.select(F.explode("aligned.pairs").alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return stage(counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "best-pairs")


def link_support(aligned: DataFrame, counts: DataFrame, sent: int = SENT) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair is the best of its a, and ``count_sum``, the documents summed over all links.

    ``aligned`` should be stored: its rows are numbered as they are read.
    """
    numbered = aligned.withColumn("_row", F.monotonically_increasing_id())
    pairs = numbered.select("_row", F.explode("aligned.pairs").alias("p")).select("_row", "p.*")
    small = F.broadcast(counts) if counts.count() <= sent else counts
    links = F.col("links").cast("long")
    sums = pairs.join(small, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), links).otherwise(0)).alias("n_best"), F.sum(links * F.col("docs")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return numbered.join(sums, "_row", "left").select(*aligned.columns, zero("n_best"), zero("count_sum"))


def run_align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of each document align, and how common its links are among all documents."""
    found = align(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.when(F.col("aligned.n_a") > 0, F.sha2("aligned.groups", 256)).otherwise("")
    stored = stage(found.select("doc_id", F.col("aligned").dropFields("groups").alias("aligned"), digest.alias("groups_sha256")), "aligned")
    return link_support(stored, pair_counts(stored)).select(
        "doc_id", *[F.col("aligned")[c].alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")], "n_best", "count_sum", "groups_sha256")
