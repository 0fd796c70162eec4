"""Find benchmark items that leaked into training texts.

The items, not the corpus, are indexed: an inverted index with BM25 impacts, kept in
blocks of items of similar length, each with its largest impact. Every passage of every text is a query, and block-max
WAND retrieves all items that score above a threshold, passing over blocks that cannot.
What it finds is verified: the passage must hold most of the item's question and answer.

Impacts are divided by the score that an item gets from its own text, so a score is the
share of the item, weighted by how rare its words are, that the passage covers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.llm.words import ALNUM, ngram_hashes, word_hashes
from relwright.sources.tables import read_table, stage

K1, B = 1.2, 0.75
SCORE = 0.7
#: Share of the question's, and of the answer's, word triples that a passage must hold.
OVERLAP = 0.6
TRIPLE = 3
#: Blocks of an index, and bytes of item text in one index; more items are searched index by index.
BLOCKS, INDEX_BYTES = 64, 1 << 23
#: Passages whose bounds are computed at once.
PASSAGES = 128
LEAK = ("item_id", "score", "question_overlap", "answer_overlap")


class Collection(NamedTuple):
    """What scores depend on besides an item's own words, over all items with words."""

    items: int
    mean: float
    longest: int
    #: Sorted hashes of words, and the items that hold each.
    terms: np.ndarray
    holders: np.ndarray


class ItemIndex:
    """An inverted index over items (id, question, answer), small enough for one task.

    Where the items are part of a larger ``collection``, it must know all their words;
    each item then scores as it would in one index over the whole collection.
    """

    def __init__(self, items: list[tuple], collection: Collection | None = None):
        hashed = [(i, tuple(word_hashes(p, ALNUM) for p in parts)) for i, *parts in items]
        hashed = sorted((x for x in hashed if any(map(len, x[1]))), key=lambda x: sum(map(len, x[1])))
        self.ids, self.parts = [i for i, _ in hashed], [p for _, p in hashed]
        words = [np.concatenate(p) for p in self.parts] or [np.empty(0, np.uint64)]
        lengths = np.array([len(w) for w in words])
        self.size = -(-len(self.ids) // BLOCKS) or 1
        pairs = np.stack([np.concatenate(words), np.repeat(np.arange(len(words)), lengths).astype(np.uint64)])
        pairs, times = np.unique(pairs, axis=1, return_counts=True)
        self.terms, start, df = np.unique(pairs[0], return_index=True, return_counts=True)
        item = pairs[1].astype(np.int64)
        whole = collection or Collection(len(words), lengths.mean(), int(lengths.max()), self.terms, df)
        self.longest = max(1, whole.longest)
        holders = whole.holders[np.searchsorted(whole.terms, self.terms)]
        rare = np.repeat(np.log1p((whole.items - holders + 0.5) / (holders + 0.5)), df)
        impact = rare * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / max(1.0, whole.mean)))
        impact /= np.bincount(item, impact, len(words))[item]
        self.postings = [item[a : a + n].tolist() for a, n in zip(start, df, strict=True)]
        self.impacts = [impact[a : a + n].tolist() for a, n in zip(start, df, strict=True)]
        #: Largest impact of each term in each block of items.
        self.peaks = np.zeros((len(self.terms), BLOCKS), np.float32)
        np.maximum.at(self.peaks, (np.repeat(np.arange(len(df)), df), item // self.size), impact + 1e-6)
        self.column = np.zeros(len(self.terms), np.int64)
        self.known = np.zeros(1 << 16, bool)
        self.known[self.terms & np.uint64(0xFFFF)] = True

    def retrieve(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """All items that score at least ``threshold`` for a set of terms, by block-max WAND."""
        found, at, peaks = {}, dict.fromkeys(terms.tolist(), 0), self.peaks[terms]
        top = dict(zip(at, peaks.max(axis=1).tolist(), strict=True))
        bounds = peaks.sum(axis=0)  # no item of a block scores more
        while True:
            live = sorted((self.postings[t][i], t) for t, i in at.items() if i < len(self.postings[t]))
            total, pivot = 0.0, None
            for item, t in live:
                total += top[t]
                if total >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return found
            onward = pivot + 1
            if bounds[pivot // self.size] < threshold:
                onward = (pivot // self.size + 1) * self.size
            else:
                score = 0.0
                for item, t in live:
                    if item <= pivot:
                        i = bisect_left(self.postings[t], pivot, at[t])
                        if i < len(self.postings[t]) and self.postings[t][i] == pivot:
                            score += self.impacts[t][i]
                if score >= threshold:
                    found[pivot] = score
            for item, t in live:
                if item < onward:
                    at[t] = bisect_left(self.postings[t], onward, at[t])

    def bounds(self, place: np.ndarray, term: np.ndarray) -> np.ndarray:
        """What each passage can score at most in each block, from the places of its known terms."""
        if not len(place):
            return np.zeros((1, BLOCKS), np.float32)
        half = place // self.longest
        present = np.zeros(len(self.terms), bool)
        present[term] = True
        found = np.flatnonzero(present)
        self.column[found] = np.arange(len(found))
        term = self.column[term]
        holds = np.zeros((half[-1] + 2, len(found)), np.float32)  # a term counts once a passage
        holds[half, term] = holds[half + 1, term] = 1
        return (holds @ self.peaks[found])[1:]

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's word triples in the passage; an empty part counts as held."""
        out = []
        for part in self.parts[item]:
            wanted = ngram_hashes(part, TRIPLE)
            held = np.isin(wanted, ngram_hashes(passage, min(TRIPLE, len(part)) or 1))
            out.append(float(held.mean()) if len(wanted) else 1.0)
        return out[0], out[1]

    def leaks(self, text: str | None, threshold: float = SCORE, least: float = OVERLAP) -> Iterator[tuple]:
        """(item id, score, question overlap, answer overlap) for each item that leaked into a text.

        Passages are twice as long as the longest item and start every half, so each
        stretch as long as an item lies whole in one of them.
        """
        words, step, best = word_hashes(text, ALNUM), self.longest, {}
        for start in range(0, len(words) if len(self.terms) else 0, PASSAGES * step):
            piece = words[start : start + (PASSAGES + 1) * step]
            place = np.flatnonzero(self.known[piece & np.uint64(0xFFFF)])
            term = np.minimum(np.searchsorted(self.terms, piece[place]), len(self.terms) - 1)
            hit = self.terms[term] == piece[place]
            place, term = place[hit], term[hit]
            for k in np.flatnonzero(self.bounds(place, term).max(axis=1) >= threshold):
                a, b = np.searchsorted(place, [k * step, (k + 2) * step])
                for item, score in self.retrieve(np.unique(term[a:b]), threshold).items():
                    question, answer = self.overlap(item, piece[k * step : (k + 2) * step])
                    if min(question, answer) >= least and score > best.get(item, (0,))[0]:
                        best[item] = (score, question, answer)
        for item in sorted(best):
            yield self.ids[item], *best[item]


def split_answer(text: str):
    """struct(question, answer): the last sentence is the answer; a single sentence is all question. Blanks at the end do not count."""
    parts = F.regexp_extract_all(F.regexp_replace(text, r"\s+\z", ""), F.lit(r"(?s)\s*(.+?(?:[.?!](?=\s)|\n|$))"), 1)
    first = F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1))), " ")
    return F.struct(first.alias("question"), F.when(F.size(parts) > 1, F.element_at(parts, -1)).alias("answer"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def item_words(questions: pd.Series, answers: pd.Series) -> pd.Series:
    """Hashes of all words of each item, as signed numbers."""
    both = zip(questions, answers, strict=True)
    return pd.Series([np.concatenate([word_hashes(p, ALNUM) for p in parts]).view(np.int64) for parts in both], dtype=object)


def indexes(items: DataFrame) -> Iterator[Broadcast]:
    """Indexes that together hold all ``items`` (item_id, question, answer), at most INDEX_BYTES of text or one longer item each.

    Word frequencies and lengths are counted over all items first, so scores do not depend
    on how the items are dealt. The driver holds the words of one index at a time.
    """
    context = items.sparkSession.sparkContext
    length = F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0))
    items = items.select("item_id", "question", "answer").filter(length > 0)
    passes = -(-(items.select(F.sum(length)).first()[0] or 0) // INDEX_BYTES)
    if not passes:
        return
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)))
    words = stage(items.select("part", item_words("question", "answer").alias("words")).filter(F.size("words") > 0), "benchmark-words")
    count, mean, longest = words.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    held = words.select("part", F.explode(F.array_distinct("words")).alias("term")).groupBy("part", "term").count()
    held = stage(held.withColumn("holders", F.sum("count").over(Window.partitionBy("term"))), "benchmark-terms")
    for n in range(passes):
        terms = held.filter(F.col("part") == n).select("term", "holders").toPandas()
        hashes, holders = terms["term"].to_numpy(np.int64).view(np.uint64), terms["holders"].to_numpy(np.int64)
        order = np.argsort(hashes)
        collection = Collection(count, mean or 0.0, longest or 0, hashes[order], holders[order])
        part = items.filter(F.col("part") == n).select("item_id", "question", "answer").orderBy("item_id", "question", "answer")
        yield context.broadcast(ItemIndex([tuple(r) for r in part.collect()], collection))


def searcher(index: Broadcast, kind: str, threshold: float, least: float):
    """A function from a text column to the items of one index that leaked into it."""

    @F.pandas_udf(f"array<struct<item_id:{kind},score:double,question_overlap:double,answer_overlap:double>>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(LEAK, x, strict=True)) for x in index.value.leaks(t, threshold, least)])

    return search


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = SCORE, least: float = OVERLAP, key: str = "doc_id") -> DataFrame:
    """(key, item_id, score, question_overlap, answer_overlap) for each document and item that leaked into it.

    ``items`` has columns item_id, question and answer. Items without words never match,
    nor do null and empty texts. A repeated document row gives repeated rows.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = docs.select(key, F.lit(None).cast(kind).alias("item_id"), *[F.lit(0.0).alias(c) for c in LEAK[1:]]).limit(0)
    for n, index in enumerate(indexes(items)):
        hits = docs.select(key, F.explode(searcher(index, kind, threshold, least)("text")).alias("hit")).select(key, "hit.*")
        found = found.unionByName(hits) if n else hits
    return found


def remove_leaking(docs: DataFrame, items: DataFrame, threshold: float = SCORE, least: float = OVERLAP) -> DataFrame:
    """The documents into which no item leaked, unchanged; null and empty texts stay."""
    kind = items.schema["item_id"].dataType.simpleString()
    for index in indexes(items):
        docs = docs.filter(F.size(searcher(index, kind, threshold, least)("text")) == 0)
    return docs


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's items, each parted into question and answer."""
    return read_table(spark, folder, "benchmark").select("item_id", split_answer("text").alias("parts")).select("item_id", "parts.*")


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that leaked into it, with the score and the overlaps."""
    return find_leaks(read_table(spark, folder, "documents"), read_items(spark, folder))
