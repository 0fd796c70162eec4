"""Near-duplicate texts: pairs whose sets of word n-grams overlap, found by MinHash banding.

Texts that share all hashes of a band meet in a bucket. Every pair in a bucket is then
verified on the full n-gram sets, so a link always means a true similarity. Equal texts
count as one text in all of this, and are put back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.llm.words import ngram_hashes, powers, word_hashes
from relwright.operators.graph import connected_components
from relwright.sources.tables import read_table, stage

WORDS, SIMILARITY = 5, 0.8
#: Share of the pairs at exactly the threshold that must meet; above it nearly all do.
RECALL = 0.999
HASHES = 128
#: n-grams and texts of a bucket that a task takes. Larger buckets are split, and their parts paired.
#: Two parts of this many texts need 64 MB for the n-grams that each pair has in common.
TASK, TEXTS = 1 << 20, 2048


def choose_bands(similarity: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective rows a band for which enough bands to reach ``recall`` fit into ``hashes``."""
    for rows in range(hashes, 0, -1):
        bands = 1 if similarity**rows >= recall else ceil(log1p(-recall) / log1p(-(similarity**rows)))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash a band over the smallest values of ``rows`` hash functions."""
    factors, shifts = powers(0xD6E8FEB86659FD93, bands * rows + 1)[1:, None], powers(0xA0761D6478BD642F, bands * rows + 1)[1:, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):  # long texts in pieces
        np.minimum(least, ((grams[at : at + 4096] * factors + shifts) >> np.uint64(20)).min(axis=1), out=least)
    return ngram_hashes(least, rows)[::rows].view(np.int64)


def gram_set(text: str | None, words: int) -> np.ndarray:
    return np.unique(ngram_hashes(word_hashes(text), words))


def verify(members: pd.DataFrame, band: int, halves: tuple[int, int], similarity: float) -> Iterator[tuple[int, int, int]]:
    """(row, links, smallest row connected to it) for the rows with links among a bucket's members.

    A pair is left to the first band in which it meets, and with two different halves only
    pairs across them count, so that each link is counted once in all.
    """
    sizes = members["grams"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(members)), sizes)
    _, gram, seen = np.unique(np.concatenate(members["grams"].to_numpy()), return_inverse=True, return_counts=True)
    shared = seen[gram] > 1  # others cannot be in an intersection
    owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(members), len(members)), np.float32)
    distinct = int(gram[-1]) + 1 if len(gram) else 0
    for start in range(0, distinct, 2048):
        a, b = np.searchsorted(gram, [start, start + 2048])
        block = np.zeros((len(members), min(2048, distinct - start)), np.float32)
        block[owner[a:b], gram[a:b] - start] = 1
        common += block @ block.T
    bands, half = np.stack(members["bands"]), members["half"].to_numpy()
    copies, root = members["copies"].to_numpy(), np.arange(len(members))
    links = np.zeros(len(members), np.int64)
    for i in range(len(members) - 1):
        j = np.arange(i + 1, len(members))
        near = common[i, j] >= similarity * (sizes[i] + sizes[j] - common[i, j]) - 1e-6
        j = j[near & ((half[i] != half[j]) if halves[0] != halves[1] else True)]
        if len(j):
            j = j[(bands[j] == bands[i]).argmax(axis=1) == band]
            links[i] += copies[j].sum()
            links[j] += copies[i]
            joined = np.unique(root[np.append(j, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    for i in np.flatnonzero(links):
        yield i, links[i], root[i]


def pair_parts(sets: DataFrame, facts: DataFrame, task: int, texts: int) -> DataFrame:
    """The texts of each bucket (``band``, ``hash``), dealt to pairs of its parts (``low``, ``high``).

    A part holds about ``task`` n-grams and ``texts`` texts at most. Any two texts of a bucket meet in a pair.
    """
    posted = sets.join(facts, "node").select("node", "copies", "bands", "grams", F.explode("buckets").alias("in")).select("*", "in.band", "in.hash")
    parts = F.ceil(F.greatest(F.sum("n") / task, F.count(F.lit(1)) / texts)).cast("int")
    weight = sets.select(F.explode("buckets").alias("in"), F.size("grams").alias("n")).groupBy("in.band", "in.hash").agg(parts.alias("parts"))
    split = posted.join(weight.filter("parts > 1"), ["band", "hash"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("half", F.pmod(F.xxhash64("node", F.lit(2)), "parts").cast("int"))
    return split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "copies", "bands", "grams", "band", "hash", "half", F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high"))


def digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text).cast("binary")))


def text_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY,
                 recall: float = RECALL, task: int = TASK, texts_a_task: int = TEXTS) -> tuple[DataFrame, DataFrame]:
    """(key, node) for every row, and (node, copies, first, others, component) for every text.

    ``node`` is the text's digest, ``first`` its smallest key, ``others`` the rows of other
    texts linked to it, and ``component`` is the same for all texts that links connect.
    """
    bands, rows = choose_bands(similarity, recall)

    @F.pandas_udf("array<long>")
    def signature(texts: pd.Series) -> pd.Series:
        grams = (gram_set(t, words) for t in texts)
        return pd.Series([band_hashes(g, bands, rows) if len(g) else None for g in grams], dtype=object)

    @F.pandas_udf("array<int>")
    def grams_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: (gram_set(t, words) >> np.uint64(32)).astype(np.uint32).view(np.int32))

    signed = stage(docs.select(F.col(key).alias("key"), digest(text).alias("node"), signature(text).alias("bands")), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"), F.first("bands").alias("bands"))
    posted = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    # Buckets with the same members are verified once, in their first band.
    buckets = posted.groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"),
    ).filter("size > 1").groupBy("size", "a", "b").agg(F.min(F.struct("band", "hash")).alias("bucket")).select("bucket.*", "size")
    members = posted.join(buckets, ["band", "hash"]).groupBy("node").agg(F.collect_list(F.struct("band", "hash", "size")).alias("buckets"))
    # One row a text before the join, so that copies of a text never meet in one task.
    texts = docs.select(digest(text).alias("node"), F.col(text).alias("text")).filter("node is not null").groupBy("node").agg(F.first("text").alias("text"))
    sets = stage(texts.join(members, "node").select("node", "buckets", grams_of("text").alias("grams")), "grams")
    facts = nodes.select("node", "copies", "bands")
    pairs = pair_parts(sets, facts, task, texts_a_task)

    def check(names: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("node", ignore_index=True)
        found = [(members["node"][i], n, members["node"][r]) for i, n, r in verify(members, names[0], names[2:], similarity)]
        return pd.DataFrame(found, columns=["node", "links", "root"])

    links = stage(pairs.groupBy("band", "hash", "low", "high").applyInPandas(check, "node binary, links long, root binary"), "links")
    parts = connected_components(links.select("node").distinct(), links, "node", "root").select("node", "component")
    linked = links.groupBy("node").agg(F.sum("links").alias("others")).join(parts, "node")
    return signed, nodes.select("node", "copies", "first").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL, task: int = TASK, texts_a_task: int = TEXTS) -> DataFrame:
    """(key, class_id, links) for every row of ``docs``.

    Two texts are linked if their sets of ``words``-word runs, in lower case, have a Jaccard
    similarity of at least ``similarity``. A class holds all texts that links connect, and
    is named by the smallest key in it; ``links`` counts the other rows linked to a row,
    equal texts among them. Texts of fewer words are one run; texts without words are
    linked only to equal ones. Null texts stand alone: their class is their own key. Rows
    with repeated or null keys are kept as they are.
    """
    signed, classed = text_classes(docs, key, text, words, similarity, recall, task, texts_a_task)
    named = classed.groupBy("component").agg(F.min("first").alias("class_id"))
    classed = classed.join(named, "component").select("node", "class_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    return signed.join(classed, "node", "left").select(
        F.col("key").alias(key), F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"))


def keep_first(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest key, null keys last.

    Where texts of a class share that key, the smallest text digest decides. Null texts
    stay, but only once for a key that is not null.
    """
    _, classed = text_classes(docs, key)
    best = F.min(F.struct(F.col("first").isNull(), F.col("first").alias(key), F.col("node").alias("kept_node")))
    kept = classed.groupBy("component").agg(best.alias("best")).select(F.col("best")[key].alias(key), "best.kept_node")
    rows, has_key = docs.withColumn("kept_node", digest("text")), F.col(key).isNotNull()
    # By key and text, as many copies of one text would meet in a task otherwise.
    named = rows.filter(has_key).join(kept, [key, "kept_node"], "leftsemi").dropDuplicates([key, "kept_node"])
    nameless = rows.filter(~has_key).join(kept.filter(~has_key), "kept_node", "leftsemi").dropDuplicates(["kept_node"])
    without = rows.filter("text is null")
    parts = (named, nameless, without.filter(has_key).dropDuplicates([key]), without.filter(~has_key))
    return reduce(DataFrame.unionByName, parts).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))
