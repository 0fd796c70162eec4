"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Every vector is represented by its nearest pivots in order, and posted under each of them
in inverted files. Vectors that see the pivots in a similar order lie close together: for
a query, the postings of its own pivots add up to the footrule distance of the two orders,
and only the best by that distance are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relwright.sources.tables import read_table

PIVOTS = 256
#: Nearest pivots under which a vector is posted.
POSTED = 32
#: Part of a block's vectors that are compared exactly, the best by footrule distance.
RERANKED = 0.3
#: Vectors, and queries, in a block: one task holds one block of each.
BLOCK, QUERIES = 1024, 4096


def usable(vector: str):
    """Whether a vector takes part: no null, no component that is null or not finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :POSTED]


def footrule(queries: np.ndarray, posted: np.ndarray, pivots: int) -> np.ndarray:
    """Footrule distances of pivot orders, by way of inverted files; a pivot that is not posted counts as next in order.

    Starts from the distance of orders without a common pivot, and corrects it by each
    posting that both sides share.
    """
    deep = posted.shape[1]
    far = np.full((len(queries), len(posted)), deep * (deep + 1), np.int16)
    at = np.arange(deep)
    saved = (2 * deep - at[:, None] - at - np.abs(at[:, None] - at)).astype(np.int16)
    for pivot in range(pivots):
        q, q_rank = np.nonzero(queries == pivot)
        v, v_rank = np.nonzero(posted == pivot)
        if len(q) and len(v):
            far[np.ix_(q, v)] -= saved[np.ix_(q_rank, v_rank)]
    return far


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """In double precision, each row by itself, so that equal vectors get equal scores."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, id, score) of the k best of one block for each query.

    All vectors as near by footrule distance as the last one to be reranked are reranked too.
    """
    posted = orders(vectors, pivots)
    last = min(len(ids), max(4 * k, int(RERANKED * len(ids)))) - 1
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        far = footrule(orders(queries[part], pivots), posted, len(pivots))
        limits = np.partition(far, last, axis=1)[:, last]
        for name, query, row, limit in zip(query_ids[part], queries[part], far, limits, strict=True):
            near = np.flatnonzero((row <= limit) & (ids != name))
            scores = cosines(vectors[near], query)
            for i in np.lexsort((ids[near], -scores))[:k]:
                yield name, ids[near[i]], scores[i]


def nearest(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding", seed: int = 0) -> DataFrame:
    """(query_id, rank, key, score): the k nearest found by cosine for each row where ``is_query`` holds.

    All other rows are candidates, ties go to the smaller key, and a query gets fewer rows
    only if there are fewer candidates. Left out are rows with a null key, with a vector
    that is null or zero or has null or non-finite components, or with another length than
    most. A repeated row counts as often as it stands, but never as its own neighbour.
    Every row is indexed; only the pivots are a sample (PIVOTS vectors, chosen by hash).
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    schema = f"query_id long, rank int, {key} long, score double"
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    if common is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == common["length"])
    sample = rows.select("vector").distinct().orderBy(F.xxhash64(F.lit(seed), "vector"), "vector").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    blocks, asked = -(-common["rows"] // BLOCK), max(1, -(-common["queries"] // QUERIES))
    dealt = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("id", "vector", dealt(blocks, 1).alias("block")).select("*", every(asked).alias("part"))
    queries = rows.filter("asks").select("id", "vector", dealt(asked, 2).alias("part")).select("*", every(blocks).alias("block"))

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(queries):
            found = search_block(data["id"].to_numpy(), np.stack(data["vector"]), queries["id"].to_numpy(), np.stack(queries["vector"]), pivots, k)
        return pd.DataFrame(list(found), columns=["query_id", key, "score"])

    found = data.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(search, f"query_id long, {key} long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
