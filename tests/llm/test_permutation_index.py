"""Nearest vectors against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from relwright.llm import permutation_index as P


def _brute(rows, asks, k=5):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for i, v in rows:
        if asks(i):
            scores = P.cosines(vectors, np.array(v, float))
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), scores[j]) for j in order]
    return out


def test_footrule():
    rng = np.random.default_rng(0)
    a, b = (np.array([rng.permutation(20)[:6] for _ in range(30)]) for _ in range(2))
    rank = lambda order, p: list(order).index(p) if p in order else 6
    want = [[sum(abs(rank(x, p) - rank(y, p)) for p in range(20)) for y in b] for x in a]
    assert (P.footrule(a, b, 20) == np.array(want)).all()


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_recall(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect() if r.embedding]
    want = _brute(rows, lambda i: i % 50 == 0)
    got = {}
    for r in P.run_nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(want) and all(len(x) == 5 for x in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (5 * len(want)) >= 0.92


def test_copies_and_odd_vectors(spark):
    same = [1.0, 2.0, 3.0]
    rows = [(i, same) for i in range(0, 300)] + [
        (1000, None), (1001, [0.0, 0.0, 0.0]), (1002, [1.0, None, 2.0]), (1003, [float("nan"), 1.0, 1.0]),
        (1004, [float("inf"), 1.0, 1.0]), (1005, []), (1006, [1.0]), (None, same), (1050, [-1.0, -2.0, -3.0]),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = P.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got if r.query_id == 0] == [1, 2, 3, 4, 5]
    assert [r.vec_id for r in got if r.query_id == 100] == [0, 1, 2, 3, 4]
    assert len([r for r in got if r.query_id == 1050]) == 5 and not {r.query_id for r in got} & {1000, 1005}
    assert P.nearest(frame.limit(0), F.lit(True)).count() == 0
    two = frame.filter("vec_id in (0, 1)")
    assert [(r.query_id, r["rank"], r.vec_id) for r in P.nearest(two, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1), (1, 1, 0)]
