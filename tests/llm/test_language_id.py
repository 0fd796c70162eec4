"""Language identification: gradients, held-out accuracy and odd rows."""

import os

import numpy as np

from relwright.llm import language_id as L
from relwright.llm.subwords import sample_evenly


def test_gradients():
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.normal(0, 0.5, shape)
    reader = L.Reader(draw(12, 256), draw(12, 4), draw(4, 1))
    data, pull = rng.integers(0, 256, (7, 3)), draw(7, 4, 3)
    kept = []
    reader.read(data, kept)
    for value, grad in zip((reader.byte, reader.state, reader.offset), reader.learn(kept, pull), strict=True):
        spots = zip(*np.nonzero(np.abs(grad) > np.quantile(np.abs(grad), 0.9)), strict=True)
        for spot in list(spots)[:8]:
            sides = []
            for step in (1e-2, -1e-2):
                value[spot] += step
                sides.append(float((reader.read(data) * pull).sum(dtype=np.float64)))
                value[spot] -= step
            assert abs((sides[0] - sides[1]) / 2e-2 - grad[spot]) < 0.02 * max(1, abs(grad[spot]))


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    got = L.run_identify_languages(spark, folder)
    assert got.count() == docs.count()
    rows = got.filter("held_out").join(docs.filter("lang is not null"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    rows = [(1, "der und die " * 40, "de", 0), (2, "the and of " * 40, "en", 0), (3, None, "de", 0), (3, "12 -- 5 ½ ² Ⅷ", None, 0), (None, "", None, 0), (5, "the of and " * 60_000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    found = L.identify_languages(docs, L.train(docs))
    got = {(r.doc_id, (r.text or "")[:3]): r.language for r in found.collect()}
    assert got[1, "der"].lang == "de" and got[2, "the"].lang == got[5, "the"].lang == "en" and 0.5 < got[5, "the"].score <= 1
    assert all(got[k].lang == L.UNKNOWN and got[k].score == 0 for k in ((3, ""), (3, "12 "), (None, "")))
    assert L.identify_languages(docs.limit(0), L.train(docs.limit(0))).count() == 0
    assert {r.language.lang for r in L.identify_languages(docs, L.train(docs.limit(0))).collect()} == {L.UNKNOWN}


def test_every_language_is_sampled(spark):
    """300 languages, one of them in most rows, and rows without any."""
    rows = spark.range(30_000).selectExpr("id doc_id", "CASE WHEN id % 7 = 0 THEN NULL WHEN id < 29000 THEN 'en' ELSE concat('x', id % 299) END lang")
    picked, counts = sample_evenly(rows, "lang", "doc_id", 50)
    got = {r.lang: r["count"] for r in picked.groupBy("lang").count().collect()}
    assert len(counts) == 300 and set(got) == set(counts) and picked.columns == rows.columns
    assert 20 < got["en"] < 100 and all(got[x] == n for x, n in counts.items() if x != "en")
