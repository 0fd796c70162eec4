"""Toxicity and quality scores: held-out accuracy, misspellings and odd rows. Labelled texts are made up."""

import os
import random

import pytest

from relwright.llm import quality, subwords, toxicity

INSULTS = ["grumblefink", "snotwhistle", "blunderface"]


def _texts(count, seed, insults):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        if i % 2:
            for _ in range(2):
                text.insert(rng.randrange(len(text)), rng.choice(insults))
        yield " ".join(text), i % 2


def test_unseen_misspellings():
    texts, labels = zip(*_texts(600, 1, INSULTS), strict=True)
    model = subwords.fit(subwords.Subwords(), list(texts), list(labels))
    unseen = list(_texts(200, 2, ["grumblefinks", "snotwhistl3", "blunderfaced"]))
    assert sum((model.score(t) >= 0.5) == bool(y) for t, y in unseen) / len(unseen) > 0.95


@pytest.mark.parametrize(("run", "label", "least"), [(toxicity.run_score_toxicity, "toxic", 0.94), (quality.run_score_quality, "quality", 0.98)])
def test_held_out_accuracy(spark, data_root, run, label, least):
    folder = os.path.join(data_root, "sf0.1")
    got = run(spark, folder)
    assert got.count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert got.filter("score is null or isnan(score) or score < 0 or score > 1").count() == 0
    rows = got.filter("held_out").join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").collect()
    right = sum(r.predicted == r[label] for r in rows) / len(rows)
    assert right >= least


def test_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert toxicity.run_score_toxicity(spark, folder).count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "x " * 100_000, None)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, 1, None)], "doc_id long, toxic int, quality int")
    for model in (toxicity.train_toxicity(docs, labels), quality.train_quality(docs, labels), quality.train_quality(docs.limit(0), labels)):
        assert all(0 <= r[0] <= 1 for r in docs.select(subwords.score_texts(docs, model)).collect())
    assert toxicity.remove_toxic(docs, subwords.Model(subwords.Subwords(), bias=9.0)).count() == 2
