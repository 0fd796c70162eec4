"""Leaked benchmark items: WAND against scoring everything, and planted passages."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from relwright.llm import decontamination as D
from relwright.llm.words import ALNUM, word_hashes


def _items(rng, count):
    words = [f"w{i}" for i in range(300)]
    return [(i, " ".join(rng.choices(words, weights=range(300, 0, -1), k=rng.randint(5, 40))), " ".join(rng.choices(words, k=4))) for i in range(count)]


def test_wand_finds_all():
    rng = random.Random(2)
    index = D.ItemIndex(_items(rng, 150))
    for _ in range(200):
        words = np.concatenate([p for i in rng.sample(range(150), 2) for p in index.parts[i]])
        terms = np.flatnonzero(np.isin(index.terms, rng.sample(words.tolist(), len(words) * 3 // 4)))
        scores = np.zeros(150)
        for t in terms:
            scores[index.postings[t]] += index.impacts[t]
        threshold = rng.choice([0.2, 0.5, 0.7])
        got = index.retrieve(terms, threshold)
        assert {i for i in range(150) if scores[i] >= threshold + 1e-9} <= set(got) <= {i for i in range(150) if scores[i] >= threshold - 1e-9}


def test_passage_bounds_hold():
    rng = random.Random(4)
    items = _items(rng, 80)
    index = D.ItemIndex(items)
    filler = [f"w{i}" for i in range(400)]
    for _ in range(60):
        i, question, answer = rng.choice(items)
        text = rng.choices(filler, k=rng.randint(0, 300)) + [question, answer] + rng.choices(filler, k=rng.randint(0, 9000 if rng.random() < 0.1 else 200))
        assert i in [x[0] for x in index.leaks(" ".join(text))]
    assert not list(index.leaks(None)) and not list(index.leaks("")) and len(word_hashes("a-b", ALNUM)) == 2


def test_rows(spark, monkeypatch):
    items = spark.createDataFrame([(1, "which river runs through the old town of brindle", "the green marl"), (2, None, None), (3, "", ""), (4, "name the tallest tower built by the seven masons", None)], "item_id int, question string, answer string")
    both = "X Which river runs through the old town of Brindle? The green marl! y"
    docs = spark.createDataFrame([(1, both, 0), (1, both, 0), (2, "which river runs through the old town of brindle", 0), (3, None, 0), (None, "name the tallest tower built by the seven masons", 0)], "doc_id long, text string, item_id int")
    want = [(1, 1), (1, 1), (None, 4)]
    found = lambda: sorted(((r.doc_id, r.item_id) for r in D.find_leaks(docs, items).collect()), key=str)
    assert found() == want
    monkeypatch.setattr(D, "INDEX_BYTES", 30)  # several indexes
    assert found() == want
    assert sorted(r.doc_id for r in D.remove_leaking(docs, items).collect()) == [2, 3]
    assert D.find_leaks(docs, items.limit(0)).count() == D.find_leaks(docs.limit(0), items).count() == 0


def test_scores_do_not_depend_on_the_split(spark, monkeypatch):
    """Parts of items, some near the threshold, in texts: one index and many find the same with the same scores."""
    rng = random.Random(6)
    items = _items(rng, 300)
    texts = []
    for i, (_, question, answer) in enumerate(items):
        words = question.split()
        kept = [w for w in words if rng.random() < rng.choice([0.7, 0.85, 1])]
        texts.append((i, " ".join(rng.choices(words, k=3) + kept) + " " + answer))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")

    def found():
        return {(r.doc_id, r.item_id): (round(r.score, 9), r.question_overlap, r.answer_overlap) for r in D.find_leaks(docs, table).collect()}

    whole = found()
    monkeypatch.setattr(D, "INDEX_BYTES", sum(len(q) + len(a) for _, q, a in items) // 6 + 1)
    assert len(list(D.indexes(table))) == 6
    assert 100 < len(whole) < 300 and found() == whole


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    plain = lambda t: f" {' '.join(re.findall(r'[^\W_]+', (t or '').lower()))} "
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").filter(F.col("doc_id") < 4000).collect()
    want = {(d.doc_id, i) for d in docs for text in [plain(d.text)] for i, item in items if item in text}
    got = {(r.doc_id, r.item_id) for r in D.run_find_leaks(spark, folder).filter(F.col("doc_id") < 4000).collect()}
    assert want and want <= got and len(got) <= 1.05 * len(want)


def test_answers_before_blanks(spark):
    texts = ["What is it? A tree.", "What is it? A tree.\n", "What is it? A tree. \n ", "One sentence\n", " ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(D.split_answer("text").alias("p")).select("p.*").collect()
    assert [tuple(r) for r in rows[:4]] == [("What is it?", "A tree.")] * 3 + [("One sentence", None)]
