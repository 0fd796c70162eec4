"""Near duplicates against brute force over all pairs."""

import os
import random
from collections import defaultdict

import pytest

from relwright.llm import ngram_join as N


def _sets(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows):
    """Links and class per row index, by comparing all pairs that share an n-gram."""
    sets = [None if t is None else _sets(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by = defaultdict(list)
    for i, s in enumerate(sets):
        for g in [("", rows[i][1])] if s == set() else s or []:
            by[g].append(i)
    pairs = {(i, j) for g in by.values() for x, i in enumerate(g) for j in g[x + 1 :]}
    links = [0] * len(rows)
    for i, j in pairs:
        a, b = sets[i], sets[j]
        if rows[i][1] == rows[j][1] or len(a & b) >= 0.8 * len(a | b):
            links[i] += 1
            links[j] += 1
            root[max(find(i), find(j))] = min(find(i), find(j))
    first = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            first[find(i)] = min(key, first.get(find(i), key))
    return sorted(((k, first.get(find(i)), links[i]) for i, (k, _) in enumerate(rows)), key=str)


def _got(frame, **options):
    return sorted(((r[0], r[1], r[2]) for r in N.near_duplicates(frame, **options).collect()), key=str)


def test_bands():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (1.0, 0.99)):
        bands, rows = N.choose_bands(similarity, recall)
        assert bands * rows <= N.HASHES and 1 - (1 - similarity**rows) ** bands >= recall - 1e-9


@pytest.mark.parametrize("task", [N.TASK, 700])
def test_built_rows(spark, task):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    rows = [(i, " ".join(base)) for i in range(15)]
    for i in range(15, 75):  # one or two words changed
        text = list(base)
        for _ in range(rng.randint(1, 2)):
            text[rng.randrange(80)] = "zz"
        rows.append((i, " ".join(text)))
    rows += [(i, " ".join(f"v{rng.randrange(900)}" for _ in range(rng.randint(1, 90)))) for i in range(75, 120)]
    rows += [(200, None), (201, None), (202, ""), (203, ""), (204, " "), (205, "One  two"), (206, "one two"), (207, "one two"), (207, "one two"), (None, "alone here")]
    frame = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, bands string")
    assert _got(frame, task=task) == _brute(rows)
    kept = [r.doc_id for r in N.keep_first(frame).collect()]
    assert kept.count(0) == 1 and not set(kept) & set(range(1, 15)) and kept.count(200) == 1 and kept.count(None) == 1


def test_many_short_texts_in_a_bucket(spark):
    """One template: the texts hold few n-grams, but there are many of them."""
    template = " ".join(f"w{i}" for i in range(24))
    rows = [(i, f"{template} v{i}") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(_got(frame, texts_a_task=40)) == {(i, 0, 299) for i in range(300)}

    n = 3 * N.TEXTS
    sets = spark.range(n).selectExpr("cast(cast(id as string) as binary) node", "array(named_struct('band', 0, 'hash', 7L)) buckets", "array(1, 2) grams")
    facts = sets.selectExpr("node", "1L copies", "array(7L) bands")
    dealt = N.pair_parts(sets, facts, N.TASK, N.TEXTS).groupBy("band", "hash", "low", "high").count().collect()
    assert len(dealt) == 6 and max(r["count"] for r in dealt) < 2.2 * N.TEXTS


def test_repeated_and_null_keys(spark):
    rows = [(1, "the first text of key one"), (1, "something else under the same key"), (1, "something else under the same key"),
            (None, "no key but two copies"), (None, "no key but two copies"), (None, "the first text of key one"), (2, None), (2, None), (None, None)]
    kept = N.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, rows[0][1]), (1, rows[1][1]), (None, rows[3][1]), (2, None), (None, None)], key=str)


def test_empty(spark):
    assert _got(spark.createDataFrame([], "doc_id long, text string")) == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
    assert sorted(((r[0], r[1], r[2]) for r in N.run_near_duplicates(spark, folder).collect()), key=str) == _brute(rows)
