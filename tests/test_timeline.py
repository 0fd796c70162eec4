"""Joins along time against plain loops over all rows."""

import random

import pytest

from relwright.operators.timeline import latest_earlier, latest_period


@pytest.mark.parametrize("top", [0, 3, 12])
def test_latest_period(spark, top):
    """Overlaps, gaps, empty and reversed periods, ties, nulls and times below zero; at any block size."""
    rng = random.Random(top)
    pick = lambda values: rng.choice([*values, None]) if rng.random() < 0.05 else rng.choice(values)
    periods = []
    for i in range(300):
        start = pick(range(-40, 200))
        periods.append((pick("ab"), start, pick([0 if start is None else start + rng.randint(-3, 60)]), i % 7, f"v{i % 7}"))
    points = [(i, pick("abc"), pick(range(-50, 270)), "old") for i in range(500)]
    got = latest_period(
        spark.createDataFrame(points, "id long, k string, at int, title string"),
        spark.createDataFrame(periods, "k string, since int, until int, n int, title string"), "k", "at", "since", "until", ["n"], "title", top)

    def covering(key, at):
        held = [(s, n, v) for k, s, e, n, v in periods if None not in (k, s, e, at) and k == key and s <= at < e]
        return max(held)[2] if held else None

    assert got.columns == ["id", "k", "at", "title"]
    assert sorted(map(tuple, got.collect())) == [(i, k, at, covering(k, at)) for i, k, at, _ in points]


def test_no_pairs_within_a_key(spark):
    """One key with many long, overlapping periods: no join puts all of them beside each point."""
    periods = spark.range(20_000).selectExpr("'a' k", "id since", "id + 6000 until", "id n", "id title")
    points = spark.range(20_000).selectExpr("id", "'a' k", "id at")
    got = latest_period(points, periods, "k", "at", "since", "until", ["n"], "title")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert got.filter("title = id").count() == 20_000
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("width", [1, 10, 1000])
def test_latest_earlier(spark, width):
    rng = random.Random(width)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(-30, 120)]), rng.choice([None, 1, 2, 3])) for i in range(600)]
    got = latest_earlier(spark.createDataFrame(rows, "id long, k string, at long, price int"), "k", "at", "id", "price", "before", width)

    def before(key, at):
        sold = [(t, i, p) for i, k, t, p in rows if None not in (k, t, at) and k == key and t < at]
        return max(sold, key=lambda x: x[:2])[2] if sold else None

    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [(i, k, at, p, before(k, at)) for i, k, at, p in rows]
