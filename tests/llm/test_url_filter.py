"""URL parts, rules and the classifier for URLs that no rule covers."""

import os

from pyspark.sql import functions as F

from relwright.llm import url_filter as U

URLS = [
    ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("x://notexample.net", "notexample.net", "", None, None),
    ("http://example.com/de/1?a=/fr/", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, None),
    ("http://ÄB.org/fr/a://b\n", "Äb.org", "/fr/a://b\n", "org/fr/", "allow"),
    ("no scheme", "", "", None, None),
    (None, "", "", None, None),
    ("://?", "", "", None, None),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    got = U.judge_urls(pages, U.train(pages.select("host", F.lit("/").alias("path"), F.lit(None).alias("blocked")))).collect()
    for row in got:
        _, host, path, rule, verdict = URLS[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.block_score >= 0.5 else "allow"))


def test_held_out_accuracy(spark):
    # Hosts made up for the test: casino and pill shops are blocked, the others allowed.
    bad, good = ["casino", "pills", "betting"], ["library", "museum", "weather"]
    rows = spark.range(1200).select(
        "id", (F.col("id") % 2 == 0).alias("blocked"), F.md5(F.col("id").cast("string")).substr(1, 5).alias("noise"),
    ).select(
        "id", "blocked", F.lit("/a").alias("path"),
        F.concat("noise", F.when(F.col("blocked"), F.element_at(F.array(*map(F.lit, bad)), (F.col("id") % 3 + 1).cast("int"))).otherwise(
            F.element_at(F.array(*map(F.lit, good)), (F.col("id") % 3 + 1).cast("int"))), F.lit(".com")).alias("host"),
    )
    weights = U.train(rows.filter("id < 600"))
    held = rows.filter("id >= 600").collect()
    right = sum((U.probability(weights, r.host, r.path) >= 0.5) == r.blocked for r in held)
    assert right / len(held) > 0.97


def test_pages(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        got = U.run_judge_urls(spark, folder)
        assert got.count() == spark.read.parquet(os.path.join(folder, "pages.parquet")).count()
        assert got.filter("verdict is null or host is null or path is null").count() == 0
    assert U.judge_urls(spark.createDataFrame([], "url string"), U.train(spark.createDataFrame([], "host string, path string, blocked int"))).count() == 0
