"""Block or allow pages by their URL alone: rules first, then a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.sources.tables import read_table

#: (verdict, host, path): a rule fits its host and all subdomains where the URL's path starts with the rule's.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
BUCKETS = 1 << 14
GRAMS = (3, 4, 5)
#: Labelled URLs that a training run takes at most, chosen by hash.
LABELLED = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """struct(rule, verdict) of the longest rule that fits (equally long: the longer host), else null."""
    order = sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1])))
    pick = lambda rest, r: F.when(
        ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2]),
        F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict")),
    ).otherwise(rest)
    return reduce(pick, order, F.lit(None).cast("struct<rule:string,verdict:string>"))


def features(host: str, path: str) -> np.ndarray:
    """Distinct buckets of the n-grams of host and path, kept apart and marked at their ends."""
    grams = {f"{mark}{text[i : i + n]}" for mark, text in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in GRAMS for i in range(len(text) - n + 1)}
    return np.unique(np.fromiter((crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams), np.int64, len(grams)))


def probability(weights: np.ndarray, host: str, path: str) -> float:
    found = features(host, path)
    return float(1 / (1 + np.exp(-(weights[-1] + weights[found].sum() / max(1, len(found)) ** 0.5))))


def train(labelled: DataFrame, most: int = LABELLED, epochs: int = 12, seed: int = 0) -> np.ndarray:
    """Weights (the last is the bias) from rows (host, path, blocked); only bias 0 without any.

    At most ``most`` distinct rows are used, chosen by hash; rows with a null label are left out.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("int").alias("blocked")).dropna()
    rows, mark = rows.distinct(), F.xxhash64("host", "path", "blocked")
    # Only the lowest hashes are sorted: about twice as many rows as are taken, however many there are.
    highest = min((1 << 63) - 1, (2 * most << 64) // max(1, rows.count()) - (1 << 63))
    rows = rows.filter(mark <= highest).orderBy(mark, "host", "path").limit(most).collect()
    weights, steps = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    examples = [(np.append(features(r.host, r.path), BUCKETS), r.blocked) for r in rows]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            found, label = examples[i]
            scale = np.full(len(found), max(1, len(found) - 1) ** -0.5)
            scale[-1] = 1
            slope = (1 / (1 + np.exp(-weights[found] @ scale)) - label) * scale + 1e-5 * weights[found]
            steps[found] += slope**2
            weights[found] -= 0.3 * slope / np.sqrt(steps[found])
    return weights


def judge_urls(pages: DataFrame, weights: np.ndarray, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (replacing such input columns).

    The rule decides where one fits (``rule`` is null elsewhere); else a score of 0.5 or
    more blocks. Null URLs and URLs without ``://`` have an empty host and path, and are
    scored as such, so every row gets a verdict.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights)  # one number a bucket

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([probability(sent.value, h, p) for h, p in zip(hosts, paths, strict=True)], dtype=float)

    host, path = host_of(url), path_of(url)
    hit = matching_rule(host, path, rules)
    by_score = F.when(score(host, path) >= 0.5, "block").otherwise("allow")
    return pages.withColumns({
        "host": host, "path": path, "rule": hit["rule"], "block_score": score(host, path),
        "verdict": F.coalesce(hit["verdict"], by_score),
    })


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict; the pages that rules decide are the labelled URLs for the others."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    hit = matching_rule(F.col("host"), F.col("path"))
    parts = pages.select(host_of("url").alias("host"), path_of("url").alias("path"))
    labelled = parts.select("host", "path", (hit["verdict"] == "block").alias("blocked"))
    return judge_urls(pages, train(labelled)).select("page_id", "host", "path", "rule", "verdict", "block_score")
