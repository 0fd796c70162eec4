"""Reports from stored summaries against exact counts and means over the rows."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from relwright.plans import publications as P
from relwright.plans import summaries as S
from relwright.plans import warehouse as W
from tests.test_approximate import within




@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return request.param


def exact_authors(articles, authorships):
    """(issn, year, month) to the set of author ids."""
    cells = {r.pmid: (r.journal, r.year, r.month) for r in articles.collect()}
    out = {c: set() for c in cells.values()}
    for r in authorships.collect():
        if r.aid is not None:
            out[cells[r.pmid]].add(r.aid)
    return out


def test_author_reports(spark, data_root, folder):
    """Windows, and summaries of two loads, which equal those of one."""
    base = os.path.join(data_root, folder)
    n = P.Normalised(P.raw_records(spark, base))
    months = exact_authors(n.articles(), n.authorships())
    years, periods = defaultdict(set), defaultdict(set)
    for (issn, year, month), authors in months.items():
        years[issn, year] |= authors
        for code in [month, 13] + ([14 + (month - 1) // 3] if month else []):
            periods[issn, year, code] |= authors
    reach = {(i, y): len(set().union(*(years.get((i, x), ()) for x in range(max(1, y - 4), y + 1)))) for i, y in years if y > 0}
    within({(r.issn, r.year): r.authors_approx for r in S.run_author_reach(spark, base).collect()}, reach)
    store = S.fresh_dir(spark, "two_loads")
    for half in (0, 1):
        part = n.kept.filter(F.pmod("pmid", F.lit(2)) == half)
        stored = S.add_summaries(S.author_summaries(part), store, W.CELL, S.AUTHOR_MERGE)
    assert stored.count() == len(months) and stored.agg(F.sum("articles")).first()[0] == n.kept.count()
    got = {(r.issn, r.year, r.month): r.authors_approx for r in S.authors_by_period(stored).collect()}
    within(got, {c: len(a) for c, a in periods.items()})


def trimmed(values):
    values, cut = sorted(values), len(values) // 10
    kept = values[cut : len(values) - cut]
    return float(sum(kept)) / len(kept)


def by_period(rows):
    out = defaultdict(list)
    for at, total in rows:
        for code in (at.month, 13, 14 + (at.month - 1) // 3):
            out[at.year, code].append(total)
    return out


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_typical_invoices(spark, data_root, table):
    base = os.path.join(data_root, table)
    exact = by_period(map(tuple, S.read_table(spark, base, "invoices").select("invoice_date", "total").collect()))
    got = S.run_typical_invoice_by_period(spark, base).collect()
    assert {(r.year, r.month): r.invoices for r in got} == {k: len(v) for k, v in exact.items()} and len(got) == len(exact)
    for r in got:
        assert abs(r.trimmed_mean_approx - trimmed(exact[r.year, r.month])) <= 0.01 * trimmed(exact[r.year, r.month])


def test_small_months(spark):
    """Ties, a total of zero, missing values, and loads that add to a month."""
    rows = [(f"2024-0{1 + i % 5}-11 23:30:00", f"{i * i % 97}.{i % 10}0") for i in range(120)] + [("2023-12-31 23:59:59", "0.00"), (None, "1.00"), ("2024-01-01 00:00:00", None)]
    frame = lambda part: spark.createDataFrame(part, "d string, t string").select(F.col("d").cast("timestamp").alias("invoice_date"), F.col("t").cast("decimal(10,2)").alias("total"))
    store = S.fresh_dir(spark, "small_months")
    for part in (rows[:50], rows[50:]):
        stored = S.add_summaries(S.invoice_summaries(frame(part)), store, ["year", "month"], S.INVOICE_MERGE)
    exact = by_period(tuple(r) for r in frame(rows).dropna().collect())
    got = {(r.year, r.month): r.trimmed_mean_approx for r in S.typical_invoices(stored).collect()}
    assert set(got) == set(exact) and all(got[k] == pytest.approx(trimmed(v), rel=0.01) for k, v in exact.items())
    assert S.typical_invoices(S.invoice_summaries(frame(rows).limit(0))).count() == 0
