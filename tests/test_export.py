"""Exported documents, loaded again, give the same tables; bucketed tables join without a shuffle."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from relwright.plans import export as X
from relwright.plans import publications as P
from relwright.sources.tables import write_bucketed

BY_PMID = lambda: Window.orderBy("pmid")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    before = P.Normalised(P.raw_records(spark, base))
    rows = P.stage(X.run_export_publication_xml(spark, base), "exported")
    raw = rows.select(F.lit("f").alias("file_name"), F.row_number().over(BY_PMID()).alias("record_no"), F.lit("2024-01-01").cast("timestamp").alias("received_at"), "xml")
    after = P.Normalised(raw)
    assert after.quarantine().count() == 0
    for table in ("journals", "authors", "articles", "authorships"):
        a, b = (sorted(map(repr, getattr(n, table)().collect())) for n in (before, after))
        assert a == b, table


def test_joins_without_shuffle(spark):
    path = os.path.join(X.fresh_dir(spark, "buckets"), "part")
    articles, pairs = (write_bucketed(spark.range(n).selectExpr("id % 50 pmid", "id"), f"{path}{n}", "pmid", 4) for n in (50, 3000))
    joined = articles.hint("merge").join(pairs, "pmid")
    assert joined.count() == 3000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
