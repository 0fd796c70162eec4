"""Streaming jobs read their input as several files, stop after part of them, resume
from their checkpoint, and must end equal to the batch job over the whole table."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from relwright.plans import publications as P
from relwright.plans import store as S
from relwright.plans import tags as TG
from relwright.plans import warehouse as W
from relwright.streaming import jobs as J


def _stage(spark, base, table, order, folder, pieces=4):
    """Write ``table`` as ``pieces`` single-file folders in arrival order."""
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _in_two_goes(staged, inbox, run):
    """Offer the first half of the files, run; offer the rest, run again (a restart)."""
    parts = sorted(os.listdir(staged))
    os.makedirs(inbox)
    result = None
    for step in (parts[: len(parts) // 2], parts[len(parts) // 2:]):
        for p in step:
            src = [f for f in os.listdir(os.path.join(staged, p)) if f.endswith(".parquet")][0]
            os.link(os.path.join(staged, p, src), os.path.join(inbox, f"{p}-in.parquet"))
        result = run()
    return result


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_stream_articles_and_fact(spark, base, tmp_path):
    staged, inbox, state = (str(tmp_path / x) for x in ("staged", "inbox", "state"))
    _stage(spark, base, "article_xml", ["received_at", "file_name", "record_no"], staged)
    fact = _in_two_goes(staged, inbox, lambda: J.stream_monthly_fact(
        spark, inbox, state, files_per_batch=1, file_glob="*-in.parquet"))
    n = P.Normalised(P.raw_records(spark, base))
    assert rows(fact) == rows(W.monthly_fact(n.articles(), n.authorships()))
    arts = J.stream_article_records(spark, inbox, str(tmp_path / "state2"), files_per_batch=3, file_glob="*-in.parquet")
    assert rows(arts) == rows(n.articles())


def test_stream_invoice_totals(spark, base, tmp_path):
    staged, inbox, state = (str(tmp_path / x) for x in ("staged", "inbox", "state"))
    _stage(spark, base, "invoice_lines", ["invoice_line_id"], staged)
    got = _in_two_goes(staged, inbox, lambda: J.stream_invoice_totals(
        spark, inbox, state, files_per_batch=1, file_glob="*-in.parquet"))
    assert rows(got) == rows(S.run_invoice_totals(spark, base))


def test_stream_tags(spark, base, tmp_path):
    staged, inbox, state = (str(tmp_path / x) for x in ("staged", "inbox", "state"))
    _stage(spark, base, "tagged_objects", ["modified_at", "path"], staged)
    got = _in_two_goes(staged, inbox, lambda: J.stream_tagged_objects(
        spark, inbox, state, files_per_batch=1, file_glob="*-in.parquet"))
    objs = spark.read.parquet(os.path.join(base, "tagged_objects.parquet"))
    assert rows(got) == rows(TG.tag_index(objs, order=["modified_at", "path"]))


def test_change_log_with_snapshots(spark, tmp_path):
    import random

    from pyspark.sql import types as T

    from relwright.streaming.state import ChangeLog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType()),
                           T.StructField("deleted", T.BooleanType())])
    log = ChangeLog(str(tmp_path / "log"), schema, ["k"], compact_every=3)
    rng = random.Random(1)
    truth, history = {}, []
    for b in range(10):
        batch = {}
        for _ in range(5):
            k = rng.randint(0, 8)
            batch[k] = (k, rng.randint(0, 100), rng.random() < 0.2)
        history.append(dict(truth))
        for k, v, dead in batch.values():
            if dead:
                truth.pop(k, None)
            else:
                truth[k] = v
        log.append(spark.createDataFrame(list(batch.values()), schema), b)
        assert {r.k: r.v for r in log.current(spark).collect()} == truth
        assert {r.k: r.v for r in log.current(spark, before=b).collect()} == history[b]


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _as_folder(spark, base, table, folder):
    """``table`` as a folder of several files, as Spark writes tables."""
    name = f"{table}.parquet"
    spark.read.parquet(os.path.join(base, name)).repartition(3).write.parquet(os.path.join(folder, name))


def test_stream_articles_of_a_table_in_several_files(spark, small, tmp_path):
    _as_folder(spark, small, "article_xml", str(tmp_path / "in"))
    got = J.stream_article_records(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert rows(got) == rows(P.run_extract_articles(spark, small))


def test_stream_totals_of_a_table_in_several_files(spark, small, tmp_path):
    _as_folder(spark, small, "invoice_lines", str(tmp_path / "in"))
    got = J.stream_invoice_totals(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert rows(got) == rows(S.run_invoice_totals(spark, small))


def test_stream_fact_of_a_table_in_several_files(spark, small, tmp_path):
    _as_folder(spark, small, "article_xml", str(tmp_path / "in"))
    got = J.stream_monthly_fact(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert rows(got) == rows(W.run_monthly_journal_fact(spark, small))


def test_stream_tags_of_a_table_in_several_files(spark, small, tmp_path):
    _as_folder(spark, small, "tagged_objects", str(tmp_path / "in"))
    got = J.stream_tagged_objects(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    objs = spark.read.parquet(os.path.join(small, "tagged_objects.parquet"))
    assert rows(got) == rows(TG.tag_index(objs, order=["modified_at", "path"]))
