"""Interleaved shards: even sizes, gapless slots, the same mixture in every shard."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from relwright.llm import sharding


def _check(rows, shards):
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) <= set(range(shards))
    assert max(sizes.values()) - (min(sizes.values()) if len(sizes) == shards else 0) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_mixture(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("key"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 20)).alias("source"),
        F.lit("x").alias("shard"), F.lit(1).alias("name"),
    )
    got = sharding.interleave(rows, 7, "source", "key").collect()
    assert sorted(r.key for r in got) == list(range(3000))
    assert got[0].name == 1
    _check(got, 7)
    whole = Counter(r.source for r in got)
    for shard in range(7):
        part = Counter(r.source for r in got if r.shard == shard)
        assert all(abs(part[s] - n / 7) <= 2 for s, n in whole.items())


def test_independent_of_partitions(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).cast("string").alias("source"))
    one = sharding.interleave(rows.coalesce(1), 5, "source", "id")
    many = sharding.interleave(rows.repartition(13), 5, "source", "id")
    assert {tuple(r) for r in one.collect()} == {tuple(r) for r in many.collect()}
    other = sharding.interleave(rows, 5, "source", "id", seed=1)
    assert {tuple(r) for r in one.collect()} != {tuple(r) for r in other.collect()}


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (2, "b")], "id long, source string")
    got = sharding.interleave(rows, 24, "source", "id").collect()
    assert len(got) == 5 and len({r.shard for r in got}) == 5 and all(r.slot == 0 for r in got)
    assert sharding.interleave(rows.limit(0), 24, "source", "id").count() == 0


def test_singleton_sources_spread(spark):
    rows = spark.range(2000).select("id", F.col("id").cast("string").alias("source"))
    _check(sharding.interleave(rows, 9, "source", "id").collect(), 9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    got = sharding.run_shard_documents(spark, os.path.join(data_root, folder))
    rows = got.collect()
    _check(rows, 24)
    assert len(rows) == spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).count()


def test_written_shards(spark, tmp_path):
    rows = sharding.interleave(spark.range(100).select("id", F.lit("a").alias("source")), 4, "source", "id")
    sharding.write_shards(rows, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {tuple(r) for r in back.select("id", "shard", "slot").collect()} == {tuple(r) for r in rows.select("id", "shard", "slot").collect()}
