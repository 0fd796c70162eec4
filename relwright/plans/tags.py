"""Tag indexing of stored objects: each object is filed once under each hashtag in its
name, under a clean name with the tags removed; the first claimant of an entry wins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.functions.tags import clean_name, reject_reason, tag_candidates
from relwright.operators.relational import keep_first
from relwright.session import fresh_dir
from relwright.sources.tables import read_or_empty, read_table, replace_table, stage, table_exists

ROOT = "root"


def with_tags(objects: DataFrame) -> DataFrame:
    """Adds ``tags`` (array, '#'-prefixed), ``reason`` and ``clean_name``."""
    tags = tag_candidates(F.col("name"))
    out = objects.withColumn("tags", tags)
    reason = reject_reason(F.col("name"), F.col("tags"))
    cleaned = clean_name(F.col("name"), F.col("tags"))
    out = out.withColumn("_pre", reason).withColumn("_clean", cleaned)
    final = F.coalesce(
        F.col("_pre"),
        F.when((F.col("_clean") == "") | F.col("_clean").startswith("."), F.lit("blank_name")),
    )
    return (
        out.withColumn("reason", final)
        .withColumn("clean_name", F.when(F.col("reason").isNull(), F.col("_clean")))
        .drop("_pre", "_clean")
    )


def extract_tags(objects: DataFrame) -> DataFrame:
    """(path, position, tag) for every name with at least one kept tag."""
    t = objects.select("path", "name").filter(F.col("name").contains("#"))
    t = t.withColumn("tags", tag_candidates(F.col("name")))
    first_piece = F.split(F.col("name"), " ", -1)[0]
    t = t.filter(F.instr(F.substring(F.col("name"), F.length(first_piece) + 1, 1 << 30), "#") > 0)
    return t.select("path", F.posexplode("tags").alias("position", "tag")).select(
        "path", (F.col("position") + 1).cast("int").alias("position"), "tag"
    )


def clean_object_names(objects: DataFrame) -> DataFrame:
    return with_tags(objects.select("path", "name")).select("path", "clean_name", "reason")


def _entries(objects: DataFrame, cols: list[str]) -> DataFrame:
    accepted = with_tags(objects.select("path", "name", *cols)).filter(F.col("reason").isNull())
    return accepted.select(
        "path", "clean_name", *cols, F.explode("tags").alias("tag")
    ).withColumn("tag", F.substring(F.col("tag"), 2, 1 << 30))


def index_path(root: str) -> F.Column:
    return F.concat_ws("/", F.lit(root), F.col("tag"), F.col("clean_name"))


def tag_index(objects: DataFrame, root: str = ROOT, order: list[str] | None = None) -> DataFrame:
    """One entry per (tag, clean_name); source_path is the first object by ``order``
    (default: path in byte order)."""
    order = order or ["path"]
    extra = [c for c in order if c != "path"]
    entries = _entries(objects, extra)
    first = keep_first(entries.select("tag", "clean_name", "path", *extra), ["tag", "clean_name"], order)
    return first.select("tag", "clean_name", index_path(root).alias("index_path"), F.col("path").alias("source_path"))


def tag_manifest(objects: DataFrame) -> DataFrame:
    t = with_tags(objects.select("path", "name")).filter(F.col("reason").isNull())
    bare = F.transform("tags", lambda x: F.substring(x, 2, 1 << 30))
    return t.select("path", "clean_name", F.array_join(bare, ", ").alias("tags"))


STORE_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("clean_name", T.StringType()),
    T.StructField("index_path", T.StringType()), T.StructField("content", T.BinaryType()),
])


def store_tagged_objects(objects: DataFrame, store: str, root: str = ROOT) -> tuple[DataFrame, DataFrame]:
    """Store each accepted object once under each of its tags, grouped by tag.

    Entries already in ``store`` are never overwritten: only new (tag, clean_name)
    entries are appended. Returns (stored copies, rejected objects with reason).
    """
    spark = objects.sparkSession
    index = tag_index(objects.select("path", "name"), root)
    copies = index.join(objects.select(F.col("path").alias("source_path"), "content"), "source_path").select(
        "tag", "clean_name", "index_path", "content"
    )
    entries = os.path.join(store, "objects")
    existing = read_or_empty(spark, entries, STORE_SCHEMA)
    new = copies.join(existing.select("tag", "clean_name"), ["tag", "clean_name"], "left_anti")
    if table_exists(spark, entries):
        # Cut the read of the store before appending to it.
        new = stage(new, "tag-store-new")
    # Ranges of tag and name, so that a popular tag is written by many tasks.
    # Grouped by tag through range partitioning and sorting rather than one folder per
    # tag: tag counts are heavy-tailed and unbounded, and Parquet min/max statistics
    # on the sorted tag column still let a reader skip other tags' row groups.
    new.repartitionByRange("tag", "clean_name").sortWithinPartitions("tag", "clean_name").write.mode("append").parquet(entries)
    stored = spark.read.parquet(entries).select("tag", "clean_name", "index_path", "content")
    rejected = clean_object_names(objects).filter(F.col("reason").isNotNull()).select("path", "reason")
    return stored, rejected


# Runners.

def run_extract_tags(spark, base):
    return extract_tags(read_table(spark, base, "tagged_objects"))


def run_clean_object_names(spark, base):
    return clean_object_names(read_table(spark, base, "tagged_objects"))


def run_tag_index(spark, base):
    return tag_index(read_table(spark, base, "tagged_objects"))


def run_tag_manifest(spark, base):
    return tag_manifest(read_table(spark, base, "tagged_objects"))


def run_store_tagged_objects(spark, base):
    store = fresh_dir(spark, "tag_store")
    stored, rejected = store_tagged_objects(read_table(spark, base, "tagged_objects"), store)
    replace_table(rejected, os.path.join(store, "rejected"))
    return stored
