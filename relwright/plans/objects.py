"""A store of tagged files that keeps equal contents once: tags point to names, names to contents.

``index`` holds (tag, clean_name, source_path, digest, size), ``contents`` (digest, size, content),
and ``rejected`` the names that cannot be filed, with the reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relwright.plans.tags import clean_object_names, tag_index
from relwright.sources.tables import append, read_or_empty, replace_table, stage

INDEX = "tag string, clean_name string, source_path string, digest string, size bigint"
CONTENTS = "digest string, size bigint, content binary"


def store_objects_once(objects: DataFrame, store: str) -> DataFrame:
    """Add ``objects`` (path, name, content) to ``store`` and return what it then holds for each content.

    The result has (digest, size, objects, entries): the SHA-256 of a content, its bytes, and
    how many objects and index entries share it. An entry that exists keeps its content, so
    storing the same files again changes nothing.

    Contents are written before the entries that point to them: after a stop in between, the
    next run finds them there. Only contents that are new to the store are shuffled.
    """
    spark = objects.sparkSession
    contents, index = os.path.join(store, "contents"), os.path.join(store, "index")
    schema = lambda text: spark.createDataFrame([], text).schema
    sums = stage(objects.select("path", "name", F.sha2("content", 256).alias("digest"), F.octet_length("content").cast("bigint").alias("size")), "object-digests")
    entries = tag_index(sums.select("path", "name")).drop("index_path")
    entries = entries.join(read_or_empty(spark, index, schema(INDEX)), ["tag", "clean_name"], "left_anti")
    entries = stage(entries.join(sums.select(F.col("path").alias("source_path"), "digest", "size"), "source_path"), "object-entries")

    held = read_or_empty(spark, contents, schema(CONTENTS)).select("digest")
    carriers = entries.groupBy("digest", "size").agg(F.min("source_path").alias("path")).join(held, "digest", "left_anti")
    fresh = stage(carriers.join(objects.select("path", "content"), "path").select("digest", "size", "content"), "object-contents")
    append(fresh, contents)
    stored = append(entries.select("tag", "clean_name", "source_path", "digest", "size"), index)
    replace_table(clean_object_names(sums).filter(F.col("reason").isNotNull()).select("path", "reason"), os.path.join(store, "rejected"))
    # Entries of one object come together first, so a content that many objects share is counted in parts.
    per_object = stored.groupBy("digest", "size", "source_path").agg(F.count("*").alias("entries"))
    return per_object.groupBy("digest", "size").agg(F.count("*").alias("objects"), F.sum("entries").alias("entries"))
