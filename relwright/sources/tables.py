"""Parquet tables: read by name from a folder, define, replace by version and append.

A table that jobs replace is a folder of versions, ``<path>/v<time>``: each replacement
writes a new version and readers take the newest finished one, so replacing a table
never deletes the earlier contents.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (the layout of an exported table set)."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def list_folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, finished) for the folders directly under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((status.getPath().getName(), done))
    return out


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished version of the table at ``path``."""
    names = sorted(n for n, done in list_folders(spark, path) if done and n.startswith("v") and n[1:].isdigit())
    return os.path.join(path, names[-1]) if names else None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path``; return a reader of it.

    Earlier versions stay on disk; readers of ``path`` see the newest finished one.
    """
    target = os.path.join(path, f"v{time.time_ns():020d}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a table written with ``replace_table``."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished version of the table at {path}")
    return spark.read.parquet(version)


def append(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` (creating it) and return a reader of all rows."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``, or an empty frame of ``schema`` when none exists yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def define(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform ``df`` to a declared schema: column order, names and types, by name."""
    return df.to(schema)


def add_column_if_missing(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Add a typed, null column ``name`` once; a frame that has it is returned unchanged."""
    from pyspark.sql import functions as F

    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def define_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 replace: bool = False) -> DataFrame:
    """Declare a typed Parquet table ``name`` stored at ``location`` if it is absent.

    With ``replace`` the table definition is dropped and declared again; the table is
    external, so its files stay where they are.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path``, dealt into ``buckets`` by ``key`` and sorted in each.

    Tables with equal buckets join on the key without a shuffle, as often as they are used.
    The version gets a name of its own in the session's catalogue, which knows the buckets.
    """
    version = f"v{time.time_ns():020d}"
    name = f"{os.path.basename(path)}_{version}"
    # Each task writes one bucket, so a bucket is one file.
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", os.path.join(path, version)).saveAsTable(name)
    return df.sparkSession.table(name)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, so reruns of later tasks start from the
    stored rows, but later reads prune columns and push filters into the files. Every
    call writes a new folder.
    """
    from relwright.session import checkpoint_dir

    spark = df.sparkSession
    target = os.path.join(checkpoint_dir(spark), f"{label}-{time.time_ns():020d}")
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
