"""Objects stored as files: a folder listing with contents, one row per file."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_objects(spark: SparkSession, folder: str, nested: bool = False) -> DataFrame:
    """(path, name, content, modified_at) for the files directly in ``folder``, or with ``nested`` in all folders below.

    Names come from the path, which keeps blanks and '#' as written. Spark's reader lists
    empty files but gives no rows for them; they are added, with a null ``modified_at``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(nested).lower())
    files = reader.load(folder).select("path", "content", F.col("modificationTime").alias("modified_at"))
    listed = [(re.sub("^file:/+", "file:/", unquote(p)),) for p in files.inputFiles()]
    empty = spark.createDataFrame(listed, "path string").join(files.select("path"), "path", "left_anti")
    found = files.unionByName(empty.select("path", F.lit(b"").alias("content"), F.lit(None).cast("timestamp").alias("modified_at")))
    return found.select("path", F.element_at(F.split(F.col("path"), "/"), -1).alias("name"), "content", "modified_at")
