"""Change-log tables and stream helpers for micro-batch jobs."""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.sources.tables import list_folders

BATCH = "batch"


class ChangeLog:
    """Rows changed by each micro-batch, stored as ``<path>/batch=<id>/a<attempt>``.

    Each attempt at a batch writes a new folder and readers take the newest finished
    attempt of every batch, so a rerun batch supersedes its earlier attempt without
    anything being deleted. ``current`` is the newest row per key; rows whose
    ``deleted`` column is true (when the schema has one) remove the key. Every
    ``compact_every`` batches a snapshot of the current rows is written beside the
    log; reads start from the newest snapshot older than the batch asking and skip
    the batch folders it covers.
    """

    def __init__(self, path: str, schema: T.StructType, key: Sequence[str], compact_every: int = 20):
        self.path = path
        self.snapshots = path + ".snapshots"
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            os.path.join(self.path, f"{BATCH}={batch_id}", f"a{time.time_ns():020d}")
        )
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.compact(df.sparkSession, batch_id)

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])

    def _batches(self, spark: SparkSession) -> dict[int, str]:
        """batch id -> folder of its newest finished attempt."""
        out = {}
        for name, _ in list_folders(spark, self.path):
            if name.startswith(f"{BATCH}=") and name[len(BATCH) + 1:].isdigit():
                folder = os.path.join(self.path, name)
                attempts = sorted(a for a, done in list_folders(spark, folder) if done and a.startswith("a"))
                if attempts:
                    out[int(name[len(BATCH) + 1:])] = os.path.join(folder, attempts[-1])
        return out

    def _snapshots(self, spark: SparkSession) -> dict[int, str]:
        """batch id -> newest finished snapshot written after that batch."""
        out = {}
        for name, done in sorted(list_folders(spark, self.snapshots)):
            parts = name[1:].split("-")
            if done and name.startswith("v") and len(parts) == 2 and parts[0].isdigit():
                out[int(parts[0])] = os.path.join(self.snapshots, name)
        return out

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the rows current after ``batch_id`` as a snapshot (deletions kept)."""
        latest = self._latest(self.rows(spark, before=batch_id + 1))
        latest.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            os.path.join(self.snapshots, f"v{batch_id:012d}-{time.time_ns():020d}")
        )

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        full = self._full_schema()
        snapshots = {b: p for b, p in self._snapshots(spark).items() if before is None or b < before}
        start = max(snapshots) if snapshots else None
        parts = []
        if start is not None:
            parts.append(spark.read.schema(full).parquet(snapshots[start]))
        for b, folder in sorted(self._batches(spark).items()):
            if (start is None or b > start) and (before is None or b < before):
                parts.append(spark.read.schema(self.schema).parquet(folder).withColumn(BATCH, F.lit(b).cast("long")))
        if not parts:
            return spark.createDataFrame([], full)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _latest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in self.schema.fieldNames() if c not in self.key]
        return (
            rows.groupBy(*self.key)
            .agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_row"))
            .select(*self.key, "_row.*")
        )

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        latest = self._latest(self.rows(spark, before))
        if "deleted" in self.schema.fieldNames():
            latest = latest.filter(~F.col("deleted")).drop("deleted")
        return latest


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
