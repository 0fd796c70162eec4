"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked. A rank divided by the
size of its source is a place between 0 and 1; in the order of these places the sources
interleave in proportion, so cutting that order into equal runs gives shards whose
source counts differ from the exact mixture by about one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relwright.sources.tables import read_table, stage

#: Ranges into which ranks are split, so that no task ranks a whole source or the whole table.
RANGES = 1024


def _offsets(counts: DataFrame, group: list[str], cell: str) -> DataFrame:
    """For each group and cell, the rows in the group's earlier cells; at most RANGES rows a group."""
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))


def interleave(rows: DataFrame, shards: int, source: str, key: str, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most. The result depends on the rows and the seed,
    not on partitions. Null sources form a source of their own, null keys and repeated
    rows are ranked like any others, and an empty table stays empty. Input columns named
    ``shard`` or ``slot`` are replaced. All columns of ``rows`` are shuffled twice: pass
    the keys alone where texts can be joined later.
    """
    mixed = F.xxhash64(F.lit(seed), F.col(key))
    tie = F.xxhash64(*[F.col(c) for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))])
    cell = F.shiftrightunsigned("mixed", 54).cast("int")
    placed = rows.select(
        F.struct("*").alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"),
        F.col(source).isNull().alias("unnamed"), mixed.alias("mixed"), tie.alias("tie"),
    ).withColumn("cell", cell)
    by_source = ["name", "unnamed"]
    # The cell comes from the hash, so a hot source is ranked in RANGES even parts.
    counts = placed.groupBy(*by_source, "cell").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*by_source)
    counts = _offsets(counts, by_source, "cell").withColumn("size", F.sum("rows").over(whole)).drop("rows")
    within = Window.partitionBy(*by_source, "cell").orderBy("mixed", "tie")
    ranked = placed.withColumn("rank", F.row_number().over(within)).join(counts, [*by_source, "cell"])
    # A source starts at a place of its own, or all sources of one row would share one place.
    start = F.pmod(F.xxhash64(F.lit(seed), *by_source), F.lit(1 << 30)) / (1 << 30)
    place = (F.col("before") + F.col("rank") - 1 + start) / F.col("size")
    order = ["place", *by_source, "mixed", "tie"]
    spread = stage(
        ranked.withColumn("place", place).withColumn("cell", F.floor(F.col("place") * RANGES).cast("int"))
        .select("row", "cell", *order), "interleaved",
    )
    cells = spread.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"))
    cells = _offsets(cells, [], "cell").withColumn("size", F.sum("rows").over(Window.partitionBy())).drop("rows")
    within = Window.partitionBy("cell").orderBy(*order)
    at = F.col("before") + F.row_number().over(within) - 1
    shard = F.expr(f"at * {shards} div size")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return (
        spread.join(F.broadcast(cells), "cell").withColumn("at", at).withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.expr(f"at - (shard * size + {shards - 1}) div {shards}"))
        .select(*kept, "shard", "slot")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write interleaved rows as one folder per shard, in slot order within each file."""
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Each document's shard and slot, with the size and checksum of its text (null: 8 and null)."""
    docs = read_table(spark, folder, "documents")
    slim = docs.select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return interleave(slim, shards, "source", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
