"""Keep-first dedupe, dense ids in a total order, and placeholder dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relwright.session import checkpoint_dir

def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the whole first row, by ``order`` ascending, for each value of ``keys``.

    An aggregate (``min_by`` over a struct) rather than a window, so each task
    pre-aggregates before the shuffle and a hot key costs one row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*_cols(order))).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` into as many parts as its size asks for.

    Grouping by nearly unique keys right after a scan holds every row of a file split in
    memory, and splits grow with the table; after this a task groups one part only. Spark
    writes up to 200 parts without holding rows in memory, so more are made only when a
    part would pass two million rows.
    """
    return df.repartition(max(1, min(rows // 100_000, 200), rows // 2_000_000), *keys)


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table whose size is only known at run time.

    No broadcast hint: adaptive execution measures the lookup side once its stage has
    run and switches to a broadcast join only when it is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the shuffle join
    stays, with skewed partitions split.
    """
    return big.join(small, on, how)


def positions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``groups`` in ``order`` (a total order
    within the group); with no groups, dense ids 1..n over the whole frame.

    Rows are range-partitioned on (groups, order) and sorted within each range, so a
    hot group is spread over many ranges and tasks. A row's position is the number of
    its group's rows in earlier ranges plus its place in its own range. The frame is
    checkpointed after the range split so the numbering is stable when tasks rerun.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    ranged = (
        df.repartitionByRange(n, *_cols(keys))
        .sortWithinPartitions(*_cols(keys))
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    stats = (
        ranged.groupBy("_range", *groups)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_start"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    on = ["_range", *groups]
    if groups:
        joined = join_lookup(ranged, stats, on)
    else:
        joined = ranged.join(F.broadcast(stats), on)
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_mono") - F.col("_start") + 1).cast("bigint")
    ).drop("_range", "_mono", "_start", "_offset")


def dense_ids(df: DataFrame, order: Sequence[str], name: str, ranges: int | None = None) -> DataFrame:
    """Dense ids 1..n in ``order``, which must be unique; see ``positions``."""
    return positions(df, [], order, name, ranges)


def with_placeholder(dim: DataFrame, key: str, placeholder: dict) -> DataFrame:
    """The dimension rows plus one placeholder member; a row already holding the
    placeholder key is replaced by the placeholder as given."""
    spark = dim.sparkSession
    member = spark.range(1).select(
        *[F.lit(placeholder[f.name]).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.filter(F.col(key) != F.lit(placeholder[key])).unionByName(member)
