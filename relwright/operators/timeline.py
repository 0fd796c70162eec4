"""Joins along time: the latest period that covers a moment, and the latest earlier row.

Both turn an order in time into equal keys, so Spark joins by hash or sort, no task needs
all rows of a key, and no row meets more than a few others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _blocks(start: Column, end: Column, top: int) -> Column:
    """The aligned blocks of 2**level units, level 0 to ``top``, that make up [start, end) exactly.

    At most two at each level, besides those at the top.
    """

    def at(level: int) -> Column:
        first, last = F.shiftright(start + (1 << level) - 1, level), F.shiftright(end, level)
        if level == top:
            chosen = F.when(first < last, F.sequence(first, last - 1))
        else:
            odd = lambda x: F.pmod(x, F.lit(2)) == 1
            chosen = F.when(first < last, F.array_compact(F.array(F.when(odd(first), first), F.when(odd(last), last - 1))))
        found = F.coalesce(chosen, F.array().cast("array<bigint>"))
        return F.transform(found, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))

    return F.flatten(F.array(*[at(level) for level in range(top + 1)]))


def latest_period(points: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str, order: list[str],
                  value: str, top: int = 12) -> DataFrame:
    """``points`` with ``value`` of the period of their ``key`` that covers ``at`` and began last, null if none does.

    Times are whole numbers; a period holds ``start`` and not ``end``. Of periods that began
    together the one with the greatest ``order`` counts. Null keys and times match nothing.

    A period is cut into aligned blocks of 1, 2, 4, ... 2**top units, and a block keeps only
    its latest period. A point looks up the one block of each size that it lies in, so it
    meets ``top + 1`` rows at most, however many periods overlap there. Choose ``top`` so
    that 2**top units are about the length of long periods.
    """
    ranked = periods.select(
        F.col(key).alias("_key"), F.struct(F.col(start).cast("long").alias("start"), *order, F.col(value).alias("_value")).alias("_period"),
        F.explode(_blocks(F.col(start).cast("long"), F.col(end).cast("long"), top)).alias("_b"),
    )
    latest = ranked.filter(F.col("_key").isNotNull()).groupBy("_key", "_b.level", "_b.block").agg(F.max("_period").alias("_period"))
    kept = [c for c in points.columns if c != value]
    moment = F.col(at).cast("long")
    sizes = F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright(moment, n).alias("block")) for n in range(top + 1)])
    # Points of one key and time have one answer, so each is looked up once.
    looked = points.select(F.col(key).alias("_key"), moment.alias("_at"), sizes.alias("_s")).dropna(subset=["_key", "_at"]).dropDuplicates(["_key", "_at"])
    found = (
        looked.select("_key", "_at", F.explode("_s").alias("_b")).select("_key", "_at", "_b.*")
        .join(latest, ["_key", "level", "block"]).groupBy("_key", "_at").agg(F.max("_period").alias("_period"))
    )
    joined = points.join(found, (F.col(key) == F.col("_key")) & (moment == F.col("_at")), "left")
    return joined.select(*[points[c] for c in kept], F.col("_period._value").alias(value))


def latest_earlier(rows: DataFrame, key: str, at: str, order: str, value: str, name: str, width: int) -> DataFrame:
    """``rows`` with ``name``: ``value`` of the latest row of the same ``key`` strictly before ``at``.

    Times are whole numbers. Of several rows at that time the one with the greatest ``order``
    counts. A null key or time gives null, and such rows are nobody's earlier row.

    Time is cut into bins of ``width`` units and a task takes one bin of one key, so a hot
    key is spread over its bins. What lies before a bin is one row for each earlier bin.
    """
    moment = F.col(at).cast("long")
    dated = rows.withColumn("_bin", F.when(F.col(key).isNotNull(), F.floor(moment / width))).withColumn("_at", moment)
    last = F.struct("_at", F.col(order).alias("order"), F.col(value).alias("value"))
    known = dated.filter(F.col("_bin").isNotNull())
    inside = Window.partitionBy(key, "_bin").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy(key, "_bin").agg(F.max(last).alias("_last")).select(key, "_bin", F.max("_last").over(earlier).alias("_carried"))
    found = known.withColumn("_inside", F.max(last).over(inside)).join(carried, [key, "_bin"])
    answered = found.select(*rows.columns, F.coalesce(F.col("_inside"), F.col("_carried"))["value"].alias(name))
    rest = dated.filter(F.col("_bin").isNull()).select(*rows.columns, F.lit(None).cast(rows.schema[value].dataType).alias(name))
    return answered.unionByName(rest)
