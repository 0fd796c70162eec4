"""Exact and approximate trimmed means, and exact rounding of integer ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relwright.session import checkpoint_dir


def _div_mod(num: Column, den: Column) -> tuple[Column, Column]:
    rem = F.pmod(num, den)
    return ((num - rem) / den).cast("decimal(38,0)"), rem


def round_ratio_half_even(num: Column, den: Column) -> Column:
    """num / den to a whole number, exact halves to even (integral decimals, den > 0)."""
    q, r = _div_mod(num, den)
    up = (r * 2 > den) | ((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def round_ratio_half_up(num: Column, den: Column) -> Column:
    """num / den to a whole number, halves away from zero (num >= 0, den > 0)."""
    q, r = _div_mod(num, den)
    return F.when(r * 2 >= den, q + 1).otherwise(q)


def cumulative_counts(values: DataFrame, value: str, weight: str, ranges: int | None = None) -> DataFrame:
    """Add ``before``: the total ``weight`` of all rows with a smaller ``value`` (unique).

    Values are range-partitioned, so no task holds more than one range; the per-range
    totals (one row per range) give each range its offset and are broadcast.
    """
    spark = values.sparkSession
    checkpoint_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        values.repartitionByRange(n, value)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum(weight).alias("_t"))
        .select("_range", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn("before", F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


def _trim_bounds(n: int, trim: float) -> tuple[int, int, int]:
    k = int(n * trim)  # floor for non-negative values
    return k, k + 1, n - k


def trimmed_mean_cents(values: DataFrame, cents: str, trim: float = 0.1) -> DataFrame:
    """Exact trimmed mean of integer cent values, rounded to cents, halves to even.

    floor(n * trim) values go from each end, ties counted one by one. Values are
    counted per distinct value; each distinct value contributes the part of its rank
    span inside ranks k+1 .. n-k. One row ``trimmed_mean`` decimal(20,2), null when
    nothing remains.
    """
    spark = values.sparkSession
    counts = values.filter(F.col(cents).isNotNull()).groupBy(cents).agg(F.count(F.lit(1)).alias("_c"))
    n = counts.agg(F.sum("_c")).first()[0] or 0
    k, lo, hi = _trim_bounds(n, trim)
    if hi < lo:
        return spark.createDataFrame([(None,)], "trimmed_mean decimal(20,2)")
    ranked = cumulative_counts(counts, cents, "_c")
    start = F.col("before") + 1
    end = F.col("before") + F.col("_c")
    inside = F.greatest(F.lit(0), F.least(end, F.lit(hi)) - F.greatest(start, F.lit(lo)) + 1)
    total = ranked.agg(F.sum(F.col(cents).cast("decimal(38,0)") * inside).alias("_s"))
    m = F.lit(hi - lo + 1).cast("decimal(38,0)")
    return total.select(
        (round_ratio_half_even(F.col("_s"), m) / 100).cast("decimal(20,2)").alias("trimmed_mean")
    )


def approx_trimmed_mean(values: DataFrame, value: str, trim: float = 0.1, accuracy: int = 100000) -> DataFrame:
    """Trimmed mean with approximate cut points from a quantile sketch.

    ``percentile_approx`` gives the values at ranks about k+1 and n-k (rank error near
    n / accuracy). One more pass averages the values between the two cut values; copies
    of a cut value are counted only for the ranks that lie inside k+1 .. n-k.
    """
    spark = values.sparkSession
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = v.count()
    k, lo_rank, hi_rank = _trim_bounds(n, trim)
    if hi_rank < lo_rank:
        return spark.createDataFrame([(None,)], "trimmed_mean_approx double")
    cuts = v.agg(F.percentile_approx("v", [lo_rank / n, hi_rank / n], accuracy)).first()[0]
    lo, hi = float(cuts[0]), float(cuts[1])
    x = F.col("v")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    parts = v.agg(
        F.sum(F.when((x > lo) & (x < hi), x)).alias("mid_sum"),
        count_if((x > lo) & (x < hi)).alias("mid_n"),
        count_if(x < lo).alias("below"),
        count_if(x == lo).alias("eq_lo"),
        count_if(x == hi).alias("eq_hi"),
        count_if(x > hi).alias("above"),
    )

    def overlap(first, last):
        return F.greatest(F.lit(0), F.least(last, F.lit(hi_rank)) - F.greatest(first, F.lit(lo_rank)) + 1)

    lo_take = overlap(F.col("below") + 1, F.col("below") + F.col("eq_lo"))
    hi_take = F.when(
        F.lit(hi > lo),
        overlap(F.lit(n) - F.col("above") - F.col("eq_hi") + 1, F.lit(n) - F.col("above")),
    ).otherwise(0)
    total = F.coalesce(F.col("mid_sum"), F.lit(0.0)) + F.lit(lo) * lo_take + F.lit(hi) * hi_take
    count = F.col("mid_n") + lo_take + hi_take
    return parts.select((total / count).alias("trimmed_mean_approx"))
