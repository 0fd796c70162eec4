"""Monthly summaries that later loads add to, and reports made from them alone.

A summary holds a mergeable sketch in place of the rows it has seen: of distinct authors
per journal and month, and of invoice totals per month. Quarters, years and windows of
years are merged from the months, so a report reads a few rows for each month, however
many records there were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relwright.functions.dates import YEAR_CODE, normalize_pub_date, utc_date
from relwright.plans import publications as pubs
from relwright.plans.warehouse import CELL, rollup_codes
from relwright.session import fresh_dir
from relwright.sources.tables import newest_version, read_table, replace_table
from relwright.sources.xml import first_text

#: Author sketches are exact up to 2**12 authors; beyond that the standard error is 1.6%.
AUTHOR_ENTRIES = 12
#: Rank error of the invoice sketches: about 0.2%. Up to this many invoices they are exact.
INVOICE_ENTRIES = 2000
#: Ranks at which a sketch is read for a mean.
READ_AT = 1000

AUTHOR_MERGE = {"articles": F.sum, "authors": lambda c: F.theta_union_agg(c, AUTHOR_ENTRIES)}
INVOICE_MERGE = {"invoices": F.sum, "totals": lambda c: F.kll_merge_agg_bigint(c, INVOICE_ENTRIES)}


def _merged(rows: DataFrame, keys: list[str], merge: dict[str, Callable[[str], Column]]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[f(c).alias(c) for c, f in merge.items()])


def add_summaries(fresh: DataFrame, path: str, keys: list[str], merge: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Merge the summaries of a new load into those stored at ``path``: still one row for each of ``keys``.

    Offer each record in one load only: authors would not be counted again, articles and
    invoices would.
    """
    version = newest_version(fresh.sparkSession, path)
    if version:
        fresh = _merged(fresh.sparkSession.read.parquet(version).unionByName(fresh), keys, merge)
    return replace_table(fresh, path)


def author_summaries(kept: DataFrame) -> DataFrame:
    """Per journal and month the number of articles and a sketch of their authors, from the kept records.

    Authors are told apart by last and fore name, as in the authors table. An article
    without authors counts, and adds none.
    """
    year, month, _ = normalize_pub_date(F.col("pub_date"))
    journal = F.coalesce(F.col("issn"), F.lit(pubs.PLACEHOLDER_ISSN))
    rows = kept.select(journal.alias("issn"), year.alias("year"), month.alias("month"), F.posexplode_outer("authors").alias("pos", "a"))

    def part(name: str) -> Column:
        return F.coalesce(first_text(F.col("a")[name]), F.lit(pubs.MISSING_NAME))

    author = F.when(F.col("pos").isNotNull(), F.concat(part("LastName"), F.lit("\0"), part("ForeName")))
    first = F.when(F.coalesce("pos", F.lit(0)) == 0, 1)
    return rows.groupBy(*CELL).agg(F.count(first).alias("articles"), F.theta_sketch_agg(author, AUTHOR_ENTRIES).alias("authors"))


def authors_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct authors per journal, year and month code (months, year and quarters)."""
    spread = summaries.withColumn("month", F.explode(rollup_codes(F.col("month"))))
    return _merged(spread, CELL, AUTHOR_MERGE).select(*CELL, F.theta_sketch_estimate("authors").cast("double").alias("authors_approx"))


def author_reach(summaries: DataFrame, years: int = 5) -> DataFrame:
    """Estimated distinct authors of each journal in the ``years`` up to each year in which it has articles.

    Year 0, the unknown, has no row and is in no window. A journal has one row a year by
    then, so a large one is no more work than others.
    """
    yearly = _merged(summaries.filter(F.col("year") > 0), ["issn", "year"], AUTHOR_MERGE)
    window = Window.partitionBy("issn").orderBy("year").rangeBetween(1 - years, 0)
    reached = F.theta_union_agg("authors", AUTHOR_ENTRIES).over(window)
    return yearly.select("issn", "year", reached.alias("reached")).select("issn", "year", F.theta_sketch_estimate("reached").cast("double").alias("authors_approx"))


def invoice_summaries(invoices: DataFrame) -> DataFrame:
    """Per month (UTC) the number of invoices and a sketch of their totals in cents; rows without a date or total are left out."""
    day = utc_date(F.col("invoice_date"))
    dated = invoices.select(F.year(day).alias("year"), F.month(day).alias("month"), (F.col("total") * 100).cast("long").alias("cents"))
    known = dated.filter(F.col("year").isNotNull() & F.col("cents").isNotNull())
    return known.groupBy("year", "month").agg(F.count(F.lit(1)).alias("invoices"), F.kll_sketch_agg_bigint("cents", INVOICE_ENTRIES).alias("totals"))


def typical_invoices(summaries: DataFrame, trim: float = 0.1) -> DataFrame:
    """Estimated trimmed mean of invoice totals per year and month code (months, year and quarters).

    The mean is taken over the values at READ_AT evenly spaced ranks, as far as these lie
    between the trimmed ends.
    """
    spread = summaries.withColumn("month", F.explode(rollup_codes(F.col("month"))))
    whole = _merged(spread, ["year", "month"], INVOICE_MERGE)
    ranks = [(i + 0.5) / READ_AT for i in range(READ_AT)]
    read = F.arrays_zip(F.lit(ranks).alias("rank"), F.kll_sketch_get_quantile_bigint("totals", F.lit(ranks)).alias("cents"))
    cut = F.floor(F.col("invoices") * F.lit(trim)) / F.col("invoices")
    inside = F.filter(read, lambda x: (x["rank"] > cut) & (x["rank"] < 1 - cut))
    total = F.aggregate("inside", F.lit(0).cast("long"), lambda s, x: s + x["cents"])
    return whole.withColumn("inside", inside).select("year", "month", "invoices", (total / F.size("inside") / 100).alias("trimmed_mean_approx"))


# Runners over a folder of tables, each with summaries that start empty.

def _stored_authors(spark: SparkSession, base: str) -> DataFrame:
    kept = pubs.kept_columns(pubs.raw_records(spark, base), "issn", "pub_date", "authors")
    return add_summaries(author_summaries(kept), fresh_dir(spark, "author_summaries"), CELL, AUTHOR_MERGE)


def run_author_reach(spark: SparkSession, base: str) -> DataFrame:
    return author_reach(_stored_authors(spark, base))


def run_approx_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors per journal and year."""
    yearly = authors_by_period(_stored_authors(spark, base)).filter(F.col("month") == YEAR_CODE)
    return yearly.select("issn", "year", F.col("authors_approx").alias("distinct_authors_approx"))


def run_typical_invoice_by_period(spark: SparkSession, base: str) -> DataFrame:
    fresh = invoice_summaries(read_table(spark, base, "invoices"))
    return typical_invoices(add_summaries(fresh, fresh_dir(spark, "invoice_summaries"), ["year", "month"], INVOICE_MERGE))
