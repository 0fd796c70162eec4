"""What later copies of an article correct: the tables keep the first record seen, which hides every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.plans import publications as pubs
from relwright.sources.xml import first_text

FIELDS = ("journal", "title", "volume", "issue", "year", "month", "day", "authors")


def author_line(authors: Column) -> Column:
    """'last, fore; last, fore' for the distinct authors of a record in order; null without authors."""
    part = lambda a, name: F.coalesce(first_text(a[name]), F.lit(pubs.MISSING_NAME))
    names = F.array_distinct(F.transform(authors, lambda a: F.struct(part(a, "LastName").alias("last"), part(a, "ForeName").alias("fore"))))
    return F.when(F.size(names) > 0, F.array_join(F.transform(names, lambda n: F.concat(n["last"], F.lit(", "), n["fore"])), "; "))


def article_corrections(raw: DataFrame) -> DataFrame:
    """(pmid, field, kept_value, latest_value) where an article's last usable record differs from the one kept.

    Both records come out of one aggregate, which keeps two rows a task for each article.
    A change that the last record takes back does not show.
    """
    records = pubs.usable(pubs.table_records(raw))
    fields = pubs.extract_articles(records, author_line(F.col("authors")).alias("authors"), F.struct(*pubs.ARRIVAL_ORDER).alias("arrival"))
    values = F.struct(*[F.col(f).cast("string").alias(f) for f in FIELDS])
    ends = fields.groupBy("pmid").agg(F.min_by(values, "arrival").alias("kept"), F.max_by(values, "arrival").alias("latest"))
    sides = [F.struct(F.lit(f).alias("field"), F.col("kept")[f].alias("kept_value"), F.col("latest")[f].alias("latest_value")) for f in FIELDS]
    changed = ends.filter(~F.col("kept").eqNullSafe(F.col("latest"))).select("pmid", F.inline(F.array(*sides)))
    return changed.filter(~F.col("kept_value").eqNullSafe(F.col("latest_value")))


def run_article_corrections(spark: SparkSession, base: str) -> DataFrame:
    return article_corrections(pubs.raw_records(spark, base))
