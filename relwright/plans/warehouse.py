"""Star-schema warehouse over the normalised publication tables.

The fact holds one row per (issn, year, month code) with at least one article. Codes:
0 unknown month, 1-12 months, 13 the year, 14-17 the quarters. Month rows count
distinct articles and distinct non-null authors; year rows sum the month rows
including month 0; quarter rows sum months 1-12 of their quarter only. The time
dimension key is ``year * 100 + code``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relwright.functions.dates import YEAR_CODE, grain_of, quarter_of, time_id
from relwright.operators.relational import dense_ids
from relwright.plans import publications as pubs
from relwright.session import job_dir
from relwright.sources.tables import replace_table, stage

CELL = ["issn", "year", "month"]


def rollup_codes(month) -> F.Column:
    """The codes a month row contributes to: itself, the year, and its quarter if known."""
    quarter_code = F.when(month.between(1, 12), quarter_of(month) + 13)
    return F.filter(F.array(month, F.lit(YEAR_CODE), quarter_code), lambda c: c.isNotNull())


def _known_authors(authorships: DataFrame, author_cols) -> DataFrame:
    cols = list(author_cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return authorships.filter(present).select("pmid", *cols)


def monthly_fact(articles: DataFrame, authorships: DataFrame, author_cols=("aid",)) -> DataFrame:
    """Articles and distinct non-null authors per (issn, year, month).

    Articles are counted without a join (pmid is unique); authors come from the
    authorships joined to their article's cell, counted distinct per cell. The two
    counts are joined on the small per-cell tables. ``author_cols`` name the author:
    ``aid``, or (last_name, fore_name), which ``aid`` numbers one to one.
    """
    cols = list(author_cols)
    arts = articles.select("pmid", F.col("journal").alias("issn"), "year", "month")
    n_articles = arts.groupBy(*CELL).agg(F.count(F.lit(1)).alias("num_articles"))
    n_authors = (
        _known_authors(authorships, cols)
        .join(arts, "pmid")
        .groupBy(*CELL)
        .agg(F.count_distinct(*cols).alias("num_authors"))
    )
    return (
        n_articles.join(n_authors, CELL, "left")
        .select(*CELL, "num_articles", F.coalesce("num_authors", F.lit(0)).alias("num_authors"))
    )


def yearly_rollup(fact: DataFrame) -> DataFrame:
    return fact.groupBy("issn", "year").agg(
        F.sum("num_articles").alias("num_articles"), F.sum("num_authors").alias("num_authors")
    )


def quarterly_rollup(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("month").between(1, 12))
        .withColumn("quarter", quarter_of(F.col("month")))
        .groupBy("issn", "year", "quarter")
        .agg(F.sum("num_articles").alias("num_articles"), F.sum("num_authors").alias("num_authors"))
    )


def all_grains(fact: DataFrame) -> DataFrame:
    """Month, year and quarter rows in one pass: each month row feeds its codes."""
    return (
        fact.select("issn", "year", F.explode(rollup_codes(F.col("month"))).alias("month"),
                    "num_articles", "num_authors")
        .groupBy(*CELL)
        .agg(F.sum("num_articles").alias("num_articles"), F.sum("num_authors").alias("num_authors"))
    )


def time_dimension(articles: DataFrame) -> DataFrame:
    """Observed (year, month) pairs plus the year and quarter members that have data."""
    return (
        articles.select("year", "month")
        .distinct()
        .select("year", F.explode(rollup_codes(F.col("month"))).alias("month"))
        .distinct()
        .select(
            time_id(F.col("year"), F.col("month")).alias("tid"),
            "year",
            "month",
            grain_of(F.col("month")).alias("grain"),
        )
    )


def time_hierarchy(time_dim: DataFrame) -> DataFrame:
    """(tid, parent_tid, parent_grain): each month member with its year and quarter.

    Month 0, the articles of a year whose month is unknown, belongs to the year alone.

    The parents follow from the ids (year * 100 + code), so this is a projection and an
    explode, not a range join of the dimension with itself; only parents present in
    the dimension are kept (a semi-join on the small dimension).
    """
    months = time_dim.filter(F.col("month").between(0, 12))
    year_parent = time_id(F.col("year"), F.lit(YEAR_CODE))
    quarter_parent = time_id(F.col("year"), quarter_of(F.col("month")) + 13)
    parents = months.select(
        "tid",
        F.explode(F.array_compact(F.array(
            F.struct(year_parent.alias("parent_tid"), F.lit("year").alias("parent_grain")),
            F.when(F.col("month") > 0, F.struct(quarter_parent.alias("parent_tid"), F.lit("quarter").alias("parent_grain"))),
        ))).alias("p"),
    ).select("tid", "p.*")
    present = time_dim.select(F.col("tid").alias("parent_tid"))
    return parents.join(present, "parent_tid", "left_semi").select("tid", "parent_tid", "parent_grain")


def journal_fact(fact: DataFrame) -> DataFrame:
    """The warehouse fact at all grains with a surrogate key ``jfid``.

    Rows are numbered 1..n in (issn, year, month) order, so a task that runs again gives
    its rows the same keys.
    """
    grains = all_grains(fact).withColumn("tid", time_id(F.col("year"), F.col("month")))
    keyed = dense_ids(grains, CELL, "jfid")
    return keyed.select("jfid", "issn", "tid", "year", "month", "num_articles", "num_authors")


def build_warehouse(articles: DataFrame, authorships: DataFrame, out_dir: str, author_cols=("aid",)) -> DataFrame:
    """Write time_dimension and the fact (partitioned by year), replacing earlier contents."""
    replace_table(time_dimension(articles), os.path.join(out_dir, "time_dimension"))
    fact = journal_fact(monthly_fact(articles, authorships, author_cols))
    # The fact has one row per journal and month code, so clustering it by year first
    # writes one file per year folder instead of one per task and year.
    by_year = fact.repartition("year")
    return replace_table(by_year, os.path.join(out_dir, "journal_fact"), partition_by=["year"]).select(
        "jfid", "issn", "tid", "year", "month", "num_articles", "num_authors"
    )


def distinct_authors_rollup(articles: DataFrame, authorships: DataFrame, author_cols=("aid",)) -> DataFrame:
    """Truly distinct authors per (issn, year, code), from the detail rows."""
    cols = list(author_cols)
    arts = articles.select("pmid", F.col("journal").alias("issn"), "year", "month")
    cells = arts.select(*CELL).distinct().select(
        "issn", "year", F.explode(rollup_codes(F.col("month"))).alias("month")
    ).distinct()
    detail = (
        _known_authors(authorships, cols)
        .join(arts, "pmid")
        .select(*CELL, *cols)
        .distinct()
    )
    counts = (
        detail.select("issn", "year", F.explode(rollup_codes(F.col("month"))).alias("month"), *cols)
        .groupBy(*CELL)
        .agg(F.count_distinct(*cols).alias("distinct_authors"))
    )
    return cells.join(counts, CELL, "left").select(
        *CELL, F.coalesce("distinct_authors", F.lit(0)).alias("distinct_authors")
    )


def articles_in_years(yearly: DataFrame, years=(1976, 1978)) -> DataFrame:
    return (
        yearly.filter(F.col("year").isin(list(years)))
        .groupBy("issn")
        .agg(F.sum("num_articles").alias("num_articles"))
        .filter(F.col("num_articles") > 0)
    )


def top_journals(yearly: DataFrame, start: int = 1975, end: int = 1978, k: int = 5) -> DataFrame:
    """Top k journals by articles in [start, end], ties by issn; rank 1..k."""
    order = [F.col("num_articles").desc(), F.col("issn").asc()]
    top = (
        yearly.filter(F.col("year").between(start, end))
        .groupBy("issn")
        .agg(F.sum("num_articles").alias("num_articles"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        "issn", "num_articles", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def quarterly_report(fact: DataFrame) -> DataFrame:
    """Articles per journal, year and quarter label from the month rows, sorted."""
    label = F.concat(F.lit("Q"), quarter_of(F.col("month")).cast("string"))
    return (
        fact.filter(F.col("month").between(1, 12))
        .groupBy("issn", "year", label.alias("quarter"))
        .agg(F.sum("num_articles").alias("num_articles"))
        .orderBy("issn", "year", "quarter")
    )


def monthly_fact_strict_months(kept: DataFrame, authorships: DataFrame, author_cols=("aid",)) -> DataFrame:
    """Monthly fact with strict months: articles whose month text is present but not an
    exact month abbreviation (a number, a season, another case) are dropped instead of
    being counted under month 0."""
    flagged = pubs.articles_with_month_flag(kept)
    arts = flagged.filter(~F.col("month_unrecognised")).drop("month_unrecognised")
    return monthly_fact(arts, authorships, author_cols)


# Runners over a folder of tables.

def _norm(spark: SparkSession, base: str) -> pubs.Normalised:
    return pubs.Normalised(pubs.raw_records(spark, base))


NAME_COLS = ("last_name", "fore_name")


def _names(n: pubs.Normalised) -> DataFrame:
    """(pmid, last_name, fore_name) per author of a kept record: the authorships with
    the author's name in place of its dense id, which the counts do not need."""
    return n.occurrences.select("pmid", *NAME_COLS)


def _fact(spark: SparkSession, base: str) -> DataFrame:
    n = _norm(spark, base)
    return monthly_fact(n.articles(), _names(n), NAME_COLS)


def run_monthly_journal_fact(spark: SparkSession, base: str) -> DataFrame:
    return _fact(spark, base)


def run_yearly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return yearly_rollup(_fact(spark, base))


def run_quarterly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return quarterly_rollup(_fact(spark, base))


def run_time_dimension(spark: SparkSession, base: str) -> DataFrame:
    return time_dimension(pubs.normalize_dates(pubs.kept_columns(pubs.raw_records(spark, base), "pub_date")))


def run_build_warehouse(spark: SparkSession, base: str) -> DataFrame:
    n = _norm(spark, base)
    return build_warehouse(n.articles(), _names(n), job_dir(spark, "warehouse"), NAME_COLS)


def run_distinct_authors_rollup(spark: SparkSession, base: str) -> DataFrame:
    n = _norm(spark, base)
    return distinct_authors_rollup(n.articles(), _names(n), NAME_COLS)


def run_articles_in_years(spark: SparkSession, base: str) -> DataFrame:
    return articles_in_years(yearly_rollup(_fact(spark, base)))


def run_top_journals(spark: SparkSession, base: str) -> DataFrame:
    return top_journals(yearly_rollup(_fact(spark, base)))


def run_quarterly_report(spark: SparkSession, base: str) -> DataFrame:
    return quarterly_report(_fact(spark, base))


def run_monthly_fact_strict_months(spark: SparkSession, base: str) -> DataFrame:
    n = _norm(spark, base)
    return monthly_fact_strict_months(n.kept, _names(n), NAME_COLS)


def run_top_journals_from_xml(spark: SparkSession, base: str) -> DataFrame:
    """Raw records to report: load the normalised tables, build the warehouse from the
    stored tables, and rank journals on the stored year rows."""
    pub_dir = job_dir(spark, "publications_for_report")
    pubs.load_publications(pubs.raw_records(spark, base), pub_dir)
    articles = pubs.read_normalised(spark, pub_dir, "articles")
    authorships = pubs.read_normalised(spark, pub_dir, "authorships")
    fact = build_warehouse(articles, authorships, job_dir(spark, "warehouse_for_report"))
    year_rows = fact.filter(F.col("month") == YEAR_CODE).select("issn", "year", "num_articles")
    return top_journals(year_rows)


def run_time_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return time_hierarchy(stage(run_time_dimension(spark, base), "time-dimension"))
