"""Publication tables back to XML documents of the shape that the load reads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.functions.dates import MONTH_ABBREVIATIONS
from relwright.plans import publications as pubs
from relwright.session import fresh_dir
from relwright.sources.tables import write_bucketed
from relwright.sources.xml import scan_record_files

#: The tables that are joined by article, and again by every export.
BY_ARTICLE = ("articles", "authorships")


def _known(column: str, unknown) -> Column:
    return F.when(F.col(column) != F.lit(unknown), F.col(column))


def article_elements(articles: DataFrame, journals: DataFrame, authorships: DataFrame, authors: DataFrame) -> DataFrame:
    """One row per article, with a column for each part of its Article element.

    Nulls, unknown date parts, placeholder names and the placeholder journal give no
    element. Authors stand in the order of their authorships.
    """
    named = authorships.filter(F.col("aid").isNotNull()).join(authors, "aid")
    author = F.struct(
        F.lit("Y").alias("_ValidYN"),
        *[_known(c, pubs.MISSING_NAME).alias(tag) for c, tag in
          (("last_name", "LastName"), ("fore_name", "ForeName"), ("initials", "Initials"), ("suffix", "Suffix"))],
    )
    # Bucketed by pmid, authorships are grouped after one shuffle and articles join without one.
    lists = named.select("pmid", F.struct("asid", author.alias("author")).alias("a")).groupBy("pmid").agg(F.array_sort(F.collect_list("a")).alias("list"))
    titles = journals.select(F.col("issn").alias("journal"), F.col("title").alias("journal_title"), "iso_abbr")
    whole = articles.join(lists, "pmid", "left").join(titles, "journal", "left")
    has_journal = F.col("journal") != pubs.PLACEHOLDER_ISSN
    month = F.try_element_at(F.lit(MONTH_ABBREVIATIONS), F.when(F.col("month") > 0, F.col("month")))
    issue = F.struct(
        F.lit("Print").alias("_CitedMedium"), F.col("volume").alias("Volume"), F.col("issue").alias("Issue"),
        F.struct(_known("year", 0).alias("Year"), month.alias("Month"), _known("day", 0).alias("Day")).alias("PubDate"),
    )
    journal = F.struct(
        F.when(has_journal, F.struct(F.lit("Print").alias("_IssnType"), F.col("journal").alias("_VALUE"))).alias("ISSN"),
        issue.alias("JournalIssue"), F.when(has_journal, F.col("journal_title")).alias("Title"), F.when(has_journal, F.col("iso_abbr")).alias("ISOAbbreviation"),
    )
    listed = F.when(F.col("list").isNotNull(), F.struct(F.lit("Y").alias("_CompleteYN"), F.transform("list", lambda a: a["author"]).alias("Author")))
    return whole.select(F.col("pmid").alias("_PMID"), F.struct(journal.alias("Journal"), F.col("title").alias("ArticleTitle"), listed.alias("AuthorList")).alias("PubDetails"))


def export_publications(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the tables as XML documents under ``path`` and return their Articles, read back: (pmid, authors, xml)."""
    elements = article_elements(*[tables[t] for t in ("articles", "journals", "authorships", "authors")])
    elements.write.format("xml").options(rootTag="Publications", rowTag="Article", attributePrefix="_", valueTag="_VALUE").save(path)
    raw = scan_record_files(elements.sparkSession, path)
    parsed = pubs.parsed_records(raw).select("file_name", "record_no", "pmid", F.coalesce(F.size("authors"), F.lit(0)).alias("authors"))
    return parsed.join(raw.select("file_name", "record_no", "xml"), ["file_name", "record_no"]).select("pmid", "authors", "xml")


def run_export_publication_xml(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "publication_export")
    pubs.load_publications(pubs.raw_records(spark, base), out)
    tables = {t: pubs.read_normalised(spark, out, t) for t in ("journals", "authors", "articles", "authorships")}
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables |= {t: write_bucketed(tables[t], os.path.join(out, "by_article", t), "pmid", buckets) for t in BY_ARTICLE}
    return export_publications(tables, os.path.join(out, "documents"))
