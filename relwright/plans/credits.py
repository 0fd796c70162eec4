"""Who stands behind the publications: affiliations, collective authors and author profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.plans import publications as pubs
from relwright.sources.tables import stage
from relwright.sources.xml import element_texts, first_text, parse_records, whole_number

AUTHOR_PATH = "/Article/PubDetails/AuthorList/Author"
#: Holds more than blanks, tabs and line breaks.
HAS_TEXT = r"[^ \t\r\n]"


def _kept(raw: DataFrame, value: Column) -> DataFrame:
    """(pmid, value) of the kept records; ``value`` is taken from ``rec`` and ``xml`` before the choice, so no texts are shuffled."""
    records = parse_records(raw.select("file_name", "record_no", "received_at", "xml"))
    pmid = F.when(F.col("well_formed"), whole_number(F.col("rec")["_PMID"]))
    return pubs.kept_records(records.select(*pubs.ARRIVAL_ORDER, "well_formed", pmid.alias("pmid"), value.alias("value"))).select("pmid", "value")


def _affiliations(authors: Column) -> Column:
    """An array of (last_name, fore_name, affiliation) over all authors of a record."""
    name = lambda a, part: F.coalesce(first_text(a[part]), F.lit(pubs.MISSING_NAME)).alias({"LastName": "last_name", "ForeName": "fore_name"}[part])
    given = lambda a: F.flatten(F.array_compact(F.transform(a["AffiliationInfo"], lambda x: x["Affiliation"])))
    per_author = lambda a: F.transform(given(a), lambda t: F.struct(name(a, "LastName"), name(a, "ForeName"), t.alias("affiliation")))
    found = F.flatten(F.array_compact(F.transform(authors, per_author)))
    # The parser leaves inline markup in a text; such records are read once more, by XPath.
    texts = element_texts(F.col("xml"), "Affiliation", f"{AUTHOR_PATH}/AffiliationInfo")
    plain = F.zip_with(found, texts, lambda x, t: F.struct(x["last_name"].alias("last_name"), x["fore_name"].alias("fore_name"), t.alias("affiliation")))
    return F.when(F.exists(found, lambda x: x["affiliation"].contains("<")), plain).otherwise(found)


def publication_affiliations(raw: DataFrame, authors: DataFrame) -> DataFrame:
    """(aid, affiliation): every text that an author gave as affiliation in a kept record, once."""
    given = _kept(raw, _affiliations(F.col("rec")["PubDetails"]["AuthorList"]["Author"]))
    texts = given.select(F.explode("value").alias("a")).select("a.*").filter(F.col("affiliation").rlike(HAS_TEXT)).distinct()
    return texts.join(authors, ["last_name", "fore_name"]).select("aid", "affiliation")


def collective_authorships(raw: DataFrame) -> DataFrame:
    """(pmid, collective_name): the study groups and other collective authors that each article credits."""
    names = F.when(F.col("xml").contains("<CollectiveName"), element_texts(F.col("xml"), "CollectiveName", AUTHOR_PATH))
    named = _kept(raw, F.when(F.col("well_formed"), names)).select("pmid", F.explode("value").alias("collective_name"))
    return named.filter(F.col("collective_name").rlike(HAS_TEXT)).distinct()


def author_profiles(authors: DataFrame, pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """Each author's articles, journals, active years and number of different co-authors.

    ``pairs`` holds each (pmid, aid) once. Unknown journals and years do not count. Authors are
    paired within an article, so that work follows the length of author lists, not of the table.
    """
    known = lambda column, unknown: F.when(F.col(column) != unknown, F.col(column))
    work = pairs.join(articles.select("pmid", "journal", "year"), "pmid").groupBy("aid").agg(
        F.count("*").alias("articles"), F.count_distinct(known("journal", pubs.PLACEHOLDER_ISSN)).alias("journals"),
        F.min(known("year", 0)).alias("first_year"), F.max(known("year", 0)).alias("last_year"),
    )
    others = pairs.select("pmid", F.col("aid").alias("other"))
    met = pairs.join(others, "pmid").filter(F.col("aid") != F.col("other")).select("aid", "other").distinct()
    company = met.groupBy("aid").agg(F.count("*").alias("coauthors"))
    return authors.select("aid", "last_name", "fore_name").join(work, "aid").join(company, "aid", "left").fillna(0, ["coauthors"])


def run_publication_affiliations(spark: SparkSession, base: str) -> DataFrame:
    raw = pubs.raw_records(spark, base)
    return publication_affiliations(raw, pubs.extract_authors(pubs.author_occurrences(pubs.kept_columns(raw, "authors"))))


def run_collective_authorships(spark: SparkSession, base: str) -> DataFrame:
    return collective_authorships(pubs.raw_records(spark, base))


def run_author_profiles(spark: SparkSession, base: str) -> DataFrame:
    n = pubs.Normalised(pubs.raw_records(spark, base))
    authors = stage(n.authors(), "authors")
    pairs = stage(pubs.author_pairs(n.occurrences, authors).select("pmid", "aid"), "author-pairs")
    return author_profiles(authors, pairs, n.articles())
