"""Streaming jobs: articles, monthly fact, invoice totals, link judgement and tag index.

Each ``*_query`` or ``*_handler`` is the streaming part for a state folder; each
``stream_*`` runner streams one table of a folder to the end and returns the result.
Results do not depend on how the input is cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.plans import catalogue as C
from relwright.plans import publications as P
from relwright.plans import tags as TG
from relwright.plans import warehouse as W
from relwright.plans.store import line_amount
from relwright.session import fresh_dir
from relwright.sources.tables import list_folders, read_table, stage
from relwright.streaming import links
from relwright.streaming.state import ChangeLog, file_stream, run_to_end

RAW_SCHEMA = "file_name string, record_no int, received_at timestamp, xml string"


def _source(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over ``folder``, with the schema of the files already there.

    A table that is a folder of that name, as Spark writes tables, is streamed from its own files.
    """
    if file_glob in dict(list_folders(spark, folder)):
        folder, file_glob = os.path.join(folder, file_glob), "*"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    return file_stream(spark, folder, file_glob, schema, files_per_batch)


# Records: the first usable record per pmid and the quarantine, in the state store.

def _staged_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], RAW_SCHEMA)
    return P.kept_and_quarantined(P.parsed_records(empty)).schema


def _record_key(df: DataFrame) -> DataFrame:
    return P.with_record_key(df)


def records_log(spark: SparkSession, state_dir: str) -> ChangeLog:
    schema = T.StructType([T.StructField("record_key", T.StringType())] + _staged_schema(spark).fields)
    return ChangeLog(os.path.join(state_dir, "records"), schema, ["record_key"])


def staged_records(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per pmid the first usable record, per (file, record) the
    quarantined one; update mode emits only the groups a batch changed."""
    return P.kept_and_quarantined(P.parsed_records(stream))


def stream_article_records(spark: SparkSession, folder: str, state_dir: str, files_per_batch=None,
                           file_glob: str = "article_xml.parquet") -> DataFrame:
    stream = _source(spark, folder, file_glob, files_per_batch)
    log = records_log(spark, state_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.append(_record_key(batch), batch_id)

    run_to_end(staged_records(stream), sink, os.path.join(state_dir, "_stream"), "update")
    return P.extract_articles(P.kept_from(log.current(spark).drop("record_key")))


# Monthly fact: only the cells whose articles changed are recomputed and logged.

FACT_SCHEMA = T.StructType([
    T.StructField("issn", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("num_articles", T.LongType()),
    T.StructField("num_authors", T.LongType()), T.StructField("deleted", T.BooleanType()),
])


def _cells(kept: DataFrame) -> DataFrame:
    return P.extract_articles(kept).select("pmid", F.col("journal").alias("issn"), "year", "month")


def _cell_counts(kept: DataFrame) -> DataFrame:
    """Fact rows for the given kept records; authors are told apart by (last, fore)
    name, which is what an author id stands for."""
    cells = _cells(kept)
    n_articles = cells.groupBy(*W.CELL).agg(F.count(F.lit(1)).alias("num_articles"))
    names = P.author_occurrences(kept).select("pmid", "last_name", "fore_name")
    n_authors = (
        names.join(cells, "pmid")
        .groupBy(*W.CELL)
        .agg(F.count_distinct("last_name", "fore_name").alias("num_authors"))
    )
    return n_articles.join(n_authors, W.CELL, "left").select(
        *W.CELL, "num_articles", F.coalesce("num_authors", F.lit(0)).alias("num_authors")
    )


def monthly_fact_sink(state_dir: str):
    """foreachBatch sink for ``staged_records``: log the changed records, then rewrite
    the fact rows of every cell an article left or entered."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        log = records_log(spark, state_dir)
        facts = ChangeLog(os.path.join(state_dir, "fact"), FACT_SCHEMA, W.CELL)
        changed_kept = stage(P.kept_from(changed), "changed-records")
        before = P.kept_from(log.current(spark, before=batch_id).drop("record_key"))
        moved = changed_kept.select("pmid")
        touched = (
            _cells(before.join(moved, "pmid", "left_semi")).select(*W.CELL)
            .unionByName(_cells(changed_kept).select(*W.CELL))
            .distinct()
        )
        log.append(_record_key(changed), batch_id)
        now = P.kept_from(log.current(spark, before=batch_id + 1).drop("record_key"))
        members = _cells(now).join(touched, W.CELL, "left_semi").select("pmid")
        counts = _cell_counts(now.join(members, "pmid", "left_semi")).withColumn("deleted", F.lit(False))
        emptied = touched.join(counts.select(*W.CELL), W.CELL, "left_anti").select(
            *W.CELL, F.lit(0).cast("bigint").alias("num_articles"),
            F.lit(0).cast("bigint").alias("num_authors"), F.lit(True).alias("deleted"),
        )
        facts.append(counts.unionByName(emptied), batch_id)

    return handle


def stream_monthly_fact(spark: SparkSession, folder: str, state_dir: str, files_per_batch=None,
                        file_glob: str = "article_xml.parquet") -> DataFrame:
    stream = _source(spark, folder, file_glob, files_per_batch)
    run_to_end(staged_records(stream), monthly_fact_sink(state_dir), os.path.join(state_dir, "_stream"), "update")
    return ChangeLog(os.path.join(state_dir, "fact"), FACT_SCHEMA, W.CELL).current(spark)


# Invoice totals: streaming dedupe and aggregation in the state store.

TOTALS_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()), T.StructField("total", T.DecimalType(20, 2)),
    T.StructField("quantity", T.LongType()),
])


def invoice_totals_query(lines: DataFrame) -> DataFrame:
    """Streaming totals: a line id seen before is dropped, the rest summed per invoice."""
    return (
        line_amount(lines)
        .select("invoice_line_id", "invoice_id", "amount", "quantity")
        .dropDuplicates(["invoice_line_id"])
        .groupBy("invoice_id")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total"), F.sum("quantity").cast("bigint").alias("quantity"))
    )


def stream_invoice_totals(spark: SparkSession, folder: str, state_dir: str, files_per_batch=None,
                          file_glob: str = "invoice_lines.parquet") -> DataFrame:
    stream = _source(spark, folder, file_glob, files_per_batch)
    log = ChangeLog(os.path.join(state_dir, "totals"), TOTALS_SCHEMA, ["invoice_id"])
    run_to_end(invoice_totals_query(stream), log.append, os.path.join(state_dir, "_stream"), "update")
    return log.current(spark)


# Link judgement: each module's authors are keyed state, see ``links``.

JUDGED_SCHEMA = T.StructType([
    T.StructField("link_seq", T.LongType()), T.StructField("amaid", T.LongType()),
    T.StructField("amnumber", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("time", T.TimestampType()),
    T.StructField("info", T.StringType()),
])
#: The number of log rows written so far, one row per batch.
LOGGED_SCHEMA = T.StructType([T.StructField("log", T.StringType()), T.StructField("rows", T.LongType())])


def link_sink(state_dir: str):
    """foreachBatch sink for judged links: store them, and log the accepted ones under running ids."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = stage(batch, "judged-links")
        ChangeLog(os.path.join(state_dir, "judged"), JUDGED_SCHEMA, ["link_seq"]).append(judged, batch_id)
        logged = ChangeLog(os.path.join(state_dir, "logged"), LOGGED_SCHEMA, ["log"])
        before = sum(r.rows for r in logged.current(spark, before=batch_id).collect())
        ChangeLog(os.path.join(state_dir, "link_log"), LOG_SCHEMA, ["id"]).append(C.link_log(judged, start_after=before), batch_id)
        now = judged.filter("accepted").agg(F.lit("link_log").alias("log"), (F.count(F.lit(1)) + before).alias("rows"))
        logged.append(now, batch_id)

    return handle


def stream_link_inserts(spark: SparkSession, folder: str, state_dir: str, files_per_batch=None,
                        file_glob: str = "author_modules.parquet", tables: str | None = None) -> DataFrame:
    tables = tables or folder
    authors, modules = read_table(spark, tables, "course_authors"), read_table(spark, tables, "modules")
    judged = links.judged_links(_source(spark, folder, file_glob, files_per_batch), authors, modules, C.MODULE_CAP)
    before = spark.conf.get(links.STORE_CLASS)
    spark.conf.set(links.STORE_CLASS, links.ROCKS_DB)
    try:
        run_to_end(judged, link_sink(state_dir), os.path.join(state_dir, "_stream"))
    finally:
        spark.conf.set(links.STORE_CLASS, before)
    return ChangeLog(os.path.join(state_dir, "judged"), JUDGED_SCHEMA, ["link_seq"]).current(spark)


# Tag index: entries are added once and never overwritten.

INDEX_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("clean_name", T.StringType()),
    T.StructField("index_path", T.StringType()), T.StructField("source_path", T.StringType()),
])
REJECT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])


def tag_sink(state_dir: str, root: str = TG.ROOT):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        index = ChangeLog(os.path.join(state_dir, "index"), INDEX_SCHEMA, ["tag", "clean_name"])
        rejects = ChangeLog(os.path.join(state_dir, "rejected"), REJECT_SCHEMA, ["path"])
        rejects.append(TG.clean_object_names(batch).filter(F.col("reason").isNotNull()), batch_id)
        present = index.rows(spark, before=batch_id).select("tag", "clean_name")
        new = TG.tag_index(batch.select("path", "name", "modified_at"), root, order=["modified_at", "path"])
        index.append(new.join(present, ["tag", "clean_name"], "left_anti"), batch_id)

    return handle


def stream_tagged_objects(spark: SparkSession, folder: str, state_dir: str, files_per_batch=None,
                          file_glob: str = "tagged_objects.parquet") -> DataFrame:
    stream = _source(spark, folder, file_glob, files_per_batch)
    run_to_end(stream, tag_sink(state_dir), os.path.join(state_dir, "_stream"))
    return ChangeLog(os.path.join(state_dir, "index"), INDEX_SCHEMA, ["tag", "clean_name"]).current(spark)


# Runners over a folder of tables, each with fresh state.

def run_stream_article_records(spark, base):
    return stream_article_records(spark, base, fresh_dir(spark, "stream_articles"))


def run_stream_monthly_fact(spark, base):
    return stream_monthly_fact(spark, base, fresh_dir(spark, "stream_monthly_fact"))


def run_stream_invoice_totals(spark, base):
    return stream_invoice_totals(spark, base, fresh_dir(spark, "stream_invoice_totals"))


def run_stream_link_inserts(spark, base):
    return stream_link_inserts(spark, base, fresh_dir(spark, "stream_links"))


def run_stream_tagged_objects(spark, base):
    return stream_tagged_objects(spark, base, fresh_dir(spark, "stream_tags"))
