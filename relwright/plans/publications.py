"""Publication records (one XML ``Article`` per row) to journals, authors, articles
and authorships.

The raw table has ``file_name, record_no, received_at, xml``; rows equal in
(file_name, record_no) are copies. Each text is parsed once. A record is *usable* when
it is well-formed and carries a whole-number PMID; of several usable records for one
pmid the first by (received_at, file_name, record_no) is *kept*. All four tables derive
from the kept records, and ids follow (pmid, author position).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.functions.dates import month_text_unrecognised, normalize_pub_date
from relwright.operators.relational import dense_ids, keep_first, with_placeholder
from relwright.operators.timeline import latest_period
from relwright.session import job_dir
from relwright.sources.tables import read_current, read_table, replace_table, stage
from relwright.sources.xml import element_text, first_text, parse_records, whole_number

PLACEHOLDER_ISSN = "0000-0000"
PLACEHOLDER_JOURNAL = {"issn": PLACEHOLDER_ISSN, "title": "unknown", "iso_abbr": "unknown"}
MISSING_NAME = "None"
RECORD_KEY = ["file_name", "record_no"]
ARRIVAL_ORDER = ["received_at", "file_name", "record_no"]
TITLE_PATH = "/Article/PubDetails/ArticleTitle"
JOURNAL_TITLE_PATH = "/Article/PubDetails/Journal/Title"


def parsed_records(raw: DataFrame) -> DataFrame:
    """One row per raw row with the parsed fields every publication job needs.

    Parsed columns are null when the record is not well-formed.
    """
    p = parse_records(raw.select("file_name", "record_no", "received_at", "xml"))
    rec = F.col("rec")
    d = rec["PubDetails"]
    j = d["Journal"]
    ji = j["JournalIssue"]
    al = d["AuthorList"]
    ok = F.col("well_formed")

    def parsed(c):
        return F.when(ok, c)

    return p.select(
        *RECORD_KEY,
        "received_at",
        ok.alias("well_formed"),
        parsed(whole_number(rec["_PMID"])).alias("pmid"),
        parsed(rec["_PMID"].isNotNull()).alias("has_pmid_attr"),
        parsed(first_text(j["ISSN"])["_VALUE"]).alias("issn"),
        parsed(F.coalesce(F.size(j["ISSN"]), F.lit(0))).cast("int").alias("issn_count"),
        parsed(F.exists(j["ISSN"], lambda x: x["_IssnType"].isNull())).alias("issn_type_gap"),
        parsed(first_text(ji["Volume"])).alias("volume"),
        parsed(first_text(ji["Issue"])).alias("issue"),
        parsed(element_text(F.col("xml"), j["Title"], JOURNAL_TITLE_PATH)).alias("journal_title"),
        parsed(j["ISOAbbreviation"]).alias("iso_abbr"),
        parsed(element_text(F.col("xml"), d["ArticleTitle"], TITLE_PATH)).alias("article_title"),
        parsed(ji["PubDate"]).alias("pub_date"),
        parsed(j.isNotNull()).alias("has_journal"),
        parsed(ji.isNotNull()).alias("has_journal_issue"),
        parsed(ji["_CitedMedium"].isNotNull()).alias("has_cited_medium"),
        parsed(ji["PubDate"].isNotNull()).alias("has_pub_date"),
        parsed(d["ArticleTitle"].isNotNull()).alias("has_article_title"),
        parsed(al.isNotNull()).alias("has_author_list"),
        parsed(al["_CompleteYN"].isNotNull()).alias("has_complete_yn"),
        parsed(F.transform(al["Author"], lambda a: a.dropFields("AffiliationInfo"))).alias("authors"),
    )


#: What the four tables are made from.
TABLE_COLUMNS = ("issn", "journal_title", "iso_abbr", "article_title", "volume", "issue", "pub_date", "authors")


def table_records(raw: DataFrame) -> DataFrame:
    """Parsed records with only the columns that the tables need, so no others are shuffled."""
    return parsed_records(raw).select(*ARRIVAL_ORDER, "well_formed", "pmid", *TABLE_COLUMNS)


def usable(records: DataFrame) -> DataFrame:
    return records.filter(F.col("well_formed") & F.col("pmid").isNotNull())


def kept_records(records: DataFrame) -> DataFrame:
    """The kept record of every pmid: first usable record by arrival order."""
    return keep_first(usable(records), ["pmid"], ARRIVAL_ORDER)


def kept_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """The kept records with ``columns`` only, for jobs that read them once and so need no stored copy."""
    return kept_records(parsed_records(raw).select(*ARRIVAL_ORDER, "well_formed", "pmid", *columns)).select("pmid", *columns)


def kept_and_quarantined(records: DataFrame) -> DataFrame:
    """Kept records and quarantined records in one pass over the parsed records.

    Usable records are grouped by pmid and unusable ones by (file_name, record_no); a
    single ``min_by`` aggregate picks the first row of each group, so the text is parsed
    once for both outputs. ``reason`` is null for kept rows.
    """
    ok = F.col("well_formed") & F.col("pmid").isNotNull()
    reason = F.when(~F.col("well_formed"), F.lit("malformed")).otherwise(F.lit("pmid_missing"))

    def key_of(pmid, file_name, record_no):
        return F.struct(pmid.alias("k_pmid"), file_name.alias("k_file"), record_no.alias("k_record"))

    key = F.when(ok, key_of(F.col("pmid"), F.lit(None).cast("string"), F.lit(None).cast("int"))).otherwise(
        key_of(F.lit(None).cast("bigint"), F.col("file_name"), F.col("record_no"))
    )
    tagged = records.withColumn("reason", F.when(~ok, reason)).withColumn("_key", key)
    rest = [c for c in tagged.columns if c != "_key"]
    picked = F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    return tagged.groupBy("_key").agg(picked.alias("_r")).select("_r.*")


def kept_from(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reason").isNull()).drop("reason")


def quarantine_from(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason")


def parse_article_xml(raw: DataFrame) -> DataFrame:
    """One row per distinct (file_name, record_no): main fields and well-formedness.

    The output columns are derived before the dedupe, so only they are shuffled.
    """
    r = parsed_records(raw)
    author_count = F.when(F.col("has_author_list"), F.coalesce(F.size("authors"), F.lit(0)))
    return r.select(
        *RECORD_KEY,
        "well_formed",
        "pmid",
        "issn",
        "issn_count",
        "volume",
        "issue",
        "journal_title",
        "article_title",
        author_count.cast("int").alias("author_count"),
    ).dropDuplicates(RECORD_KEY)


# Rules of the declared document shape, in report order: (rule, broken-when).
def _shape_rules() -> list[tuple[str, F.Column]]:
    c = F.col

    def missing(flag):
        return ~F.coalesce(c(flag), F.lit(False))

    return [
        ("pmid_missing", c("pmid").isNull()),
        ("journal_missing", missing("has_journal")),
        ("journal_issue_missing", missing("has_journal_issue")),
        ("pub_date_missing", missing("has_pub_date")),
        ("journal_title_missing", c("journal_title").isNull()),
        ("iso_abbreviation_missing", c("iso_abbr").isNull()),
        ("article_title_missing", missing("has_article_title")),
        ("author_list_missing", missing("has_author_list")),
        ("issn_type_missing", F.coalesce(c("issn_type_gap"), F.lit(False))),
        ("cited_medium_missing", c("has_journal_issue") & ~c("has_cited_medium")),
        ("complete_yn_missing", c("has_author_list") & ~c("has_complete_yn")),
        (
            "valid_yn_missing",
            F.coalesce(F.exists(c("authors"), lambda a: a["_ValidYN"].isNull()), F.lit(False)),
        ),
    ]


def validate_article_xml(raw: DataFrame) -> DataFrame:
    """Every broken shape rule per distinct record; 'malformed' alone for bad XML."""
    r = parsed_records(raw)
    checks = [F.when(cond, F.lit(name)) for name, cond in _shape_rules()]
    broken = F.when(~F.col("well_formed"), F.array(F.lit("malformed"))).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull())
    )
    return (
        r.select(*RECORD_KEY, F.explode(broken).alias("rule"))
        .dropDuplicates([*RECORD_KEY, "rule"])
    )


def extract_journals(kept: DataFrame) -> DataFrame:
    """One journal per first ISSN, fields from the smallest pmid, plus the placeholder."""
    picked = (
        kept.filter(F.col("issn").isNotNull())
        .groupBy("issn")
        .agg(F.min_by(F.struct("journal_title", "iso_abbr"), F.col("pmid")).alias("j"))
        .select("issn", F.col("j.journal_title").alias("title"), F.col("j.iso_abbr").alias("iso_abbr"))
    )
    return with_placeholder(picked, "issn", PLACEHOLDER_JOURNAL)


def author_occurrences(kept: DataFrame) -> DataFrame:
    """One row per Author element of a kept record: (pmid, pos, names), 'None' for gaps."""
    exploded = kept.select("pmid", F.posexplode("authors").alias("pos", "a"))

    def part(name):
        return F.coalesce(first_text(F.col("a")[name]), F.lit(MISSING_NAME))

    return exploded.select(
        "pmid",
        "pos",
        part("LastName").alias("last_name"),
        part("ForeName").alias("fore_name"),
        part("Initials").alias("initials"),
        part("Suffix").alias("suffix"),
    )


def extract_authors(occurrences: DataFrame) -> DataFrame:
    """One author per (last_name, fore_name); aid dense in order of first occurrence."""
    first = occurrences.groupBy("last_name", "fore_name").agg(
        F.min(F.struct("pmid", "pos", "initials", "suffix")).alias("f")
    )
    flat = first.select(
        "last_name",
        "fore_name",
        F.col("f.initials").alias("initials"),
        F.col("f.suffix").alias("suffix"),
        F.col("f.pmid").alias("_pmid"),
        F.col("f.pos").alias("_pos"),
    )
    return dense_ids(flat, ["_pmid", "_pos"], "aid").select(
        "aid", "last_name", "fore_name", "initials", "suffix"
    )


def author_pairs(occurrences: DataFrame, authors: DataFrame) -> DataFrame:
    """(pmid, pos, aid): each author of a record once, at the first position."""
    pairs = occurrences.groupBy("pmid", "last_name", "fore_name").agg(F.min("pos").alias("pos"))
    return pairs.join(authors.select("aid", "last_name", "fore_name"), ["last_name", "fore_name"]).select("pmid", "pos", "aid")


def extract_authorships(kept: DataFrame, occurrences: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (pmid, aid) pairs, one null-author row per kept record without authors.

    asid is dense in (pmid, first position of the author in the record).
    """
    empty = kept.filter(F.coalesce(F.size("authors"), F.lit(0)) == 0).select(
        "pmid", F.lit(0).alias("pos"), F.lit(None).cast("bigint").alias("aid")
    )
    rows = author_pairs(occurrences, authors).unionByName(empty)
    return dense_ids(rows, ["pmid", "pos"], "asid").select("asid", "aid", "pmid")


def extract_articles(kept: DataFrame, *more) -> DataFrame:
    """One article per kept record, with journal key, normalised date and any columns in ``more``."""
    year, month, day = normalize_pub_date(F.col("pub_date"))
    return kept.select(
        "pmid",
        F.coalesce(F.col("issn"), F.lit(PLACEHOLDER_ISSN)).alias("journal"),
        F.col("article_title").alias("title"),
        "volume",
        "issue",
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        *more,
    )


def articles_with_month_flag(kept: DataFrame) -> DataFrame:
    """Articles plus ``month_unrecognised``: month text present but not an abbreviation."""
    year, month, day = normalize_pub_date(F.col("pub_date"))
    return kept.select(
        "pmid",
        F.coalesce(F.col("issn"), F.lit(PLACEHOLDER_ISSN)).alias("journal"),
        year.alias("year"),
        month.alias("month"),
        month_text_unrecognised(F.col("pub_date")).alias("month_unrecognised"),
    )


def normalize_dates(kept: DataFrame) -> DataFrame:
    year, month, day = normalize_pub_date(F.col("pub_date"))
    return kept.select("pmid", year.alias("year"), month.alias("month"), day.alias("day"))


class Normalised:
    """The four normalised tables derived from one raw table, built lazily once each."""

    def __init__(self, raw: DataFrame):
        self.records = table_records(raw)
        # Parsing is the costly step: parse and choose the kept records once, then
        # cut the lineage so every table derived below reads the checkpoint.
        self.staged = stage(kept_and_quarantined(self.records), "kept-records")
        self.kept = kept_from(self.staged)
        self._occ = None
        self._authors = None

    @property
    def occurrences(self) -> DataFrame:
        if self._occ is None:
            self._occ = author_occurrences(self.kept)
        return self._occ

    def journals(self) -> DataFrame:
        return extract_journals(self.kept)

    def authors(self) -> DataFrame:
        if self._authors is None:
            self._authors = extract_authors(self.occurrences)
        return self._authors

    def articles(self) -> DataFrame:
        return extract_articles(self.kept)

    def authorships(self) -> DataFrame:
        return extract_authorships(self.kept, self.occurrences, self.authors())

    def quarantine(self) -> DataFrame:
        return quarantine_from(self.staged)


PUBLICATION_TABLES = ["journals", "authors", "articles", "authorships", "quarantine"]


def load_publications(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the four normalised tables and the quarantine under ``out_dir``, replacing
    earlier contents, and return rows written per table.

    The kept records are staged once as Parquet, so the XML is parsed in one pass and
    every table reads the staged, already-deduplicated records.
    """
    spark = raw.sparkSession
    staged = replace_table(kept_and_quarantined(table_records(raw)), os.path.join(out_dir, "_staged"))
    replace_table(quarantine_from(staged), os.path.join(out_dir, "quarantine"))
    kept = kept_from(staged)
    occ = author_occurrences(kept)
    replace_table(extract_journals(kept), os.path.join(out_dir, "journals"))
    authors = replace_table(extract_authors(occ), os.path.join(out_dir, "authors"))
    replace_table(extract_articles(kept), os.path.join(out_dir, "articles"))
    replace_table(extract_authorships(kept, occ, authors), os.path.join(out_dir, "authorships"))
    return written_summary(spark, out_dir)


def load_publication_files(raw: DataFrame, out_dir: str) -> DataFrame:
    """Load the records of XML files (``sources.xml.scan_record_files``) into the tables under ``out_dir``.

    Returns the articles with the file and position each came from. Of several records
    with one pmid the first by file name and position is kept.
    """
    load_publications(raw, out_dir)
    kept = kept_from(read_current(raw.sparkSession, os.path.join(out_dir, "_staged")))
    return extract_articles(kept, "file_name", F.col("record_no").alias("position"))


def written_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [
        read_current(spark, os.path.join(out_dir, t)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "rows")
        for t in PUBLICATION_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_normalised(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return read_current(spark, os.path.join(out_dir, table))


# Runners over a folder of tables: (spark, base) -> DataFrame.

def raw_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "article_xml")


def run_parse_article_xml(spark: SparkSession, base: str) -> DataFrame:
    return parse_article_xml(raw_records(spark, base))


def run_validate_article_xml(spark: SparkSession, base: str) -> DataFrame:
    return validate_article_xml(raw_records(spark, base))


def run_extract_journals(spark: SparkSession, base: str) -> DataFrame:
    return extract_journals(kept_columns(raw_records(spark, base), "issn", "journal_title", "iso_abbr"))


def run_extract_authors(spark: SparkSession, base: str) -> DataFrame:
    return Normalised(raw_records(spark, base)).authors()


def run_extract_articles(spark: SparkSession, base: str) -> DataFrame:
    return extract_articles(kept_columns(raw_records(spark, base), "issn", "article_title", "volume", "issue", "pub_date"))


def run_normalize_pub_date(spark: SparkSession, base: str) -> DataFrame:
    return normalize_dates(kept_columns(raw_records(spark, base), "pub_date"))


def run_extract_authorships(spark: SparkSession, base: str) -> DataFrame:
    return Normalised(raw_records(spark, base)).authorships()


def run_load_publications(spark: SparkSession, base: str) -> DataFrame:
    return load_publications(raw_records(spark, base), job_dir(spark, "publications"))


def coauthor_components(authors: DataFrame, authorships: DataFrame) -> DataFrame:
    """Authors grouped into connected components of the co-authorship graph."""
    from relwright.operators.graph import connected_components

    return connected_components(authors.select("aid"), authorships.select("aid", "pmid"), "aid", "pmid")


def run_coauthor_components(spark: SparkSession, base: str) -> DataFrame:
    n = Normalised(raw_records(spark, base))
    authors = stage(n.authors(), "authors")
    return coauthor_components(authors, author_pairs(n.occurrences, authors))


#: The least number of records that a step of the incremental load takes, and the most steps in which it loads what is pending.
STEP_RECORDS, MOST_STEPS = 20_000, 16


def _steps(files: list, files_per_step: int | None) -> list[list[str]]:
    """The names of ``files``, rows with file_name and records, cut in order into steps of whole files."""
    if files_per_step:
        return [[f.file_name for f in files[i:i + files_per_step]] for i in range(0, len(files), files_per_step)]
    enough = max(STEP_RECORDS, sum(f.records for f in files) / MOST_STEPS)
    steps, held = [], enough
    for f in files:
        if held >= enough:
            steps.append([])
            held = 0
        steps[-1].append(f.file_name)
        held += f.records
    return steps


def load_publications_incremental(raw: DataFrame, out_dir: str, files_per_step: int | None = None) -> DataFrame:
    """Load the raw table file by file, in order of each file's earliest received_at
    (ties by file_name), resuming after a stop.

    Small files share a step, as every step scans the table and looks up what is stored;
    ``files_per_step`` sets a fixed number of files instead.

    State lives under ``out_dir``: a change log of kept and quarantined records (one
    folder per step, holding only the records that step added or replaced with an
    earlier arrival) and ``_done``, the finished files with their step. A step writes
    its change folder, then records its files; a rerun step rewrites the same folder.
    Files already done are skipped, so offering one again changes nothing. The five
    tables are written from the final state with ids computed over all of it, so they
    equal a full load.
    """
    from relwright.sources.tables import read_or_empty
    from relwright.streaming.state import ChangeLog

    spark = raw.sparkSession
    done_path = os.path.join(out_dir, "_done")
    done = read_or_empty(spark, done_path, _done_schema())
    order = raw.groupBy("file_name").agg(F.min("received_at").alias("first_at"), F.count("*").alias("records"))
    pending = order.join(done, "file_name", "left_anti").orderBy("first_at", "file_name")
    steps = _steps(pending.select("file_name", "records").collect(), files_per_step)
    last = done.agg(F.max("step")).first()[0] or 0
    staged_schema = kept_and_quarantined(table_records(raw.limit(0))).schema
    log_schema = T.StructType([T.StructField("record_key", T.StringType())] + staged_schema.fields)
    log = ChangeLog(os.path.join(out_dir, "_records"), log_schema, ["record_key"])
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    for step, files in enumerate(steps, last + 1):
        fresh = with_record_key(kept_and_quarantined(table_records(raw.filter(F.col("file_name").isin(files)))))
        # A stored record is only ever replaced by an earlier one.
        current = log.rows(spark, before=step).groupBy("record_key").agg(F.min(arrival).alias("_held"))
        better = (
            fresh.join(current, "record_key", "left")
            .filter(F.col("_held").isNull() | (arrival < F.col("_held")))
            .drop("_held")
        )
        log.append(better, step)
        spark.createDataFrame([(f, step) for f in files], _done_schema()).write.mode("append").parquet(done_path)
    staged = stage(log.current(spark).drop("record_key"), "kept-records")
    replace_table(quarantine_from(staged), os.path.join(out_dir, "quarantine"))
    kept = kept_from(staged)
    occ = author_occurrences(kept)
    replace_table(extract_journals(kept), os.path.join(out_dir, "journals"))
    authors = replace_table(extract_authors(occ), os.path.join(out_dir, "authors"))
    replace_table(extract_articles(kept), os.path.join(out_dir, "articles"))
    replace_table(extract_authorships(kept, occ, authors), os.path.join(out_dir, "authorships"))
    return written_summary(spark, out_dir)


def _done_schema() -> T.StructType:
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("step", T.LongType())])


def with_record_key(staged: DataFrame) -> DataFrame:
    """One text key for kept rows (the pmid) and quarantined rows (file and record)."""
    key = F.when(F.col("reason").isNull(), F.col("pmid").cast("string")).otherwise(
        F.concat_ws("\u0000", F.col("file_name"), F.col("record_no").cast("string"))
    )
    return staged.withColumn("record_key", key)


def run_load_publications_incremental(spark: SparkSession, base: str) -> DataFrame:
    from relwright.session import fresh_dir

    return load_publications_incremental(raw_records(spark, base), fresh_dir(spark, "publications_incremental"))


def journal_title_variants(kept: DataFrame) -> DataFrame:
    """ISSNs whose kept records spell the journal title in more than one way.

    The journal table keeps the title of the smallest pmid; this shows where that hides
    variants. ``title_variants`` counts distinct exact titles, ``normalised_variants``
    distinct titles after folding case and trimming blanks (1 means the variants differ
    only in case or surrounding blanks). ``records`` counts the ISSN's kept records.
    """
    titled = kept.filter(F.col("issn").isNotNull() & F.col("journal_title").isNotNull())
    return (
        titled.groupBy("issn")
        .agg(
            F.count_distinct("journal_title").alias("title_variants"),
            F.count_distinct(F.lower(F.trim(F.col("journal_title")))).alias("normalised_variants"),
            F.count(F.lit(1)).alias("records"),
        )
        .filter(F.col("title_variants") > 1)
    )


def date_number(year, month, day):
    """A partial date as one whole number that sorts by year, month and day, 0 for unknown parts."""
    return ((year * 13 + month) * 32 + day).cast("bigint")


def journal_titles_over_time(articles: DataFrame, titles: DataFrame) -> DataFrame:
    """(pmid, journal, title): the title each article's journal carried when the article appeared.

    ``titles`` has (journal, since, until, title_id, title), with dates as in ``date_number``;
    a title holds from ``since`` up to, but not on, ``until``. Of titles that hold together
    the latest counts, then the greatest ``title_id``. Articles without a year or a journal
    have none.
    """
    known = (F.col("year") > 0) & (F.col("journal") != PLACEHOLDER_ISSN)
    dated = articles.select("pmid", "journal", F.when(known, date_number(F.col("year"), F.col("month"), F.col("day"))).alias("at"))
    return latest_period(dated, titles, "journal", "at", "since", "until", ["title_id"], "title").select("pmid", "journal", "title")


def run_journal_title_variants(spark: SparkSession, base: str) -> DataFrame:
    return journal_title_variants(kept_columns(raw_records(spark, base), "issn", "journal_title"))


def late_file_report(records: DataFrame) -> DataFrame:
    """Pmids whose kept record depends on arrival time rather than file order.

    The kept record is the first usable one by (received_at, file_name, record_no); a
    file that arrives late can change it. For every pmid whose kept record differs from
    the one that file order alone, (file_name, record_no), would choose, one row: the
    kept record's file and position, the file-order choice, and the kept record's
    received_at. One aggregate makes both choices, so the texts are parsed once.
    """
    ok = usable(records).select("pmid", *ARRIVAL_ORDER)
    choices = ok.groupBy("pmid").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("t"), F.min(F.struct("file_name", "record_no")).alias("n"))
    return (
        choices.filter((F.col("t.file_name") != F.col("n.file_name")) | (F.col("t.record_no") != F.col("n.record_no")))
        .select(
            "pmid",
            F.col("t.file_name").alias("kept_file"),
            F.col("t.record_no").alias("kept_record_no"),
            F.col("t.received_at").alias("kept_received_at"),
            F.col("n.file_name").alias("file_order_file"),
            F.col("n.record_no").alias("file_order_record_no"),
        )
    )


def run_late_file_report(spark: SparkSession, base: str) -> DataFrame:
    return late_file_report(parsed_records(raw_records(spark, base)))
