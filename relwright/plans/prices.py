"""Price changes: keyed increments, guarded paired adjustments and the change journal.

A guarded adjustment applies one amount to a track's price and to one invoice line's
price together, or to neither. It is judged before anything changes: both rows must
exist and neither price may fall below zero (zero itself is allowed). The new states
are derived from the accepted requests, so nothing needs undoing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relwright.operators.changes import highest_id, keyed_increment
from relwright.operators.relational import dense_ids
from relwright.operators.timeline import latest_earlier
from relwright.plans.store import distinct_lines
from relwright.session import fresh_dir, job_dir
from relwright.sources.tables import append, replace_table, read_table

AS_OF = dt.date(2027, 1, 1)
MONEY = "decimal(10,2)"
#: Sales of one track in such a span of time are compared in one task.
SPAN_MICROS = 30 * 86_400_000_000


def stand_in_deltas(lines: DataFrame) -> DataFrame:
    """One delta per distinct non-null track_id of the lines: -0.50 even, +1.00 odd."""
    amount = F.when(F.pmod(F.col("track_id"), F.lit(2)) == 0, F.lit("-0.50")).otherwise(F.lit("1.00"))
    return (
        lines.filter(F.col("track_id").isNotNull())
        .select("track_id")
        .distinct()
        .select("track_id", amount.cast(MONEY).alias("amount"))
    )


def stand_in_requests(lines: DataFrame) -> DataFrame:
    """Per distinct track of the lines: its smallest invoice_line_id and a delta."""
    amount = F.when(F.pmod(F.col("track_id"), F.lit(2)) == 0, F.lit("-0.50")).otherwise(F.lit("1.00"))
    return (
        lines.filter(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.min("invoice_line_id").alias("invoice_line_id"))
        .select("track_id", "invoice_line_id", amount.cast(MONEY).alias("amount"))
    )


def keyed_price_increment(tracks: DataFrame, deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tracks with new unit_price and ``matched``, deltas naming no track)."""
    return keyed_increment(tracks, deltas, "track_id", "unit_price")


def judge_adjustments(requests: DataFrame, tracks: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per request with accepted, reason and the prices after it.

    Reasons: track_unknown, line_unknown, negative_price; a track or line named by
    more than one request rejects all of them ('repeated_key'), since their outcome
    would depend on the order of application.
    """
    line_prices = lines.groupBy("invoice_line_id").agg(F.first("unit_price").alias("_line_price"))
    track_prices = tracks.select("track_id", F.col("unit_price").alias("_track_price"))
    repeats_t = requests.groupBy("track_id").agg(F.count(F.lit(1)).alias("_nt"))
    repeats_l = requests.groupBy("invoice_line_id").agg(F.count(F.lit(1)).alias("_nl"))
    j = (
        requests.join(track_prices, "track_id", "left")
        .join(line_prices, "invoice_line_id", "left")
        .join(repeats_t, "track_id", "left")
        .join(repeats_l, "invoice_line_id", "left")
    )
    c = F.col
    new_t = (c("_track_price") + c("amount")).cast(MONEY)
    new_l = (c("_line_price") + c("amount")).cast(MONEY)
    reason = (
        F.when(c("_track_price").isNull(), F.lit("track_unknown"))
        .when(c("_line_price").isNull(), F.lit("line_unknown"))
        .when((c("_nt") > 1) | (c("_nl") > 1), F.lit("repeated_key"))
        .when((new_t < 0) | (new_l < 0), F.lit("negative_price"))
    )
    ok = reason.isNull()
    return j.select(
        "track_id",
        "invoice_line_id",
        c("amount").cast(MONEY).alias("amount"),
        ok.alias("accepted"),
        reason.alias("reason"),
        F.when(ok, new_t).otherwise(c("_track_price").cast(MONEY)).alias("new_track_price"),
        F.when(ok, new_l).otherwise(c("_line_price").cast(MONEY)).alias("new_line_price"),
    )


def apply_adjustments(judged: DataFrame, tracks: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (tracks, invoice_lines) states with the accepted requests applied."""
    acc = judged.filter("accepted")
    t_delta = acc.select("track_id", "amount")
    l_delta = acc.select("invoice_line_id", "amount")
    new_tracks, _ = keyed_increment(tracks, t_delta, "track_id", "unit_price")
    new_lines, _ = keyed_increment(lines, l_delta, "invoice_line_id", "unit_price")
    return new_tracks.drop("matched"), new_lines.drop("matched")


def journal_rows(judged: DataFrame, as_of: dt.date = AS_OF, start_after: int = 0) -> DataFrame:
    """Journal rows for accepted requests: change_id dense in track_id order after
    ``start_after``, the amount and the run date."""
    acc = judged.filter("accepted").select("track_id", "amount")
    numbered = dense_ids(acc, ["track_id"], "_n")
    return numbered.select(
        (F.col("_n") + F.lit(start_after)).alias("change_id"),
        "track_id",
        F.col("amount").cast(MONEY).alias("amount"),
        F.lit(as_of).cast("date").alias("change_date"),
    )


def guarded_price_adjustment(requests, tracks, lines, out_dir: str, journal_dir: str, as_of=AS_OF):
    """Judge, write the new tracks and lines states, and append accepted changes to
    the journal. Returns (judged, journal)."""
    judged = replace_table(judge_adjustments(requests, tracks, lines), os.path.join(out_dir, "requests"))
    new_tracks, new_lines = apply_adjustments(judged, tracks, lines)
    replace_table(new_tracks, os.path.join(out_dir, "tracks"))
    replace_table(new_lines, os.path.join(out_dir, "invoice_lines"))
    spark = judged.sparkSession
    journal_path = os.path.join(journal_dir, "price_journal")
    from relwright.sources.tables import table_exists

    start = highest_id(spark.read.parquet(journal_path), "change_id") if table_exists(spark, journal_path) else 0
    journal = append(journal_rows(judged, as_of, start), journal_path)
    return judged, journal


def price_since_last_sale(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each distinct invoice line with ``previous_price``, at which its track was sold the time before.

    A line is dated by its invoice; lines of one moment are not each other's previous
    sale. Null for a first sale, a null track and a line without an invoice.
    """
    dates = invoices.select("invoice_id", F.unix_micros("invoice_date").alias("at"))
    dated = distinct_lines(lines, ["track_id", "unit_price"]).join(dates, "invoice_id", "left").drop("invoice_id")
    found = latest_earlier(dated, "track_id", "at", "invoice_line_id", "unit_price", "previous_price", SPAN_MICROS)
    return found.select("invoice_line_id", "track_id", "unit_price", "previous_price")


# Runners.

def run_price_since_last_sale(spark, base):
    return price_since_last_sale(read_table(spark, base, "invoice_lines"), read_table(spark, base, "invoices"))


def run_keyed_price_increment(spark, base):
    tracks, lines = read_table(spark, base, "tracks"), read_table(spark, base, "invoice_lines")
    updated, unmatched = keyed_price_increment(tracks, stand_in_deltas(lines))
    out = job_dir(spark, "price_increment")
    replace_table(unmatched, os.path.join(out, "unmatched_deltas"))
    stored = replace_table(updated, os.path.join(out, "tracks"))
    return stored.select("track_id", "unit_price", "matched")


def _adjust(spark, base):
    tracks, lines = read_table(spark, base, "tracks"), read_table(spark, base, "invoice_lines")
    run = fresh_dir(spark, "price_adjustment")
    return guarded_price_adjustment(stand_in_requests(lines), tracks, lines, run, run)


def run_guarded_price_adjustment(spark, base):
    judged, _ = _adjust(spark, base)
    return judged


def run_price_change_journal(spark, base):
    _, journal = _adjust(spark, base)
    return journal


# Reference SQL (DuckDB dialect) for the price jobs.

STAND_IN_REQUESTS_SQL = """
SELECT track_id, MIN(invoice_line_id) AS invoice_line_id,
       CASE WHEN track_id % 2 = 0 THEN -0.50 ELSE 1.00 END::DECIMAL(10,2) AS amount
FROM invoice_lines WHERE track_id IS NOT NULL GROUP BY track_id
"""

KEYED_PRICE_INCREMENT_SQL = f"""
SELECT t.track_id, CAST(t.unit_price + COALESCE(r.amount, 0) AS DECIMAL(10,2)) AS unit_price,
       r.track_id IS NOT NULL AS matched
FROM tracks t LEFT JOIN ({STAND_IN_REQUESTS_SQL}) r ON t.track_id = r.track_id
"""

GUARDED_PRICE_ADJUSTMENT_SQL = f"""
WITH r AS ({STAND_IN_REQUESTS_SQL}),
l AS (SELECT invoice_line_id, MIN(unit_price) AS price FROM invoice_lines GROUP BY invoice_line_id),
j AS (SELECT r.*, t.unit_price AS tp, l.price AS lp,
             CASE WHEN t.track_id IS NULL THEN 'track_unknown'
                  WHEN l.invoice_line_id IS NULL THEN 'line_unknown'
                  WHEN t.unit_price + r.amount < 0 OR l.price + r.amount < 0 THEN 'negative_price' END AS reason
      FROM r LEFT JOIN tracks t ON r.track_id = t.track_id LEFT JOIN l ON r.invoice_line_id = l.invoice_line_id)
SELECT track_id, invoice_line_id, amount, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN tp + amount ELSE tp END AS DECIMAL(10,2)) AS new_track_price,
       CAST(CASE WHEN reason IS NULL THEN lp + amount ELSE lp END AS DECIMAL(10,2)) AS new_line_price
FROM j
"""

PRICE_CHANGE_JOURNAL_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY track_id) AS change_id, track_id, amount, DATE '2027-01-01' AS change_date
FROM ({GUARDED_PRICE_ADJUSTMENT_SQL}) WHERE accepted
"""

PRICE_SINCE_LAST_SALE_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price FROM invoice_lines),
dated AS (SELECT l.*, i.invoice_date FROM lines l LEFT JOIN invoices i USING (invoice_id)),
sales AS (
  SELECT track_id, invoice_date, arg_max(unit_price, invoice_line_id) AS price
  FROM dated WHERE track_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT d.invoice_line_id, d.track_id, d.unit_price, s.price AS previous_price
FROM dated d ASOF LEFT JOIN sales s ON d.track_id = s.track_id AND d.invoice_date > s.invoice_date
"""
