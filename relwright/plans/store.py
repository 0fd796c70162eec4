"""Media-store analytics: invoice statistics, catalogue questions and buyer reports.

Tables: customers, invoices, invoice_lines (rows equal in invoice_line_id are copies),
tracks, albums, artists and playlist_tracks. Money is decimal; amounts are exact cents.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relwright.functions.dates import months_between_calendar, utc_date
from relwright.operators.relational import deal, join_lookup
from relwright.operators.stats import approx_trimmed_mean, round_ratio_half_up, trimmed_mean_cents
from relwright.session import job_dir
from relwright.sources.tables import add_column_if_missing, replace_table, read_table

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


def line_amount(lines: DataFrame) -> DataFrame:
    """Add ``amount`` = unit_price * quantity, exact in cents."""
    return lines.withColumn("amount", F.col("unit_price") * F.col("quantity"))


def distinct_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per invoice_line_id (copies share it and its invoice_id).

    Lines are dealt by (invoice_id, invoice_line_id) before they are grouped, so a task
    holds a bounded number of them, and an invoice with a large share of the lines is
    still spread over many tasks.
    """
    cols = ["invoice_id", "invoice_line_id", *[c for c in columns if c not in ("invoice_id", "invoice_line_id")]]
    return deal(lines.select(*cols), lines.count(), "invoice_id", "invoice_line_id").groupBy("invoice_id", "invoice_line_id").agg(
        *[F.first(c).alias(c) for c in cols[2:]]
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Amount and quantity per invoice from its distinct lines."""
    per_line = distinct_lines(line_amount(lines), ["amount", "quantity"])
    return per_line.groupBy("invoice_id").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def trimmed_mean_line_amount(lines: DataFrame, trim: float = 0.1) -> DataFrame:
    """Exact trimmed mean of line amounts (each line once), rounded half to even."""
    cents = (F.col("unit_price") * 100).cast("bigint") * F.col("quantity")
    values = lines.select("invoice_line_id", cents.alias("cents")).dropDuplicates(["invoice_line_id"])
    return trimmed_mean_cents(values, "cents", trim)


def approx_trimmed_mean_line_amount(lines: DataFrame, trim: float = 0.1) -> DataFrame:
    values = line_amount(lines).select("invoice_line_id", "amount").dropDuplicates(["invoice_line_id"])
    return approx_trimmed_mean(values, "amount", trim)


def mean_total_by_quantity(totals: DataFrame) -> DataFrame:
    """Mean invoice total per item count, as SQL over the derived, unsaved totals frame."""
    return totals.sparkSession.sql(
        "SELECT quantity, CAST(avg(total) AS DOUBLE) AS mean_total FROM {totals} GROUP BY quantity",
        totals=totals,
    )


def large_invoices(totals: DataFrame, min_items: int = 10) -> DataFrame:
    """Invoices whose distinct lines hold more than ``min_items`` items."""
    return totals.filter(F.col("quantity") > min_items).select("invoice_id", "quantity")


def apply_bulk_discount(invoices: DataFrame, lines: DataFrame, min_items: int = 10, rate: str = "0.9") -> DataFrame:
    """Invoices with ``disc_price``: total * rate (cents, halves up) for large invoices."""
    large = large_invoices(invoice_totals(lines), min_items).select(
        "invoice_id", F.lit(True).alias("_large")
    )
    with_col = add_column_if_missing(invoices, "disc_price", "decimal(10,2)")
    discounted = F.round(F.col("total") * F.lit(rate).cast("decimal(3,2)"), 2).cast("decimal(10,2)")
    return (
        with_col.join(large, "invoice_id", "left")
        .withColumn(
            "disc_price",
            F.when(F.col("_large"), discounted).otherwise(F.col("total").cast("decimal(10,2)")),
        )
        .drop("_large")
    )


LINE_RULES = [
    "duplicate_key",
    "invoice_missing",
    "invoice_unknown",
    "track_missing",
    "track_unknown",
    "quantity_not_positive",
]


def invoice_line_violations(lines: DataFrame, invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per (invoice_line_id, rule) broken by the line."""
    per_line = lines.groupBy("invoice_line_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("invoice_id").alias("invoice_id"),
        F.first("track_id").alias("track_id"),
        F.min("quantity").alias("quantity"),
    )
    known_invoices = invoices.select("invoice_id", F.lit(True).alias("_inv"))
    known_tracks = tracks.select("track_id", F.lit(True).alias("_trk"))
    flagged = join_lookup(per_line.join(known_invoices, "invoice_id", "left"), known_tracks, "track_id", "left")
    c = F.col
    checks = [
        F.when(c("_rows") > 1, F.lit("duplicate_key")),
        F.when(c("invoice_id").isNull(), F.lit("invoice_missing")),
        F.when(c("invoice_id").isNotNull() & c("_inv").isNull(), F.lit("invoice_unknown")),
        F.when(c("track_id").isNull(), F.lit("track_missing")),
        F.when(c("track_id").isNotNull() & c("_trk").isNull(), F.lit("track_unknown")),
        F.when(c("quantity") <= 0, F.lit("quantity_not_positive")),
    ]
    return flagged.select(
        "invoice_line_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("rule")
    )


def buying_ids(invoices: DataFrame) -> DataFrame:
    """Distinct customer ids of the invoices, pre-aggregated in each task, so a customer
    with a large share of the invoices adds one row per task to the join."""
    return invoices.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()


def buyers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customers with at least one invoice (semi-join; null invoice keys match nothing)."""
    return customers.join(buying_ids(invoices), "customer_id", "left_semi")


def buyers_in_countries(customers: DataFrame, invoices: DataFrame, countries=("Brazil", "Canada")) -> DataFrame:
    return (
        buyers(customers.filter(F.col("country").isin(list(countries))), invoices)
        .select("last_name", "city", "state", "country")
        .distinct()
    )


def tracks_per_album(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    return (
        tracks.select("album_id")
        .join(albums.select("album_id", "title"), "album_id")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


def tracks_per_genre(tracks: DataFrame, min_tracks: int = 5) -> DataFrame:
    return (
        tracks.filter(F.col("genre_id").isNotNull())
        .groupBy("genre_id")
        .agg(F.count(F.lit(1)).alias("tracks"))
        .filter(F.col("tracks") >= min_tracks)
        .orderBy(F.col("tracks").desc(), F.col("genre_id").asc())
    )


def average_tenure(invoices: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Mean whole calendar months from each buyer's first purchase to ``as_of``, rounded
    half away from zero."""
    hires = (
        invoices.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_date").alias("hired"))
    )
    months = months_between_calendar(utc_date(F.col("hired")), F.lit(as_of))
    return hires.agg(
        F.sum(months.cast("decimal(38,0)")).alias("_s"), F.count(F.lit(1)).alias("_n")
    ).select(
        F.when(
            F.col("_n") > 0,
            F.when(
                F.col("_s") >= 0,
                round_ratio_half_up(F.col("_s"), F.col("_n").cast("decimal(38,0)")),
            ).otherwise(-round_ratio_half_up(-F.col("_s"), F.col("_n").cast("decimal(38,0)"))),
        ).cast("bigint").alias("avg_months")
    )


def buyers_per_state(customers: DataFrame, invoices: DataFrame, country: str = "Brazil") -> DataFrame:
    return (
        buyers(customers.filter(F.col("country") == country), invoices)
        .groupBy("state")
        .agg(F.count_distinct("customer_id").alias("buyers"))
        .orderBy(F.col("state").asc_nulls_first())
    )


def approx_buyers_per_state(customers: DataFrame, invoices: DataFrame, country: str = "Brazil", rsd: float = 0.01) -> DataFrame:
    return (
        buyers(customers.filter(F.col("country") == country), invoices)
        .groupBy("state")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_approx"))
    )


def customers_without_invoices(customers: DataFrame, invoices: DataFrame, null_aware: bool = False) -> DataFrame:
    """Customers whose id is in no invoice. ``null_aware`` gives SQL NOT IN semantics,
    where one null invoice key empties the answer."""
    rest = customers.join(buying_ids(invoices), "customer_id", "left_anti")
    if null_aware and invoices.filter(F.col("customer_id").isNull()).limit(1).count() > 0:
        rest = rest.limit(0)
    return rest.agg(F.count(F.lit(1)).alias("customers"))


def albums_with_word(albums: DataFrame, word: str = "symphony") -> DataFrame:
    pattern = "%" + word.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    return albums.filter(F.col("title").ilike(pattern)).agg(F.count(F.lit(1)).alias("albums"))


def _artist_tracks(artists: DataFrame, albums: DataFrame, tracks: DataFrame, cols: list[str]) -> DataFrame:
    return (
        tracks.select("album_id", *cols)
        .join(albums.select("album_id", "artist_id"), "album_id")
        .join(artists.select("artist_id", "name"), "artist_id")
    )


def hours_per_artist(artists: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Playing time per artist name in hours, two decimals, halves away from zero."""
    ms = F.sum("milliseconds").cast("decimal(38,0)")
    hundredths = round_ratio_half_up(ms, F.lit(MS_PER_HOUR // 100).cast("decimal(38,0)"))
    return (
        _artist_tracks(artists, albums, tracks, ["milliseconds"])
        .groupBy("name")
        .agg((hundredths / 100).cast("decimal(20,2)").alias("hours"))
    )


def longest_playlists(playlist_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Playlists whose total playing time is the greatest (ties kept), as h and min."""
    members = playlist_tracks.select("playlist_id", "track_id").distinct()
    totals = (
        members.join(tracks.select("track_id", "milliseconds"), "track_id")
        .groupBy("playlist_id")
        .agg(F.sum("milliseconds").alias("total"))
        .filter(F.col("total") > 0)
    )
    best = totals.agg(F.max("total").alias("total"))
    return totals.join(F.broadcast(best), "total").select(
        "playlist_id",
        F.expr(f"total div {MS_PER_HOUR}").cast("bigint").alias("hours"),
        F.expr(f"(total % {MS_PER_HOUR}) div {MS_PER_MINUTE}").cast("bigint").alias("minutes"),
    )


def multi_genre_artists(artists: DataFrame, albums: DataFrame, tracks: DataFrame, more_than: int = 3) -> DataFrame:
    return (
        _artist_tracks(artists, albums, tracks.filter(F.col("genre_id").isNotNull()), ["genre_id"])
        .groupBy(F.col("name").alias("artist"))
        .agg(F.count_distinct("genre_id").alias("genres"))
        .filter(F.col("genres") > more_than)
    )


# Runners over a folder of tables.

def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def run_invoice_totals(spark, base):
    (lines,) = _t(spark, base, "invoice_lines")
    return invoice_totals(lines)


def run_trimmed_mean_line_amount(spark, base):
    (lines,) = _t(spark, base, "invoice_lines")
    return trimmed_mean_line_amount(lines)


def run_approx_trimmed_mean(spark, base):
    (lines,) = _t(spark, base, "invoice_lines")
    return approx_trimmed_mean_line_amount(lines)


def run_mean_total_by_quantity(spark, base):
    (lines,) = _t(spark, base, "invoice_lines")
    return mean_total_by_quantity(invoice_totals(lines))


def run_large_invoices(spark, base):
    (lines,) = _t(spark, base, "invoice_lines")
    return large_invoices(invoice_totals(lines))


def run_apply_bulk_discount(spark, base):
    invoices, lines = _t(spark, base, "invoices", "invoice_lines")
    stored = replace_table(apply_bulk_discount(invoices, lines), os.path.join(job_dir(spark, "bulk_discount"), "invoices"))
    return stored.select("invoice_id", "total", "disc_price")


def run_invoice_line_violations(spark, base):
    lines, invoices, tracks = _t(spark, base, "invoice_lines", "invoices", "tracks")
    bad = invoice_line_violations(lines, invoices, tracks)
    out = job_dir(spark, "invoice_lines_quarantine")
    found = replace_table(bad, os.path.join(out, "violations"))
    broken = lines.join(found.select("invoice_line_id").distinct(), "invoice_line_id", "left_semi")
    replace_table(broken, os.path.join(out, "invoice_lines"))
    return found


def run_buyers_in_countries(spark, base):
    return buyers_in_countries(*_t(spark, base, "customers", "invoices"))


def run_tracks_per_album(spark, base):
    return tracks_per_album(*_t(spark, base, "albums", "tracks"))


def run_tracks_per_genre(spark, base):
    return tracks_per_genre(*_t(spark, base, "tracks"))


def run_average_tenure(spark, base):
    return average_tenure(*_t(spark, base, "invoices"))


def run_buyers_per_state(spark, base):
    return buyers_per_state(*_t(spark, base, "customers", "invoices"))


def run_approx_buyers_per_state(spark, base):
    return approx_buyers_per_state(*_t(spark, base, "customers", "invoices"))


def run_customers_without_invoices(spark, base):
    return customers_without_invoices(*_t(spark, base, "customers", "invoices"))


def run_albums_with_word(spark, base):
    return albums_with_word(*_t(spark, base, "albums"))


def run_hours_per_artist(spark, base):
    return hours_per_artist(*_t(spark, base, "artists", "albums", "tracks"))


def run_longest_playlists(spark, base):
    return longest_playlists(*_t(spark, base, "playlist_tracks", "tracks"))


def run_multi_genre_artists(spark, base):
    return multi_genre_artists(*_t(spark, base, "artists", "albums", "tracks"))


# Reference SQL (DuckDB dialect) for the store queries, used to test the jobs above.

DISTINCT_LINES_SQL = "SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_lines"

INVOICE_TOTALS_SQL = f"""
SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(20,2)) AS total,
       CAST(SUM(quantity) AS BIGINT) AS quantity
FROM ({DISTINCT_LINES_SQL}) GROUP BY invoice_id
"""

TRIMMED_MEAN_LINE_AMOUNT_SQL = f"""
WITH v AS (SELECT CAST(unit_price * 100 AS BIGINT) * quantity AS c FROM ({DISTINCT_LINES_SQL})),
r AS (SELECT c, ROW_NUMBER() OVER (ORDER BY c) AS rn, COUNT(*) OVER () AS n FROM v),
k AS (SELECT SUM(c)::HUGEINT AS s, COUNT(*)::HUGEINT AS m FROM r
      WHERE rn > FLOOR(n * 0.1) AND rn <= n - FLOOR(n * 0.1))
SELECT CAST(CAST(CASE WHEN 2 * (s % m) > m OR (2 * (s % m) = m AND (s // m) % 2 = 1)
                 THEN s // m + 1 ELSE s // m END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS trimmed_mean
FROM k
"""

MEAN_TOTAL_BY_QUANTITY_SQL = f"""
SELECT quantity, AVG(total)::DOUBLE AS mean_total FROM ({INVOICE_TOTALS_SQL}) GROUP BY quantity
"""

LARGE_INVOICES_SQL = f"SELECT invoice_id, quantity FROM ({INVOICE_TOTALS_SQL}) WHERE quantity > 10"

APPLY_BULK_DISCOUNT_SQL = f"""
SELECT i.invoice_id, i.total,
       CASE WHEN l.invoice_id IS NOT NULL THEN CAST(ROUND(i.total * 0.9, 2) AS DECIMAL(10,2))
            ELSE i.total END AS disc_price
FROM invoices i LEFT JOIN ({LARGE_INVOICES_SQL}) l ON i.invoice_id = l.invoice_id
"""

INVOICE_LINE_VIOLATIONS_SQL = """
WITH l AS (SELECT invoice_line_id, COUNT(*) AS n, MIN(invoice_id) AS invoice_id, MIN(track_id) AS track_id,
                  MIN(quantity) AS quantity FROM invoice_lines GROUP BY invoice_line_id)
SELECT invoice_line_id, 'duplicate_key' AS rule FROM l WHERE n > 1
UNION ALL SELECT invoice_line_id, 'invoice_missing' FROM l WHERE invoice_id IS NULL
UNION ALL SELECT invoice_line_id, 'invoice_unknown' FROM l
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices)
UNION ALL SELECT invoice_line_id, 'track_missing' FROM l WHERE track_id IS NULL
UNION ALL SELECT invoice_line_id, 'track_unknown' FROM l
  WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM tracks)
UNION ALL SELECT invoice_line_id, 'quantity_not_positive' FROM l WHERE quantity <= 0
"""

BUYERS_IN_COUNTRIES_SQL = """
SELECT DISTINCT last_name, city, state, country FROM customers c
WHERE country IN ('Brazil', 'Canada') AND EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.customer_id)
"""

TRACKS_PER_ALBUM_SQL = """
SELECT a.title, COUNT(*) AS tracks FROM tracks t JOIN albums a ON t.album_id = a.album_id GROUP BY a.title
"""

TRACKS_PER_GENRE_SQL = """
SELECT genre_id, COUNT(*) AS tracks FROM tracks WHERE genre_id IS NOT NULL
GROUP BY genre_id HAVING COUNT(*) >= 5 ORDER BY tracks DESC, genre_id
"""

AVERAGE_TENURE_SQL = """
WITH h AS (SELECT customer_id, MIN(invoice_date) AS hired FROM invoices
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(ROUND(AVG(CAST(12 * (2027 - year(hired)) + (1 - month(hired)) AS DECIMAL(18,0)))) AS BIGINT)
       AS avg_months FROM h
"""

BUYERS_PER_STATE_SQL = """
SELECT state, COUNT(DISTINCT customer_id) AS buyers FROM customers c
WHERE country = 'Brazil' AND EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.customer_id)
GROUP BY state ORDER BY state NULLS FIRST
"""

CUSTOMERS_WITHOUT_INVOICES_SQL = """
SELECT COUNT(*) AS customers FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.customer_id)
"""

ALBUMS_WITH_WORD_SQL = "SELECT COUNT(*) AS albums FROM albums WHERE title ILIKE '%symphony%'"

ARTIST_TRACKS_SQL = """
SELECT ar.name, t.milliseconds, t.genre_id FROM tracks t
JOIN albums al ON t.album_id = al.album_id JOIN artists ar ON al.artist_id = ar.artist_id
"""

HOURS_PER_ARTIST_SQL = f"""
SELECT name, CAST(CAST((SUM(milliseconds) + 18000) // 36000 AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS hours
FROM ({ARTIST_TRACKS_SQL}) GROUP BY name
"""

LONGEST_PLAYLISTS_SQL = """
WITH p AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks),
tot AS (SELECT p.playlist_id, SUM(t.milliseconds) AS total FROM p JOIN tracks t ON p.track_id = t.track_id
        GROUP BY p.playlist_id HAVING SUM(t.milliseconds) > 0)
SELECT playlist_id, CAST(total // 3600000 AS BIGINT) AS hours, CAST((total % 3600000) // 60000 AS BIGINT) AS minutes
FROM tot WHERE total = (SELECT MAX(total) FROM tot)
"""

MULTI_GENRE_ARTISTS_SQL = f"""
SELECT name AS artist, COUNT(DISTINCT genre_id) AS genres FROM ({ARTIST_TRACKS_SQL})
WHERE genre_id IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT genre_id) > 3
"""
