"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "customers", "invoices", "invoice_lines", "tracks", "albums", "artists", "playlist_tracks",
    "course_authors", "modules", "author_modules", "tagged_objects", "article_xml",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
