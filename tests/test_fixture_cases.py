"""Small built cases for the store questions, checks and table changes."""

import datetime as dt
import decimal
from relwright.plans import prices as PR
from relwright.plans import store as S
from relwright.plans import tags as TG
from relwright.sources.tables import read_current

D = decimal.Decimal


def test_tenure_ignores_the_day(spark):
    inv = spark.createDataFrame(
        [(1, 1, dt.datetime(2020, 1, 31, 12)), (2, 2, dt.datetime(2020, 3, 1, 1)), (3, None, dt.datetime(2000, 1, 1))],
        "invoice_id long, customer_id long, invoice_date timestamp",
    )
    assert S.average_tenure(inv, dt.date(2021, 1, 1)).first()[0] == 11


def test_longest_playlists_keep_ties(spark):
    tracks = spark.createDataFrame([(1, 60_000), (2, 5_400_000), (3, 5_400_000), (4, 0), (5, None)],
                                   "track_id long, milliseconds long")
    members = spark.createDataFrame([(10, 1), (11, 2), (11, 2), (12, 3), (13, 4), (13, 5), (14, 99)],
                                    "playlist_id long, track_id long")
    got = sorted(tuple(r) for r in S.longest_playlists(members, tracks).collect())
    assert got == [(11, 1, 30), (12, 1, 30)]


def test_album_word_and_customers_without_invoices(spark):
    albums = spark.createDataFrame([(1, "Night Symphony"), (2, "symphony two"), (3, "Sonata"),
                                    (4, "SYMPHONY OF SALT"), (5, "symphonies"), (6, "Sinfonía"), (7, None)],
                                   "album_id long, title string")
    assert S.albums_with_word(albums).first()[0] == 3
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    invoices = spark.createDataFrame([(1,), (None,)], "customer_id long")
    assert S.customers_without_invoices(customers, invoices).first()[0] == 2
    assert S.customers_without_invoices(customers, invoices, null_aware=True).first()[0] == 0


def test_bulk_discount(spark):
    invoices = spark.createDataFrame([(1, D("100.00")), (2, D("100.00")), (3, D("100.00"))],
                                     "invoice_id long, total decimal(10,2)")
    lines = spark.createDataFrame([(11, 1, D("10.00"), 10), (21, 2, D("10.00"), 11)],
                                  "invoice_line_id long, invoice_id long, unit_price decimal(10,2), quantity int")
    got = {r.invoice_id: r.disc_price for r in S.apply_bulk_discount(invoices, lines).collect()}
    assert got == {1: D("100.00"), 2: D("90.00"), 3: D("100.00")}
    again = S.apply_bulk_discount(S.apply_bulk_discount(invoices, lines), lines)
    assert {r.invoice_id: r.disc_price for r in again.collect()} == got


def test_guarded_adjustments(spark, tmp_path):
    tracks = spark.createDataFrame([(1, D("2.00")), (2, D("2.00")), (3, D("2.00"))], "track_id long, unit_price decimal(10,2)")
    lines = spark.createDataFrame([(10, 1, D("2.00")), (20, 2, D("2.00")), (30, 3, D("2.00"))],
                                  "invoice_line_id long, track_id long, unit_price decimal(10,2)")
    requests = spark.createDataFrame([(1, 10, D("1.00")), (2, 20, D("-2.00")), (3, 30, D("-4.00")), (9, 99, D("1.00"))],
                                     "track_id long, invoice_line_id long, amount decimal(10,2)")
    judged, journal = PR.guarded_price_adjustment(requests, tracks, lines, str(tmp_path / "o"), str(tmp_path / "j"))
    got = {r.track_id: (r.accepted, r.reason, r.new_track_price) for r in judged.collect()}
    assert got == {1: (True, None, D("3.00")), 2: (True, None, D("0.00")),
                   3: (False, "negative_price", D("2.00")), 9: (False, "track_unknown", None)}
    assert sorted((r.change_id, r.track_id) for r in journal.collect()) == [(1, 1), (2, 2)]
    new_tracks = read_current(spark, str(tmp_path / "o" / "tracks"))
    assert {r.track_id: r.unit_price for r in new_tracks.collect()} == {1: D("3.00"), 2: D("0.00"), 3: D("2.00")}
    _, journal2 = PR.guarded_price_adjustment(requests, tracks, lines, str(tmp_path / "o2"), str(tmp_path / "j"))
    assert sorted(r.change_id for r in journal2.collect()) == [1, 2, 3, 4]


def test_tag_store_never_overwrites(spark, tmp_path):
    objs = spark.createDataFrame(
        [("/a", "Pier #sea.png", b"one"), ("/b", "Pier.png #sea", b"two"), ("/c", "Lone.png", b"")],
        "path string, name string, content binary",
    )
    store = str(tmp_path / "store")
    stored, rejected = TG.store_tagged_objects(objs, store)
    assert [(r.index_path, bytes(r.content)) for r in stored.collect()] == [("root/sea/Pier.png", b"one")]
    assert [(r.path, r.reason) for r in rejected.collect()] == [("/c", "no_tags")]
    later = spark.createDataFrame([("/0", "Pier #sea.png", b"zero"), ("/d", "Dock #sea.png", b"")],
                                  "path string, name string, content binary")
    stored, _ = TG.store_tagged_objects(later, store)
    got = sorted((r.index_path, bytes(r.content)) for r in stored.collect())
    assert got == [("root/sea/Dock.png", b""), ("root/sea/Pier.png", b"one")]
