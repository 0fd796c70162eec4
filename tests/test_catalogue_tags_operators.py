"""Sequential link judgement, tag parsing and the scalable operators, each against a
plain-Python version on small built rows and on whole tables."""

import decimal
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relwright.operators.relational import dense_ids, positions
from relwright.operators.stats import approx_trimmed_mean, trimmed_mean_cents
from relwright.plans import tags as TG


def judge_one_by_one(links, author_ids, module_numbers, cap=5):
    accepted, per_module, out = set(), {}, {}
    for seq, aid, num in sorted(links):
        if num is not None and per_module.get(num, 0) >= cap:
            reason = "module_full"
        elif aid is None or num is None:
            reason = "null_key"
        elif aid not in author_ids:
            reason = "author_unknown"
        elif num not in module_numbers:
            reason = "module_unknown"
        elif (aid, num) in accepted:
            reason = "duplicate_key"
        else:
            reason = None
            accepted.add((aid, num))
            per_module[num] = per_module.get(num, 0) + 1
        out[seq] = (aid, num, reason is None, reason)
    return out


def _frames(spark, links, authors, modules):
    return (
        spark.createDataFrame(links, "link_seq long, amaid long, amnumber string"),
        spark.createDataFrame([(a,) for a in authors], "aid long"),
        spark.createDataFrame([(m,) for m in modules], "number string"),
    )


def tags_by_hand(name):
    if "#" not in name:
        return None
    pieces = name.split(" ")
    pieces[-1] = pieces[-1].split(".")[0]
    out = []
    for p in pieces[1:]:
        t = p.rsplit("#", 1)[-1]
        if t and "#" + t not in out:
            out.append("#" + t)
    return out


def clean_by_hand(name):
    tags = tags_by_hand(name)
    if tags is None:
        return None, "no_tags"
    if "#" not in name[len(name.split(" ")[0]):]:
        return None, "no_space"
    if not tags:
        return None, "no_tags"
    s = name
    for t in tags:
        s = s.replace(t, "", 1)
    s = s.replace(" ", "").replace("#", "")
    if s == "" or s.startswith("."):
        return None, "blank_name"
    return s, None


NAMES = ["Pier.png #sea #dusk", "Pier #sea #dusk.png", "Pier ###sea #dusk.png", " #sea #dusk.png",
         "Pier.png", "Pier#sea.png", "Pier  #sea  #Sea.tar.gz", "Base word #a.ext", "Base #", "Base #.png",
         "Café #été #été.jpg", "A #b#c #d#", "X #a #a"]


def test_tag_rules_on_built_names(spark):
    df = spark.createDataFrame([(f"/p/{i}", n) for i, n in enumerate(NAMES)], "path string, name string")
    cleaned = {r.path: (r.clean_name, r.reason) for r in TG.clean_object_names(df).collect()}
    tags = {}
    for r in TG.extract_tags(df).orderBy("path", "position").collect():
        tags.setdefault(r.path, []).append(r.tag)
    for i, n in enumerate(NAMES):
        assert cleaned[f"/p/{i}"] == clean_by_hand(n), n
        if clean_by_hand(n)[1] != "no_space":
            assert tags.get(f"/p/{i}", []) == (tags_by_hand(n) or []), n
    index = {(r.tag, r.clean_name): r.source_path for r in TG.tag_index(df.limit(3)).collect()}
    assert set(index) == {("sea", "Pier.png"), ("dusk", "Pier.png")}
    assert set(index.values()) == {"/p/0"}


def test_tag_index_matches_by_hand(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    objs = pq.read_table(os.path.join(base, "tagged_objects.parquet"), columns=["path", "name"]).to_pandas()
    want = {}
    for path, name in sorted(zip(objs.path, objs.name)):
        clean, reason = clean_by_hand(name)
        if reason is None:
            for t in tags_by_hand(name):
                want.setdefault((t[1:], clean), path)
    got = {(r.tag, r.clean_name): r.source_path for r in TG.run_tag_index(spark, base).collect()}
    assert got == want


def test_positions_with_a_hot_group(spark):
    rows = [(i, "hot" if i % 3 else f"g{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, grp string")
    got = {r.seq: r.position for r in positions(df, ["grp"], ["seq"], "position", ranges=7).collect()}
    seen = {}
    for seq, g in rows:
        seen[g] = seen.get(g, 0) + 1
        assert got[seq] == seen[g]
    ids = sorted((r.seq, r.rid) for r in dense_ids(df.repartition(5), ["seq"], "rid", ranges=4).collect())
    assert [rid for _, rid in ids] == list(range(1, 3001))


def test_trimmed_mean_ties_and_halves(spark):
    vals = [100, 100, 100, 200, 300, 400, 500, 600, 700, 10000]
    df = spark.createDataFrame([(v,) for v in vals], "c long")
    assert trimmed_mean_cents(df, "c").first()[0] == decimal.Decimal("3.62")
    approx = approx_trimmed_mean(df.select((F.col("c") / 100).alias("v")), "v").first()[0]
    assert abs(approx - 3.625) < 0.08


def test_popular_tag_is_split(spark, tmp_path):
    rows = [(f"/in/{i:04}", f"name{i:04} #hot.txt", b"x" * 2000) for i in range(400)] + [("/in/z", "other #cold.txt", b"y")]
    objects = spark.createDataFrame(rows, "path string, name string, content binary")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions would end in one file
    spark.conf.set(merging, "false")
    try:
        stored, _ = TG.store_tagged_objects(objects, str(tmp_path / "store"))
    finally:
        spark.conf.unset(merging)
    files = {r[0] for r in stored.filter("tag like '%hot%'").select(F.input_file_name()).distinct().collect()}
    assert stored.count() == 401 and len(files) > 1
