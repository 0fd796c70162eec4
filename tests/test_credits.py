"""Affiliations, collective authors, profiles and loading from files, against plain Python over ElementTree."""

import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from relwright.plans import credits
from relwright.plans import publications as pubs
from relwright.sources.tables import read_current
from relwright.sources.xml import scan_record_files


def record(pmid, *authors):
    people = "".join(f"<Author ValidYN='Y'>{a}</Author>" for a in authors)
    return f"<Article PMID='{pmid}'><PubDetails><AuthorList CompleteYN='Y'>{people}</AuthorList></PubDetails></Article>"


def place(text):
    return f"<AffiliationInfo><Affiliation>{text}</Affiliation></AffiliationInfo>"


# Made-up records with markup, entities, empty elements and several names an author.
ODD = [
    record(1, "<LastName>A</LastName>" + place("x <i>y</i> &amp; &lt;b&gt;") + place(" "), "<CollectiveName>G <b>1</b></CollectiveName>" + place("z")),
    record(2, "<LastName>A</LastName><AffiliationInfo/><AffiliationInfo><Affiliation/></AffiliationInfo>" + place("plain &lt;b&gt;"), "<CollectiveName/><CollectiveName> g </CollectiveName>"),
    record(3, "<LastName>B</LastName>"),
    "<Article PMID='4'/>",
]


def kept_roots(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["file_name"], r["record_no"])):
        try:
            root = ET.fromstring(r["xml"])
        except (ET.ParseError, TypeError):
            continue
        if root.tag == "Article" and re.fullmatch(r"[+-]?[0-9]+", root.get("PMID", "")):
            found.setdefault(int(root.get("PMID")), root)
    return found


def author_name(author):
    part = lambda tag: "None" if author.find(tag) is None else (author.find(tag).text or "")
    return part("LastName"), part("ForeName")


@pytest.fixture(params=["built", "sf0.001", "odd"])
def raw(request, spark, data_root):
    if request.param == "built":
        rows = [("f", i, None, xml) for i, xml in enumerate(ODD)]
        return spark.createDataFrame(rows, "file_name string, record_no int, received_at timestamp, xml string").fillna("", ["xml"])
    if not os.path.isdir(os.path.join(data_root, request.param)):
        pytest.skip(f"no {request.param} tables")
    return pubs.raw_records(spark, os.path.join(data_root, request.param))


def test_names_and_affiliations(raw):
    rows = [r.asDict() for r in raw.collect()]
    for r in rows:
        r["received_at"] = str(r["received_at"])
    places, groups, papers = set(), set(), defaultdict(set)
    for pmid, root in kept_roots(rows).items():
        for author in root.iterfind("PubDetails/AuthorList/Author"):
            papers[author_name(author)].add(pmid)
            places |= {(*author_name(author), "".join(a.itertext())) for a in author.iterfind("AffiliationInfo/Affiliation")}
            groups |= {(pmid, "".join(c.itertext())) for c in author.iterfind("CollectiveName")}
    n = pubs.Normalised(raw)
    authors = n.authors()
    names = {r.aid: (r.last_name, r.fore_name) for r in authors.collect()}
    got = [(*names[r.aid], r.affiliation) for r in credits.publication_affiliations(raw, authors).collect()]
    assert sorted(got) == sorted(p for p in places if p[2].strip(" \t\r\n"))
    assert sorted(map(tuple, credits.collective_authorships(raw).collect())) == sorted(g for g in groups if g[1].strip(" \t\r\n"))
    pairs = pubs.author_pairs(n.occurrences, authors).select("pmid", "aid")
    profiles = {(r.last_name, r.fore_name): r for r in credits.author_profiles(authors, pairs, n.articles()).collect()}
    assert {k: r.articles for k, r in profiles.items()} == {k: len(v) for k, v in papers.items()}
    listed = defaultdict(set)
    for name, pmids in papers.items():
        for pmid in pmids:
            listed[pmid].add(name)
    met = {name: len(set().union(*(listed[p] for p in pmids)) - {name}) for name, pmids in papers.items()}
    assert {k: r.coauthors for k, r in profiles.items()} == met


def test_load_from_files(spark, tmp_path):
    files = tmp_path / "in"
    files.mkdir()
    (files / "a.xml").write_text("<?xml version='1.0'?>\n<Publications>\n" + "\n".join(ODD[::-1]) + "\n</Publications>\n")
    (files / "b.xml").write_text("<Publications>" + record(1) + record("none") + record(5, "<LastName>É</LastName>") + "</Publications>")
    raw = scan_record_files(spark, str(files))
    out = str(tmp_path / "out")
    loaded = pubs.load_publication_files(raw, out)
    assert sorted((r.pmid, r.file_name, r.position) for r in loaded.collect()) == [
        (1, "a.xml", 4), (2, "a.xml", 3), (3, "a.xml", 2), (4, "a.xml", 1), (5, "b.xml", 3)
    ]
    assert [(r.file_name, r.record_no) for r in read_current(spark, f"{out}/quarantine").collect()] == [("b.xml", 2)]
    assert {r.last_name for r in read_current(spark, f"{out}/authors").collect()} == {"A", "B", "None", "É"}
