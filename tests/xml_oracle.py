"""Plain-Python expectations for the publication jobs, computed with ElementTree.

Used by the tests as a brute-force check of the Spark jobs on small tables.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def whole(text):
    if text is not None and re.fullmatch(r"[+-]?[0-9]+", text):
        v = int(text)
        if -(2**63) <= v < 2**63:
            return v
    return None


def month_no(text):
    return MONTHS.index(text) + 1 if text in MONTHS else 0


def txt(el):
    if el is None:
        return None
    return "".join(el.itertext())


def first(parent, tag):
    if parent is None:
        return None
    return parent.find(tag)


def parse(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    d = root.find("PubDetails")
    j = first(d, "Journal")
    ji = first(j, "JournalIssue")
    pd_ = first(ji, "PubDate")
    al = first(d, "AuthorList")
    issns = j.findall("ISSN") if j is not None else []
    authors = al.findall("Author") if al is not None else []

    def name_part(a, tag):
        e = a.find(tag)
        return "None" if e is None else (e.text or "")

    date = None
    if pd_ is not None:
        med = pd_.find("MedlineDate")
        if med is not None:
            t = med.text or ""
            y = whole(t[0:4])
            date = (y or 0, month_no(t[5:8]), 0)
        else:
            y = whole(txt(pd_.find("Year")))
            dd = whole(txt(pd_.find("Day")))
            m = pd_.find("Month")
            date = (y or 0, month_no(m.text if m is not None else None), dd or 0)
    else:
        date = (0, 0, 0)
    return {
        "pmid": whole(root.get("PMID")),
        "has_pmid": root.get("PMID") is not None,
        "issn": (issns[0].text if issns else None),
        "issn_count": len(issns),
        "volume": txt(first(ji, "Volume")),
        "issue": txt(first(ji, "Issue")),
        "journal_title": txt(first(j, "Title")),
        "iso_abbr": txt(first(j, "ISOAbbreviation")),
        "article_title": txt(first(d, "ArticleTitle")),
        "author_count": (len(authors) if al is not None else None),
        "date": date,
        "authors": [
            (name_part(a, "LastName"), name_part(a, "ForeName"), name_part(a, "Initials"), name_part(a, "Suffix"))
            for a in authors
        ],
        "journal": j is not None,
        "journal_issue": ji is not None,
        "pub_date": pd_ is not None,
        "has_title": first(j, "Title") is not None,
        "has_iso": first(j, "ISOAbbreviation") is not None,
        "has_article_title": first(d, "ArticleTitle") is not None,
        "author_list": al is not None,
        "issn_type_gap": any(i.get("IssnType") is None for i in issns),
        "cited_gap": ji is not None and ji.get("CitedMedium") is None,
        "complete_gap": al is not None and al.get("CompleteYN") is None,
        "valid_gap": any(a.get("ValidYN") is None for a in authors),
    }


def normalise(rows):
    """rows: iterable of (file_name, record_no, received_at, xml). Returns a dict of tables."""
    distinct = {}
    for f, n, t, x in rows:
        distinct[(f, n)] = (t, x)
    parsed = {k: (t, parse(x)) for k, (t, x) in distinct.items()}
    kept = {}
    for (f, n), (t, p) in sorted(parsed.items(), key=lambda kv: (kv[1][0], kv[0][0], kv[0][1])):
        if p is None or p["pmid"] is None:
            continue
        kept.setdefault(p["pmid"], p)
    pmids = sorted(kept)
    journals = {}
    for pm in pmids:
        p = kept[pm]
        if p["issn"] is not None and p["issn"] not in journals:
            journals[p["issn"]] = (p["journal_title"], p["iso_abbr"])
    journals["0000-0000"] = ("unknown", "unknown")
    authors = {}
    for pm in pmids:
        for a in kept[pm]["authors"]:
            key = (a[0], a[1])
            if key not in authors:
                authors[key] = (len(authors) + 1, a[2], a[3])
    authorships = []
    for pm in pmids:
        seen = []
        for a in kept[pm]["authors"]:
            aid = authors[(a[0], a[1])][0]
            if aid not in seen:
                seen.append(aid)
        if not kept[pm]["authors"]:
            seen = [None]
        authorships += [(pm, aid) for aid in seen]
    articles = {
        pm: (p["issn"] or "0000-0000", p["article_title"], p["volume"], p["issue"], *p["date"])
        for pm, p in kept.items()
    }
    quarantine = {
        k: ("malformed" if p is None else "pmid_missing")
        for k, (t, p) in parsed.items()
        if p is None or p["pmid"] is None
    }
    return {
        "parsed": parsed,
        "kept": kept,
        "journals": journals,
        "authors": authors,
        "authorships": [(i + 1, aid, pm) for i, (pm, aid) in enumerate(authorships)],
        "articles": articles,
        "quarantine": quarantine,
    }
