"""Corrections of articles against plain Python over ElementTree."""

import os

import pytest

from relwright.plans.corrections import FIELDS, run_article_corrections
from tests import xml_oracle as O


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = {(r.file_name, r.record_no): r for r in spark.read.parquet(os.path.join(base, "article_xml.parquet")).collect()}
    copies = {}
    for r in sorted(rows.values(), key=lambda r: (r.received_at, r.file_name, r.record_no)):
        p = O.parse(r.xml)
        if p and p["pmid"] is not None:
            names = "; ".join(f"{a[0]}, {a[1]}" for a in dict.fromkeys(a[:2] for a in p["authors"]))
            values = ("0000-0000" if p["issn"] is None else p["issn"], p["article_title"], p["volume"], p["issue"], *map(str, p["date"]), names if p["authors"] else None)
            copies.setdefault(p["pmid"], []).append(values)
    want = {(pmid, f, a, b) for pmid, c in copies.items() for f, a, b in zip(FIELDS, c[0], c[-1], strict=True) if a != b}
    got = [tuple(r) for r in run_article_corrections(spark, base).collect()]
    assert want and len(got) == len(want) and set(got) == want
