"""Publication normalisation and the warehouse: small built cases and a brute-force
ElementTree check over whole tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relwright.plans import publications as P
from relwright.plans import warehouse as W
from tests import xml_oracle as O


def _article(pmid, issn, date, authors):
    issn_xml = f'<ISSN IssnType="Print">{issn}</ISSN>' if issn else ""
    author_xml = "".join(authors)
    return (
        f'<Article PMID="{pmid}"><PubDetails><Journal>{issn_xml}<JournalIssue CitedMedium="Print">'
        f"<Volume>1</Volume><PubDate>{date}</PubDate></JournalIssue><Title>J{issn}</Title>"
        f"<ISOAbbreviation>J</ISOAbbreviation></Journal><ArticleTitle>T{pmid}</ArticleTitle>"
        f'<AuthorList CompleteYN="Y">{author_xml}</AuthorList></PubDetails></Article>'
    )


def _person(last, fore):
    return f'<Author ValidYN="Y"><LastName>{last}</LastName><ForeName>{fore}</ForeName></Author>'


SIX = [
    _article(1, "1111-1111", "<Year>2001</Year><Month>Jan</Month><Day>15</Day>", [_person("Ames", "Kit"), _person("Boyd", "Lee")]),
    _article(2, "1111-1111", "<Year>2001</Year><Month>Feb</Month>", [_person("Ames", "Kit"), _person("Ames", "Kit")]),
    _article(3, "1111-1111", "<MedlineDate>2001 Jul-Aug</MedlineDate>", ['<Author ValidYN="Y"><CollectiveName>Group</CollectiveName></Author>']),
    _article(4, "1111-1111", "<Year>2001</Year>", []),
    _article(5, "2222-2222", "<MedlineDate>2002 Spring</MedlineDate>", [_person("Boyd", "Lee")]),
    _article(6, None, "<Year>2003</Year><Month>Dec</Month>", [_person("Cruz", "Max")]),
]


@pytest.fixture(scope="module")
def six(spark):
    rows = [("f.xml", i + 1, i, x) for i, x in enumerate(SIX)]
    raw = spark.createDataFrame(rows, "file_name string, record_no int, t long, xml string").select(
        "file_name", "record_no", F.timestamp_seconds("t").alias("received_at"), "xml"
    )
    return P.Normalised(raw)


def test_six_records_normalise(six):
    assert {r.issn for r in six.journals().collect()} == {"1111-1111", "2222-2222", "0000-0000"}
    authors = {(r.last_name, r.fore_name): r.aid for r in six.authors().collect()}
    assert authors == {("Ames", "Kit"): 1, ("Boyd", "Lee"): 2, ("None", "None"): 3, ("Cruz", "Max"): 4}
    ships = sorted((r.asid, r.pmid, r.aid) for r in six.authorships().collect())
    assert ships == [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 3), (5, 4, None), (6, 5, 2), (7, 6, 4)]
    dates = {r.pmid: (r.year, r.month, r.day) for r in six.articles().collect()}
    assert dates == {1: (2001, 1, 15), 2: (2001, 2, 0), 3: (2001, 7, 0), 4: (2001, 0, 0),
                     5: (2002, 0, 0), 6: (2003, 12, 0)}
    assert {r.pmid: r.journal for r in six.articles().collect()}[6] == "0000-0000"


def test_six_records_warehouse(six, tmp_path):
    arts, ships = six.articles(), six.authorships()
    assert W.time_dimension(arts).count() == 12
    fact = W.build_warehouse(arts, ships, str(tmp_path / "wh"))
    assert fact.count() == 12
    assert fact.select("jfid").distinct().count() == 12
    j = {r.month: (r.num_articles, r.num_authors) for r in fact.filter("issn = '1111-1111' AND year = 2001").collect()}
    assert j == {0: (1, 0), 1: (1, 2), 2: (1, 1), 7: (1, 1), 13: (4, 4), 14: (2, 3), 16: (1, 1)}
    d = {r.month: r.distinct_authors for r in W.distinct_authors_rollup(arts, ships)
         .filter("issn = '1111-1111' AND year = 2001").collect()}
    assert d == {0: 0, 1: 2, 2: 1, 7: 1, 13: 3, 14: 2, 16: 1}
    top = W.top_journals(W.yearly_rollup(W.monthly_fact(arts, ships)), 2000, 2003, 5).collect()
    assert [(r.issn, r.rank) for r in top][0] == ("1111-1111", 1)


def test_year_equals_quarters_plus_unknown(six):
    fact = W.monthly_fact(six.articles(), six.authorships())
    years = {(r.issn, r.year): r.num_articles for r in W.yearly_rollup(fact).collect()}
    quarters = {}
    for r in W.quarterly_rollup(fact).collect():
        quarters[(r.issn, r.year)] = quarters.get((r.issn, r.year), 0) + r.num_articles
    unknown = {(r.issn, r.year): r.num_articles for r in fact.filter("month = 0").collect()}
    for k, n in years.items():
        assert n == quarters.get(k, 0) + unknown.get(k, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pdf = pq.read_table(os.path.join(base, "article_xml.parquet")).to_pandas()
    exp = O.normalise(zip(pdf.file_name, pdf.record_no, pdf.received_at, pdf.xml))
    n = P.Normalised(P.raw_records(spark, base))
    assert {r.issn: (r.title, r.iso_abbr) for r in n.journals().collect()} == exp["journals"]
    assert {(r.last_name, r.fore_name): (r.aid, r.initials, r.suffix) for r in n.authors().collect()} == exp["authors"]
    assert {r.pmid: tuple(r)[1:] for r in n.articles().collect()} == exp["articles"]
    assert sorted(tuple(r) for r in n.authorships().collect()) == sorted(exp["authorships"])
    got_q = {(r.file_name, r.record_no): r.reason for r in n.quarantine().collect()}
    assert got_q == exp["quarantine"]


def test_parse_matches_brute_force(spark, data_root):
    base = os.path.join(data_root, "odd")
    pdf = pq.read_table(os.path.join(base, "article_xml.parquet")).to_pandas()
    exp = O.normalise(zip(pdf.file_name, pdf.record_no, pdf.received_at, pdf.xml))
    got = {(r.file_name, r.record_no): r for r in P.parse_article_xml(P.raw_records(spark, base)).collect()}
    assert len(got) == len(exp["parsed"])
    for k, (_, p) in exp["parsed"].items():
        r = got[k]
        assert r.well_formed == (p is not None)
        if p is not None:
            assert (r.pmid, r.issn, r.issn_count, r.volume, r.issue, r.journal_title, r.article_title,
                    r.author_count) == (p["pmid"], p["issn"], p["issn_count"], p["volume"], p["issue"],
                                        p["journal_title"], p["article_title"], p["author_count"])


def test_validate_rules(spark):
    rows = [
        ("a", 1, 0, '<Article><PubDetails><Journal><ISSN>1</ISSN><JournalIssue><PubDate/></JournalIssue>'
                    '</Journal><AuthorList><Author/></AuthorList></PubDetails></Article>'),
        ("a", 2, 0, '<Article PMID="2"><PubDetails>'),  # made-up truncated record
        ("a", 2, 0, '<Article PMID="2"><PubDetails>'),
    ]
    raw = spark.createDataFrame(rows, "file_name string, record_no int, t long, xml string").select(
        "file_name", "record_no", F.timestamp_seconds("t").alias("received_at"), "xml")
    got = {(r.record_no, r.rule) for r in P.validate_article_xml(raw).collect()}
    assert got == {
        (1, "pmid_missing"), (1, "journal_title_missing"), (1, "iso_abbreviation_missing"),
        (1, "article_title_missing"), (1, "issn_type_missing"), (1, "cited_medium_missing"),
        (1, "complete_yn_missing"), (1, "valid_yn_missing"), (2, "malformed"),
    }


def _rules_by_hand(p):
    if p is None:
        return {"malformed"}
    flags = {
        "pmid_missing": p["pmid"] is None,
        "journal_missing": not p["journal"],
        "journal_issue_missing": not p["journal_issue"],
        "pub_date_missing": not p["pub_date"],
        "journal_title_missing": not p["has_title"],
        "iso_abbreviation_missing": not p["has_iso"],
        "article_title_missing": not p["has_article_title"],
        "author_list_missing": not p["author_list"],
        "issn_type_missing": p["issn_type_gap"],
        "cited_medium_missing": p["cited_gap"],
        "complete_yn_missing": p["complete_gap"],
        "valid_yn_missing": p["valid_gap"],
    }
    return {k for k, v in flags.items() if v}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pdf = pq.read_table(os.path.join(base, "article_xml.parquet")).to_pandas()
    exp = O.normalise(zip(pdf.file_name, pdf.record_no, pdf.received_at, pdf.xml))
    want = {(f, n, rule) for (f, n), (_, p) in exp["parsed"].items() for rule in _rules_by_hand(p)}
    got = {(r.file_name, r.record_no, r.rule) for r in P.run_validate_article_xml(spark, base).collect()}
    assert got == want


def test_journal_title_variants_by_hand(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pdf = pq.read_table(os.path.join(base, "article_xml.parquet")).to_pandas()
    exp = O.normalise(zip(pdf.file_name, pdf.record_no, pdf.received_at, pdf.xml))
    titles = {}
    for p in exp["kept"].values():
        if p["issn"] is not None and p["journal_title"] is not None:
            titles.setdefault(p["issn"], []).append(p["journal_title"])
    want = {i: (len(set(t)), len({x.strip().lower() for x in t}), len(t)) for i, t in titles.items() if len(set(t)) > 1}
    got = {r.issn: (r.title_variants, r.normalised_variants, r.records)
           for r in P.run_journal_title_variants(spark, base).collect()}
    assert got == want


def test_time_hierarchy(six):
    td = W.time_dimension(six.articles())
    got = {(r.tid, r.parent_tid) for r in W.time_hierarchy(td).collect()}
    unknown = {(r.tid, r.tid + 13) for r in td.filter("month = 0").collect()}  # the year alone
    assert {x for x in got if x[0] % 100 == 0} == unknown
    assert got - unknown == {(200101, 200113), (200101, 200114), (200102, 200113), (200102, 200114),
                   (200107, 200113), (200107, 200116), (200312, 200313), (200312, 200317)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counting_authors_by_name_equals_by_id(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    n = P.Normalised(P.raw_records(spark, base))
    arts, ships = n.articles(), n.authorships()

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(W.run_monthly_journal_fact(spark, base)) == rows(W.monthly_fact(arts, ships))
    assert rows(W.run_distinct_authors_rollup(spark, base)) == rows(W.distinct_authors_rollup(arts, ships))
    assert rows(W.run_monthly_fact_strict_months(spark, base)) == rows(W.monthly_fact_strict_months(n.kept, ships))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_file_report_by_hand(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pdf = pq.read_table(os.path.join(base, "article_xml.parquet")).to_pandas()
    exp = O.normalise(zip(pdf.file_name, pdf.record_no, pdf.received_at, pdf.xml))
    by_time, by_name = {}, {}
    for (f, n), (t, p) in exp["parsed"].items():
        if p is None or p["pmid"] is None:
            continue
        pm = p["pmid"]
        if pm not in by_time or (t, f, n) < by_time[pm]:
            by_time[pm] = (t, f, n)
        if pm not in by_name or (f, n) < by_name[pm]:
            by_name[pm] = (f, n)
    want = {pm: (by_time[pm][1], by_time[pm][2], by_name[pm][0], by_name[pm][1])
            for pm in by_time if by_time[pm][1:] != by_name[pm]}
    got = {r.pmid: (r.kept_file, r.kept_record_no, r.file_order_file, r.file_order_record_no)
           for r in P.run_late_file_report(spark, base).collect()}
    assert got == want


def test_text_after_the_root_is_not_well_formed(spark):
    import xml.etree.ElementTree as ET

    # made-up damaged records: text after the root, a trailing newline, self-closed roots
    cases = ['<Article PMID="6"><PubDetails><ArticleTitle>a</ArticleTitle></PubDetails></Article><junk>',
             '<Article PMID="6"><PubDetails><ArticleTitle>a</ArticleTitle></PubDetails></Article>  \n',
             '<Article PMID="7"/>', '<Article PMID="8"></Article >', '<Article PMID="9"></Article>x']
    good = cases[1].strip()
    cases += [good + " " * 70, good + "<!-- end -->", '<?xml version="1.0"?><Article PMID="7"/>', good + good,
              '<?xml version="1.0"?>\n' + good, ' <?xml version="1.0"?>' + good, good + "</record>", good + "<Other/>", ""]
    raw = spark.createDataFrame([("f", i, 0, c) for i, c in enumerate(cases)],
                                "file_name string, record_no int, t long, xml string").select(
        "file_name", "record_no", F.timestamp_seconds("t").alias("received_at"), "xml")
    got = {r.record_no: r.well_formed for r in P.parse_article_xml(raw).collect()}

    def strict(text):
        try:
            ET.fromstring(text)
            return True
        except ET.ParseError:
            return False

    assert got == {i: strict(c) for i, c in enumerate(cases)}
