"""Publication records as XML: the declared record schema and a one-pass parser.

Every leaf is read as a string (numbers are cast later with ``try_cast``), elements that
the document shape lets repeat are arrays, and blanks around text are kept. A record
that is not well-formed XML keeps its text in ``_corrupt_record`` and nulls elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.operators.relational import positions

S = T.StringType()


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t)


def _fields(*names: str, dtype: T.DataType = S) -> list[T.StructField]:
    return [T.StructField(n, dtype) for n in names]


AUTHOR = T.StructType(
    [T.StructField("_ValidYN", S)]
    + _fields("LastName", "ForeName", "Initials", "Suffix", "CollectiveName", dtype=_arr(S))
    + _fields("AffiliationInfo", dtype=_arr(T.StructType(_fields("Affiliation", dtype=_arr(S)))))
)

PUB_DATE = T.StructType(_fields("Year", "Month", "Day", "MedlineDate", "Season"))

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("_PMID", S),
        T.StructField(
            "PubDetails",
            T.StructType(
                [
                    T.StructField(
                        "Journal",
                        T.StructType(
                            [
                                T.StructField(
                                    "ISSN", _arr(T.StructType(_fields("_VALUE", "_IssnType")))
                                ),
                                T.StructField(
                                    "JournalIssue",
                                    T.StructType(
                                        [
                                            T.StructField("_CitedMedium", S),
                                            T.StructField("Volume", _arr(S)),
                                            T.StructField("Issue", _arr(S)),
                                            T.StructField("PubDate", PUB_DATE),
                                        ]
                                    ),
                                ),
                                T.StructField("Title", S),
                                T.StructField("ISOAbbreviation", S),
                            ]
                        ),
                    ),
                    T.StructField("ArticleTitle", S),
                    T.StructField(
                        "AuthorList",
                        T.StructType(
                            [T.StructField("_CompleteYN", S), T.StructField("Author", _arr(AUTHOR))]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("_corrupt_record", S),
    ]
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}


#: A record between an outer element's start and a mark for its end. What the record's own
#: element does not hold shows up as a second element, as text, or by hiding the mark.
WRAPPED_SCHEMA = T.StructType([
    T.StructField("Article", T.ArrayType(ARTICLE_SCHEMA)),
    T.StructField("end-of-record", T.StringType()),
    T.StructField("xs_any", T.ArrayType(T.StringType())),
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])
#: An XML declaration and a document type, which may stand only before the root.
PROLOG = r"^(<\?xml\s[^>]*\?>)?(\s*<!DOCTYPE[^>\[]*(\[[^\]]*\])?\s*>)?"


def parse_records(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add ``rec``, the parsed record, and ``well_formed`` next to the raw columns, parsing each text once.

    A text is well-formed when the parser accepts it to its end and it holds exactly one
    root element with nothing but blanks, comments and processing instructions around it.
    ``rec`` is null unless that root is an Article.

    The parse sits inside a one-element ``explode``: the optimizer pushes filters
    through plain projections, which would copy the parse into every filter on a
    parsed field, but it does not push them below a generator that produces the
    filtered column.
    """
    wrapped = F.concat(F.lit("<record>"), F.regexp_replace(xml_col, PROLOG, ""), F.lit("<end-of-record/></record>"))
    parsed = records.select("*", F.explode(F.array(F.from_xml(wrapped, WRAPPED_SCHEMA, XML_OPTIONS))).alias("_doc"))
    doc = F.col("_doc")
    roots = F.coalesce(F.size(doc["Article"]), F.lit(0)) + F.coalesce(F.size(doc["xs_any"]), F.lit(0))
    whole = (
        doc["_corrupt_record"].isNull() & doc["end-of-record"].isNotNull() & (roots == 1)
        & (F.trim(F.coalesce(doc["_VALUE"], F.lit(""))) == "")
    )
    return parsed.select("*", first_text(doc["Article"]).alias("rec"), F.coalesce(whole, F.lit(False)).alias("well_formed")).drop("_doc")


def scan_xml_files(spark: SparkSession, paths: str | list[str], row_tag: str = "Article") -> DataFrame:
    """Read XML files holding many records, one row per ``row_tag`` element.

    Files are read whole by Spark's XML source, so parallelism comes from many files.
    The raw text of each record is not kept; use ``parse_records`` on a text column
    when the records arrive one per row.
    """
    return (
        spark.read.options(rowTag=row_tag, **XML_OPTIONS)
        .schema(ARTICLE_SCHEMA)
        .xml(paths)
    )


#: An empty Article, or one from its start to the end of the text.
ARTICLE_START = r"(?s)<Article(?:\s[^<>]*)?/>|<Article[\s>].*\z"


def scan_record_files(spark: SparkSession, paths: str | list[str], folders: bool = False) -> DataFrame:
    """The Article elements of XML files as raw records: (file_name, record_no, received_at, xml).

    ``record_no`` numbers a file's Articles from 1 in document order; ``received_at`` is
    null, as files carry no arrival time. Files are read up to each ``</Article>``, so one
    large file is split over many tasks; that end tag must not stand in comments or CDATA.
    With ``folders`` a file is what lies in a folder ``file_name=<name>``, as Spark writes it.
    """
    reader = spark.read.schema("value string, file_name string" if folders else "value string")
    chunks = reader.option("lineSep", "</Article>").text(paths)
    name = F.col("file_name") if folders else F.col("_metadata.file_name")
    placed = chunks.select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_chunk"), "value",
    )
    found = placed.select(
        "file_name", "_path", "_block", "_chunk", F.posexplode(F.regexp_extract_all("value", F.lit(ARTICLE_START), F.lit(0))).alias("_piece", "xml")
    )
    closed = F.col("xml").rlike(r"^<Article(\s[^<>]*)?/>$")
    texts = found.withColumn("xml", F.when(closed, F.col("xml")).otherwise(F.concat("xml", F.lit("</Article>"))))
    numbered = positions(texts, ["file_name"], ["_path", "_block", "_chunk", "_piece"], "record_no")
    return numbered.select("file_name", F.col("record_no").cast("int"), F.lit(None).cast("timestamp").alias("received_at"), "xml")


def whole_number(text: Column, dtype: str = "bigint") -> Column:
    """``text`` as a whole number when it is one (optional sign, digits only), else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(dtype))


def first_text(arr: Column) -> Column:
    """The first element of an array column, null for a null or empty array."""
    return F.try_element_at(arr, F.lit(1))


def element_text(xml: Column, parsed: Column, path: str) -> Column:
    """Text content of a mixed-content element: markup removed, inner text kept.

    The parser keeps child markup inside a string field; for those rows the text is
    taken with an XPath string value, which drops tags and decodes entities.
    """
    return F.when(parsed.contains("<"), F.xpath_string(xml, F.lit(path))).otherwise(parsed)


#: A private-use character that marks where an element starts.
START = "\ue000"


def element_texts(xml: Column, name: str, path: str) -> Column:
    """The text of every ``name`` element under ``path``, in document order: markup removed, inner text kept."""
    tag = rf"<{name}(\s[^<>]*)?"
    marked = F.regexp_replace(xml, f"{tag}(?<!/)>", f"$0{START}")
    marked = F.regexp_replace(marked, f"{tag}/>", f"<{name}>{START}</{name}>")
    nodes = F.xpath(marked, F.lit(f"{path}/{name}//text()"))
    return F.slice(F.split(F.array_join(nodes, ""), START), 2, 1 << 30)
