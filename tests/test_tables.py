"""Table helpers: write, declare, append and read back."""

from pyspark.sql import types as T

from relwright.sources import tables


def test_define_write_append_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("number", T.StringType()), T.StructField("length_min", T.IntegerType())])
    location = str(tmp_path / "modules")
    rows = spark.createDataFrame([("0001", 30), ("0002", None)], schema)
    rows.write.parquet(location)
    declared = tables.define_table(spark, "catalogue_modules", schema, location)
    assert sorted(tuple(r) for r in declared.collect()) == [("0001", 30), ("0002", None)]
    tables.append(spark.createDataFrame([("0003", 5)], schema), location)
    spark.catalog.refreshTable("catalogue_modules")
    assert spark.table("catalogue_modules").count() == 3
    again = tables.define_table(spark, "catalogue_modules", schema, location, replace=True)
    assert again.count() == 3
    wider = tables.add_column_if_missing(declared, "title", T.StringType())
    assert "title" in wider.columns and tables.add_column_if_missing(wider, "title", T.StringType()) is wider


def test_xml_files_and_object_files(spark, tmp_path):
    from relwright.sources.files import scan_objects
    from relwright.sources.xml import scan_xml_files

    records = [
        '<Article PMID="1"><PubDetails><ArticleTitle>One &amp; two</ArticleTitle></PubDetails></Article>',
        '<Article PMID="2"><PubDetails><ArticleTitle> Two </ArticleTitle>'
        '<AuthorList CompleteYN="Y"><Author ValidYN="Y"><LastName>Ames</LastName></Author></AuthorList>'
        '</PubDetails></Article>',
    ]
    folder = tmp_path / "xml"
    folder.mkdir()
    (folder / "a.xml").write_text("<Publications>" + "".join(records) + "</Publications>")
    got = {r["_PMID"]: r for r in scan_xml_files(spark, str(folder)).collect()}
    assert got["1"].PubDetails.ArticleTitle == "One & two"
    assert got["2"].PubDetails.ArticleTitle == " Two "
    assert got["2"].PubDetails.AuthorList.Author[0].LastName == ["Ames"]
    objects = tmp_path / "objects"
    objects.mkdir()
    (objects / "Pier #sea.png").write_bytes(b"\x89PNG")
    (objects / "Dock.png #sea").write_bytes(b"xy")
    found = {r.name: bytes(r.content) for r in scan_objects(spark, str(objects)).collect()}
    assert found == {"Pier #sea.png": b"\x89PNG", "Dock.png #sea": b"xy"}


def test_replacing_keeps_earlier_versions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = tables.replace_table(spark.createDataFrame([(1,)], "x int"), path)
    second = tables.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert [r.x for r in first.collect()] == [1]
    assert sorted(r.x for r in tables.read_current(spark, path).collect()) == [2, 3]
    assert second.count() == 2
    assert len([n for n, done in tables.list_folders(spark, path) if done]) == 2
