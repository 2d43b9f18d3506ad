from marketlake.llm import licenses, queries
from tables import read, same_rows

MIT = licenses.files("marketlake.llm").joinpath("license_texts/MIT.txt").read_text()


def test_equivalent_copies_match_and_others_do_not(spark):
    rows = [
        (1, MIT), (2, "Copyright (c) 2019 Some One\nAll rights reserved.\n\n" + MIT.upper().replace(" ", "  \n")),
        (3, MIT + " And one clause more."), (4, MIT[:300]), (5, None), (6, ""), (7, "...\n\n"),
        (8, "Some article.\n* Released under the MIT Licence *\nMore."), (9, "released under mit license"),
        (10, "It was not released under the MIT License."), (11, "Licensed under CC BY-NC 4.0.\n"), (None, "Licensed under CC-BY 4.0"),
        (9, "released under mit license"), (12, "word " * 50_000),
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, line int, license string")
    same_rows(licenses.find_licenses(docs), [
        (1, "MIT", None), (2, "MIT", None), (8, "MIT", 2), (9, "MIT", None), (9, "MIT", None),
        (11, "CC-BY-NC-4.0", None), (11, "CC-BY-NC-4.0", 1), (None, "CC-BY-4.0", None)])
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_known_texts_match_themselves_only(spark):
    known = licenses.known_licenses(spark)
    found = licenses.find_licenses(known.withColumnRenamed("license", "doc_id")).where("line is null")
    assert found.count() == known.count() and found.where("doc_id != license").count() == 0


def test_spellings(spark):
    text = "Honour the Licence; recognise the acknowledgement at https://a.example of 2-clause licences."
    other = "honor the license recognize the acknowledgment at http://a.example of 2 clause licenses"
    table = spark.createDataFrame([(text, other)], "a string, b string")
    one, two = table.select(*(licenses.canonical_text(licenses.canonical_lines(c)) for c in "ab")).first()
    assert one == two


def test_notices_in_documents(spark):
    docs = read(spark, "sf0.01", "documents")
    folder = docs.inputFiles()[0].rsplit("/", 1)[0]
    found = {r.doc_id for r in queries.license_matches(spark, folder).collect()}
    notices = ("Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
               "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.")
    expected = {r.doc_id for r in docs.collect() if any(n == line for n in notices for line in (r.text or "").split("\n"))}
    assert expected and expected <= found


def test_long_licences_match_as_whole_texts(spark):
    names = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    folder = licenses.files("marketlake.llm").joinpath("license_texts")
    texts = {name: folder.joinpath(f"{name}.txt").read_text("utf-8") for name in names}
    apache = texts["Apache-2.0"]
    # The copyright holder is made up for the test.
    texts["Apache-2.0 applied"] = apache.replace("[yyyy] [name of copyright owner]", "2021 Some One")
    texts["Apache-2.0 terms"] = apache.split("   APPENDIX:")[0]
    docs = spark.createDataFrame([(n, t.replace("\n", "\r\n")) for n, t in texts.items()], "doc_id string, text string")
    same_rows(licenses.find_licenses(docs).where("line is null"), [(n, n.split(" ")[0], None) for n in texts])
    assert licenses.find_licenses(docs.selectExpr("doc_id", "left(text, 5000) text")).where("line is null").count() == 0
