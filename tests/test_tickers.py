"""Ticker list readers on lines built here."""

import pytest
from conftest import data_dir

from marketlake import jobs
from marketlake.sources.tickers import named_tickers, positional_tickers

SCHEMA = "line_id long, list_name string, line_no long, line string"


def lines(spark, list_name, texts):
    return spark.createDataFrame([(i, list_name, i, t) for i, t in enumerate(texts)], SCHEMA)


def test_positional_list(spark):
    # Made-up list lines with the usual damage: BOM header, blanks, padding, second column.
    texts = ["﻿Kode Emiten", " LYGN  ", "", "   ", "abcd", "EFGH,PT Efgh", "IJKL\t", "MNOP.JK", "N/A", "LYGN"]
    got = [tuple(r) for r in positional_tickers(lines(spark, "filings", texts)).collect()]
    assert got == [(1, "LYGN"), (4, "abcd"), (5, "EFGH"), (6, "IJKL"), (7, "MNOP.JK"), (8, "N/A"), (9, "LYGN")]


def test_named_list_keeps_codes_as_written(spark):
    texts = ["emiten", "TNMX", " ABCD ", "", "   ", "abcd", "QVFO,PT Rako Tbk", "TNMX"]
    got = [tuple(r) for r in named_tickers(lines(spark, "prices", texts)).collect()]
    assert got == [(1, "TNMX"), (2, " ABCD "), (4, "   "), (5, "abcd"), (6, "QVFO"), (7, "TNMX")]


def test_named_list_finds_the_column_by_header(spark):
    texts = ["nama,emiten", "PT A,ABCD", "PT B"]
    assert [tuple(r) for r in named_tickers(lines(spark, "prices", texts)).collect()] == [(1, "ABCD")]
    with pytest.raises(Exception, match="no column"):
        named_tickers(lines(spark, "prices", ["kode", "X"])).collect()


def test_lists_from_csv_files(spark, scratch):
    from marketlake.sources.tickers import csv_lines

    with open(f"{scratch}/prices.csv", "w", encoding="utf-8") as out:
        out.write("emiten\nTNMX\n ABCD \n\nTRUE\nQVFO,PT Rako Tbk")
    with open(f"{scratch}/filings.csv", "w", encoding="utf-8") as out:
        out.write("﻿Kode Emiten\n LYGN  \n\n   \nPSWS\n")
    named = named_tickers(csv_lines(spark, f"{scratch}/prices.csv", "prices"))
    assert [r["ticker"] for r in named.orderBy("line_no").collect()] == ["TNMX", " ABCD ", "TRUE", "QVFO"]
    positional = positional_tickers(csv_lines(spark, f"{scratch}/filings.csv", "filings"))
    assert [r["ticker"] for r in positional.orderBy("line_no").collect()] == ["LYGN", "PSWS"]


def test_positional_list_without_header(spark):
    # Made-up headerless list, as the standalone loader reads it.
    got = positional_tickers(lines(spark, "filings", ["AAAA", " BBBB ", ""]), skip_first=False)
    assert [tuple(r) for r in got.collect()] == [(0, "AAAA"), (1, "BBBB")]


def test_named_list_reads_quoted_fields_before_its_column(spark):
    lines = spark.createDataFrame(
        [(1, "prices", 0, "name,emiten,board"), (2, "prices", 1, '"Bank, of ""A""",AAAA,Main'), (3, "prices", 2, 'x,"B,BB"'),
         (4, "prices", 3, ",CCCC"), (5, "prices", 4, "only")],
        "line_id long, list_name string, line_no long, line string",
    )
    assert [r["ticker"] for r in named_tickers(lines).orderBy("line_no").collect()] == ["AAAA", "B,BB", "CCCC"]


def test_price_load_reports_unanswered_tickers(spark):
    tables = data_dir("sf0.01")
    listed = {r["ticker"] for r in jobs.ticker_list_named(spark, tables).collect()}
    replies = spark.read.parquet(f"{tables}/price_replies.parquet").where("run_date = '2025-05-12'")
    symbols = {r["symbol"] for r in replies.select("symbol").collect()}
    rows = jobs.price_ingest_missing(spark, tables).collect()
    assert sorted(r["ticker"] for r in rows) == sorted(t for t in listed if f"{t}.JK" not in symbols)
    assert {str(r["run_date"]) for r in rows} <= {"2025-05-12"}
