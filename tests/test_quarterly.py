"""The quarterly run from archives to published report, and store consolidation."""

from datetime import datetime

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from test_decode import make_zip

from marketlake import jobs
from marketlake.operators import report as report_ops
from marketlake.plans import quarterly
from marketlake.plans.report import report_build
from marketlake.schemas import ARCHIVE_LISTING, FILING_STORE, ISSUERS
from marketlake.sources.store import read_filing_store
from marketlake.sources.tables import read_table
from marketlake.sources.tickers import positional_tickers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def as_text(df):
    return sorted(map(str, df.collect()))


def test_report_equals_the_metrics_of_the_loaded_documents(spark, tables, scratch):
    published = jobs.quarterly_report_run(spark, tables, out_dir=f"{scratch}/run")
    loaded = jobs.filing_ingest(spark, tables, out_dir=f"{scratch}/load").where("tahun = '2025' and triwulan = 'TW1'")
    expected = report_ops.sector_metrics(report_ops.with_sector(loaded, read_table(spark, tables, "issuers")))
    rows = published.collect()
    assert sorted(map(str, rows)) == as_text(expected.select(*published.columns))
    assert [r.emiten or "" for r in rows] == sorted(r.emiten or "" for r in rows) and rows


def filing(ticker, assets, landed, broken=False):
    """A made-up landed archive with one fact."""
    xml = f'<r><Assets contextRef="CurrentYearInstant">{assets}</Assets></r>'
    content = b"<html>busy</html>" if broken else make_zip([("instance.xbrl", xml.encode())])
    return f"s3a://l/filings/2025/TW1/{ticker}/{landed:%H%M}.zip", landed, len(content), content


def stored(_id, ticker, assets, stamp, collection="idx_lapkeu2025TW1", tahun="2025", triwulan="TW1"):
    """A made-up stored document with one fact, or none."""
    key = "Assets_CurrentYearInstant"
    facts = None if assets is None else {key: (assets, "CurrentYearInstant", "Assets")}
    return _id, collection, ticker, tahun, triwulan, None, facts, (stamp,)


def test_replaced_filings_count_with_their_new_facts(spark, scratch):
    tickers = spark.createDataFrame([("AAAA",), ("BBBB",), ("CCCC",), ("DDDD",)], "ticker string")
    listing = spark.createDataFrame(
        [filing("AAAA", 20, datetime(2025, 4, 30, 9)), filing("BBBB", 0, datetime(2025, 4, 30, 9), broken=True),
         filing("CCCC", 30, datetime(2025, 4, 30, 9))], ARCHIVE_LISTING)
    store = spark.createDataFrame(
        [stored("1", "AAAA", "10", "2099-01-01T00:00:00"), stored("2", "BBBB", "11", "2025-01-01T00:00:00"),
         stored("3", "AAAA", "12", "2099-01-02T00:00:00", triwulan=None), stored("4", None, "13", None),
         stored("5", "EEEE", "14", "2025-01-01T00:00:00"), stored("6", "EEEE", None, "2025-01-02T00:00:00", tahun=None),
         stored("7", "AAAA", "15", "2025-01-01T00:00:00", "idx_lapkeu2024TW4", "2024", "TW4")], FILING_STORE)
    issuers = spark.createDataFrame([("AAAA", "A", "Banks", None, None, None)], ISSUERS)
    run = quarterly.quarterly_report_run(tickers, listing, store, issuers, "2025-05-12", f"{scratch}/q")
    assert {r.emiten: r.total_assets for r in run.report.collect()} == {None: 13, "AAAA": 20, "BBBB": 11, "CCCC": 30, "EEEE": None}
    assert [(r.ticker, r.reason) for r in run.load.rejects.collect()] == [("BBBB", "not_zip")]
    assert [r.ticker for r in run.load.missing.collect()] == ["DDDD"]
    # Running again over the store that the run left publishes the same rows.
    left = read_filing_store(spark, run.load.store_path)
    again = quarterly.quarterly_report_run(tickers, listing, left, issuers, "2025-05-12", f"{scratch}/again")
    assert as_text(again.report) == as_text(run.report)


def test_other_periods_stay_published_and_empty_ones_are_skipped(spark, scratch):
    none = spark.createDataFrame([], ARCHIVE_LISTING)
    tickers = spark.createDataFrame([("AAAA",)], "ticker string")
    issuers = spark.createDataFrame([], ISSUERS)
    old = spark.createDataFrame([stored("7", "AAAA", "15", None, "idx_lapkeu2024TW4", "2024", "TW4")], FILING_STORE)
    report = f"{scratch}/report"
    first = report_build(old, issuers, "2025-01-12", f"{scratch}/staging", report, fmt="json")
    run = quarterly.quarterly_report_run(
        tickers, none, old, issuers, "2025-05-12", f"{scratch}/q", report_path=report, fmt="json")
    assert run.report.count() == 0 and first.count() == 1


def test_store_consolidation(spark, tables, scratch):
    best, copies = {}, {}
    for r in read_table(spark, tables, "filing_store").withColumn(
        "time", F.expr("try_to_timestamp(processed_date['$date'])")
    ).collect():
        name = r.collection[-7:]
        named = name if name[:4].isdigit() and name[4:6] == "TW" else None
        key = (r.ticker, r.tahun or (named and named[:4]), r.triwulan or (named and named[4:]))
        if None not in key:
            rank = (r.time or datetime.min, r._id)
            copies[key] = copies.get(key, 0) + 1
            if key not in best or rank > best[key][0]:
                best[key] = rank, r
    rows = jobs.store_consolidation(spark, tables, out_dir=f"{scratch}/merged").collect()
    assert len(rows) == len(best)
    for r in rows:
        _, doc = best[r.ticker, r.tahun, r.triwulan]
        facts = {k: ((f.value or "").strip(), f.context, f.name) for k, f in (doc.facts or {}).items()}
        assert (r.source_id, r.n_docs) == (doc._id, copies[r.ticker, r.tahun, r.triwulan])
        assert {k: tuple(f) for k, f in r.facts.items()} == facts and r.n_facts == len(facts)
        assert r.collection == f"idx_lapkeu{r.tahun}{r.triwulan}"
    # Consolidating the result again changes nothing.
    again = quarterly.store_consolidation(read_filing_store(spark, f"{scratch}/merged/store"), f"{scratch}/again")
    assert {r._id: r.facts for r in again.documents.collect()} == {r.source_id: r.facts for r in rows}


def test_documents_without_a_complete_key_are_quarantined(spark, scratch):
    store = spark.createDataFrame(
        [stored("1", None, "1", None), stored("2", "AAAA", "2", None, "archive", None, "TW1"),
         stored("3", "AAAA", "3", "unreadable", "Lapkeu2025TW1", None, None), stored("4", "AAAA", " 4 ", "2025-01-01T00:00:00")],
        FILING_STORE)
    merged = quarterly.store_consolidation(store, f"{scratch}/merged")
    assert {(r._id, r.reason) for r in merged.quarantine.collect()} == {("1", "no_ticker"), ("2", "no_period")}
    assert [(r._id, r.n_docs, r.facts["Assets_CurrentYearInstant"].value) for r in merged.documents.collect()] == [("4", 2, "4")]
