"""Archives as files: folder scans, the binary-file stream, fetching to the landing folder."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from marketlake.operators import fetch as fetch_ops
from marketlake.operators import filings as ops
from marketlake.operators.decode import decode_archives
from marketlake.plans import acquisition
from marketlake.plans.tickers import filing_manifest
from marketlake.schemas import FILING_STORE
from marketlake.sources.archives import list_landing_folder, scan_archives
from marketlake.sources.tables import read_table
from test_decode import make_zip

PREFIX = "s3a://landing/filings/"


def write_landing(tables: str, root: str) -> dict:
    """Write every landed archive of the table as a file with its landing time."""
    sizes = {}
    for row in pq.read_table(f"{tables}/filing_archives.parquet").to_pylist():
        rel = row["path"][len(PREFIX):]
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(row["content"] or b"")
        stamp = row["modificationTime"].timestamp()
        os.utime(target, (stamp, stamp))
        sizes[rel] = len(row["content"] or b"")
    return sizes


def facts_by_key(df):
    return {
        (r["ticker"], r["tahun"], r["triwulan"], r["fact_key"]): r["value"] for r in df.collect()
    }


def keyed_facts(listing):
    scanned = scan_archives(listing).select("path", "ticker", "tahun", "triwulan", "modificationTime", "content")
    return ops.winner_facts(ops.choose_winners(decode_archives(scanned)))


def test_folder_scan_matches_table(spark, scratch):
    tables = data_dir("sf0.01")
    sizes = write_landing(tables, f"{scratch}/landing")
    listed = {
        r["path"].split("/landing/", 1)[1]
        for r in list_landing_folder(spark, f"{scratch}/landing").select("path").collect()
    }
    finished = {rel for rel, n in sizes.items() if rel.lower().endswith(".zip") and n > 0}
    assert listed == finished
    from_files = facts_by_key(keyed_facts(list_landing_folder(spark, f"{scratch}/landing")))
    from_table = facts_by_key(keyed_facts(read_table(spark, tables, "filing_archives")))
    assert from_files == from_table


def test_fetch_to_landing_end_to_end(spark, scratch):
    # A made-up download site with two archives; the third ticker is missing there.
    site = f"{scratch}/site/Laporan Keuangan Tahun 2025/TW1"
    for ticker, value in (("AAAA", "1"), ("BBBB", "2")):
        os.makedirs(f"{site}/{ticker}")
        with open(f"{site}/{ticker}/instance.zip", "wb") as out:
            out.write(make_zip([("instance.xbrl", f'<r><Cash contextRef="C">{value}</Cash></r>'.encode())]))
    schema = "line_id long, list_name string, line_no long, line string"
    lines = spark.createDataFrame(
        [(0, "filings", 0, "Kode"), (1, "filings", 1, "AAAA"), (2, "filings", 2, "BBBB"), (3, "filings", 3, "CCCC")],
        schema,
    )
    from marketlake.sources.tickers import positional_tickers

    empty = spark.createDataFrame([], "path string, modificationTime timestamp, length long, content binary")
    manifest = filing_manifest(positional_tickers(lines), empty, "2025-05-12", f"file://{scratch}/site/")
    fetched = acquisition.fetch_to_landing(
        manifest, f"{scratch}/fetched", f"{scratch}/landing", timeout=5, pause=0.0, concurrency=2
    )
    outcome = {r["ticker"]: r["reason"] is None for r in fetched.collect()}
    assert outcome == {"AAAA": True, "BBBB": True, "CCCC": False}
    facts = facts_by_key(keyed_facts(list_landing_folder(spark, f"{scratch}/landing")))
    assert facts == {("AAAA", "2025", "TW1", "Cash_C"): "1", ("BBBB", "2025", "TW1", "Cash_C"): "2"}


def test_quarterly_flow_fetches_only_what_is_missing(spark, scratch):
    # A made-up download site; AAAA has already landed, BBBB is fetched.
    site = f"{scratch}/site/Laporan Keuangan Tahun 2025/TW1"
    for ticker, value in (("AAAA", "1"), ("BBBB", "2")):
        os.makedirs(f"{site}/{ticker}")
        with open(f"{site}/{ticker}/instance.zip", "wb") as out:
            out.write(make_zip([("instance.xbrl", f'<r><Cash contextRef="C">{value}</Cash></r>'.encode())]))
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/2025/TW1/AAAA")
    with open(f"{landing}/2025/TW1/AAAA/instance.zip", "wb") as out:
        out.write(make_zip([("instance.xbrl", b'<r><Cash contextRef="C">9</Cash></r>')]))
    schema = "line_id long, list_name string, line_no long, line string"
    lines = spark.createDataFrame(
        [(0, "filings", 0, "Kode"), (1, "filings", 1, "AAAA"), (2, "filings", 2, " BBBB ")], schema
    )
    store = spark.createDataFrame([], read_table(spark, data_dir("sf0.001"), "filing_store").schema)
    load = acquisition.acquire_and_ingest(
        spark, lines, store, "2025-05-12", f"file://{scratch}/site/", landing, f"{scratch}/out",
        pause=0.0,
    )
    rows = {r["ticker"]: (r["action"], r["facts"]["Cash_C"]["value"]) for r in load.result.collect()}
    assert rows == {"AAAA": ("inserted", "9"), "BBBB": ("inserted", "2")}
    import glob

    fetched = spark.read.parquet(*glob.glob(f"{scratch}/out/runs/fetch-*/fetched"))
    assert [r["ticker"] for r in fetched.collect()] == ["BBBB"]


def put_archive(path, value=None):
    """A made-up file of the download site: a filing with one fact, or an error page."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    xml = f'<r><Cash contextRef="C">{value}</Cash></r>'.encode()
    with open(path, "wb") as out:
        out.write(b"<html>busy</html>" if value is None else make_zip([("instance.xbrl", xml)]))


def test_bad_downloads_are_fetched_again_by_the_next_run(spark, scratch):
    site, landing = f"{scratch}/site/Laporan Keuangan Tahun 2025/TW1", f"{scratch}/landing"
    put_archive(f"{site}/AAAA/instance.zip")
    put_archive(f"{site}/B:B+1/instance.zip", 2)
    lines = spark.createDataFrame(
        [(0, "filings", 0, "Kode"), (1, "filings", 1, "AAAA"), (2, "filings", 2, "B:B+1")],
        "line_id long, list_name string, line_no long, line string",
    )
    store = spark.createDataFrame([], FILING_STORE)

    def run():
        load = acquisition.acquire_and_ingest(
            spark, lines, store, "2025-05-12", f"file://{scratch}/site/", landing, f"{scratch}/out", pause=0.0)
        return {r.ticker: r.facts["Cash_C"].value for r in load.result.collect()}

    assert run() == {"B:B+1": "2"}
    put_archive(f"{site}/AAAA/instance.zip", 1)
    put_archive(f"{site}/B:B+1/instance.zip", 3)
    assert run() == {"AAAA": "1", "B:B+1": "2"}


def test_answers_are_kept_for_tasks_that_run_again(scratch):
    asked = []

    def fetch(url, timeout):
        asked.append(url)
        if url == "down":
            raise OSError("down")
        return url.encode()

    once = fetch_ops.remembering(fetch, f"{scratch}/answers")
    assert [once("a", 1), once("b", 1), once("a", 1)] == [b"a", b"b", b"a"]
    for _ in range(2):
        with pytest.raises(OSError):
            once("down", 1)
    assert asked == ["a", "b", "down", "down"]


def test_filings_of_all_periods_are_asked_for_again_once(spark, scratch):
    folder = "{0}/site/{1}/Laporan Keuangan Tahun {2}/{3}/{4}/instance.zip".format
    put_archive(folder(scratch, 1, 2024, "TW4", "AAAA"), 1)
    put_archive(folder(scratch, 1, 2025, "TW1", "AAAA"))
    put_archive(folder(scratch, 2, 2025, "TW1", "AAAA"), 3)
    put_archive(folder(scratch, 2, 2025, "TW1", "A/B"))
    wanted = spark.createDataFrame(
        [("AAAA", "2024", "TW4"), ("AAAA", "2025", "TW1"), ("A/B", "2025", "TW1"), ("C", "2025", "TW1")],
        "ticker string, tahun string, triwulan string")
    site = f"file://{scratch}/site"
    run = acquisition.acquire_filings(
        wanted, spark.createDataFrame([], FILING_STORE), [f"{site}/1/", f"{site}/2/"], f"{scratch}/out", pause=0.0)
    found = {(r.ticker, r.tahun): (r.attempts, r.status, r.sha256 is not None, r.n_facts) for r in run.ledger.collect()}
    assert found == {("AAAA", "2024"): (1, "ok", True, 1), ("AAAA", "2025"): (2, "ok", True, 1),
                     ("A/B", "2025"): (2, "not_zip", True, None), ("C", "2025"): (2, "not_found", False, None)}
    assert {(r.tahun, r.facts["Cash_C"].value) for r in run.load.result.collect()} == {("2024", "1"), ("2025", "3")}
    assert {(r.ticker, r.reason) for r in run.load.rejects.collect()} == {("AAAA", "not_zip"), ("A/B", "not_zip")}
    assert {r.ticker for r in run.missing.collect()} == {"A/B", "C"}


def test_daily_price_flow(spark, scratch):
    import json

    from marketlake.operators.fetch import folder_provider

    # Made-up provider replies for two symbols; the third ticker gets none.
    os.makedirs(f"{scratch}/replies")
    bars = {
        "AAAA.JK": [{"bar_date": "2025-05-12T00:00:00+07:00", "open_price": 10, "high_price": 11,
                     "low_price": 9, "close_price": 10.5, "adj_close": 10.5, "volume": 1500.7,
                     "dividends": None, "stock_splits": 0}],
        "BBBB.JK": [{"bar_date": "2025-05-12", "open_price": 5, "high_price": 5, "low_price": 5,
                     "close_price": 5, "adj_close": 5, "volume": None, "dividends": 0, "stock_splits": 0}],
    }
    for symbol, rows in bars.items():
        with open(f"{scratch}/replies/{symbol}.json", "w") as out:
            json.dump(rows, out)
    schema = "line_id long, list_name string, line_no long, line string"
    lines = spark.createDataFrame(
        [(0, "prices", 0, "emiten"), (1, "prices", 1, "AAAA"), (2, "prices", 2, "BBBB"), (3, "prices", 3, "CCCC")],
        schema,
    )
    load = acquisition.fetch_and_load_prices(
        spark, lines, folder_provider(f"file://{scratch}/replies"), dt.date(2025, 5, 12), f"{scratch}/out", pause=0.0
    )
    rows = [(r["ticker"], r["bar_date"], r["volume"], r["month_label"]) for r in load.appended.collect()]
    assert rows == [("AAAA", dt.date(2025, 5, 12), 1500, "05_2025")]
    assert load.count == 1
    assert [(r["ticker"], r["reason"]) for r in load.rejects.collect()] == [("BBBB", "missing_volume")]
    assert {r["ticker"] for r in load.missing.collect()} == {"CCCC"}


def test_replies_of_many_requests_are_handed_on_together():
    # Tickers and answers made up for the test.
    wanted = pa.RecordBatch.from_pydict({"ticker": [f"T{n}" for n in range(500)]})
    answer = {"bar_date": "2025-05-12", "close_price": 7, "volume": float("nan"), "fetched_at": "2025-05-12T09:00:00+07:00"}
    run, _ = fetch_ops._fetch_bars(lambda symbol: [answer] if symbol != "T3.JK" else [], ".JK", 0.0)
    (batch,) = run([wanted])
    rows = batch.to_pylist()
    assert [r["ticker"] for r in rows] == wanted.column("ticker").to_pylist()
    assert [r["ticker"] for r in rows if r["reason"]] == ["T3"]
    assert rows[0]["close_price"] == 7.0 and rows[0]["volume"] != rows[0]["volume"] and rows[0]["open_price"] is None
