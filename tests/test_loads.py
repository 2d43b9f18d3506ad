"""Load laws: JSON export round trip, price append, upsert idempotence, partitioning."""

import glob
import json
import os
from datetime import datetime

from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators.store import merge_documents
from marketlake.plans import filings as plans
from marketlake.plans import prices as price_plans
from marketlake.schemas import ARCHIVE_LISTING, FILING_STORE
from marketlake.sources.tables import read_table
from marketlake.sources.tickers import named_tickers
from test_decode import make_zip


def test_json_export_round_trips_and_keeps_non_ascii(spark, scratch):
    # A made-up filing with non-ASCII prose.
    xml = '<r xmlns:a="urn:a"><a:Note contextRef="C">Laba bersih naik — café «ok»</a:Note></r>'
    content = make_zip([("instance.xbrl", xml.encode("utf-8"))])
    listing = spark.createDataFrame(
        [("s3a://l/filings/2025/TW1/ABCD/instance.zip", datetime(2025, 4, 30), len(content), content)],
        ARCHIVE_LISTING,
    )
    rows = plans.export_filing_json(listing, f"{scratch}/json").collect()
    assert [(r["file_name"], r["n_facts"]) for r in rows] == [("ABCD_2025_TW1.json", 1)]
    path = f"{scratch}/json/2025/TW1/ABCD_2025_TW1.json"
    text = open(path, encoding="utf-8").read()
    assert "café «ok»" in text and "\\u" not in text
    doc = json.loads(text)
    assert list(doc) == ["file_info", "ticker", "tahun", "triwulan", "facts", "processed_date"]
    assert doc["facts"] == {"Note_C": {"value": "Laba bersih naik — café «ok»", "context": "C", "name": "Note"}}


def test_json_export_matches_fact_table(spark, scratch):
    tables = data_dir("sf0.01")
    rows = jobs.filing_json_export(spark, tables, out_dir=f"{scratch}/json").collect()
    files = glob.glob(f"{scratch}/json/*/*/*.json")
    assert len(files) == len(rows)
    exported = {}
    for f in files:
        doc = json.load(open(f, encoding="utf-8"))
        for key, fact in doc["facts"].items():
            exported[(doc["ticker"], doc["tahun"], doc["triwulan"], key)] = fact["value"]
        assert os.path.basename(f) == f"{doc['ticker']}_{doc['tahun']}_{doc['triwulan']}.json"
    facts = {
        (r["ticker"], r["tahun"], r["triwulan"], r["fact_key"]): r["value"]
        for r in jobs.filing_facts(spark, tables).collect()
    }
    assert exported == facts


def test_price_ingest_appends_without_dedup(spark, scratch):
    tables = data_dir("sf0.01")
    tickers = named_tickers(read_table(spark, tables, "ticker_lines"))
    replies = read_table(spark, tables, "price_replies")
    out = f"{scratch}/prices"
    first = price_plans.price_ingest(tickers, replies, "2025-05-12", out)
    second = price_plans.price_ingest(tickers, replies, "2025-05-12", out)
    table = spark.read.parquet(first.bars_path)
    assert first.count == second.count > 0
    assert table.count() == 2 * first.count
    assert {r["month_label"] for r in table.select("month_label").distinct().collect()} == {"05_2025"}
    assert table.select("_id").distinct().count() == first.appended.select("_id").distinct().count()
    listed = {r["ticker"] for r in tickers.collect()}
    answered = {r["ticker"] for r in first.appended.select("ticker").distinct().collect()}
    rejected = {r["ticker"] for r in first.rejects.select("ticker").distinct().collect()}
    assert {r["ticker"] for r in first.missing.collect()} == listed - answered - rejected


def test_each_reply_becomes_a_bar_or_a_reject(spark, scratch):
    # Made-up replies: one with a damaged date, one without a volume, one sound.
    replies = read_table(spark, data_dir("sf0.001"), "price_replies").limit(1).drop("bar_date", "volume", "symbol", "fetch_id", "run_date")
    odd = spark.createDataFrame(
        [(1, "AAAA.JK", "20xx-05-12", 5.0), (2, "AAAA.JK", "2025-05-12", None), (3, "AAAA.JK", "2025-05-12", 5.0)],
        "fetch_id long, symbol string, bar_date string, volume double",
    ).withColumn("run_date", F.to_date(F.lit("2025-05-12")))
    tickers = spark.createDataFrame([("AAAA",)], "ticker string")
    load = price_plans.price_ingest(tickers, odd.crossJoin(replies), "2025-05-12", f"{scratch}/p")
    assert load.appended.count() == load.count == 1
    assert {r["fetch_id"]: r["reason"] for r in load.rejects.collect()} == {1: "bad_date", 2: "missing_volume"}
    assert load.missing.count() == 0


def test_export_writes_filings_of_any_ticker(spark, scratch):
    content = make_zip([("instance.xbrl", b'<r><Cash contextRef="C">1</Cash></r>')])
    listing = spark.createDataFrame(
        [(f"s3a://l/filings/2025/TW1/{t}/instance.zip", datetime(2025, 4, 30), len(content), content)
         for t in ("A&B", "A:B", "AB")],
        ARCHIVE_LISTING,
    )
    names = {r["ticker"]: r["file_name"] for r in plans.export_filing_json(listing, f"{scratch}/json").collect()}
    assert names == {"A&B": "A&B_2025_TW1.json", "A:B": "A%3AB_2025_TW1.json", "AB": "AB_2025_TW1.json"}
    assert set(os.listdir(f"{scratch}/json/2025/TW1")) >= set(names.values())


FACT = st.fixed_dictionaries(
    {"value": st.text(max_size=3), "context": st.sampled_from(["C", "P"]), "name": st.sampled_from(["A", "B"])}
)
DOCS = st.dictionaries(
    st.tuples(st.sampled_from(["AAAA", "BBBB", "CCCC"]), st.sampled_from(["TW1", "TW2"])),
    st.dictionaries(st.sampled_from(["A_C", "B_P", "A_P"]), FACT, max_size=3),
    max_size=4,
)


@settings(max_examples=8, deadline=None)
@given(base=DOCS, incoming=DOCS)
def test_upserting_twice_equals_once(spark, base, incoming):
    def frame(docs, collection_of=True):
        rows = [
            (
                f"{t}{q}id".ljust(24, "0")[:24],
                f"idx_lapkeu2025{q}",
                t,
                "2025",
                q,
                ("instance.xbrl", "Taxonomy.xsd", 10),
                facts,
                ("2025-05-01T00:00:00",),
            )
            for (t, q), facts in docs.items()
        ]
        return spark.createDataFrame(rows, FILING_STORE)

    new = frame(incoming)
    once = merge_documents(new, frame(base))
    twice = merge_documents(new, once.select(*FILING_STORE.fieldNames()))
    def facts(rows):
        return {
            (r["ticker"], r["triwulan"]): {k: v.asDict() for k, v in (r["facts"] or {}).items()} for r in rows
        }

    a, b = facts(once.collect()), facts(twice.collect())
    assert a == b
    assert set(a) == set(base) | set(incoming)
    for k in incoming:
        assert a[k] == incoming[k]


def test_results_ignore_partitioning(spark):
    tables = data_dir("sf0.01")
    from marketlake.operators import filings as ops
    from marketlake.operators.decode import decode_archives
    from marketlake.sources.archives import scan_archives

    def facts(archives):
        scanned = scan_archives(archives).select("path", "ticker", "tahun", "triwulan", "modificationTime", "content")
        out = ops.winner_facts(ops.choose_winners(decode_archives(scanned)))
        return sorted(map(tuple, out.collect()))

    archives = read_table(spark, tables, "filing_archives")
    assert facts(archives) == facts(archives.repartition(5, F.rand(1)))


def test_store_reads_back_from_json(spark, scratch):
    from marketlake.sources.store import read_filing_store

    tables = data_dir("sf0.01")
    store = read_table(spark, tables, "filing_store")
    store.write.json(f"{scratch}/store_json")
    back = read_filing_store(spark, f"{scratch}/store_json", fmt="json", collection="idx_lapkeu2025TW1")
    want = store.where(F.col("collection") == "idx_lapkeu2025TW1")
    key = lambda r: r["_id"]
    assert sorted(back.collect(), key=key) == sorted(want.collect(), key=key)


def test_standalone_json_export_names_files_by_ticker(spark, scratch):
    from marketlake.operators.decode import STANDALONE

    # A made-up filing whose value carries padding that the standalone rules keep.
    xml = b'<r><Cash contextRef="C"> 10 </Cash><Note contextRef="C"/></r>'
    content = make_zip([("instance.xbrl", xml)])
    listing = spark.createDataFrame(
        [("s3a://l/filings/2025/TW1/ABCD/instance.zip", datetime(2025, 4, 30), len(content), content)],
        ARCHIVE_LISTING,
    )
    rows = plans.export_filing_json(listing, f"{scratch}/json", mode=STANDALONE).collect()
    assert [(r["file_name"], r["n_facts"]) for r in rows] == [("ABCD.json", 1)]
    doc = json.load(open(f"{scratch}/json/2025/TW1/ABCD.json", encoding="utf-8"))
    assert doc["facts"] == {"Cash_C": {"value": " 10 ", "context": "C", "name": "Cash"}}
