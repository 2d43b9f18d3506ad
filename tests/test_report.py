"""Report staging and publishing, and the sector report's one-pass law."""

import glob

import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import report as ops
from marketlake.plans import report as plans
from marketlake.sources.tables import read_table


def test_publish_replaces_only_its_period_and_keeps_order(spark, scratch):
    tables = data_dir("sf0.01")
    store = read_table(spark, tables, "filing_store")
    issuers = read_table(spark, tables, "issuers")
    report = f"{scratch}/report"
    first = plans.report_build(store, issuers, "2025-02-10", f"{scratch}/stage", report)
    second = plans.report_build(store, issuers, "2025-05-12", f"{scratch}/stage", report)
    assert first.count() > 0 and second.count() > 0
    published = spark.read.schema(plans.REPORT_SCHEMA).parquet(report)
    periods = {(r["tahun"], r["triwulan"]) for r in published.select("tahun", "triwulan").distinct().collect()}
    assert periods == {("2024", "TW4"), ("2025", "TW1")}
    rows = sorted(map(tuple, second.collect()))
    files = sorted(glob.glob(f"{report}/tahun=2025/triwulan=TW1/*.parquet"))
    emiten = [e for f in files for e in pq.read_table(f, columns=["emiten"], partitioning=None).column(0).to_pylist()]
    assert emiten == sorted(emiten) and len(emiten) == len(rows)
    again = plans.report_build(store, issuers, "2025-05-12", f"{scratch}/stage2", report)
    assert sorted(map(tuple, again.collect())) == rows


def test_period_without_documents_keeps_old_output(spark, scratch):
    tables = data_dir("sf0.01")
    store = read_table(spark, tables, "filing_store")
    issuers = read_table(spark, tables, "issuers")
    report = f"{scratch}/report"
    before = plans.report_build(store, issuers, "2025-05-12", f"{scratch}/stage", report).collect()
    empty_store = store.where(F.lit(False))
    after = plans.report_build(empty_store, issuers, "2025-05-12", f"{scratch}/stage-empty", report).collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, before))
    assert plans.publish(spark.createDataFrame([], plans.REPORT_SCHEMA), report) is False


def test_sector_split_and_combine_equals_one_pass(spark):
    tables = data_dir("sf0.01")
    one_pass = jobs.sector_metrics(spark, tables)
    filings = jobs._filings_with_sector(spark, tables)
    parts = ops.combine_sectors([ops.sector_metrics(p) for p in ops.split_by_sector(filings).values()])
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, one_pass.collect()))
    keys = one_pass.groupBy("emiten", "tahun", "triwulan").count()
    assert keys.where("count > 1").count() == 0


def test_sector_labels_ignore_case_and_padding(spark):
    # Made-up issuers with labels in varying case and padding.
    rows = [("A", "Banks "), ("B", " INSURANCE\t"), ("C", "Energy"), ("D", None)]
    issuers = spark.createDataFrame(rows, "ticker string, sector string")
    filings = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",)], "ticker string")
    got = {r["ticker"]: r["sector"] for r in ops.sector_assignment(filings, issuers).collect()}
    assert got == {"A": "banks", "B": "insurance", "C": "non_special", "D": "non_special", "E": "non_special"}


def test_report_can_be_published_in_another_format(spark, scratch):
    tables = data_dir("sf0.01")
    inputs = read_table(spark, tables, "filing_store"), read_table(spark, tables, "issuers"), "2025-05-12"
    plain = plans.report_build(*inputs, f"{scratch}/stage", f"{scratch}/parquet")
    text = plans.report_build(*inputs, f"{scratch}/stage", f"{scratch}/csv", fmt="csv", header=True, sep=";")
    assert text.collect() == plain.collect() != []
    lines = spark.read.text(f"{scratch}/csv/tahun=2025/triwulan=TW1").collect()
    assert any(r["value"].startswith("emiten;sector;") for r in lines)
