"""Whole runs over the filing store: the quarterly load with its report, and consolidation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.periods import period_of
from marketlake.operators import report as report_ops
from marketlake.operators import store as store_ops
from marketlake.plans.filings import FilingLoad, filing_ingest
from marketlake.plans.report import published_period, stage_and_publish
from marketlake.sinks.tables import land
from marketlake.sinks.versions import replace_parts
from marketlake.work import run_folder


@dataclass
class QuarterlyRun:
    """The load of a quarterly run, and the published report of its period."""

    load: FilingLoad
    report: DataFrame


def run_documents(merged: DataFrame) -> DataFrame:
    """One document per ticker of what a load leaves in its period's collection.

    A document that the load wrote counts before any other, then the latest
    processing stamp (missing lowest), then the greater ``_id``.  Only the facts that
    the report reads are carried along.
    """
    keys = report_ops.any_of(report_ops.metric_keys())
    order = F.struct(
        (F.col("action") != "kept").alias("loaded"), store_ops.processed_time(merged).alias("t"), F.col("_id").alias("i")
    )
    facts = F.map_filter("facts", lambda key, _: key.rlike(f"^(?:{keys})$"))
    # The map is wrapped so that a newer document without facts isn't passed over.
    return (
        merged.select("ticker", order.alias("order"), F.struct(facts.alias("facts")).alias("d"))
        .groupBy("ticker")
        .agg(F.max_by("d", "order").alias("d"))
        .select("ticker", "d.facts")
    )


def quarterly_report_run(
    tickers: DataFrame,
    listing: DataFrame,
    store: DataFrame,
    issuers: DataFrame,
    as_of: str,
    out_dir: str,
    store_path: str | None = None,
    report_path: str | None = None,
    fmt: str = "parquet",
    **options,
) -> QuarterlyRun:
    """Load the quarter's landed archives, then build and publish the report from the result.

    The report reads what the load has just written, so a replaced filing counts with
    its new facts, an untouched one with its stored facts, and a rejected archive
    changes nothing.  A period without documents skips the report; publishing
    replaces only this period, in the format and with the options given.
    """
    tahun, triwulan = period_of(as_of)
    report_path = report_path or f"{out_dir}/report"
    load = filing_ingest(tickers, listing, store, as_of, out_dir, store_path)
    if not load.merged.isEmpty():
        documents = run_documents(load.merged).select(
            "ticker", F.lit(tahun).alias("tahun"), F.lit(triwulan).alias("triwulan"), "facts"
        )
        rows = report_ops.sector_metrics(report_ops.with_sector(documents, issuers))
        stage_and_publish(rows, f"{run_folder(out_dir, 'report')}/staging", report_path, fmt, **options)
    return QuarterlyRun(load, published_period(store.sparkSession, report_path, tahun, triwulan, fmt, **options))


@dataclass
class ConsolidatedStore:
    """A store with one current document per filing, and the documents left out."""

    documents: DataFrame
    quarantine: DataFrame
    store_path: str


def store_consolidation(store: DataFrame, out_dir: str, store_path: str | None = None) -> ConsolidatedStore:
    """Merge all loaders' collections into one store, one collection per period.

    Documents whose filing key stays incomplete are quarantined with the reason.
    """
    store_path = store_path or f"{out_dir}/store"
    landed = run_folder(out_dir, "consolidation")
    keyed = store_ops.keyed_documents(store)
    quarantine = land(
        keyed.where(F.col("reason").isNotNull()).select("_id", "collection", "ticker", "tahun", "triwulan", "reason"),
        f"{landed}/quarantine",
    )
    documents = land(store_ops.consolidated_documents(keyed.where(F.col("reason").isNull())), f"{landed}/documents")
    replace_parts(documents.select(*store_ops.STORE_COLUMNS), store_path, "collection")
    return ConsolidatedStore(documents, quarantine, store_path)
