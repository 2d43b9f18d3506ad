"""Ticker-list jobs: reconciliation, download manifest, missing and late filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import quarter_end, utc_date
from marketlake.functions.periods import period_of
from marketlake.operators.decode import decode_archives
from marketlake.operators.filings import FILING_KEY
from marketlake.sources.archives import period_filter, scan_archives
from marketlake.sources.tickers import distinct_tickers, named_tickers, positional_tickers

def reconcile(lines: DataFrame, issuers: DataFrame) -> DataFrame:
    """Problems between each ticker list and the issuer register.

    'unknown_code': listed without issuer; 'delisted': listed but the issuer
    is delisted; 'missing': a live issuer the list lacks.  Codes match
    exactly, case and spaces counting.
    """
    listed = distinct_tickers(named_tickers(lines)).withColumn("list_name", F.lit("prices")).unionByName(
        distinct_tickers(positional_tickers(lines)).withColumn("list_name", F.lit("filings"))
    ).withColumn("in_list", F.lit(True))
    register = issuers.select(
        "ticker",
        F.explode(F.array(F.lit("prices"), F.lit("filings"))).alias("list_name"),
        F.lit(True).alias("is_issuer"),
        F.col("delisted_on").isNotNull().alias("delisted"),
    )
    j = listed.join(register, ["list_name", "ticker"], "full")
    in_list = F.coalesce(F.col("in_list"), F.lit(False))
    is_issuer = F.coalesce(F.col("is_issuer"), F.lit(False))
    delisted = F.coalesce(F.col("delisted"), F.lit(False))
    problem = (
        F.when(in_list & ~is_issuer, "unknown_code")
        .when(in_list & delisted, "delisted")
        .when(~in_list & is_issuer & ~delisted, "missing")
    )
    out = j.select(
        "list_name",
        "ticker",
        in_list.alias("in_list"),
        is_issuer.alias("is_issuer"),
        delisted.alias("delisted"),
        problem.alias("problem"),
    )
    return out.where(F.col("problem").isNotNull())


def archive_url(prefix: str, ticker, tahun, triwulan):
    """Download URL of a period's archive; '%20' stays literal (no format string)."""
    return F.concat(
        F.lit(prefix),
        F.lit("Laporan%20Keuangan%20Tahun%20"),
        tahun,
        F.lit("/"),
        triwulan,
        F.lit("/"),
        ticker,
        F.lit("/instance.zip"),
    )


def filing_manifest(tickers: DataFrame, listing: DataFrame, as_of: str, prefix: str) -> DataFrame:
    """One archive URL per listed ticker for the run's period, and whether it landed."""
    tahun, triwulan = period_of(as_of)
    listed = distinct_tickers(tickers)
    landed = period_filter(scan_archives(listing), tahun, triwulan).select("ticker").distinct()
    landed = landed.withColumn("landed", F.lit(True))
    j = listed.join(landed, "ticker", "left")
    return j.select(
        "ticker",
        F.lit(tahun).alias("tahun"),
        F.lit(triwulan).alias("triwulan"),
        archive_url(prefix, F.col("ticker"), F.lit(tahun), F.lit(triwulan)).alias("url"),
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
    )


def missing_filings(tickers: DataFrame, listing: DataFrame, as_of: str) -> DataFrame:
    """Listed tickers with no decodable archive for the period, and why."""
    tahun, triwulan = period_of(as_of)
    listed = distinct_tickers(tickers)
    scanned = period_filter(scan_archives(listing), tahun, triwulan).join(listed, "ticker", "left_semi")
    decoded = decode_archives(
        scanned.select("path", "ticker", "tahun", "triwulan", "modificationTime", "content")
    )
    per = decoded.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
    )
    j = listed.join(per, "ticker", "left")
    n_files = F.coalesce(F.col("n_files"), F.lit(0))
    return j.where(F.coalesce(F.col("n_ok"), F.lit(0)) == 0).select(
        "ticker",
        F.lit(tahun).alias("tahun"),
        F.lit(triwulan).alias("triwulan"),
        F.when(n_files == 0, "no_archive").otherwise("rejected").alias("reason"),
        n_files.alias("n_files"),
    )


def filing_latency(listing: DataFrame) -> DataFrame:
    """Per filing key: quarter end, first landing, first decodable landing, delay."""
    decoded = decode_archives(
        scan_archives(listing).select("path", "ticker", "tahun", "triwulan", "modificationTime", "content")
    )
    per = decoded.groupBy(*FILING_KEY).agg(
        F.min("modificationTime").alias("first_landed"),
        F.min(F.when(F.col("status") == "ok", F.col("modificationTime"))).alias("first_ok_landed"),
        F.count(F.lit(1)).cast("int").alias("n_files"),
    )
    period_end = quarter_end(F.col("tahun"), F.col("triwulan"))
    return per.select(
        *FILING_KEY,
        period_end.alias("period_end"),
        "first_landed",
        "first_ok_landed",
        F.datediff(utc_date(F.col("first_landed")), period_end).alias("days_to_first"),
        "n_files",
    )
