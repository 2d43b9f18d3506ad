"""Acquisition jobs: fetch a period's archives or a run's price replies and land them.

Both land what they fetched exactly once (a table of bytes or replies with
failure reasons) before anything reads it, because fetching again on a
retry or a second action would hit the remote site twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.periods import period_of
from marketlake.operators import bars as bar_ops
from marketlake.operators import fetch as fetch_ops
from marketlake.operators import prices as price_ops
from marketlake.operators.decode import decode_archives
from marketlake.operators.filings import FILING_KEY
from marketlake.plans.filings import FilingLoad, filing_ingest, load_decoded
from marketlake.plans.prices import price_ingest
from marketlake.plans.tickers import archive_url
from marketlake.schemas import ARCHIVE_LISTING, PRICE_REPLIES
from marketlake.sinks.files import path_segment, write_files
from marketlake.sinks.tables import land
from marketlake.sinks.versions import newest_version, replace_parts
from marketlake.sources.archives import list_landing_folder, period_filter, scan_archives
from marketlake.sources.tickers import distinct_tickers, named_tickers, positional_tickers
from marketlake.work import run_folder


def fetch_to_landing(
    manifest: DataFrame,
    fetched_path: str,
    landing_root: str | None = None,
    fetch=fetch_ops.read_url,
    timeout: float = 30.0,
    pause: float = 2.0,
    concurrency: int = 1,
) -> DataFrame:
    """Fetch each manifest URL once, land bytes or reasons, and file the archives.

    With ``landing_root`` every fetched archive is also written as
    ``<landing_root>/<tahun>/<triwulan>/<ticker>/instance.zip``, the layout
    the archive scan reads.
    """
    fetched = land(
        fetch_ops.fetch_filing_archives(manifest, fetch, timeout, pause, concurrency), fetched_path
    )
    if landing_root:
        folders = [path_segment(F.col(name)) for name in ("tahun", "triwulan", "ticker")]
        ok = fetched.where(F.col("reason").isNull()).select(
            F.concat_ws("/", *folders, F.lit("instance.zip")).alias("rel_path"),
            F.col("content").alias("data"),
        )
        write_files(ok, landing_root).count()
    return fetched


def fetch_replies(
    tickers: DataFrame,
    provider,
    run_date,
    replies_path: str,
    pause: float = 2.0,
    concurrency: int = 1,
) -> DataFrame:
    """Ask the provider for every listed ticker once and land the replies."""
    return land(
        fetch_ops.fetch_price_bars(tickers, provider, run_date, pause=pause, concurrency=concurrency),
        replies_path,
    )


def acquire_and_ingest(
    spark,
    ticker_lines: DataFrame,
    store: DataFrame,
    as_of: str,
    url_prefix: str,
    landing_root: str,
    out_dir: str,
    fetch=fetch_ops.read_url,
    pause: float = 2.0,
    concurrency: int = 1,
):
    """The quarterly filing flow end to end: list, fetch what is missing, land, ingest.

    Reads the filing list by position, builds the period's manifest, fetches every
    filing that has no archive yet which decodes, files the answers under
    ``landing_root`` and loads every landed archive of the period into the store
    (``filing_ingest``).  So a truncated download or an error page is fetched again by
    the next run.  Returns the load's outputs.
    """
    tahun, triwulan = period_of(as_of)
    tickers = positional_tickers(ticker_lines)
    landed = period_filter(scan_archives(_landing_listing(spark, landing_root), encoded=True), tahun, triwulan)
    decoded = decode_archives(landed.select("ticker", "content"), fact_keys="")
    usable = decoded.where(F.col("status") == "ok").select("ticker").distinct()
    manifest = wanted_urls(
        distinct_tickers(tickers).join(usable, "ticker", "left_anti").select(
            "ticker", F.lit(tahun).alias("tahun"), F.lit(triwulan).alias("triwulan")
        ),
        url_prefix,
    )
    fetch_to_landing(
        manifest,
        f"{run_folder(out_dir, 'fetch')}/fetched",
        landing_root,
        fetch=fetch,
        pause=pause,
        concurrency=concurrency,
    )
    return filing_ingest(tickers, _landing_listing(spark, landing_root), store, as_of, out_dir, encoded=True)


def wanted_urls(wanted: DataFrame, prefix: str) -> DataFrame:
    """Wanted filings with their address; signs that an address can't hold are percent-encoded."""
    url = archive_url(prefix, path_segment(F.col("ticker")), F.col("tahun"), F.col("triwulan"))
    return wanted.select(*FILING_KEY, url.alias("url"))


@dataclass
class Acquisition:
    """What became of every wanted filing, the store load, and the filings still missing."""

    ledger: DataFrame
    load: FilingLoad
    missing: DataFrame


def acquire_filings(
    wanted: DataFrame,
    store: DataFrame,
    prefixes: list[str],
    out_dir: str,
    fetch=fetch_ops.read_url,
    timeout: float = 30.0,
    pause: float = 2.0,
    concurrency: int = 1,
) -> Acquisition:
    """Fetch filings of any periods, once more those without a usable answer, and load them.

    ``wanted`` has ticker, tahun and triwulan.  Every filing is asked for at the first
    address prefix; only those whose answer failed or didn't decode are asked for at
    the next one, which may be the same site again.  The ledger has one row per filing:
    ``attempts``, the last answer's ``status`` ('not_found' without an answer), its
    ``sha256`` and ``n_facts``.  Answers that don't decode are quarantined by the load.

    Answers are kept in a shared folder as they come in, so that a task that runs
    again doesn't ask the site again.
    """
    run = run_folder(out_dir, "acquisition")
    todo, rounds = wanted.select(*FILING_KEY).distinct(), []
    for attempt, prefix in enumerate(prefixes, 1):
        answers = land(
            fetch_ops.fetch_filing_archives(
                wanted_urls(todo, prefix), fetch_ops.remembering(fetch, f"{run}/answers-{attempt}"), timeout, pause, concurrency
            ),
            f"{run}/fetched-{attempt}",
        )
        listing = answers.select(
            F.col("url").alias("path"),
            *FILING_KEY,
            F.col("fetched_at").alias("modificationTime"),
            F.lit(attempt).alias("attempts"),
            F.sha2("content", 256).alias("sha256"),
            "content",
        )
        decoded = land(decode_archives(listing), f"{run}/decoded-{attempt}")
        todo = decoded.where(F.col("status") != "ok").select(*FILING_KEY)
        rounds.append(decoded)
    decoded = reduce(DataFrame.unionByName, rounds)
    status = F.when(F.col("sha256").isNull(), "not_found").otherwise(F.col("status"))
    last = F.max_by(F.struct("attempts", status.alias("status"), "sha256", F.col("n_keys").alias("n_facts")), "attempts")
    ledger = land(decoded.groupBy(*FILING_KEY).agg(last.alias("last")).select(*FILING_KEY, "last.*"), f"{run}/ledger")
    load = load_decoded(decoded.where(F.col("sha256").isNotNull()).drop("attempts", "sha256"), store, out_dir)
    missing = land(ledger.where(F.col("status") != "ok").select(*FILING_KEY, "status"), f"{run}/missing")
    return Acquisition(ledger, load, missing)


def _landing_listing(spark, landing_root: str) -> DataFrame:
    """The landing folder's finished archives, or none when the folder is new."""
    try:
        return list_landing_folder(spark, landing_root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], ARCHIVE_LISTING)
        raise


def fetch_and_load_prices(
    spark,
    ticker_lines: DataFrame,
    provider,
    run_date,
    out_dir: str,
    pause: float = 2.0,
    concurrency: int = 1,
):
    """The daily price flow end to end: list, ask the provider, land, append.

    Reads the price list by its header, asks the provider once per listed
    ticker, lands the replies (and per-ticker failures) once, and runs the
    daily load on the landed replies.  Returns the load's outputs.
    """
    tickers = named_tickers(ticker_lines)
    landed = fetch_replies(
        tickers, provider, run_date, f"{run_folder(out_dir, 'replies')}/replies", pause, concurrency
    )
    replies = landed.where(F.col("reason").isNull()).select(*PRICE_REPLIES.fieldNames())
    return price_ingest(tickers, replies, str(run_date), out_dir)


@dataclass
class GapBackfill:
    """What became of every missing trading day, the answers that gave no bar, and the bar table."""

    days: DataFrame
    rejects: DataFrame
    bars_path: str


def price_gap_backfill(
    bars: DataFrame,
    provider,
    run_date,
    out_dir: str,
    bars_path: str | None = None,
    pause: float = 2.0,
    concurrency: int = 1,
) -> GapBackfill:
    """Ask the provider again for every ticker's missing trading days and merge the answers.

    ``bars`` is the bar table so far.  ``days`` gets one row per missing day: 'filled'
    with the bar's prices and volume, 'rejected' when the answer has no usable volume,
    or 'no_data' without an answer; a failed request stops no other.  Bars held
    already never change.  The merged table is written to ``bars_path`` by month, all
    at once: whole if it is new there, and else only the months that got bars.  The
    next run wants only the days that stayed open.
    """
    bars_path = bars_path or f"{out_dir}/bars"
    run = run_folder(out_dir, "price-gaps")
    key = ["ticker", "bar_date"]
    wanted = land(bar_ops.trading_day_gaps(bars).select(*key), f"{run}/wanted")
    answers = land(fetch_ops.fetch_missing_days(wanted, provider, run_date, pause=pause, concurrency=concurrency), f"{run}/answers")
    replies = answers.where(F.col("reason").isNull()).select(*PRICE_REPLIES.fieldNames())
    classified = price_ops.classify_replies(replies)
    rejects = land(
        classified.where(F.col("reason").isNotNull()).select("ticker", F.col("day").alias("bar_date"), "fetch_id", "reason"),
        f"{run}/rejects",
    )
    filled = land(price_ops.final_bars(replies).join(wanted, key, "left_semi"), f"{run}/filled")

    month = price_ops.bar_month(F.col("bar_date"))
    held = bars.select(*price_ops.HISTORY_COLUMNS).withColumn("bar_month", month)
    added = filled.select(*price_ops.HISTORY_COLUMNS).withColumn("bar_month", month)
    if newest_version(bars.sparkSession, bars_path) is not None:
        held = held.join(added.select("bar_month").distinct(), "bar_month", "left_semi")
    replace_parts(held.unionByName(added), bars_path, "bar_month")

    values = ["open_price", "high_price", "low_price", "close_price", "volume"]
    answered = rejects.select(*key, F.lit(True).alias("answered")).distinct()
    outcome = wanted.join(filled.select(*key, "_id", *values), key, "left").join(answered, key, "left")
    status = F.when(F.col("_id").isNotNull(), "filled").when(F.col("answered"), "rejected").otherwise("no_data")
    return GapBackfill(land(outcome.select(*key, status.alias("status"), *values), f"{run}/days"), rejects, bars_path)
