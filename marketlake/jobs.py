"""Named queries over a folder of landed tables.

Each function takes a SparkSession and the folder that holds the input
tables as ``<name>.parquet`` (issuers, ticker_lines, filing_archives,
filing_store, price_replies) and returns a DataFrame.  Jobs that load or
publish data write under ``out_dir`` (by default a fresh folder below the
session's ``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import period_labels
from marketlake.operators import bars as bar_ops
from marketlake.operators import correlation as corr_ops
from marketlake.operators import models as model_ops
from marketlake.operators import filings as filing_ops
from marketlake.operators import prices as price_ops
from marketlake.operators import report as report_ops
from marketlake.operators import revisions as revision_ops
from marketlake.operators import store as store_ops
from marketlake.operators import valuation as valuation_ops
from marketlake.operators.decode import SCHEDULED, STANDALONE, decode_archives
from marketlake.plans import filings as filing_plans
from marketlake.plans import prices as price_plans
from marketlake.plans import quarterly as quarterly_plans
from marketlake.plans import report as report_plans
from marketlake.plans import tickers as ticker_plans
from marketlake.sources.archives import ARCHIVE_SCAN_COLUMNS, scan_archives
from marketlake.sources.tables import read_table
from marketlake.sources.tickers import named_tickers, positional_tickers
from marketlake.streaming import filings as filing_streams
from marketlake.streaming import prices as price_streams
from marketlake.work import materialize, run_dir

# Run date and download-site prefix the named queries use; every job takes its
# own as_of (and prefix) argument, so a scheduler passes the real values.
AS_OF = "2025-05-12"
STANDALONE_AS_OF = "2024-11-12"
MANIFEST_PREFIX = "https://filings.example/"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _decoded(spark, tables_dir, mode=SCHEDULED) -> DataFrame:
    scanned = scan_archives(_t(spark, tables_dir, "filing_archives"))
    return decode_archives(
        scanned.select("path", "ticker", "tahun", "triwulan", "modificationTime", "content"), mode
    )


def _winners(spark, tables_dir, mode=SCHEDULED) -> DataFrame:
    return filing_ops.choose_winners(_decoded(spark, tables_dir, mode))


def _filings(spark, tables_dir, keys=None) -> DataFrame:
    """Current filings: the documents a backfill would store, with all facts or those of some keys."""
    return filing_plans.backfill_documents(
        _t(spark, tables_dir, "filing_archives"),
        _t(spark, tables_dir, "filing_store"),
        None if keys is None else report_ops.any_of(keys),
    )


def _filings_with_columns(spark, tables_dir) -> DataFrame:
    """Current filings with the facts that become typed columns."""
    return _filings(spark, tables_dir, report_ops.FACT_COLUMNS.values())


def _bars(spark, tables_dir) -> DataFrame:
    return price_ops.final_bars(_t(spark, tables_dir, "price_replies"))


def _returns(spark, tables_dir) -> DataFrame:
    return bar_ops.daily_returns(_bars(spark, tables_dir))


# ---------------------------------------------------------------- archives


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished archives in the landing table with the filing key from the path."""
    return scan_archives(_t(spark, tables_dir, "filing_archives")).select(*ARCHIVE_SCAN_COLUMNS)


def archive_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is each finished archive a readable ZIP with a well-formed instance?"""
    return filing_ops.archive_validation(_decoded(spark, tables_dir))


def archive_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine undecodable archives (written to their own table)."""
    out_dir = out_dir or run_dir(spark, "archive-rejects")
    return filing_plans.archive_rejects(_t(spark, tables_dir, "filing_archives"), out_dir)


def latest_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest finished archive per filing key, whatever its contents."""
    return filing_ops.latest_landed(scan_archives(_t(spark, tables_dir, "filing_archives")))


def raw_fact_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact element of every decodable archive, in document order."""
    return filing_ops.raw_fact_elements(_decoded(spark, tables_dir))


def filing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long fact table of each filing's winning archive, last element per key."""
    return filing_ops.winner_facts(_winners(spark, tables_dir))


def filing_facts_standalone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long fact table under the standalone reader's rules."""
    return filing_ops.winner_facts(_winners(spark, tables_dir, STANDALONE), STANDALONE)


def filing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per filing: envelope plus facts map."""
    docs = filing_ops.filing_documents(_winners(spark, tables_dir))
    return docs.select(
        "ticker", "tahun", "triwulan", "path", "file_info", "facts", "n_facts", "processed_date"
    )


def overwritten_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys shared by several elements of one winning instance."""
    return filing_ops.overwritten_facts(_winners(spark, tables_dir))


def fact_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a filing's facts have had across its downloads, and when each was current."""
    return revision_ops.fact_revision_history(_decoded(spark, tables_dir))


def fact_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per concept: how often it is empty, numeric or text, and its longest value."""
    return filing_ops.fact_value_profile(filing_facts(spark, tables_dir))


def approx_distinct_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct fact keys per period, with the exact filing count."""
    return filing_ops.approx_distinct_fact_keys(_winners(spark, tables_dir))


# ------------------------------------------------------------------- store


def store_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents back in long form, values as stored."""
    return store_ops.store_facts(_t(spark, tables_dir, "filing_store"))


def store_duplicate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings stored more than once and whether the copies agree."""
    return store_ops.store_duplicate_filings(_t(spark, tables_dir, "filing_store"))


def store_collection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store collection holds."""
    return store_ops.store_collection_counts(_t(spark, tables_dir, "filing_store"))


def restated_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a reload would add, remove or change against the stored documents."""
    docs = filing_ops.filing_documents(_winners(spark, tables_dir))
    base = store_ops.scheduled_base(_t(spark, tables_dir, "filing_store"))
    return store_ops.restated_facts(docs, base)


def store_consolidation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both loaders' collections merged into one current document per filing."""
    out_dir = out_dir or run_dir(spark, "consolidation")
    merged = quarterly_plans.store_consolidation(_t(spark, tables_dir, "filing_store"), out_dir)
    return merged.documents.select(
        "ticker", "tahun", "triwulan", "collection", F.col("_id").alias("source_id"), "n_docs",
        F.size("facts").alias("n_facts"), "facts",
    )


# ------------------------------------------------------------------- loads


def filing_ingest(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Quarterly filing load for the listed tickers of the run's period."""
    out_dir = out_dir or run_dir(spark, "filing-ingest")
    load = filing_plans.filing_ingest(
        positional_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "filing_archives"),
        _t(spark, tables_dir, "filing_store"),
        as_of,
        out_dir,
    )
    return load.result


def filing_ingest_rejects(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The archives that the quarterly load could not decode, as it wrote them."""
    out_dir = out_dir or run_dir(spark, "filing-ingest")
    load = filing_plans.filing_ingest(
        positional_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "filing_archives"),
        _t(spark, tables_dir, "filing_store"),
        as_of,
        out_dir,
    )
    return load.rejects


def filing_ingest_standalone(
    spark: SparkSession, tables_dir: str, as_of: str = STANDALONE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Quarterly load by the standalone loader's rules, with one JSON file per loaded filing."""
    out_dir = out_dir or run_dir(spark, "filing-ingest-standalone")
    load = filing_plans.filing_ingest(
        positional_tickers(_t(spark, tables_dir, "ticker_lines"), skip_first=False),
        _t(spark, tables_dir, "filing_archives"),
        _t(spark, tables_dir, "filing_store"),
        as_of,
        out_dir,
        mode=STANDALONE,
    )
    filing_plans.write_filing_json(load.loaded, f"{out_dir}/json", STANDALONE)
    facts = F.coalesce("facts", F.create_map().cast(load.result.schema["facts"].dataType))
    return load.result.withColumn("facts", facts).withColumn("n_facts", F.size("facts"))


def filing_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed archive of every period into the store collections."""
    out_dir = out_dir or run_dir(spark, "filing-backfill")
    load = filing_plans.filing_backfill(
        _t(spark, tables_dir, "filing_archives"), _t(spark, tables_dir, "filing_store"), out_dir
    )
    return load.result


def filing_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One UTF-8 JSON file per winning filing."""
    out_dir = out_dir or run_dir(spark, "filing-json")
    return filing_plans.export_filing_json(_t(spark, tables_dir, "filing_archives"), out_dir)


# ------------------------------------------------------------------ report


def facts_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen fact keys of every current filing as typed columns."""
    return report_ops.facts_to_columns(_filings_with_columns(spark, tables_dir))


def sector_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sector of every filing issuer."""
    return report_ops.sector_assignment(_filings(spark, tables_dir, []), _t(spark, tables_dir, "issuers"))


def _filings_with_sector(spark, tables_dir, keys=None) -> DataFrame:
    return report_ops.with_sector(_filings(spark, tables_dir, keys), _t(spark, tables_dir, "issuers"))


def sector_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report metrics of every current filing, each sector with its income concept."""
    return report_ops.sector_metrics(_filings_with_sector(spark, tables_dir, report_ops.metric_keys()))


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and sector: issuers, assets, profit and loss makers."""
    return report_ops.sector_summary(sector_metrics(spark, tables_dir))


def sector_top_issuers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest issuers by assets per period and sector."""
    return report_ops.sector_top_issuers(sector_metrics(spark, tables_dir))


def concept_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each concept is reported within each sector."""
    return report_ops.concept_coverage(_filings_with_sector(spark, tables_dir))


def balance_sheet_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does assets = liabilities + equity hold for each filing?"""
    return report_ops.balance_sheet_check(_filings_with_columns(spark, tables_dir))


def quarterly_from_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-alone income figures from year-to-date ones."""
    return report_ops.quarterly_from_ytd(_filings(spark, tables_dir, report_ops.ytd_keys().values()))


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of revenue, profit and assets against the same quarter a year before."""
    return report_ops.yoy_growth(_filings(spark, tables_dir, report_ops.GROWTH_CONCEPTS.values()))


def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on equity, debt to equity, net margin and current ratio."""
    return report_ops.financial_ratios(_filings_with_columns(spark, tables_dir))


def market_cap_at_period_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value of each filing issuer at its period end."""
    return report_ops.market_cap_at_period_end(_filings_with_columns(spark, tables_dir), _bars(spark, tables_dir))


def valuation_multiples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price to earnings and price to book at each filing's period end."""
    return report_ops.valuation_multiples(_filings_with_columns(spark, tables_dir), _bars(spark, tables_dir))


def report_build(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Quarterly sector report of the run's period, staged then published."""
    out_dir = out_dir or run_dir(spark, "report")
    return report_plans.report_build(
        _t(spark, tables_dir, "filing_store"),
        _t(spark, tables_dir, "issuers"),
        as_of,
        staging_root=f"{out_dir}/staging",
        report_path=f"{out_dir}/report",
    )


def report_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sector reports of every stored period, rebuilt in one pass and published."""
    out_dir = out_dir or run_dir(spark, "report-backfill")
    return report_plans.report_backfill(
        _t(spark, tables_dir, "filing_store"),
        _t(spark, tables_dir, "issuers"),
        staging_root=f"{out_dir}/staging",
        report_path=f"{out_dir}/report",
    )


def quarterly_report_run(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The quarterly run: load the landed archives, then publish the report built from the result."""
    out_dir = out_dir or run_dir(spark, "quarterly")
    run = quarterly_plans.quarterly_report_run(
        positional_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "filing_archives"),
        _t(spark, tables_dir, "filing_store"),
        _t(spark, tables_dir, "issuers"),
        as_of,
        out_dir,
    )
    return run.report


def comparative_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior-year figures that differ from what the issuer first reported for that period."""
    filings = filing_plans.backfill_documents(
        _t(spark, tables_dir, "filing_archives"), _t(spark, tables_dir, "filing_store"), revision_ops.COMPARATIVE_KEYS
    )
    return revision_ops.comparative_restatements(filings)


# --------------------------------------------------------------- valuation


def _archive_amounts(spark, tables_dir) -> DataFrame:
    """Every decodable archive as a document of the facts that become typed columns."""
    scanned = scan_archives(_t(spark, tables_dir, "filing_archives"))
    listing = scanned.select("path", "ticker", "tahun", "triwulan", "modificationTime", "content")
    decoded = decode_archives(listing, fact_keys=report_ops.any_of(report_ops.FACT_COLUMNS.values()))
    return filing_ops.filing_documents(decoded.where(F.col("status") == "ok"))


def point_in_time_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price to earnings and price to book, by filings that had landed before each day."""
    return valuation_ops.point_in_time_valuation(_bars(spark, tables_dir), _archive_amounts(spark, tables_dir))


def stock_screener(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sector, price, valuation, profitability, yearly return and dividend yield of every live issuer."""
    return valuation_ops.stock_screener(
        _t(spark, tables_dir, "issuers"), _bars(spark, tables_dir), _archive_amounts(spark, tables_dir), as_of
    )


def value_quintile_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns of five groups of shares, from cheap to dear on the earnings known then."""
    return valuation_ops.value_quintile_backtest(_bars(spark, tables_dir), _archive_amounts(spark, tables_dir))


# ------------------------------------------------------------------ prices


def conform_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable reply cast to the bar schema, repeats kept."""
    return price_ops.conform_price_bars(_t(spark, tables_dir, "price_replies")).drop("run_date")


def price_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reply rows that cannot become bars (written to their own table)."""
    out_dir = out_dir or run_dir(spark, "price-rejects")
    return price_plans.price_rejects(_t(spark, tables_dir, "price_replies"), f"{out_dir}/rejects")


def price_history_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean daily bar table, written partitioned by month of bar_date."""
    out_dir = out_dir or run_dir(spark, "price-history")
    return price_plans.price_history_build(_t(spark, tables_dir, "price_replies"), f"{out_dir}/bars")


def price_ingest(
    spark: SparkSession, tables_dir: str, run_date: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Daily price load of one run appended to the run month's partition."""
    out_dir = out_dir or run_dir(spark, "price-ingest")
    load = price_plans.price_ingest(
        named_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "price_replies"),
        run_date,
        out_dir,
    )
    return load.appended


def price_ingest_missing(
    spark: SparkSession, tables_dir: str, run_date: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The listed tickers that the daily price load got no reply for, as it wrote them."""
    out_dir = out_dir or run_dir(spark, "price-ingest")
    load = price_plans.price_ingest(
        named_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "price_replies"),
        run_date,
        out_dir,
    )
    return load.missing


def price_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and ticker: bars appended, latest bar date and the run total."""
    return price_ops.price_load_summary(price_ops.conform_price_bars(_t(spark, tables_dir, "price_replies")))


def missing_price_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed tickers without a usable reply, per daily run."""
    return price_ops.missing_price_tickers(
        _t(spark, tables_dir, "price_replies"), named_tickers(_t(spark, tables_dir, "ticker_lines"))
    )


def duplicate_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that landed more than once."""
    return price_ops.duplicate_replies(_t(spark, tables_dir, "price_replies"))


def late_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies fetched by a run after the bar's trading day."""
    return price_ops.late_replies(_t(spark, tables_dir, "price_replies"))


def intraday_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars fetched several times: first fetched values against final ones."""
    return price_ops.intraday_revisions(_t(spark, tables_dir, "price_replies"))


def bar_sanity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final bars that break basic price or volume rules."""
    return bar_ops.bar_sanity_checks(_bars(spark, tables_dir))


def trading_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market days without a bar inside each ticker's history."""
    return bar_ops.trading_day_gaps(_bars(spark, tables_dir))


def latest_bar_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent priced bar of every ticker."""
    return bar_ops.latest_bar_per_ticker(_bars(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-corrected close-to-close returns."""
    return _returns(spark, tables_dir)


def split_adjusted_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes back-adjusted for later splits."""
    return bar_ops.split_adjusted_closes(_bars(spark, tables_dir))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20- and 50-bar moving averages of adjusted closes."""
    return bar_ops.moving_averages(split_adjusted_closes(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised 20-day volatility of daily returns."""
    return bar_ops.rolling_volatility(_returns(spark, tables_dir))


def monthly_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly OHLCV per ticker from final bars."""
    return bar_ops.monthly_ohlcv(_bars(spark, tables_dir))


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with at least five times the previous 20 bars' mean volume."""
    return bar_ops.volume_spikes(_bars(spark, tables_dir))


def dividend_yield_ttm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month dividend yield on ex-dividend dates."""
    return bar_ops.dividend_yield_ttm(_bars(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's five biggest gainers and losers."""
    return bar_ops.top_movers_daily(_returns(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest peak-to-trough fall of each ticker's adjusted close."""
    return bar_ops.max_drawdown(split_adjusted_closes(spark, tables_dir))


def sector_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weighted daily return index per sector."""
    return bar_ops.sector_index_daily(_returns(spark, tables_dir), _t(spark, tables_dir, "issuers"))


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns far outside the ticker's usual range (robust z-score)."""
    return bar_ops.return_outliers(_returns(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each ticker's returns."""
    return bar_ops.approx_return_quantiles(_returns(spark, tables_dir))


def approx_top_symbols(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Every symbol that takes more than ``share`` of the provider replies."""
    counts = _t(spark, tables_dir, "price_replies").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.where(F.col("approx_rows") > share * counts.select(F.sum("approx_rows")).scalar())


# ----------------------------------------------------------------- tickers


def ticker_list_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price flow's ticker list, codes exactly as written."""
    return named_tickers(_t(spark, tables_dir, "ticker_lines"))


def ticker_list_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing flow's ticker list, read by position and stripped."""
    return positional_tickers(_t(spark, tables_dir, "ticker_lines"))


def ticker_list_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed codes without issuer, delisted issuers still listed, live issuers missing."""
    return ticker_plans.reconcile(_t(spark, tables_dir, "ticker_lines"), _t(spark, tables_dir, "issuers"))


def filing_manifest(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, prefix: str = MANIFEST_PREFIX
) -> DataFrame:
    """Download list of the run's period: one archive URL per listed ticker."""
    return ticker_plans.filing_manifest(
        positional_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "filing_archives"),
        as_of,
        prefix,
    )


def missing_filings(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Listed tickers without a usable filing for the run's period, and why."""
    return ticker_plans.missing_filings(
        positional_tickers(_t(spark, tables_dir, "ticker_lines")),
        _t(spark, tables_dir, "filing_archives"),
        as_of,
    )


def filing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each quarter's end its archives landed."""
    return ticker_plans.filing_latency(_t(spark, tables_dir, "filing_archives"))


def reporting_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting period and routing labels of every run date."""
    runs = _t(spark, tables_dir, "price_replies").select("run_date").distinct()
    return runs.select("run_date", *period_labels(F.col("run_date")))


# --------------------------------------------------------------- streaming


def filing_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incremental filing load: landed archive files streamed, decoded and upserted.

    Processes every file available now, then stops; rerunning with the same
    ``out_dir`` resumes from its checkpoint.
    """
    out_dir = out_dir or run_dir(spark, "filing-stream")
    archives = filing_streams.read_archive_stream(spark, tables_dir, table_file="filing_archives.parquet")
    query = filing_streams.start_filing_ingest_stream(
        archives, _t(spark, tables_dir, "filing_store"), out_dir, f"{out_dir}/checkpoint"
    )
    query.awaitTermination()
    return filing_streams.stream_result(spark, out_dir)


def _reply_stream(spark, tables_dir):
    return price_streams.read_reply_stream(spark, tables_dir, "price_replies.parquet")


def price_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incremental bar load: replies streamed and merged into final bars."""
    out_dir = out_dir or run_dir(spark, "price-stream")
    queries = price_streams.start_price_ingest_stream(
        _reply_stream(spark, tables_dir), out_dir, f"{out_dir}/checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return price_streams.current_bars(spark, out_dir)


def market_turnover_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily market turnover kept current as bars are revised or arrive late."""
    out_dir = out_dir or run_dir(spark, "turnover-stream")
    queries = price_streams.start_price_ingest_stream(
        _reply_stream(spark, tables_dir), out_dir, f"{out_dir}/checkpoint", with_turnover=True
    )
    for q in queries:
        q.awaitTermination()
    return price_streams.current_turnover(spark, out_dir)


def fetch_rate_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replies per symbol and UTC hour of fetch time, from the reply stream."""
    out_dir = out_dir or run_dir(spark, "fetch-rate")
    query = price_streams.start_fetch_rate_windows(
        _reply_stream(spark, tables_dir), out_dir, f"{out_dir}/checkpoint"
    )
    query.awaitTermination()
    return price_streams.current_fetch_rates(spark, out_dir)


# ------------------------------------------------------------- correlation


def return_correlation_top_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's three most correlated peers by daily returns."""
    return corr_ops.return_correlation_top_peers(_returns(spark, tables_dir))


def correlation_peer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer groups: tickers connected by strongly correlated daily returns."""
    return corr_ops.correlation_peer_groups(_returns(spark, tables_dir))


# ------------------------------------------------------------------ models


def sector_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each filing ticker's sector group from the concepts it reports."""
    return model_ops.sector_classifier(_filings(spark, tables_dir), _t(spark, tables_dir, "issuers"))


def issuer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer clusters of issuers by financial ratios and price behaviour."""
    bars = materialize(_bars(spark, tables_dir))
    features = model_ops.issuer_features(
        _filings_with_columns(spark, tables_dir), bar_ops.daily_returns(bars), bar_ops.split_adjusted_closes(bars)
    )
    return model_ops.issuer_clusters(features)


def bar_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar scored against its ticker's recent normal behaviour."""
    return model_ops.bar_anomaly_scores(_bars(spark, tables_dir))
