"""Price loads: the daily append, the clean bar table and the reject table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.operators import prices as ops
from marketlake.sinks.tables import append_partitioned, land
from marketlake.work import run_folder

APPENDED_COLUMNS = [
    "_id",
    "bar_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
    "ticker",
    "month_label",
]


@dataclass
class PriceLoad:
    """Outputs of one daily price load."""

    appended: DataFrame
    rejects: DataFrame
    missing: DataFrame
    count: int
    bars_path: str


def price_ingest(tickers: DataFrame, replies: DataFrame, run_date: str, out_dir: str) -> PriceLoad:
    """Append one run's bars for the listed tickers to the run month's partition.

    ``tickers`` is the price list read by its header.  Rows of that run whose
    symbol is a listed ticker plus '.JK' become typed bars with stable ids;
    rows without a usable volume are quarantined with ticker and reason; the
    batch is landed once (in a folder of this run), appended without
    deduplication to ``<out_dir>/bars`` partitioned by month_label, and
    counted while it is appended.  Listed tickers with no reply are reported.
    """
    landed = run_folder(out_dir, f"prices-{run_date}")
    listed = tickers.select("ticker").distinct()
    run = ops.run_replies(replies, listed, run_date)
    classified = land(ops.classify_replies(run), f"{landed}/replies")
    rejects = land(
        classified.where(F.col("reason").isNotNull()).select(
            "fetch_id", "symbol", "ticker", "bar_date", "run_date", "reason"
        ),
        f"{landed}/rejects",
    )
    batch = land(ops.accepted_bars(classified).select(*APPENDED_COLUMNS), f"{landed}/batch")
    appended = Observation("appended")
    append_partitioned(
        batch.observe(appended, F.count(F.lit(1)).alias("rows")), f"{out_dir}/bars", ["month_label"]
    )
    answered = classified.select("ticker").distinct()
    unanswered = listed.join(answered, "ticker", "left_anti")
    missing = land(unanswered.select(F.to_date(F.lit(run_date)).alias("run_date"), "ticker"), f"{landed}/missing")
    return PriceLoad(batch, rejects, missing, appended.get["rows"], f"{out_dir}/bars")


def price_rejects(replies: DataFrame, path: str) -> DataFrame:
    """Write reply rows that cannot become bars, with their reason, to a table."""
    return land(ops.price_rejects(replies), path)


def price_history_build(replies: DataFrame, path: str) -> DataFrame:
    """Write the final bar table partitioned by month of bar_date and return it."""
    bars = ops.final_bars(replies).withColumn("bar_month", ops.bar_month(F.col("bar_date")))
    bars = bars.hint("rebalance", "bar_month")
    landed = land(bars, path, ["bar_month"])
    return landed.select(*ops.HISTORY_COLUMNS)
