"""Price operators: conform provider replies, quarantine bad rows, build final bars.

A reply row is one bar as the market-data provider returned it.  The same
bar can arrive several times (fetched during the session, again after the
close, days later), and a whole reply can land twice with the same
``fetch_id``.  The *final* bar of (ticker, bar_date) is its latest fetch by
fetched_at, with the greater fetch_id as tie-break.

Plans aggregate in two steps that both combine map-side: copies of a reply
collapse by fetch_id (ids are spread evenly), then fetches collapse per bar.
A very liquid ticker refreshed all day therefore never lands in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import bar_id, month_label
from marketlake.schemas import BARS

SUFFIX = ".JK"

BAR_VALUES = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
]

HISTORY_COLUMNS = BARS.fieldNames()


def usable(col: Column) -> Column:
    """Present and a number: neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def positive(col: Column) -> Column:
    """A number above zero (Spark orders NaN above every number, so test it)."""
    return usable(col) & (col > 0)


def provider_symbol(ticker: Column) -> Column:
    """Provider symbol of a ticker: the code plus the exchange suffix."""
    return F.concat(ticker, F.lit(SUFFIX))


def bar_day(bar_date_text: Column) -> Column:
    """The bar's trading date from the first ten characters, or null when not a date."""
    head = F.substring(bar_date_text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def bar_month(day: Column) -> Column:
    """The month that a bar is stored under, as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replies with ticker, trading date and the first failed check (null if none).

    Checks in order: 'bad_symbol' (no '.JK' suffix), 'bad_date' (the first ten
    characters are not a valid YYYY-MM-DD date), 'missing_volume' (null or NaN).
    """
    symbol = F.col("symbol")
    day = bar_day(F.col("bar_date"))
    good_symbol = F.coalesce(symbol.endswith(SUFFIX), F.lit(False))
    reason = (
        F.when(~good_symbol, "bad_symbol")
        .when(day.isNull(), "bad_date")
        .when(~usable(F.col("volume")), "missing_volume")
    )
    return replies.select(
        "*",
        F.when(good_symbol, F.expr(f"substring(symbol, 1, length(symbol) - {len(SUFFIX)})")).alias("ticker"),
        day.alias("day"),
        reason.alias("reason"),
    )


def price_rejects(replies: DataFrame) -> DataFrame:
    """Reply rows that cannot become bars, with the first reason that applies."""
    return (
        classify_replies(replies)
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "symbol", "bar_date", "run_date", "reason")
    )


def _conformed_columns(ticker: Column) -> list[Column]:
    day = F.col("day")
    return [
        bar_id(ticker, day).alias("_id"),
        day.alias("bar_date"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        F.col("volume").try_cast("bigint").alias("volume"),
        F.coalesce(F.col("dividends"), F.lit(0.0)).alias("dividends"),
        F.coalesce(F.col("stock_splits"), F.lit(0.0)).alias("stock_splits"),
        ticker.alias("ticker"),
        month_label(F.col("run_date")).alias("month_label"),
    ]


def conform_price_bars(replies: DataFrame) -> DataFrame:
    """Every reply that no check rejects, cast to the bar schema.

    Repeats are kept (a reply landed twice gives two rows).  Volume is
    truncated toward zero and may exceed 32 bits; dividends and splits
    default to 0 when missing; NaN prices pass through.  month_label is the
    run date as MM_yyyy.
    """
    return accepted_bars(classify_replies(replies))


def accepted_bars(classified: DataFrame) -> DataFrame:
    """Bars of the classified replies that no check rejects."""
    return classified.where(F.col("reason").isNull()).select(
        "fetch_id", "fetched_at", *_conformed_columns(F.col("ticker")), "run_date"
    )


def final_bars(replies: DataFrame) -> DataFrame:
    """One final bar per (ticker, bar_date): the latest fetch wins.

    Also gives the first and last fetch time and the number of distinct
    fetches behind the bar.
    """
    c = classify_replies(replies)
    kept = c.where(F.col("reason").isNull())
    # Only numbers are carried beside the grouping keys, so every step hashes and none sorts.
    order = F.unix_micros("fetched_at").cast("decimal(17,0)") * F.lit(Decimal(1 << 63)) + F.col("fetch_id")
    one_per_fetch = kept.select(
        "fetch_id",
        "fetched_at",
        "ticker",
        F.col("day").alias("bar_date"),
        order.cast("decimal(38,0)").alias("order"),
        *[col for col in _conformed_columns(F.col("ticker"))[2:9]],
    ).dropDuplicates(["fetch_id", "ticker", "bar_date"])
    bars = one_per_fetch.groupBy("ticker", "bar_date").agg(
        *[F.max_by(v, "order").alias(v) for v in BAR_VALUES],
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).cast("int").alias("n_fetches"),
    )
    return bars.select(
        "ticker",
        "bar_date",
        bar_id(F.col("ticker"), F.col("bar_date")).alias("_id"),
        *BAR_VALUES,
        "first_fetched_at",
        "last_fetched_at",
        "n_fetches",
    )


def run_replies(replies: DataFrame, tickers: DataFrame, run_date: str) -> DataFrame:
    """One run's replies for listed tickers (symbol = ticker + '.JK', exact)."""
    symbols = tickers.select(provider_symbol(F.col("ticker")).alias("symbol")).distinct()
    return replies.where(F.col("run_date") == F.to_date(F.lit(run_date))).join(
        symbols, "symbol", "left_semi"
    )


def price_load_summary(conformed: DataFrame) -> DataFrame:
    """Per run and ticker: bars loaded and the latest bar date, with the run total."""
    per = conformed.groupBy("run_date", "ticker").agg(
        F.count(F.lit(1)).alias("n_bars"), F.max("bar_date").alias("last_date")
    )
    return per.withColumn("run_total", F.sum("n_bars").over(Window.partitionBy("run_date")))


def symbol_outcomes(replies: DataFrame) -> DataFrame:
    """Per run and symbol: rows that became bars and rows that were rejected."""
    c = classify_replies(replies)
    return c.groupBy("run_date", "symbol").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_ok"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )


def missing_price_tickers(replies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per daily run, the listed tickers that got no usable reply.

    The runs are the distinct run dates, a set bounded by the calendar span;
    they are one scalar subquery value (an array) that every ticker expands.
    """
    runs = replies.select(F.array_sort(F.collect_set("run_date"))).scalar()
    listed = tickers.select("ticker").distinct()
    expected = listed.select("ticker", F.explode(runs).alias("run_date"))
    outcomes = symbol_outcomes(replies)
    j = expected.join(
        outcomes,
        (expected["run_date"] == outcomes["run_date"])
        & (provider_symbol(expected["ticker"]) == outcomes["symbol"]),
        "left",
    )
    return j.where(F.coalesce(F.col("n_ok"), F.lit(0)) == 0).select(
        expected["run_date"],
        expected["ticker"],
        (F.coalesce(F.col("n_rejected"), F.lit(0)) > 0).alias("rejected"),
    )


def duplicate_replies(replies: DataFrame) -> DataFrame:
    """Replies whose fetch_id landed in two or more rows."""
    return (
        replies.groupBy("fetch_id")
        .agg(
            F.first("symbol").alias("symbol"),
            F.first("bar_date").alias("bar_date"),
            F.first("run_date").alias("run_date"),
            F.count(F.lit(1)).cast("int").alias("n_copies"),
        )
        .where(F.col("n_copies") >= 2)
    )


def late_replies(replies: DataFrame) -> DataFrame:
    """Replies fetched by a run after the bar's own trading day."""
    day = bar_day(F.col("bar_date"))
    once = replies.select(
        "fetch_id",
        F.regexp_replace("symbol", r"\.JK$", "").alias("ticker"),
        day.alias("bar_date"),
        "run_date",
    ).where(F.col("bar_date").isNotNull()).dropDuplicates(["fetch_id"])
    return once.where(F.col("run_date") > F.col("bar_date")).select(
        "fetch_id",
        "ticker",
        "bar_date",
        "run_date",
        F.datediff("run_date", "bar_date").alias("lag_days"),
        (F.trunc("run_date", "month") != F.trunc("bar_date", "month")).alias("month_shift"),
    )


def intraday_revisions(replies: DataFrame) -> DataFrame:
    """Bars fetched more than once: first fetched close and volume against the final."""
    once = conform_price_bars(replies).dropDuplicates(["fetch_id"])
    order = F.struct("fetched_at", "fetch_id")
    vals = F.struct("close_price", "volume")
    grouped = once.groupBy("ticker", "bar_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_fetches"),
        F.min_by(vals, order).alias("first"),
        F.max_by(vals, order).alias("final"),
    )
    return grouped.where(F.col("n_fetches") >= 2).select(
        "ticker",
        "bar_date",
        "n_fetches",
        F.col("first.close_price").alias("first_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("final.close_price").alias("final_close"),
        F.col("final.volume").alias("final_volume"),
        # Spark's <=> treats NaN as equal to NaN and null as equal to null.
        (
            ~(
                F.col("first.close_price").eqNullSafe(F.col("final.close_price"))
                & F.col("first.volume").eqNullSafe(F.col("final.volume"))
            )
        ).alias("changed"),
    )
