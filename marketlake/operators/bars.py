"""Analytics over final daily bars.

Windows are partitioned by ticker.  After the final-bar build a ticker has
one row per trading day, so a window partition is bounded by the calendar
span however many replies the hot ticker received.  Running aggregates are
written with frames that start at the partition's first row, which Spark
evaluates in one pass; suffix aggregates run in descending order for the
same reason.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import normalize_label
from marketlake.operators.prices import positive, usable

def by_date():
    """Each ticker's bars in date order."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def running():
    """From a ticker's first bar up to the current one."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def later():
    """All of a ticker's bars after the current one (as a running frame, newest first)."""
    return (
        Window.partitionBy("ticker")
        .orderBy(F.desc("bar_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def counted_bars(bars: DataFrame) -> DataFrame:
    """Bars whose close is a number above zero."""
    return bars.where(positive(F.col("close_price")))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns per ticker, corrected on split days.

    The previous counted bar's close is divided by this bar's split ratio
    when that is above zero.  Gaps in days do not matter.
    """
    c = counted_bars(bars)
    prev = F.lag("close_price").over(by_date())
    split = F.col("stock_splits")
    prev_close = F.when(positive(split), prev / split).otherwise(prev)
    out = c.select(
        "ticker",
        "bar_date",
        F.col("close_price").alias("close"),
        prev_close.alias("prev_close"),
    )
    return out.withColumn("ret", F.col("close") / F.col("prev_close") - 1)


def split_adjusted_closes(bars: DataFrame) -> DataFrame:
    """Closes back-adjusted for every later split of the ticker.

    adj_factor is the product of split ratios above zero on later bars,
    including bars whose close does not count.
    """
    split = F.col("stock_splits")
    factor = F.product(F.when(positive(split), split)).over(later())
    with_factor = bars.withColumn("adj_factor", F.coalesce(factor, F.lit(1.0)))
    c = counted_bars(with_factor)
    return c.select(
        "ticker",
        "bar_date",
        F.col("close_price").alias("close"),
        "adj_factor",
        (F.col("close_price") / F.col("adj_factor")).alias("adj_close"),
    )


def _trailing(n: int, start_offset: int = 0):
    end = -start_offset
    return by_date().rowsBetween(-(n - 1) - start_offset, end)


def moving_averages(adjusted: DataFrame) -> DataFrame:
    """20- and 50-bar simple moving averages of adjusted closes (null until full)."""
    out = adjusted.select("ticker", "bar_date", "adj_close")
    for n in (20, 50):
        w = _trailing(n)
        out = out.withColumn(
            f"ma{n}", F.when(F.count("adj_close").over(w) == n, F.avg("adj_close").over(w))
        )
    return out


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Annualised sample standard deviation of the last n returns."""
    r = returns.where(F.col("ret").isNotNull())
    w = _trailing(n)
    vol = F.when(
        F.count("ret").over(w) == n, F.stddev_samp("ret").over(w) * F.lit(math.sqrt(periods_per_year))
    )
    return r.select("ticker", "bar_date", vol.alias(f"vol{n}"))


def monthly_ohlcv(bars: DataFrame) -> DataFrame:
    """Monthly open, high, low, close, volume and bar count per ticker."""
    month = F.trunc("bar_date", "month").alias("month")
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    d = F.col("bar_date")
    return bars.groupBy("ticker", month).agg(
        F.min_by(F.when(usable(o), o), F.when(usable(o), d)).alias("open"),
        F.max(F.when(usable(h), h)).alias("high"),
        F.min(F.when(usable(lo), lo)).alias("low"),
        F.max_by(F.when(usable(c), c), F.when(usable(c), d)).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
    )


def volume_spikes(bars: DataFrame, n: int = 20, factor: float = 5.0) -> DataFrame:
    """Days whose volume is at least ``factor`` times the mean of the previous n bars."""
    w = by_date().rowsBetween(-n, -1)
    avg = F.when(F.count("volume").over(w) == n, F.avg("volume").over(w))
    with_avg = bars.select("ticker", "bar_date", "volume", avg.alias(f"avg{n}"))
    a = F.col(f"avg{n}")
    return with_avg.where((a > 0) & (F.col("volume") >= F.lit(factor) * a)).withColumn(
        "ratio", F.col("volume") / a
    )


def dividend_yield_ttm(bars: DataFrame) -> DataFrame:
    """Trailing 365-day dividends over the close, on each ex-dividend date."""
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("bar_date"))
        .rangeBetween(-364, Window.currentRow)
    )
    with_ttm = bars.withColumn("ttm_dividends", F.sum("dividends").over(w))
    close = F.col("close_price")
    return with_ttm.where(positive(F.col("dividends"))).select(
        "ticker",
        "bar_date",
        F.col("dividends").alias("dividend"),
        "ttm_dividends",
        close.alias("close"),
        F.when(positive(close), F.col("ttm_dividends") / close).alias("yield"),
    )


def top_movers_daily(returns: DataFrame, k: int = 5) -> DataFrame:
    """Each day's k biggest gainers and losers (ties by ticker).

    A ranking filtered to the first k rows lets Spark keep only k rows per
    day before the shuffle.
    """
    r = returns.where(F.col("ret").isNotNull())
    sides = []
    for side, order in (("gainer", F.desc("ret")), ("loser", F.asc("ret"))):
        w = Window.partitionBy("bar_date").orderBy(order, F.asc("ticker"))
        ranked = r.select("bar_date", "ticker", "ret", F.row_number().over(w).alias("rank"))
        sides.append(
            ranked.where(F.col("rank") <= k).select(
                "bar_date", F.lit(side).alias("side"), "rank", "ticker", "ret"
            )
        )
    return sides[0].unionByName(sides[1])


def max_drawdown(adjusted: DataFrame) -> DataFrame:
    """Deepest fall from a running peak of the adjusted close, with its dates."""
    peak = F.max("adj_close").over(running())
    with_peak = adjusted.select("ticker", "bar_date", "adj_close", peak.alias("peak"))
    dd = with_peak.select(
        "ticker",
        "bar_date",
        (1 - F.col("adj_close") / F.col("peak")).alias("dd"),
        F.min("bar_date").over(Window.partitionBy("ticker", "peak")).alias("peak_date"),
    )
    worst = F.struct(F.col("dd"), (-F.unix_date("bar_date")).alias("earliest"))
    out = dd.groupBy("ticker").agg(
        F.max_by(F.struct("dd", "peak_date", "bar_date"), worst).alias("w")
    )
    return out.select(
        "ticker",
        F.col("w.dd").alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.bar_date").alias("trough_date"),
    )


def sector_of_tickers(issuers: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Normalised sector label per issuer ticker ('unknown' when null)."""
    return issuers.select(
        "ticker", F.coalesce(normalize_label(F.col("sector")), F.lit(unknown)).alias("sector")
    )


def sector_index_daily(returns: DataFrame, issuers: DataFrame) -> DataFrame:
    """Equal-weighted daily return index per sector, starting at 100."""
    r = returns.where(F.col("ret").isNotNull())
    labelled = r.join(sector_of_tickers(issuers), "ticker", "left").withColumn(
        "sector", F.coalesce(F.col("sector"), F.lit("unknown"))
    )
    daily = labelled.groupBy("sector", "bar_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_tickers"), F.avg("ret").alias("mean_ret")
    )
    w = Window.partitionBy("sector").orderBy("bar_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("level", F.lit(100.0) * F.product(1 + F.col("mean_ret")).over(w))


def return_outliers(returns: DataFrame, min_count: int = 20, threshold: float = 6.0) -> DataFrame:
    """Returns far from the ticker's median in units of its scaled MAD."""
    r = returns.where(F.col("ret").isNotNull()).select("ticker", "bar_date", "ret")
    whole = Window.partitionBy("ticker")
    with_m = r.withColumn("n", F.count("ret").over(whole)).withColumn(
        "m", F.percentile("ret", F.lit(0.5)).over(whole)
    )
    with_mad = with_m.withColumn(
        "mad", F.percentile(F.abs(F.col("ret") - F.col("m")), F.lit(0.5)).over(whole)
    )
    z = (F.col("ret") - F.col("m")) / (F.lit(1.4826) * F.col("mad"))
    return (
        with_mad.where((F.col("n") >= min_count) & (F.col("mad") > 0))
        .select("ticker", "bar_date", "ret", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each ticker's returns."""
    r = returns.where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], accuracy)
    out = r.groupBy("ticker").agg(F.count("ret").alias("n"), q.alias("q"))
    return out.select(
        "ticker", "n", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99")
    )


def bar_sanity_checks(bars: DataFrame) -> DataFrame:
    """One row per final bar and failed check."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    complete = usable(o) & usable(h) & usable(lo) & usable(c)
    checks = F.array(
        F.when(~complete, F.lit("missing_price")),
        F.when(complete & ((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)), F.lit("not_positive")),
        F.when(complete & ((h < o) | (h < c) | (h < lo)), F.lit("high_too_low")),
        F.when(complete & ((lo > o) | (lo > c) | (lo > h)), F.lit("low_too_high")),
        F.when(F.col("volume") == 0, F.lit("zero_volume")),
    )
    failed = F.filter(checks, lambda x: x.isNotNull())
    return bars.select("ticker", "bar_date", F.explode(failed).alias("check"))


def trading_day_gaps(bars: DataFrame) -> DataFrame:
    """Market days inside a ticker's bar history on which it has no bar.

    Market days (dates with any bar) are a calendar-bounded set held in one
    scalar subquery value; each ticker expands only the slice between its
    first and last bar.  gap_run counts the consecutive market days of the
    gap.
    """
    days = bars.select(F.array_sort(F.collect_set("bar_date"))).scalar()
    span = bars.groupBy("ticker").agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi"))
    first = F.array_position(days, F.col("lo"))
    last = F.array_position(days, F.col("hi"))
    inside = span.select(
        "ticker",
        first.alias("first"),
        F.posexplode(F.slice(days, first + 1, F.greatest(last - first - 1, F.lit(0)))).alias("pos", "bar_date"),
    ).select("ticker", "bar_date", (F.col("first") + 1 + F.col("pos")).alias("idx"))
    gaps = inside.join(bars.select("ticker", "bar_date"), ["ticker", "bar_date"], "left_anti")
    run_id = F.col("idx") - F.row_number().over(Window.partitionBy("ticker").orderBy("idx"))
    with_run = gaps.withColumn("run", run_id)
    return with_run.select(
        "ticker",
        "bar_date",
        F.count(F.lit(1)).over(Window.partitionBy("ticker", "run")).cast("int").alias("gap_run"),
    )


def latest_bar_per_ticker(bars: DataFrame) -> DataFrame:
    """Each ticker's most recent bar with a usable close, and its age in days."""
    priced = bars.where(usable(F.col("close_price")))
    latest = priced.groupBy("ticker").agg(
        F.max_by(F.struct("bar_date", "close_price", "volume"), "bar_date").alias("b")
    )
    market_last = bars.select(F.max("bar_date")).scalar()
    return latest.select(
        "ticker",
        F.col("b.bar_date").alias("bar_date"),
        F.col("b.close_price").alias("close_price"),
        F.col("b.volume").alias("volume"),
        F.datediff(market_last, F.col("b.bar_date")).alias("days_since"),
    )
