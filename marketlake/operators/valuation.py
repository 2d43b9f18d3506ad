"""Valuations as they could be known on each day, and what is built on them.

Nothing here looks ahead: a bar sees only filings that landed before its own day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import quarter_end, utc_date
from marketlake.functions.periods import quarter_number
from marketlake.operators.bars import counted_bars, daily_returns, later
from marketlake.operators.prices import positive, usable
from marketlake.operators.report import FACT_COLUMNS, fact_amount, issuer_sectors, ratio

# The market's day runs seven hours ahead of UTC.
MARKET_OFFSET = "interval 7 hours"

VALUATION_COLUMNS = ["ticker", "bar_date", "close", "tahun", "triwulan", "split_factor", "market_cap", "pe", "pbv"]


def landed_filings(documents: DataFrame) -> DataFrame:
    """Archives of a known period as (ticker, market day of landing, filing).

    ``documents`` has one row per decodable archive with its own facts.  ``filing``
    sorts by period, then landing time, then path, and carries the typed amounts.
    """
    period_end = quarter_end(F.col("tahun"), F.col("triwulan"))
    amounts = [fact_amount(key).alias(name) for name, key in FACT_COLUMNS.items()]
    return documents.where(period_end.isNotNull() & F.col("ticker").isNotNull()).select(
        "ticker",
        utc_date(F.col("modificationTime") + F.expr(MARKET_OFFSET)).alias("day"),
        F.struct("tahun", "triwulan", "modificationTime", "path", period_end.alias("period_end"), *amounts).alias("filing"),
    )


def bars_with_filings(bars: DataFrame, filings: DataFrame) -> DataFrame:
    """Every bar with the best filing that had landed before its day, or null.

    Bars and landings of a ticker are merged in time order and a running maximum
    carries the best filing along, so no bar is ever paired with all filings.
    ``splits`` lists the ticker's split days and ratios so far.
    """
    bar_events = bars.select("*", F.lit(0).alias("kind"), F.lit(None).cast(filings.schema["filing"].dataType).alias("filing"))
    landings = filings.select("ticker", F.col("day").alias("bar_date"), F.lit(1).alias("kind"), "filing")
    # On one day the bar comes first: filings count from the next day on.
    so_far = (
        Window.partitionBy("ticker").orderBy("bar_date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    split = F.when(positive(F.col("stock_splits")), F.struct("bar_date", F.col("stock_splits").alias("ratio")))
    events = bar_events.unionByName(landings, allowMissingColumns=True)
    return (
        events.withColumn("splits", F.collect_list(split).over(so_far))
        .withColumn("filing", F.max("filing").over(so_far))
        .where(F.col("kind") == 0)
        .drop("kind")
    )


def _splits_after(day: Column) -> Column:
    later = F.filter("splits", lambda s: s["bar_date"] > day)
    return F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"])


def _valued(bars: DataFrame, filings: DataFrame) -> DataFrame:
    """Counted bars with their filing and its valuation, all other bar columns kept."""
    counted = bars_with_filings(bars, filings).where(positive(F.col("close_price")))
    close, filing = F.col("close_price"), F.col("filing")
    factor = F.when(filing.isNotNull(), _splits_after(filing["period_end"]))
    priced = counted.withColumn("close", close).withColumn("split_factor", factor)
    price = F.col("close") * F.col("split_factor")
    annual_eps = filing["eps"].cast("double") * 4 / quarter_number(filing["triwulan"])
    priced = priced.withColumn("market_cap", price * filing["shares_outstanding"].cast("double"))
    return priced.select(
        "*",
        filing["tahun"].alias("tahun"),
        filing["triwulan"].alias("triwulan"),
        ratio(price, annual_eps).alias("pe"),
        ratio(F.col("market_cap"), filing["equity"].cast("double")).alias("pbv"),
    )


def point_in_time_valuation(bars: DataFrame, documents: DataFrame) -> DataFrame:
    """Daily price to earnings and price to book, by what had been filed before each day.

    Shares and earnings per share are those of the filing's period end, so the close
    is brought to that day's share count by the splits since then.
    """
    return _valued(bars, landed_filings(documents)).select(*VALUATION_COLUMNS)


def stock_screener(issuers: DataFrame, bars: DataFrame, documents: DataFrame, as_of: date | str) -> DataFrame:
    """One row per issuer listed on a day: sector, price, valuation, profitability and returns.

    Only bars up to the day and filings known by then play a part.  The yearly return
    compares split-adjusted closes at least 365 days apart; the dividend yield adds up
    the 365 days before the last close.  What lacks an input is null.
    """
    day = F.lit(str(as_of)).cast("date")
    by_day = Window.partitionBy("ticker").orderBy(F.unix_date("bar_date"))
    split = F.when(positive(F.col("stock_splits")), F.col("stock_splits"))
    adjusted = F.col("close_price") / F.coalesce(F.product(split).over(later()), F.lit(1.0))
    dividend = F.when(usable(F.col("dividends")), F.col("dividends"))
    past = bars.where(F.col("bar_date") <= day).withColumn(
        "adj_close", F.when(positive(F.col("close_price")), adjusted)
    )
    past = past.withColumn(
        "year_ago", F.last("adj_close", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, -365))
    ).withColumn("dividends_ttm", F.coalesce(F.sum(dividend).over(by_day.rangeBetween(-364, Window.currentRow)), F.lit(0.0)))
    filing = F.col("filing")
    rows = _valued(past, landed_filings(documents)).select(
        "ticker", "bar_date", "close", "tahun", "triwulan", "market_cap", "pe", "pbv",
        ratio(filing["profit_loss"], filing["equity"]).alias("roe"),
        ratio(filing["liabilities"], filing["equity"]).alias("der"),
        (F.col("adj_close") / F.col("year_ago") - 1).alias("ret_1y"),
        (F.col("dividends_ttm") / F.col("close")).alias("dividend_yield"),
    )
    latest = rows.groupBy("ticker").agg(F.max_by(F.struct(*rows.columns[1:]), "bar_date").alias("last"))
    listed = issuers.where((F.col("listed_on") <= day) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > day)))
    return issuer_sectors(listed).join(latest, "ticker", "left").select("ticker", "sector", "last.*")


def value_quintile_backtest(bars: DataFrame, documents: DataFrame) -> DataFrame:
    """Do shares that are cheap on earnings known at the time go on to beat dear ones?

    On each month's last market day the tickers with positive earnings are ranked by
    price to earnings and split into five groups, which are held until the next
    month's last market day.  ``level`` compounds a group's mean returns from 100.

    A month's returns belong to the formation day before it, so growth is one
    aggregate per ticker and month; the formation days themselves are a list bounded
    by the calendar.
    """
    month = F.trunc("bar_date", "month")
    last_days = counted_bars(bars).groupBy(month.alias("month")).agg(F.max("bar_date").alias("day"))
    days = last_days.select(F.array_sort(F.collect_list("day"))).scalar()
    growth = daily_returns(bars).groupBy("ticker", month.alias("held_in")).agg(F.product(1 + F.col("ret")).alias("growth"))

    valued = point_in_time_valuation(bars, documents)
    members = valued.where(positive(F.col("pe")) & F.array_contains(days, F.col("bar_date"))).select(
        F.col("bar_date").alias("formation_date"),
        "ticker",
        "pe",
        F.trunc(F.try_element_at(days, F.array_position(days, F.col("bar_date")).cast("int") + 1), "month").alias("held_in"),
    )
    on_day = Window.partitionBy("formation_date")
    rank = F.row_number().over(on_day.orderBy("pe", "ticker"))
    quintile = F.floor((rank - 1) * 5 / F.count(F.lit(1)).over(on_day)) + 1
    ranked = members.where(F.col("held_in").isNotNull()).withColumn("quintile", quintile.cast("int"))
    returns = (
        ranked.join(growth, ["ticker", "held_in"], "left")
        .groupBy("formation_date", "quintile")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_tickers"),
            (F.avg(F.coalesce("growth", F.lit(1.0))) - 1).alias("mean_ret"),
        )
    )
    so_far = Window.partitionBy("quintile").orderBy("formation_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return returns.withColumn("level", F.lit(100.0) * F.product(1 + F.col("mean_ret")).over(so_far))
