"""Sector report and fundamentals over current filing documents.

Input is a frame of filing documents: ticker, tahun, triwulan and a facts
map keyed ``<name>_<context>``.  Amounts are read exactly as decimal(38,6)
from the stripped fact value when it is a plain number.

The report's formulas are configuration: each metric is a list of fact keys
added with a null-aware sum, or a per-sector mapping of such lists.  Every
filing is computed in one pass; splitting by sector and combining the parts
gives the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import amount, normalize_label, quarter_end, quarter_end_of_date, sum_if_exists, ustrip
from marketlake.functions.periods import quarter_number
from marketlake.operators.prices import positive
from marketlake.operators.filings import FILING_KEY
from marketlake.schemas import AMOUNT

# Sector groups of the report; any other label, or none, is 'non_special'.
SPECIAL_SECTORS = ["banks", "financing", "investment", "insurance"]
OTHER_SECTOR = "non_special"

# Report metrics: fact keys added with a null-aware sum, per sector where the
# income concept differs between sectors.
REPORT_METRICS: dict[str, list[str] | dict[str, list[str]]] = {
    "total_assets": ["Assets_CurrentYearInstant"],
    "total_liabilities": ["Liabilities_CurrentYearInstant"],
    "total_equity": ["Equity_CurrentYearInstant"],
    "net_profit": ["ProfitLoss_CurrentYearDuration"],
    "bank_loans": ["ShortTermBankLoans_CurrentYearInstant", "LongTermBankLoans_CurrentYearInstant"],
    "core_income": {
        "banks": ["InterestIncome_CurrentYearDuration"],
        "financing": ["ConsumerFinancingIncome_CurrentYearDuration", "LeaseIncome_CurrentYearDuration"],
        "investment": ["BrokerageFees_CurrentYearDuration", "UnderwritingFees_CurrentYearDuration"],
        "insurance": ["InsurancePremiumsWritten_CurrentYearDuration"],
        "non_special": ["Revenue_CurrentYearDuration"],
    },
}

# Fact keys pivoted into typed columns for analysis.
FACT_COLUMNS = {
    "assets": "Assets_CurrentYearInstant",
    "liabilities": "Liabilities_CurrentYearInstant",
    "equity": "Equity_CurrentYearInstant",
    "current_assets": "CurrentAssets_CurrentYearInstant",
    "current_liabilities": "CurrentLiabilities_CurrentYearInstant",
    "revenue": "Revenue_CurrentYearDuration",
    "profit_loss": "ProfitLoss_CurrentYearDuration",
    "shares_outstanding": "SharesOutstanding_CurrentYearInstant",
    "eps": "BasicEarningsPerShare_CurrentYearDuration",
}


def any_of(keys) -> str:
    """A pattern for exactly these fact keys."""
    return "|".join(sorted(re.escape(key) for key in keys))


def metric_keys(metrics=None) -> set[str]:
    """All fact keys that the report's metrics read."""
    found: set[str] = set()
    for spec in (metrics or REPORT_METRICS).values():
        found.update(*(spec.values() if isinstance(spec, dict) else [spec]))
    return found


def fact_amount(key: str, facts: str = "facts") -> Column:
    """Exact amount of one fact key of a document, null when absent or not a number."""
    entry = F.try_element_at(F.col(facts), F.lit(key))
    return amount(entry.getField("value")).cast(AMOUNT)


def sector_label(raw: Column) -> Column:
    """Report sector of a register label: one of the special groups or 'non_special'."""
    label = normalize_label(raw)
    return F.when(label.isin(SPECIAL_SECTORS), label).otherwise(F.lit(OTHER_SECTOR))


def issuer_sectors(issuers: DataFrame) -> DataFrame:
    """ticker, raw_sector, sector per issuer."""
    return issuers.select(
        "ticker", F.col("sector").alias("raw_sector"), sector_label(F.col("sector")).alias("sector")
    )


def with_sector(filings: DataFrame, issuers: DataFrame) -> DataFrame:
    """Attach raw_sector and sector by exact ticker; filings without issuer get 'non_special'."""
    j = filings.join(issuer_sectors(issuers), "ticker", "left")
    return j.withColumn("sector", F.coalesce(F.col("sector"), F.lit(OTHER_SECTOR)))


def sector_assignment(filings: DataFrame, issuers: DataFrame) -> DataFrame:
    """One row per filing ticker with the register label and the report sector."""
    tickers = filings.select("ticker").distinct()
    return with_sector(tickers, issuers).select("ticker", "raw_sector", "sector")


def _metric(spec) -> Column:
    if isinstance(spec, dict):
        chain = None
        for sector, keys in spec.items():
            value = sum_if_exists(*[fact_amount(k) for k in keys])
            cond = F.col("sector") == sector
            chain = F.when(cond, value) if chain is None else chain.when(cond, value)
        return chain
    return sum_if_exists(*[fact_amount(k) for k in spec])


def sector_metrics(filings_with_sector: DataFrame, metrics=None) -> DataFrame:
    """emiten, tahun, triwulan, sector and one decimal(38,6) column per metric."""
    metrics = metrics or REPORT_METRICS
    return filings_with_sector.select(
        F.col("ticker").alias("emiten"),
        "tahun",
        "triwulan",
        "sector",
        *[_metric(spec).cast(AMOUNT).alias(name) for name, spec in metrics.items()],
    )


def split_by_sector(filings_with_sector: DataFrame) -> dict[str, DataFrame]:
    """One frame per sector group (lazy filters over the same input)."""
    groups = [*SPECIAL_SECTORS, OTHER_SECTOR]
    return {g: filings_with_sector.where(F.col("sector") == g) for g in groups}


def combine_sectors(parts: list[DataFrame]) -> DataFrame:
    """Union per-sector report frames into the final report (same rows as one pass)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def facts_to_columns(filings: DataFrame, columns=None) -> DataFrame:
    """Pivot chosen fact keys into typed columns, one row per filing, ticker as emiten."""
    columns = columns or FACT_COLUMNS
    return filings.select(
        F.col("ticker").alias("emiten"),
        "tahun",
        "triwulan",
        *[fact_amount(key).alias(name) for name, key in columns.items()],
    )


def sector_summary(metrics: DataFrame) -> DataFrame:
    """Per period and sector: issuers, assets, profit, loss makers and core income."""
    return metrics.groupBy("tahun", "triwulan", "sector").agg(
        F.count(F.lit(1)).alias("n_issuers"),
        F.count("total_assets").alias("n_with_assets"),
        F.sum("total_assets").cast(AMOUNT).alias("assets_sum"),
        F.sum("net_profit").cast(AMOUNT).alias("profit_sum"),
        F.count(F.when(F.col("net_profit") < 0, 1)).alias("n_loss"),
        F.sum("core_income").cast(AMOUNT).alias("core_income_sum"),
    )


def sector_top_issuers(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The k largest issuers by total assets per period and sector."""
    w = Window.partitionBy("tahun", "triwulan", "sector").orderBy(
        F.desc("total_assets"), F.asc("emiten")
    )
    ranked = metrics.where(F.col("total_assets").isNotNull()).select(
        "tahun", "triwulan", "sector", "emiten", "total_assets", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= k).select(
        "tahun", "triwulan", "sector", "rank", "emiten", "total_assets"
    )


def reported_names(facts: Column) -> Column:
    """Distinct concept names of a facts map that carry a non-empty value."""
    filled = F.map_filter(facts, lambda k, v: ustrip(v["value"]) != "")
    names = F.transform(F.map_values(filled), lambda v: v["name"])
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))


def concept_coverage(filings_with_sector: DataFrame) -> DataFrame:
    """Share of each sector's filings that report each concept.

    One pass: every filing emits its reported names plus one marker row, so
    the same aggregation counts filings per (sector, name) and per sector.
    """
    names = F.coalesce(reported_names(F.col("facts")), F.array().cast("array<string>"))
    rows = filings_with_sector.select(
        "sector",
        F.explode(F.concat(names, F.array(F.lit(None).cast("string")))).alias("name"),
    )
    counts = rows.groupBy("sector", "name").agg(F.count(F.lit(1)).alias("n_filings"))
    sector_total = F.max(F.when(F.col("name").isNull(), F.col("n_filings"))).over(
        Window.partitionBy("sector")
    )
    out = counts.withColumn("sector_filings", sector_total).where(F.col("name").isNotNull())
    return out.select(
        "sector",
        "name",
        "n_filings",
        "sector_filings",
        (F.col("n_filings") / F.col("sector_filings")).cast("double").alias("share"),
    )


def balance_sheet_check(filings: DataFrame, tolerance: str = "0.001") -> DataFrame:
    """Filings whose assets, liabilities and equity are all reported, with the gap."""
    a = fact_amount("Assets_CurrentYearInstant")
    li = fact_amount("Liabilities_CurrentYearInstant")
    e = fact_amount("Equity_CurrentYearInstant")
    rows = filings.select(*FILING_KEY, a.alias("assets"), li.alias("liabilities"), e.alias("equity"))
    rows = rows.where(
        F.col("assets").isNotNull() & F.col("liabilities").isNotNull() & F.col("equity").isNotNull()
    )
    gap = (F.col("assets") - F.col("liabilities") - F.col("equity")).cast(AMOUNT)
    return rows.select(
        "*",
        gap.alias("gap"),
        (F.abs(gap) <= F.lit(tolerance).cast("decimal(10,6)") * F.abs(F.col("assets"))).alias("balanced"),
    )


YTD_CONCEPTS = ["Revenue", "ProfitLoss", "NetCashFlowsFromOperatingActivities"]
GROWTH_CONCEPTS = {
    "Revenue": "Revenue_CurrentYearDuration",
    "ProfitLoss": "ProfitLoss_CurrentYearDuration",
    "Assets": "Assets_CurrentYearInstant",
}


def _long_amounts(filings: DataFrame, concepts: dict[str, str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("concept"), fact_amount(k).alias("value")) for c, k in concepts.items()]
    )
    rows = filings.select(*FILING_KEY, F.inline(pairs))
    return rows.where(F.col("value").isNotNull())


def ytd_keys() -> dict[str, str]:
    """The year-to-date fact key of each income concept."""
    return {c: f"{c}_CurrentYearDuration" for c in YTD_CONCEPTS}


def quarterly_from_ytd(filings: DataFrame) -> DataFrame:
    """Quarter-alone values from year-to-date figures (TW1 is its own quarter)."""
    rows = _long_amounts(filings, ytd_keys()).select(
        *FILING_KEY, "concept", F.col("value").alias("ytd"), quarter_number(F.col("triwulan")).alias("q")
    )
    w = Window.partitionBy("ticker", "tahun", "concept").orderBy("q")
    prev_q, prev_ytd = F.lag("q").over(w), F.lag("ytd").over(w)
    qv = (
        F.when(F.col("q") == 1, F.col("ytd"))
        .when((F.col("q") > 1) & (prev_q == F.col("q") - 1), F.col("ytd") - prev_ytd)
    )
    return rows.select(*FILING_KEY, "concept", "ytd", qv.cast(AMOUNT).alias("quarter_value"))


def yoy_growth(filings: DataFrame) -> DataFrame:
    """Growth against the same quarter of the year before."""
    rows = _long_amounts(filings, GROWTH_CONCEPTS).withColumn(
        "year", F.when(F.col("tahun").rlike("^[0-9]{4}$"), F.col("tahun").cast("int"))
    )
    w = Window.partitionBy("ticker", "triwulan", "concept").orderBy("year")
    prev_year, prev_value = F.lag("year").over(w), F.lag("value").over(w)
    prior = F.when(F.col("year").isNotNull() & (prev_year == F.col("year") - 1), prev_value)
    out = rows.select(*FILING_KEY, "concept", "value", prior.alias("prior_value"))
    growth = F.when(
        F.col("prior_value").isNotNull() & (F.col("prior_value") != 0),
        F.col("value").cast("double") / F.col("prior_value").cast("double") - 1,
    )
    return out.withColumn("growth", growth)


def ratio(num: Column, den: Column) -> Column:
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def financial_ratios(filings: DataFrame) -> DataFrame:
    """Return on equity, debt to equity, net margin and current ratio per filing."""
    a = {k: fact_amount(v) for k, v in FACT_COLUMNS.items()}
    return filings.select(
        *FILING_KEY,
        ratio(a["profit_loss"], a["equity"]).alias("roe"),
        ratio(a["liabilities"], a["equity"]).alias("der"),
        ratio(a["profit_loss"], a["revenue"]).alias("npm"),
        ratio(a["current_assets"], a["current_liabilities"]).alias("current_ratio"),
    )


def closes_near_quarter_end(bars: DataFrame, max_days: int = 10) -> DataFrame:
    """Latest counted close per ticker and quarter end, within max_days before it.

    Each bar can serve only the quarter end of its own calendar quarter, so
    the as-of lookup becomes an equi-join on (ticker, period_end).
    """
    counted = bars.where(positive(F.col("close_price")))
    pe = quarter_end_of_date(F.col("bar_date"))
    near = counted.select("ticker", "bar_date", "close_price", pe.alias("period_end")).where(
        F.datediff(F.col("period_end"), F.col("bar_date")) <= max_days
    )
    return near.groupBy("ticker", "period_end").agg(
        F.max_by(F.struct("bar_date", "close_price"), "bar_date").alias("b")
    ).select(
        "ticker",
        "period_end",
        F.col("b.bar_date").alias("price_date"),
        F.col("b.close_price").alias("close"),
    )


def _with_period_close(filings: DataFrame, bars: DataFrame) -> DataFrame:
    """Filings with period end, close near it, shares, earnings per share and equity."""
    f = filings.select(
        *FILING_KEY,
        quarter_end(F.col("tahun"), F.col("triwulan")).alias("period_end"),
        fact_amount(FACT_COLUMNS["shares_outstanding"]).cast("double").alias("shares"),
        fact_amount(FACT_COLUMNS["eps"]).alias("eps"),
        fact_amount(FACT_COLUMNS["equity"]).alias("equity"),
    )
    j = f.join(closes_near_quarter_end(bars), ["ticker", "period_end"], "left")
    return j.withColumn("market_cap", F.col("close") * F.col("shares"))


def market_cap_at_period_end(filings: DataFrame, bars: DataFrame) -> DataFrame:
    """Close at the quarter end (within 10 days) times shares outstanding."""
    return _with_period_close(filings, bars).select(
        *FILING_KEY, "period_end", "price_date", "close", "shares", "market_cap"
    )


def valuation_multiples(filings: DataFrame, bars: DataFrame) -> DataFrame:
    """Price to annualised earnings and price to book at each filing's period end."""
    j = _with_period_close(filings, bars)
    q = quarter_number(F.col("triwulan"))
    annual_eps = F.col("eps").cast("double") * 4 / q
    return j.select(
        *FILING_KEY,
        ratio(F.col("close"), annual_eps).alias("pe"),
        ratio(F.col("market_cap"), F.col("equity").cast("double")).alias("pbv"),
    )
