"""Fundamentals computed in plain Python from archives and stored documents."""

import math
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from conftest import data_dir
from test_filings import WS, base_documents, brute_force, deduped, winners

from marketlake import jobs

SPECIAL = ("banks", "financing", "investment", "insurance")
CORE = {
    "banks": ["InterestIncome"], "financing": ["ConsumerFinancingIncome", "LeaseIncome"],
    "investment": ["BrokerageFees", "UnderwritingFees"], "insurance": ["InsurancePremiumsWritten"], "non_special": ["Revenue"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def filings(tables):
    """Current filings: for each key its facts as {fact key: (name, value)}."""
    base = base_documents(tables, lambda d: d["collection"] == f"idx_lapkeu{d['tahun']}{d['triwulan']}")
    found = {key: {k: (v["name"], v["value"]) for k, v in doc["facts"] or []} for key, doc in base.items()}
    for key, (_, _, _, elements) in winners(brute_force(tables)).items():
        found[key] = {k: (name, value) for k, (name, _, value, _) in deduped(elements).items()}
    return found


@pytest.fixture(scope="module")
def sectors(spark, tables):
    labels = {r["ticker"]: (r["sector"] or "").strip(WS).lower() for r in spark.read.parquet(f"{tables}/issuers.parquet").collect()}
    return lambda ticker: labels.get(ticker) if labels.get(ticker) in SPECIAL else "non_special"


def number(facts, name, instant=True):
    text = (facts.get(f"{name}_CurrentYear{'Instant' if instant else 'Duration'}", (None, None))[1] or "").strip(WS)
    return Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def ratio(top, bottom):
    return None if top is None or not bottom else float(top) / float(bottom)


def rows(frame, keys):
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in frame.collect()}
    assert len(found) == frame.count()
    return found


def same(found, expected):
    assert set(found) == set(expected)
    for key, values in expected.items():
        for mine, other in zip(found[key], values, strict=True):
            if isinstance(other, float):
                assert mine is not None and math.isclose(mine, other, rel_tol=1e-9), (key, found[key], values)
            else:
                assert mine == other, (key, found[key], values)


def test_columns_and_ratios(spark, tables, filings):
    instant = ["Assets", "Liabilities", "Equity", "CurrentAssets", "CurrentLiabilities"]
    columns, ratios = {}, {}
    for key, facts in filings.items():
        a, li, e, ca, cl = (number(facts, n) for n in instant)
        revenue, profit, eps = (number(facts, n, False) for n in ("Revenue", "ProfitLoss", "BasicEarningsPerShare"))
        columns[key] = (a, li, e, ca, cl, revenue, profit, number(facts, "SharesOutstanding"), eps)
        ratios[key] = (ratio(profit, e), ratio(li, e), ratio(profit, revenue), ratio(ca, cl))
    same(rows(jobs.facts_to_columns(spark, tables), 3), columns)
    same(rows(jobs.financial_ratios(spark, tables), 3), ratios)


def test_balance_sheets(spark, tables, filings):
    expected = {}
    for key, facts in filings.items():
        a, li, e = (number(facts, n) for n in ("Assets", "Liabilities", "Equity"))
        if None not in (a, li, e):
            expected[key] = (a, li, e, a - li - e, abs(a - li - e) <= Decimal("0.001") * abs(a))
    assert expected
    same(rows(jobs.balance_sheet_check(spark, tables), 3), expected)


def test_quarters_and_growth(spark, tables, filings):
    quarters, growth = {}, {}
    for (ticker, year, quarter), facts in filings.items():
        for name in ("Revenue", "ProfitLoss", "NetCashFlowsFromOperatingActivities"):
            if (value := number(facts, name, False)) is not None:
                before = number(filings.get((ticker, year, f"TW{int(quarter[2]) - 1}"), {}), name, False)
                alone = value if quarter == "TW1" else None if before is None else value - before
                quarters[ticker, year, quarter, name] = (value, alone)
        for name, instant in (("Revenue", False), ("ProfitLoss", False), ("Assets", True)):
            if (value := number(facts, name, instant)) is not None:
                before = number(filings.get((ticker, str(int(year) - 1), quarter), {}), name, instant)
                growth[ticker, year, quarter, name] = (value, before, float(value) / float(before) - 1 if before else None)
    same(rows(jobs.quarterly_from_ytd(spark, tables), 4), quarters)
    found = rows(jobs.yoy_growth(spark, tables), 4)
    assert any(v[2] is not None for v in growth.values())
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in growth.items()}
    for key, (*_, change) in growth.items():
        assert (found[key][2] is None) == (change is None)
        assert change is None or math.isclose(found[key][2], change, rel_tol=1e-9, abs_tol=1e-12)


def test_sector_summary_and_top_issuers(spark, tables, filings, sectors):
    groups = defaultdict(list)
    for (ticker, year, quarter), facts in filings.items():
        sector = sectors(ticker)
        parts = [v for n in CORE[sector] if (v := number(facts, n, False)) is not None]
        groups[year, quarter, sector].append(
            (ticker, number(facts, "Assets"), number(facts, "ProfitLoss", False), sum(parts) if parts else None))
    summary, top = {}, {}
    for key, issuers in groups.items():
        assets, profits, core = ([i[k] for i in issuers if i[k] is not None] for k in (1, 2, 3))
        summary[key] = (len(issuers), len(assets), sum(assets) if assets else None, sum(profits) if profits else None,
                        sum(p < 0 for p in profits), sum(core) if core else None)
        ranked = sorted((-i[1], i[0]) for i in issuers if i[1] is not None)[:5]
        top |= {(*key, rank): (ticker, -value) for rank, (value, ticker) in enumerate(ranked, 1)}
    same(rows(jobs.sector_summary(spark, tables), 3), summary)
    same(rows(jobs.sector_top_issuers(spark, tables), 4), top)


def test_concept_coverage(spark, tables, filings, sectors):
    totals, reported = defaultdict(int), defaultdict(int)
    for (ticker, _, _), facts in filings.items():
        totals[sectors(ticker)] += 1
        for name in {n for n, value in facts.values() if n is not None and (value or "").strip(WS)}:
            reported[sectors(ticker), name] += 1
    expected = {key: (n, totals[key[0]], n / totals[key[0]]) for key, n in reported.items()}
    same(rows(jobs.concept_coverage(spark, tables), 2), expected)


def test_market_values(spark, tables, filings):
    closes = defaultdict(dict)
    for r in jobs.price_history_build(spark, tables).collect():
        if r["close_price"] is not None and r["close_price"] > 0:
            closes[r["ticker"]][r["bar_date"]] = r["close_price"]
    caps, multiples = {}, {}
    for key, facts in filings.items():
        ticker, year, quarter = key
        month = 3 * int(quarter[2])
        end = date(int(year) + month // 12, month % 12 + 1, 1) - timedelta(days=1)
        day = next((d for k in range(11) if (d := end - timedelta(days=k)) in closes[ticker]), None)
        close, shares = closes[ticker].get(day), number(facts, "SharesOutstanding")
        cap = None if close is None or shares is None else close * float(shares)
        caps[key] = (end, day, close, None if shares is None else float(shares), cap)
        eps = number(facts, "BasicEarningsPerShare", False)
        yearly = None if eps is None else float(eps) * 4 / int(quarter[2])
        multiples[key] = (ratio(close, yearly), ratio(cap, number(facts, "Equity")))
    assert any(v[4] for v in caps.values())
    same(rows(jobs.market_cap_at_period_end(spark, tables), 3), caps)
    same(rows(jobs.valuation_multiples(spark, tables), 3), multiples)
