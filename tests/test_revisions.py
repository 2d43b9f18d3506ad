"""Fact histories and restatements against plain Python over the same archives."""

from collections import defaultdict
from decimal import Decimal
import re

import pytest
from conftest import data_dir
from test_filings import brute_force, deduped

from marketlake import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def expected_revisions(archives):
    versions = defaultdict(list)
    for key, path, landed, status, _, elements in archives:
        if status == "ok":
            versions[key].append((landed, path, {k: f[2] for k, f in deduped(elements).items()}))
    found = {}
    for key, filed in versions.items():
        filed.sort(key=lambda v: v[:2])
        for fact in {k for _, _, facts in filed for k in facts}:
            runs, last = [], None
            for n, (landed, _, facts) in enumerate(filed):
                value = facts.get(fact)
                if value is not None and value == last:
                    runs[-1][2:] = [n, runs[-1][3] + 1]
                elif value is not None:
                    runs.append([value, landed, n, 1])
                last = value
            for revision, (value, start, n, count) in enumerate(runs, 1):
                end = filed[n + 1][0] if n + 1 < len(filed) else None
                found[(*key, fact, revision)] = (value, start, end, count)
    return found


def naive(time):
    return time and time.replace(tzinfo=None)


def test_fact_revision_history(spark, tables):
    want = {k: (v, naive(a), naive(b), n) for k, (v, a, b, n) in expected_revisions(brute_force(tables)).items()}
    rows = jobs.fact_revision_history(spark, tables).collect()
    got = {
        (r.ticker, r.tahun, r.triwulan, r.fact_key, r.revision): (r.value, r.valid_from, r.valid_to, r.n_versions)
        for r in rows
    }
    assert len(got) == len(rows) and got == want
    assert any(r.revision > 1 for r in rows)


def test_open_revisions_are_the_current_facts(spark, tables):
    columns = ["ticker", "tahun", "triwulan", "fact_key", "value"]
    still_open = jobs.fact_revision_history(spark, tables).where("valid_to is null").select(*columns)
    current = jobs.filing_facts(spark, tables).select(*columns)
    assert sorted(map(str, still_open.collect())) == sorted(map(str, current.collect()))


def number(fact):
    text = ((fact and fact["value"]) or "").strip()
    return Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def test_comparative_restatements(spark, tables):
    filings = {
        (r.ticker, r.tahun, r.triwulan): {k: number(f) for k, f in (r.facts or {}).items()}
        for r in jobs.filing_backfill(spark, tables).select("ticker", "tahun", "triwulan", "facts").collect()
        if r.ticker is not None and r.triwulan is not None and re.fullmatch("[0-9]{4}", r.tahun or "")
    }
    want = {}
    for (ticker, tahun, triwulan), facts in filings.items():
        for key, value in facts.items():
            for prior, current, about in (
                ("_PriorEndYearInstant", "_CurrentYearInstant", "TW4"),
                ("_PriorYearDuration", "_CurrentYearDuration", triwulan),
            ):
                if key.endswith(prior):
                    earlier = filings.get((ticker, str(int(tahun) - 1), about), {})
                    original = earlier.get(key.removesuffix(prior) + current)
                    if value is not None and original is not None and value != original:
                        change = float(value - original) / abs(float(original)) if original else None
                        want[(ticker, tahun, triwulan, key)] = (original, value, change and pytest.approx(change))
    rows = jobs.comparative_restatements(spark, tables).collect()
    got = {(r.ticker, r.tahun, r.triwulan, r.fact_key): (r.original_value, r.restated_value, r.change) for r in rows}
    assert len(got) == len(rows) and got == want and want
