"""Filing queries against a plain-Python walk over the landed archives."""

import io
import xml.etree.ElementTree as ET
import zipfile
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import filings as plans
from marketlake.sources.store import read_filing_store
from marketlake.sources.tables import read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def brute_force(tables: str, standalone: bool = False):
    """Per archive: (key, path, time, status, member size, elements) straight from bytes."""
    out = []
    for row in pq.read_table(f"{tables}/filing_archives.parquet").to_pylist():
        name = row["path"].split("/")[-1]
        if not name.lower().endswith(".zip"):
            continue
        parts = row["path"].split("/")
        key = (parts[-2], parts[-4], parts[-3])
        status, size, elements = "not_zip", None, None
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"] or b""))
            members = [
                i for i in zf.infolist()
                if not i.filename.endswith("/")
                and (i.filename if standalone else i.filename.split("/")[-1]).lower() == "instance.xbrl"
            ]
            if not members:
                status = "no_instance"
            else:
                data = zf.read(members[0])
                size = len(data)
                try:
                    root = ET.fromstring(data)
                    elements = []
                    for el in root.findall(".//*"):
                        ctx = el.attrib.get("contextRef")
                        if ctx:
                            elements.append((el.tag.split("}")[-1], ctx, el.text))
                    status = "ok"
                except ET.ParseError:
                    status = "bad_xml"
        except (zipfile.BadZipFile, EOFError, ValueError):
            status = "not_zip"
        out.append((key, row["path"], row["modificationTime"], status, size, elements))
    return out


def winners(archives):
    best = {}
    for key, path, t, status, size, elements in archives:
        if status == "ok" and (key not in best or (t, path) > best[key][:2]):
            best[key] = (t, path, size, elements)
    return best


def deduped(elements, standalone=False):
    facts = {}
    for i, (name, ctx, text) in enumerate(elements):
        if standalone and text is None:
            continue
        value = text if standalone else (text or "").strip()
        facts[f"{name}_{ctx}"] = (name, ctx, value, i)
    return facts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_archive_validation(spark, tables):
    want = {
        path: (status, size, len({f"{n}_{c}" for n, c, _ in el}) if status == "ok" else None)
        for _, path, _, status, size, el in brute_force(tables)
    }
    got = {
        r["path"]: (r["status"], r["instance_bytes"], r["n_facts"])
        for r in jobs.archive_validation(spark, tables).collect()
    }
    assert got == want


@pytest.mark.parametrize("standalone", [False, True])
def test_filing_facts(spark, tables, standalone):
    want = {}
    for key, (t, path, size, elements) in winners(brute_force(tables, standalone)).items():
        for fk, (name, ctx, value, ordinal) in deduped(elements, standalone).items():
            want[(*key, fk)] = (path, name, ctx, value, ordinal)
    query = jobs.filing_facts_standalone if standalone else jobs.filing_facts
    got = {
        (r["ticker"], r["tahun"], r["triwulan"], r["fact_key"]): (
            r["path"], r["name"], r["context"], r["value"], r["ordinal"]
        )
        for r in query(spark, tables).collect()
    }
    assert got == want


def test_raw_elements_and_documents(spark, tables):
    archives = brute_force(tables)
    n_raw = sum(len(el) for *_, status, _, el in archives if status == "ok")
    assert jobs.raw_fact_elements(spark, tables).count() == n_raw
    docs = {(r["ticker"], r["tahun"], r["triwulan"]): r for r in jobs.filing_documents(spark, tables).collect()}
    best = winners(archives)
    assert set(docs) == set(best)
    for key, (t, path, size, elements) in best.items():
        doc = docs[key]
        assert doc["path"] == path and doc["file_info"]["file_size"] == size
        assert doc["n_facts"] == len(deduped(elements))
        assert doc["file_info"]["instance_filename"] == "instance.xbrl"


def test_latest_archive_and_rejects(spark, tables):
    archives = brute_force(tables)
    by_key = defaultdict(list)
    for key, path, t, status, *_ in archives:
        by_key[key].append((t, path, status))
    latest = {
        (r["ticker"], r["tahun"], r["triwulan"]): (r["path"], r["n_archives"])
        for r in jobs.latest_archive(spark, tables).collect()
    }
    assert latest == {k: (max(v)[1], len(v)) for k, v in by_key.items()}
    best = winners(archives)
    want = {}
    for key, path, t, status, *_ in archives:
        if status != "ok":
            sup = key in best and best[key][:2] > (t, path)
            want[path] = ("parse" if status == "bad_xml" else "unzip", status, sup)
    got = {r["path"]: (r["stage"], r["reason"], r["superseded"]) for r in jobs.archive_rejects(spark, tables).collect()}
    assert got == want


def test_overwritten_facts_and_profile(spark, tables):
    best = winners(brute_force(tables))
    want = {}
    profile = defaultdict(Counter)
    filings_per_name = defaultdict(set)
    for key, (t, path, size, elements) in best.items():
        groups = defaultdict(list)
        for i, (name, ctx, text) in enumerate(elements):
            groups[f"{name}_{ctx}"].append((i, name, (text or "").strip()))
        for fk, items in groups.items():
            if len(items) >= 2:
                want[(*key, fk)] = (len(items), items[0][2], items[-1][2], len({n for _, n, _ in items}))
        for fk, (name, ctx, value, i) in deduped(elements).items():
            filings_per_name[name].add(key)
            profile[name]["n"] += 1
            profile[name]["empty"] += value == ""
    got = {
        (r["ticker"], r["tahun"], r["triwulan"], r["fact_key"]): (
            r["n_elements"], r["first_value"], r["kept_value"], r["n_names"]
        )
        for r in jobs.overwritten_facts(spark, tables).collect()
    }
    assert got == want
    prof = {r["name"]: r for r in jobs.fact_value_profile(spark, tables).collect()}
    assert set(prof) == set(profile)
    for name, c in profile.items():
        assert prof[name]["n_values"] == c["n"] and prof[name]["n_empty"] == c["empty"]
        assert prof[name]["n_filings"] == len(filings_per_name[name])


def test_approx_distinct_keys_within_bound(spark, tables):
    best = winners(brute_force(tables))
    keys, filings = defaultdict(set), defaultdict(set)
    for key, (t, path, size, elements) in best.items():
        for fk in deduped(elements):
            keys[key[1:]].add(fk)
            filings[key[1:]].add(key)
    for r in jobs.approx_distinct_fact_keys(spark, tables).collect():
        exact = len(keys[(r["tahun"], r["triwulan"])])
        assert abs(r["approx_keys"] - exact) <= 0.05 * exact
        assert r["n_filings"] == len(filings[(r["tahun"], r["triwulan"])])


def test_backfill_is_idempotent_and_order_free(spark, tables, scratch):
    first = plans.filing_backfill(
        read_table(spark, tables, "filing_archives"), read_table(spark, tables, "filing_store"), f"{scratch}/a"
    )
    rows = {(r["ticker"], r["tahun"], r["triwulan"]): r for r in first.result.collect()}
    best = winners(brute_force(tables))
    for key, r in rows.items():
        assert r["action"] in ("inserted", "updated", "kept")
        assert (r["action"] != "kept") == (key in best)
        if key in best:
            assert {k: v["value"] for k, v in r["facts"].items()} == {
                k: v[2] for k, v in deduped(best[key][3]).items()
            }
    store = read_filing_store(spark, first.store_path)
    shuffled = read_table(spark, tables, "filing_archives").orderBy(F.rand(3))
    second = plans.filing_backfill(shuffled, store, f"{scratch}/b")
    again = {(r["ticker"], r["tahun"], r["triwulan"]): r for r in second.result.collect()}
    assert set(again) == set(rows)
    for key, r in again.items():
        assert r["facts"] == rows[key]["facts"]
        assert r["action"] == ("updated" if key in best else "kept")


def test_ingest_rerun_changes_no_facts(spark, tables, scratch):
    from marketlake.sources.tickers import positional_tickers

    args = (
        positional_tickers(read_table(spark, tables, "ticker_lines")),
        read_table(spark, tables, "filing_archives"),
    )
    first = plans.filing_ingest(*args, read_table(spark, tables, "filing_store"), "2025-05-12", f"{scratch}/a")
    store = read_filing_store(spark, first.store_path)
    second = plans.filing_ingest(*args, store, "2025-05-12", f"{scratch}/b")
    a = {(r["ticker"]): r["facts"] for r in first.result.collect()}
    b = {(r["ticker"]): r["facts"] for r in second.result.collect()}
    assert a == b
    assert all(r["tahun"] == "2025" and r["triwulan"] == "TW1" for r in first.result.collect())
    missing = {r["ticker"] for r in first.missing.collect()}
    landed = {r["ticker"] for r in jobs.filing_manifest(spark, tables).collect() if r["landed"]}
    listed = {r["ticker"] for r in jobs.ticker_list_positional(spark, tables).collect()}
    assert missing == listed - landed


def base_documents(tables: str, collection_of):
    """Latest stored document per filing key among the chosen collections."""
    from datetime import datetime as dt

    best = {}
    for doc in pq.read_table(f"{tables}/filing_store.parquet").to_pylist():
        if not collection_of(doc):
            continue
        stamp = (doc["processed_date"] or {}).get("$date")
        try:
            t = dt.fromisoformat(stamp) if stamp else None
        except ValueError:
            t = None
        order = (t is not None, t or dt.min, doc["_id"])
        key = (doc["ticker"], doc["tahun"], doc["triwulan"])
        if key not in best or order > best[key][0]:
            best[key] = (order, doc)
    return {k: v[1] for k, v in best.items()}


def expected_load(tables, base, best):
    rows = {}
    for key in set(base) | set(best):
        if key in best:
            facts = {k: v[2] for k, v in deduped(best[key][3]).items()}
            rows[key] = ("updated" if key in base else "inserted", len(facts), best[key][2], facts)
        else:
            doc = base[key]
            facts = None if doc["facts"] is None else {k: v["value"] for k, v in doc["facts"]}
            size = (doc["file_info"] or {}).get("file_size")
            rows[key] = ("kept", None if facts is None else len(facts), size, facts)
    return rows


def got_load(df):
    return {
        (r["ticker"], r["tahun"], r["triwulan"]): (
            r["action"],
            r["n_facts"],
            r["file_size"],
            None if r["facts"] is None else {k: v["value"] for k, v in r["facts"].items()},
        )
        for r in df.collect()
    }


def test_backfill_rows_match_brute_force(spark, tables):
    base = base_documents(tables, lambda d: d["collection"] == f"idx_lapkeu{d['tahun']}{d['triwulan']}")
    want = expected_load(tables, base, winners(brute_force(tables)))
    assert got_load(jobs.filing_backfill(spark, tables)) == want


def test_ingest_rows_match_brute_force(spark, tables):
    listed = {r["ticker"] for r in jobs.ticker_list_positional(spark, tables).collect()}
    best = {k: v for k, v in winners(brute_force(tables)).items() if k[1:] == ("2025", "TW1") and k[0] in listed}
    base = base_documents(tables, lambda d: d["collection"] == "idx_lapkeu2025TW1")
    want = expected_load(tables, base, best)
    assert got_load(jobs.filing_ingest(spark, tables)) == want


def test_restated_facts_match_brute_force(spark, tables):
    base = base_documents(tables, lambda d: d["collection"] == f"{'idx_lapkeu'}{d['tahun']}{d['triwulan']}")
    want = {}
    for key, (t, path, size, elements) in winners(brute_force(tables)).items():
        if key not in base:
            continue
        new = {k: v[2] for k, v in deduped(elements).items()}
        old = {k: v["value"] for k, v in (base[key]["facts"] or [])}
        for fk in set(new) | set(old):
            if fk not in old:
                want[(*key, fk)] = ("added", None, new[fk])
            elif fk not in new:
                want[(*key, fk)] = ("removed", old[fk], None)
            elif old[fk] != new[fk]:
                want[(*key, fk)] = ("changed", old[fk], new[fk])
    got = {
        (r["ticker"], r["tahun"], r["triwulan"], r["fact_key"]): (r["change"], r["old_value"], r["new_value"])
        for r in jobs.restated_facts(spark, tables).collect()
    }
    assert got == want


def test_missing_filings_and_latency(spark, tables):
    import datetime as dt

    archives = brute_force(tables)
    listed = {r["ticker"] for r in jobs.ticker_list_positional(spark, tables).collect()}
    files = Counter(k[0] for k, *_ in archives if k[1:] == ("2025", "TW1"))
    ok = {k[0] for k, _, _, status, *_ in archives if k[1:] == ("2025", "TW1") and status == "ok"}
    want = {t: ("no_archive" if files[t] == 0 else "rejected", files[t]) for t in listed - ok}
    got = {r["ticker"]: (r["reason"], r["n_files"]) for r in jobs.missing_filings(spark, tables).collect()}
    assert got == want
    ends = {"TW1": (3, 31), "TW2": (6, 30), "TW3": (9, 30), "TW4": (12, 31)}
    per = defaultdict(list)
    for key, path, t, status, *_ in archives:
        per[key].append((t, status))
    for r in jobs.filing_latency(spark, tables).collect():
        key = (r["ticker"], r["tahun"], r["triwulan"])
        first = min(t for t, _ in per[key])
        oks = [t for t, s in per[key] if s == "ok"]
        assert r["n_files"] == len(per[key])
        assert r["first_landed"].replace(tzinfo=None) == first.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert (r["first_ok_landed"] is None) == (not oks)
        if key[2] in ends and key[1].isdigit() and len(key[1]) == 4:
            end = dt.date(int(key[1]), *ends[key[2]])
            assert r["period_end"] == end
            assert r["days_to_first"] == (first.astimezone(dt.timezone.utc).date() - end).days
        else:
            assert r["period_end"] is None and r["days_to_first"] is None


def test_standalone_ingest_writes_its_own_collection(spark, tables, scratch):
    from marketlake.operators.decode import STANDALONE
    from marketlake.sources.tickers import positional_tickers

    load = plans.filing_ingest(
        positional_tickers(read_table(spark, tables, "ticker_lines")),
        read_table(spark, tables, "filing_archives"),
        read_table(spark, tables, "filing_store"),
        "2025-05-12",
        f"{scratch}/out",
        mode=STANDALONE,
    )
    listed = {r["ticker"] for r in jobs.ticker_list_positional(spark, tables).collect()}
    best = {k: v for k, v in winners(brute_force(tables, True)).items() if k[1:] == ("2025", "TW1") and k[0] in listed}
    base = base_documents(tables, lambda d: d["collection"] == "Lapkeu2025TW1")
    rows = got_load(load.result)
    assert set(rows) == set(best) | set(base)
    for key, (t, path, size, elements) in best.items():
        assert rows[key][3] == {k: v[2] for k, v in deduped(elements, True).items()}
    written = {r["_id"]: r for r in read_filing_store(spark, load.store_path).where("collection != 'Lapkeu2025TW1'").collect()}
    before = read_table(spark, tables, "filing_store").where("collection != 'Lapkeu2025TW1'").collect()
    assert {r["_id"]: r["processed_date"] for r in before} == {i: r["processed_date"] for i, r in written.items()}


def test_load_keeps_every_document_it_does_not_replace(spark, tables, scratch):
    """Documents without a complete key, older copies and other periods' collections all stay."""
    store = read_table(spark, tables, "filing_store")
    archives = read_table(spark, tables, "filing_archives").where("path like '%/2025/TW1/%'")
    load = plans.filing_backfill(archives, store, f"{scratch}/a")
    after = {r["_id"] for r in read_filing_store(spark, load.store_path).select("_id").collect()}
    assert {r["_id"] for r in store.select("_id").collect()} <= after
    again = plans.filing_backfill(archives, read_filing_store(spark, load.store_path), f"{scratch}/b", load.store_path)
    facts = lambda rows: {r[:3]: r["facts"] for r in rows.collect()}
    assert facts(again.result) == facts(load.result)
    assert {r["_id"] for r in read_filing_store(spark, load.store_path).select("_id").collect()} == after


def test_planning_starts_no_job(spark, tables):
    spark.sparkContext.setJobGroup("only-planned", "no action follows")
    try:
        jobs.missing_filings(spark, tables)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("only-planned")
    finally:
        spark.sparkContext.setJobGroup("tests", "")


def test_standalone_query_rows_match_brute_force(spark, tables, scratch):
    lines = sorted((r for r in read_table(spark, tables, "ticker_lines").collect() if r["list_name"] == "filings"),
                   key=lambda r: r["line_no"])
    listed = {r["line"].split(",")[0].strip(WS) for r in lines} - {""}
    best = {k[0]: v for k, v in winners(brute_force(tables, True)).items() if k[1:] == ("2024", "TW3") and k[0] in listed}
    stored = defaultdict(list)
    for doc in read_table(spark, tables, "filing_store").where("collection = 'Lapkeu2024TW3'").collect():
        stored[doc["ticker"]].append(doc)
    rows = jobs.filing_ingest_standalone(spark, tables, out_dir=f"{scratch}/out").collect()
    found = {r["ticker"]: r for r in rows}
    assert len(rows) == len(found) and set(found) == set(best) | set(stored)
    for ticker, row in found.items():
        action = "kept" if ticker not in best else "updated" if ticker in stored else "inserted"
        assert row["action"] == action and row["n_facts"] == len(row["facts"])
        if ticker in best:
            expected = {k: v[2] for k, v in deduped(best[ticker][3], True).items()}
            assert {k: v["value"] for k, v in row["facts"].items()} == expected
    files = {p.name for p in Path(f"{scratch}/out/json").rglob("*.json")}
    assert files == {f"{t}.json" for t in best}


def test_ingest_rejects_match_brute_force(spark, tables):
    archives = brute_force(tables)
    listed = {r["ticker"] for r in jobs.ticker_list_positional(spark, tables).collect()}
    good = defaultdict(list)
    for key, path, time, status, *_ in archives:
        if status == "ok":
            good[key].append((time, path))
    expected = {
        (path, "parse" if status == "bad_xml" else "unzip", status, any(g > (time, path) for g in good[key]))
        for key, path, time, status, *_ in archives
        if status != "ok" and key[1:] == ("2025", "TW1") and key[0] in listed
    }
    rows = jobs.filing_ingest_rejects(spark, tables).collect()
    assert {(r["path"], r["stage"], r["reason"], r["superseded"]) for r in rows} == expected
    assert len(rows) == len(expected)
