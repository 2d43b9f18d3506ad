"""Correlations, approximations and learned screens against exact or held-out checks."""

import itertools

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import correlation as corr_ops


@pytest.fixture(scope="module")
def returns_pd(spark):
    return jobs.daily_returns(spark, data_dir("sf0.01")).where("ret is not null").toPandas()


def pairwise(returns_pd):
    piv = returns_pd.pivot(index="bar_date", columns="ticker", values="ret")
    out = {}
    for a, b in itertools.permutations(piv.columns, 2):
        m = piv[a].notna() & piv[b].notna()
        x, y = piv[a][m].to_numpy(), piv[b][m].to_numpy()
        if m.sum() >= 120 and x.var() > 0 and y.var() > 0:
            out[(a, b)] = (float(np.corrcoef(x, y)[0, 1]), int(m.sum()))
    return out


@pytest.mark.parametrize("block_size", [2, 256])
def test_top_peers_match_brute_force(spark, returns_pd, block_size):
    exact = pairwise(returns_pd)
    returns = jobs.daily_returns(spark, data_dir("sf0.01"))
    cand = corr_ops.correlated_pairs(returns, "top", block_size=block_size)
    from pyspark.sql import Window

    w = Window.partitionBy("ticker").orderBy(F.desc("corr"), F.asc("peer"))
    got = cand.withColumn("rank", F.row_number().over(w)).where("rank <= 3").collect()
    want = {}
    for (a, b), (c, n) in exact.items():
        want.setdefault(a, []).append((-c, b, n))
    for r in got:
        ranked = sorted(want[r["ticker"]])
        c, peer, n = ranked[r["rank"] - 1]
        assert r["peer"] == peer and r["n_common"] == n and r["corr"] == pytest.approx(-c, abs=1e-9)
    assert len(got) == sum(min(3, len(v)) for v in want.values())


def test_vectors_are_not_sent_to_ever_more_small_blocks():
    assert [corr_ops.block_count(n) for n in (0, 1, 256, 600, 2_000, 8_000)] == [1, 1, 1, 3, 8, 8]
    assert corr_ops.block_count(102_400) == 100


def test_peer_groups_are_components_of_strong_edges(spark, returns_pd):
    exact = pairwise(returns_pd)
    nodes = sorted(returns_pd["ticker"].unique())
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), (c, n) in exact.items():
        if c >= 0.5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["ticker"]: (r["group_id"], r["group_size"]) for r in jobs.correlation_peer_groups(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_connected_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "node string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("f", "g")], "src string, dst string")
    got = {r["node"]: r["label"] for r in corr_ops.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}


def test_return_quantiles_within_rank_bound(spark, returns_pd):
    got = {r["ticker"]: r for r in jobs.approx_return_quantiles(spark, data_dir("sf0.01")).collect()}
    for ticker, grp in returns_pd.groupby("ticker"):
        values = np.sort(grp["ret"].to_numpy())
        n = len(values)
        assert got[ticker]["n"] == n
        for p, col in ((0.01, "q01"), (0.5, "q50"), (0.99, "q99")):
            target = int(np.ceil(p * n))
            ranks = np.nonzero(values == got[ticker][col])[0] + 1
            assert np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_top_symbols_cover_heavy_hitters(spark):
    tables = data_dir("odd")
    replies = spark.read.parquet(f"{tables}/price_replies.parquet")
    exact = {r["symbol"]: r["count"] for r in replies.groupBy("symbol").count().collect()}
    total = sum(exact.values())
    got = {r["symbol"]: r["approx_rows"] for r in jobs.approx_top_symbols(spark, tables).collect()}
    assert {s for s, c in exact.items() if c > 0.01 * total} == set(got)
    for s, c in got.items():
        assert abs(c - exact[s]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sector_classifier_held_out_accuracy(spark, scale):
    rows = jobs.sector_classifier(spark, data_dir(scale)).collect()
    labelled = [r for r in rows if r["known_sector"] is not None]
    assert all(r["predicted_sector"] in {"banks", "financing", "investment", "insurance", "non_special"} for r in rows)
    assert sum(r["known_sector"] == r["predicted_sector"] for r in labelled) >= 0.9 * len(labelled)


def test_issuer_clusters_and_anomaly_scores(spark):
    tables = data_dir("sf0.01")
    clusters = jobs.issuer_clusters(spark, tables).collect()
    assert len({r["ticker"] for r in clusters}) == len(clusters)
    assert all(r["cluster"] is not None for r in clusters)
    scores = jobs.bar_anomaly_model(spark, tables)
    assert scores.count() == jobs.price_history_build(spark, tables).count()
    assert 0 < scores.where("score is not null and is_anomaly").count() <= scores.count() * 0.05
