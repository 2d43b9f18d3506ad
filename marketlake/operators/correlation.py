"""Return correlations between tickers: top peers and peer groups.

Correlating every pair of tickers is a matrix product over trading days, so
it runs as a blocked product.  Tickers are hashed into blocks of a bounded size; every ticker's return vector is sent to the tasks
of its block's pairs, and one grouped pandas task per pair of blocks computes
all masked Pearson correlations of that block pair with numpy.  A task emits
only what the query needs (each ticker's best candidates, or the strong
edges), never the full pair list.  The vectors are bounded by the calendar:
one value per trading day.

Cost: every vector is sent to one task per block, so the shuffle is about
N * (N / block_size) * days * 8 bytes and each task multiplies two
block_size x days matrices.  With 170,000 tickers, three years of days and
blocks of 2,048 that is roughly 120 GB of shuffle over some 3,500 tasks of
a few seconds each; smaller blocks mean more tasks and more replication.

Peer groups are the connected components of the strong-edge graph, found by
iterated minimum-label propagation with the lineage cut every round.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.work import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tickers of a block; a few hundred tickers already spread over several tasks.
BLOCK_TICKERS = 256
# Every vector is sent once per block, so blocks grow before there are more of them than
# BLOCKS, up to a size whose matrices still fit a task.
BLOCKS = 8
MOST_TICKERS = 1024
# Share of its sum of squares below which a variance is rounding.
FLAT = 1e-12

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("peer", T.StringType()),
        T.StructField("corr", T.DoubleType()),
        T.StructField("n_common", T.IntegerType()),
    ]
)


def return_vectors(returns: DataFrame) -> DataFrame:
    """Per ticker: day offsets and returns of its non-null returns.

    The offset counts calendar days from the first return of any ticker, so
    vectors align by date without a join; a vector holds at most one value
    per calendar day of the span.
    """
    r = returns.where(F.col("ret").isNotNull()).select("ticker", "bar_date", "ret")
    start = r.select(F.min("bar_date")).scalar()
    indexed = r.select("ticker", F.datediff(F.col("bar_date"), start).alias("day"), "ret")
    return indexed.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("day", "ret"))).alias("v")
    ).select("ticker", F.col("v.day").alias("days"), F.col("v.ret").alias("rets"))


def _matrix(frame: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(frame), width))
    m = np.zeros((len(frame), width))
    for i, (days, rets) in enumerate(zip(frame["days"], frame["rets"])):
        d = np.asarray(days, dtype=np.int64)
        x[i, d] = np.asarray(rets, dtype=np.float64)
        m[i, d] = 1.0
    return x, m


def block_correlations(left: pd.DataFrame, right: pd.DataFrame, min_common: int):
    """Masked Pearson correlations between every left and right ticker.

    Returns (corr, n_common) matrices; corr is NaN where fewer than
    min_common common days exist or a series is constant over them.
    """
    width = 1 + max(
        max((max(d) for d in left["days"] if len(d)), default=0),
        max((max(d) for d in right["days"] if len(d)), default=0),
    )
    xa, ma = _matrix(left, width)
    xb, mb = _matrix(right, width)
    n = ma @ mb.T
    sx = xa @ mb.T
    sy = ma @ xb.T
    sxy = xa @ xb.T
    sxx = (xa * xa) @ mb.T
    syy = ma @ (xb * xb).T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        corr = cov / np.sqrt(vx * vy)
    # Rounding leaves a constant series with a tiny variance, so compare with its squares.
    bad = (n < min_common) | (vx <= FLAT * sxx) | (vy <= FLAT * syy)
    corr = np.where(bad, np.nan, np.clip(corr, -1.0, 1.0))
    return corr, n.astype(np.int64)


def spanning_edges(strong: np.ndarray, same_side: bool) -> list[tuple[int, int]]:
    """Edges that connect all that a matrix of strong pairs connects, fewer than it has rows and columns."""
    rows, columns = strong.shape
    shift = 0 if same_side else rows
    parent = list(range(rows + (0 if same_side else columns)))

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    kept = []
    for i, j in zip(*(side.tolist() for side in np.nonzero(strong))):
        a, b = root(i), root(j + shift)
        if a != b:
            parent[a] = b
            kept.append((i, j))
    return kept


def _pair_task(mode: str, k: int, threshold: float, min_common: int):
    def run(key, pdf):
        lo, hi = int(key[0]), int(key[1])
        left = pdf[pdf["block"] == lo].sort_values("ticker").reset_index(drop=True)
        right = left if lo == hi else pdf[pdf["block"] == hi].sort_values("ticker").reset_index(drop=True)
        if left.empty or right.empty:
            return pd.DataFrame(columns=[f.name for f in PAIR_SCHEMA.fields])
        corr, n = block_correlations(left, right, min_common)
        if lo == hi:
            # One block with itself: use each pair's upper-triangle value both ways.
            iu = np.triu_indices(len(left), 1)
            sym = np.full_like(corr, np.nan)
            sym[iu] = corr[iu]
            sym[(iu[1], iu[0])] = corr[iu]
            corr = sym
        out = []
        lt, rt = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        if mode == "edges":
            out = [
                (lt[i], rt[j], float(corr[i, j]), int(n[i, j]))
                for i, j in spanning_edges(np.nan_to_num(corr, nan=-1.0) >= threshold, lo == hi)
            ]
            return pd.DataFrame(out, columns=[f.name for f in PAIR_SCHEMA.fields])
        sides = [(lt, rt, corr, n)]
        if lo != hi:
            sides.append((rt, lt, corr.T, n.T))
        for names, peers, c, cnt in sides:
            for i, name in enumerate(names):
                row = c[i]
                ok = ~np.isnan(row)
                sel = sorted(np.nonzero(ok)[0], key=lambda j: (-row[j], peers[j]))[:k]
                for j in sel:
                    out.append((name, peers[j], float(row[j]), int(cnt[i, j])))
        return pd.DataFrame(out, columns=[f.name for f in PAIR_SCHEMA.fields])

    return run


def block_count(tickers: int, block_size: int = BLOCK_TICKERS) -> int:
    """How many blocks of ``block_size`` tickers, or of more where that would make more than BLOCKS."""
    size = max(block_size, min(MOST_TICKERS, math.ceil(tickers / BLOCKS)))
    return max(1, math.ceil(tickers / size))


def correlated_pairs(
    returns: DataFrame,
    mode: str = "top",
    k: int = 3,
    threshold: float = 0.5,
    min_common: int = 120,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Candidate (ticker, peer, corr, n_common) rows from the blocked product.

    mode 'top': each ticker's k best peers within every block pair (the final
    top k is among them); mode 'edges': of the pairs with corr >= threshold, enough
    to connect the same tickers, so rows grow with tickers and not with pairs.
    """
    vectors = materialize(return_vectors(returns))
    n_tickers = vectors.count()
    blocks = block_count(n_tickers, block_size)
    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    spread = keyed.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    ).select(
        F.least("block", "other").alias("lo"),
        F.greatest("block", "other").alias("hi"),
        "block",
        "ticker",
        "days",
        "rets",
    )
    return spread.groupBy("lo", "hi").applyInPandas(
        _pair_task(mode, k, threshold, min_common), PAIR_SCHEMA
    )


def return_correlation_top_peers(returns: DataFrame, k: int = 3, min_common: int = 120) -> DataFrame:
    """For each ticker its k most correlated peers (ties by peer code)."""
    cand = correlated_pairs(returns, "top", k=k, min_common=min_common)
    w = Window.partitionBy("ticker").orderBy(F.desc("corr"), F.asc("peer"))
    ranked = cand.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("ticker", "rank", "peer", "corr", "n_common")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label, which shortens chains
    geometrically.  Rounds end when no label changes; every round is landed
    in the shared folder, so the lineage stays one round long.
    """
    links = edges.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("src").alias("other"))
    ).distinct()
    links = materialize(links)
    labels = materialize(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        offers = (
            links.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = stepped.join(
            stepped.select(F.col("node").alias("label"), F.col("label").alias("via")), "label", "left"
        ).select("node", "old", F.least("label", F.coalesce("via", "label")).alias("label"))
        updated = materialize(jumped.withColumn("changed", F.col("label") < F.col("old")))
        if updated.where("changed").isEmpty():
            return updated.select("node", "label")
        labels = updated.select("node", "label")


def correlation_peer_groups(
    returns: DataFrame, threshold: float = 0.5, min_common: int = 120
) -> DataFrame:
    """Connected groups of tickers linked by strongly correlated returns."""
    nodes = returns.where(F.col("ret").isNotNull()).select(F.col("ticker").alias("node")).distinct()
    edges = correlated_pairs(returns, "edges", threshold=threshold, min_common=min_common)
    edges = edges.select(F.col("ticker").alias("src"), F.col("peer").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("ticker"), F.col("label").alias("group_id"), "group_size"
    )
