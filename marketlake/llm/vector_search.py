"""Nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut into halves and each half gets its nearest centroid of a small
codebook, so a pair of centroids is a cell, and there are many fine cells from
two small codebooks.  A query walks through the cells in falling order of the
sum of its halves' inner products with the two centroids, with a heap, until the
cells it has met hold a set share of all vectors.  The vectors in them are then
ranked by their exact inner products in double precision.

``share`` trades time for recall: vectors without any clusters need about a half
for a recall of 0.9, clustered ones far less.  The codebooks are fitted on a
bounded sample; every vector is indexed.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part.  Ties go to the smaller id; vectors with the
query's own id are left out; a repeated query row counts once, repeated
candidate rows are ranked each.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import landed

CENTROIDS = 64
SAMPLE_VECTORS = 16_384
SHARE = 0.5
# Vectors that are ranked in one task for one first centroid.
BLOCK_VECTORS = 20_000
# Queries that are ranked in one step.
STEP_QUERIES = 64


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of vectors in each cell."""

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray | None = None

    @property
    def cut(self) -> int:
        return self.halves[0].shape[1]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each half of each vector."""
        parts = vectors[:, : self.cut], vectors[:, self.cut :]
        return tuple(nearest(part, book) for part, book in zip(parts, self.halves))

    def walk(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Cells in falling order of their centroids' inner products until they hold ``wanted`` vectors."""
        scores = self.halves[0] @ query[: self.cut], self.halves[1] @ query[self.cut :]
        first, second = (np.argsort(-s, kind="stable") for s in scores)
        one, other = scores[0][first].tolist(), scores[1][second].tolist()
        sizes = self.sizes[np.ix_(first, second)].tolist()
        met = np.zeros(self.sizes.shape, bool)
        heap, held = [(-one[0] - other[0], 0, 0)], 0
        while heap and held < wanted:
            _, i, j = heappop(heap)
            met[first[i], second[j]] = True
            held += sizes[i][j]
            # Row i goes on to its next cell; the next row starts once row i has.
            if j + 1 < len(other):
                heappush(heap, (-one[i] - other[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heappush(heap, (-one[i + 1] - other[0], i + 1, 0))
        return met


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, started at evenly spaced rows."""
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        owner = nearest(points, centroids)
        counts = np.bincount(owner, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def usable_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold usable vectors of a length, and those vectors in double precision."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == length)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    vectors = flat.to_numpy(zero_copy_only=False).reshape(len(rows), length)
    good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
    return rows[good], vectors[good]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the best scores, ties to the smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:count]]


def search(
    vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    share: float = SHARE, centroids: int = CENTROIDS,
) -> DataFrame:
    """The ``count`` nearest rows of each query row: ``query_id``, ``rank``, ``id_col`` and ``score``."""
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    )
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    common = (
        rows.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count()
        .orderBy(F.desc("count"), "length").first()
    )
    if common is None:
        return empty
    length = common["length"]
    sample = rows.where(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS)
    points = usable_vectors(sample.select("vector").toArrow().column(0).combine_chunks(), length)[1]
    if not len(points):
        return empty
    cut = (length + 1) // 2
    index = MultiIndex((codebook(points[:, :cut], centroids), codebook(points[:, cut:], centroids)))

    def assign(batches):
        for batch in batches:
            at, found = usable_vectors(batch.column("vector"), length)
            first, second = index.cells(found)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(at)) for c in ("id", "asked")), pa.array(first.astype(np.int32)),
                 pa.array(second.astype(np.int32)), pa.array([v.tobytes() for v in found], pa.binary())],
                ["id", "asked", "first", "second", "vector"])

    indexed = landed(
        rows.mapInArrow(assign, "id long, asked boolean, first int, second int, vector binary"), "indexed-vectors"
    )
    counts = indexed.groupBy("first", "second").count().toArrow()
    index.sizes = np.zeros([len(book) for book in index.halves], np.int64)
    index.sizes[counts.column("first").to_numpy(), counts.column("second").to_numpy()] = counts.column("count").to_numpy()
    total = int(index.sizes.sum())
    wanted = max(int(np.ceil(share * total)), min(total, 10 * count))
    blocks = np.maximum(1, -(-index.sizes.sum(1) // BLOCK_VECTORS)).tolist()

    def probe(batches):
        for batch in batches:
            found = []
            for key, raw in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                met = index.walk(np.frombuffer(raw), wanted)
                for row in np.flatnonzero(met.any(1)).tolist():
                    found += [(row, block, key, raw, np.packbits(met[row]).tobytes()) for block in range(blocks[row])]
            columns = list(zip(*found)) or [()] * 5
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["first", "block", "query_id", "vector", "cells"])

    def rank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        ids, second = entries.column("id").to_numpy(), entries.column("second").to_numpy()
        stored = np.frombuffer(b"".join(entries.column("vector").to_pylist())).reshape(-1, length)
        result = [[], [], []]
        for at in range(0, queries.num_rows if len(ids) else 0, STEP_QUERIES):
            part = queries.slice(at, STEP_QUERIES)
            asked = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(-1, length)
            rough = asked @ stored.T
            for q, key, cells, scores in zip(asked, part.column("query_id").to_pylist(), part.column("cells").to_pylist(), rough):
                met = np.unpackbits(np.frombuffer(cells, np.uint8))[second].astype(bool) & (ids != key)
                near = np.flatnonzero(met)
                if len(near) > count:
                    # The product of matrices may round otherwise than the final sum, hence the margin.
                    least = np.partition(scores[near], len(near) - count)[len(near) - count]
                    near = near[scores[near] >= least - 1e-9 * (1 + abs(least))]
                exact = (stored[near] * q).sum(1)
                best = _best(exact, ids[near], count)
                for column, values in zip(result, (np.full(len(best), key), ids[near][best], exact[best])):
                    column.append(values)
        kinds = np.int64, np.int64, np.float64
        return pa.table({n: np.concatenate([np.zeros(0, k), *c]).astype(k)
                         for n, c, k in zip(("query_id", "id", "score"), result, kinds)})

    queries = indexed.where("asked").dropDuplicates(["id"]).select("id", "vector").mapInArrow(
        probe, "first int, block int, query_id long, vector binary, cells binary"
    )
    by_row = F.element_at(F.array(*map(F.lit, blocks)), F.col("first") + 1)
    entries = indexed.withColumn("block", F.pmod(F.xxhash64("id"), by_row).cast("int"))
    partial = (
        entries.groupBy("first", "block").cogroup(queries.groupBy("first", "block"))
        .applyInArrow(rank, "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
