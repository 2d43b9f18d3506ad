"""k-means on integer vectors, with bounds that spare most distances.

Every vector keeps an upper bound on the distance to its own centroid and a lower
bound on that to any other.  While the first stays below the second, its centroid is
still the nearest and no distance is computed.  When centroids move, upper bounds grow
by the drift of the vector's own centroid.  Lower bounds usually shrink by the largest
drift of all others; here they shrink by less.  All members of a cluster lie in a sphere
around its centroid, and what a moving centroid can gain on any point of that sphere
follows from angles in the plane through the three centroids (``gain``): nothing, or
less than nothing, when it moves away.  Vectors whose bounds meet are compared with
every centroid, exactly.

Distances and means are exact integers.  Each round is one pass over the vectors, whose
bounds are landed for the next one; only sums per cluster reach the driver.

Components are multiplied by ``scale`` and rounded down.  Vectors that are null, of
another length than ``size``, or that hold null, non-finite or very large components
(above LARGEST after scaling) take no part.  Ties go to the smaller cluster number.
Repeated rows count each.  With fewer vectors than clusters there are fewer clusters;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.frames import landed

# Squared distances between vectors of this size and below fit 64 bits, for up to 64 components.
LARGEST = 1 << 27
# Below this, they are exact in floating point too, which multiplies much faster.
EXACT_IN_DOUBLE = 1 << 21
# Rounding of distances in floating point, as a share.
ROUNDING = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT_IN_DOUBLE
    a, b = (x.astype(float if small else np.int64) for x in (vectors, centroids))
    if small:
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1)


def gain(center: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """Most that the distance from a point of a sphere can shrink when a centroid moves from old to new.

    A distance is convex along the way, so the gain is at most the way's length times
    the cosine between the way and the direction to the point, seen from ``old``.  The
    sphere's points lie within its half angle of the direction to its center.
    """
    way, view = new - old, center - old
    length, far = np.linalg.norm(way), np.linalg.norm(view)
    if length == 0 or far <= radius:
        return length
    angle = np.arccos(np.clip(way @ view / (length * far), -1, 1)) - np.arcsin(radius / far)
    return length * np.cos(max(angle, 0))


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """By how much the lower bounds of each cluster's members shrink when all centroids move."""
    size = len(old)
    return np.array([
        max((gain(old[i], radii[i], old[j], new[j]) for j in range(size) if j != i), default=0.0) for i in range(size)
    ])


def tighten(vectors, clusters, upper, lower, centroids) -> int:
    """Bring clusters and bounds up to date in place, with distances only where bounds meet.

    Returns how many vectors were compared with every centroid.
    """
    doubtful = np.flatnonzero(upper * (1 + ROUNDING) >= lower * (1 - ROUNDING))
    if len(doubtful):
        # The exact distance to the own centroid settles many of them.
        own = np.sqrt(((vectors[doubtful] - centroids[clusters[doubtful]]).astype(float) ** 2).sum(1))
        upper[doubtful] = own
        doubtful = doubtful[own * (1 + ROUNDING) >= lower[doubtful] * (1 - ROUNDING)]
    if len(doubtful):
        squares = squared_distances(vectors[doubtful], centroids)
        clusters[doubtful] = squares.argmin(1)
        two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float)) if len(centroids) > 1 else None
        upper[doubtful] = np.sqrt(squares.min(1).astype(float))
        lower[doubtful] = np.inf if two is None else two[:, 1]
    return len(doubtful)


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` of every vector that takes part, with integer components."""
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    fits = (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return (
        table.select(F.col(id_col).alias("id"), vector.alias("vector"))
        .where(F.coalesce(fits, F.lit(False)))
        .select("id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))
    )


def assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, loosen: np.ndarray) -> DataFrame:
    """One pass: every vector with its cluster, bounds and squared distance.

    Each task adds a row per cluster with its number of members, which only these
    rows have, their componentwise sums, largest upper bound and summed distance.
    """
    k, size = centroids.shape
    names = ["id", "vector", "cluster", "upper", "lower", "distance", "members", "sums"]
    kinds = [state.schema["id"].dataType, T.ArrayType(T.IntegerType()), T.IntegerType(), T.DoubleType(), T.DoubleType(),
             T.LongType(), T.LongType(), T.ArrayType(T.LongType())]

    def assign(batches):
        members, radius, inertia = np.zeros(k, np.int64), np.zeros(k), np.zeros(k, np.int64)
        totals, batch = np.zeros((k, size), np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.int64)
            clusters = batch.column("cluster").to_numpy().copy()
            upper = batch.column("upper").to_numpy() + drift[clusters]
            lower = batch.column("lower").to_numpy() - loosen[clusters]
            tighten(vectors, clusters, upper, lower, centroids)
            distance = ((vectors - centroids[clusters]) ** 2).sum(1)
            members += np.bincount(clusters, minlength=k)
            np.maximum.at(radius, clusters, upper)
            np.add.at(inertia, clusters, distance)
            np.add.at(totals, clusters, vectors)
            none = len(vectors)
            found = [clusters, upper, lower, distance]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), *map(pa.array, found), pa.nulls(none, pa.int64()),
                 pa.nulls(none, pa.list_(pa.int64()))],
                names,
            )
        if batch is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(k, batch.column("id").type), pa.nulls(k, batch.column("vector").type), pa.array(np.arange(k, dtype=np.int32)),
                 pa.array(radius), pa.nulls(k, pa.float64()), pa.array(inertia), pa.array(members),
                 pa.array(totals.tolist(), pa.list_(pa.int64()))],
                names,
            )

    rows = state.select("id", "vector", "cluster", "upper", "lower")
    return rows.mapInArrow(assign, T.StructType([T.StructField(*field) for field in zip(names, kinds)]))


def moved(totals: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rounded-down means of all clusters (empty ones stay), and the radius of each."""
    grouped = totals.groupBy("cluster").agg(F.sum("members").alias("members"), F.max("upper").alias("radius"))
    exact = totals.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast("decimal(20,0)")).alias("total")
    )
    members, radii = np.zeros(len(centroids), object), np.zeros(len(centroids))
    for row in grouped.collect():
        members[row.cluster], radii[row.cluster] = row.members, row.radius
    means = centroids.copy()
    for row in exact.collect():
        if members[row.cluster]:
            means[row.cluster, row.place] = int(row.total) // int(members[row.cluster])
    return means, radii


def cluster_vectors(
    table: DataFrame, first: Column, clusters: int = 40, rounds: int = 5, id_col: str = "vec_id",
    vector_col: str = "embedding", size: int = 64, scale: int = 256,
) -> DataFrame:
    """Cluster of every vector after some rounds of k-means and a last assignment.

    The first centroids are the vectors that come first by ``first``, in that order.
    Columns: ``id_col``, ``cluster``, squared ``distance``, its sums over the cluster and
    over all vectors (``cluster_inertia``, ``inertia``), and ``centroid_sha256``, the
    digest of the cluster's final centroid as decimal numbers joined by commas.
    """
    order = table.withColumn("_first", first)
    starts = integer_vectors(order, "_first", vector_col, size, scale).orderBy(F.asc_nulls_last("id"), "vector")
    centroids = np.array([row.vector for row in starts.limit(clusters).collect()], np.int64).reshape(-1, size)
    state = integer_vectors(table, id_col, vector_col, size, scale).select(
        "id", "vector", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(float("-inf")).alias("lower")
    )
    drift = loosen = np.zeros(max(len(centroids), 1))
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    for step in range(rounds + 1):
        result = landed(assigned(state, centroids, drift, loosen), f"clusters-{step}")
        state, totals = result.where(F.col("members").isNull()), result.where(F.col("members").isNotNull())
        if step < rounds:
            means, radii = moved(totals, centroids)
            drift = np.sqrt(((means - centroids) ** 2).sum(1).astype(float))
            loosen = loosening(centroids.astype(float), means.astype(float), radii)
            centroids = means
    inertia = {row.cluster: row.inertia for row in totals.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]

    def of_cluster(values) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    return state.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )
