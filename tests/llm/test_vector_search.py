import math

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import queries, vector_search
from tables import read

SCHEMA = "vec_id long, embedding array<double>, score int, id string"


def brute_force(rows, asked, count):
    good = [(i, v) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.array([v for _, v in good])
    result = {}
    for i, v in good:
        if asked(i):
            scores = (matrix * np.array(v)).sum(1)
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:count]
            result[i] = [(int(ids[k]), float(scores[k])) for k in order]
    return result


def found_by_query(frame):
    result = {}
    for r in frame.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


def test_whole_walk_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(400)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 1.0, 0.0]) for i in range(400, 700)]  # one vector many times
    rows += [(800, None), (805, [0.0] * 6), (810, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (815, [float("nan")] * 6),
             (820, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]), (825, []), (830, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1, "own") for i, v in rows], SCHEMA)
    found = vector_search.search(table, F.col("vec_id") % 5 == 0, share=1.0, centroids=8)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    expected = brute_force([r for r in rows if r[0] != 830], lambda i: i % 5 == 0, 20)
    assert found_by_query(found) == expected


def test_cells_are_met_in_order_of_their_sums():
    rng = np.random.default_rng(4)
    index = vector_search.MultiIndex((rng.normal(size=(7, 3)), rng.normal(size=(5, 2))), np.ones((7, 5), int))
    query = rng.normal(size=5)
    sums = (index.halves[0] @ query[:3])[:, None] + index.halves[1] @ query[3:]
    for wanted in range(1, 36):
        met = index.walk(query, wanted)
        assert met.sum() == wanted and sums[met].min() >= np.sort(sums.ravel())[-wanted] - 1e-12


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], 1, ""), (1, [2.0], 1, ""), (1, [2.0], 1, ""), (None, [3.0], 1, "")], SCHEMA)
    assert found_by_query(vector_search.search(few, F.col("vec_id") == 0)) == {0: [(1, 2.0), (1, 2.0)]}
    assert vector_search.search(few.limit(0), F.lit(True)).count() == 0
    assert vector_search.search(few.where("vec_id = 1"), F.lit(True)).count() == 0


def test_recall_on_vectors_without_clusters(spark):
    table = read(spark, "sf0.1", "embeddings")
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    found = found_by_query(queries.nearest_vectors(spark, folder))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    expected = brute_force(rows, lambda i: i % 20 == 0, 20)
    assert set(found) == set(expected)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / len(expected[q]) for q in expected]
    assert np.mean(hits) >= 0.9
