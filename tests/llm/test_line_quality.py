from itertools import product

import numpy as np

from marketlake.llm import line_quality, queries
from tables import read


def lines_of(*texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def test_marginals_match_an_enumeration_of_all_labellings():
    rng = np.random.default_rng(5)
    first = np.array([0, 4, 5, 8])
    potentials, transitions = rng.random((8, 2)) + 0.1, rng.random((2, 2)) + 0.1
    found = line_quality.marginals(potentials.copy(), transitions, first)[2]
    for a, b in zip(first, first[1:]):
        totals = np.zeros((b - a, 2))
        for labels in product((0, 1), repeat=b - a):
            weight = np.prod([potentials[a + t, y] for t, y in enumerate(labels)])
            weight *= np.prod([transitions[x, y] for x, y in zip(labels, labels[1:])])
            for t, y in enumerate(labels):
                totals[t, y] += weight
        np.testing.assert_allclose(found[a:b], totals / totals.sum(1, keepdims=True))


def test_lines_are_cut_within_their_texts():
    features, lengths, first = line_quality.line_features(*lines_of("ab\n\ncd e", "", "x\n", "yy yy"))
    assert first.tolist() == [0, 3, 4, 6, 7]
    assert lengths.tolist() == [2, 0, 4, 0, 1, 0, 5]
    alone = line_quality.line_features(*lines_of("yy yy"))[0]
    np.testing.assert_array_equal(features[6:], alone)


def test_odd_texts_get_scores(spark):
    rows = [(1, None), (2, ""), (3, "\n\n\n"), (4, "word " * 60_000), (4, "word " * 60_000), (None, "Fine words here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(1, 0), (4, 0), (None, 1), (3, None), (2, 1)], "doc_id long, quality int")
    model = line_quality.fit_on_documents(docs, marks)
    found = docs.select("doc_id", line_quality.quality_score(model, docs.text).alias("s")).collect()
    assert len(found) == 6 and all(0 <= r.s <= 1 for r in found)
    assert len({r.s for r in found if r.doc_id == 4}) == 1
    assert line_quality.fit_on_documents(docs.limit(0), marks) is None


def test_held_out_documents_are_told_apart(spark):
    documents = read(spark, "sf0.01", "documents")
    path = documents.inputFiles()[0].rsplit("/", 1)[0]
    scores = queries.quality_scores(spark, path)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scores.count() == documents.count()
    marked = scores.where("held_out").join(read(spark, "sf0.01", "labels"), "doc_id").collect()
    right = sum(r.predicted == r.quality for r in marked)
    assert len(marked) > 50 and right >= 0.97 * len(marked)
