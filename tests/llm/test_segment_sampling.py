from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import queries, segment_sampling
from marketlake.llm.segment_sampling import SPACE, PieceLattices, PieceTrie, model_path, sample_segmentations
from tables import read


@pytest.fixture(scope="module")
def lattices():
    return PieceLattices(model_path())


def every_path(lattices, text):
    """All segmentations of a short text with their weights, by plain enumeration."""
    whole, paths = SPACE + text.replace(" ", SPACE), {}

    def extend(at, ids, weight):
        if at == len(whole):
            paths[tuple(ids)] = weight
        for end in range(at + 1, len(whole) + 1):
            if found := lattices.pieces.get(whole[at:end]):
                extend(end, [*ids, *found[0]], weight * exp(found[1]))

    extend(0, [], 1.0)
    total = sum(paths.values())
    return {ids: w / total for ids, w in paths.items()}


def test_samples_are_distinct_and_follow_the_probabilities(lattices):
    expected = every_path(lattices, "the en")
    draws, first, estimate = 6000, Counter(), Counter()
    for seed in range(draws):
        found = sample_segmentations(lattices, "the en", 3, seed)
        assert len({tuple(ids) for ids, _, _ in found}) == 3
        first[tuple(found[0][0])] += 1
        for ids, chance, inclusion in found:
            assert exp(chance) == pytest.approx(expected[tuple(ids)])
            estimate[tuple(ids)] += exp(chance) / inclusion
    assert len(expected) > 10
    for ids, chance in expected.items():
        if chance > 0.01:
            assert first[ids] / draws == pytest.approx(chance, abs=0.03)
            # Weighing by the inverse inclusion probability gives unbiased estimates.
            assert estimate[ids] / draws == pytest.approx(chance, rel=0.25, abs=0.01)


def test_paths_drawn_for_many_texts_follow_the_probabilities(monkeypatch):
    lattices = PieceLattices(model_path(), sharpness=0.1)  # flat enough that no text is searched
    monkeypatch.setattr(segment_sampling, "sample_segmentations", None)
    expected, draws = every_path(lattices, "the en"), 6000
    first, estimate, texts = Counter(), Counter(), set()
    seeds = np.arange(draws, dtype=np.uint64)
    for source, sample, ids, chances, inclusion in segment_sampling._sampled(
        lattices, PieceTrie(lattices), pa.array(["the en"] * draws), seeds, 3
    ):
        for text, k, path, chance, included in zip(source, sample, map(tuple, ids.to_pylist()), chances, inclusion):
            texts.add((text, path))
            first[path] += k == 1
            assert exp(chance) == pytest.approx(expected[path])
            estimate[path] += exp(chance) / included
    assert len(texts) == 3 * draws
    for path, chance in expected.items():
        if chance > 0.01:
            assert first[path] / draws == pytest.approx(chance, abs=0.03)
            assert estimate[path] / draws == pytest.approx(chance, rel=0.25, abs=0.01)


def test_few_segmentations_are_all_returned(lattices):
    expected = every_path(lattices, "at")
    found = sample_segmentations(lattices, "at", 1000, 1)
    assert {tuple(ids) for ids, _, _ in found} == set(expected) and all(i == 1 for _, _, i in found)
    assert sample_segmentations(lattices, "", 3, 1) == [([], 0.0, 1.0)]


def test_samples_decode_to_their_text(spark):
    texts = ["Some plain words.", "  two  spaces \n new line\t", None, "", "\U0001f600 éé １ then", "word " * 20_000,
             "n" * 5000, "Some plain words."]
    rows = spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(texts)], "key long, text string, ids int")
    found = segment_sampling.sampled_segmentations(rows, ["key"], model_path(), count=3)
    back = found.withColumn("back", segment_sampling.decoded(found.ids, model_path())).collect()
    assert Counter(r.key for r in back) == {0: 6, 1: 3, 2: 1, 3: 1, 4: 3, 5: 3, 6: 3}
    assert all(r.back == (texts[r.key] or "") for r in back)
    again = segment_sampling.sampled_segmentations(rows.repartition(5), ["key"], model_path(), count=3)
    assert {tuple(r.ids) for r in again.collect()} == {tuple(r.ids) for r in back}
    assert len({tuple(r.ids) for r in back if r.key == 0}) == 3
    assert segment_sampling.sampled_segmentations(rows.limit(0), ["key"], model_path()).count() == 0


def test_all_documents_and_turns_are_sampled(spark):
    docs, turns = (read(spark, "sf0.001", name) for name in ("documents", "conversations"))
    folder = docs.inputFiles()[0].split("/documents.parquet")[0]
    found = queries.sampled_texts(spark, folder).select("source", "id", "turn").distinct().collect()
    expected = {("documents", r.doc_id, None) for r in docs.collect()}
    expected |= {("conversations", r.conv_id, r.turn) for r in turns.collect()}
    assert {tuple(r) for r in found} == expected
