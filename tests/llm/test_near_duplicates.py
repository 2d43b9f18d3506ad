import random
import re
from itertools import combinations

import numpy as np
import pytest

from marketlake.llm import near_duplicates
from marketlake.llm.components import connected_components
from tables import read, same_rows


def word_sets(rows):
    sets = []
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        many = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        sets.append((doc_id, many or ({tuple(words)} if words else set())))
    return sets


def expected(rows):
    sets = word_sets(rows)
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, x), (j, y) in combinations(sets, 2):
        if 100 * len(x & y) >= 75 * len(x | y) > 0:
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return [(i, len(x), root(i)) for i, x in sets]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One "), (905, "one two"), (906, "a b c d e"),
            (907, "a b c d e f"), (908, "x " * 40_000), (909, "x " * 30_000), (910, "same same"), (911, "same  same")]
    for base in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 7, 9, 14, 30, 60, 200]))]
        rows += [(base * 20 + k, edited(rng, words, rng.randrange(1 + len(words) // 25 * 2 + (k > 3)))) for k in range(9)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int")
    found = near_duplicates.link_groups(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    same_rows(found, expected(rows))


def test_large_group_of_loose_copies(spark):
    """Copies that link with their common source but hardly with each other, above the small-group size."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(150)]
    rows = [(1000 + k, edited(rng, words, 4)) for k in range(120)] + [(5, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    same_rows(near_duplicates.link_groups(docs), expected(rows))


def test_empty_table_and_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    same_rows(near_duplicates.link_groups(docs), [(1, 2, 1), (1, 2, 1), (2, 2, 1), (7, 0, 7), (7, 0, 7)])
    assert near_duplicates.link_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("similarity", [60, 75, 90])
def test_linked_sets_always_share_a_signature(similarity):
    rng = np.random.default_rng(similarity)
    bands = near_duplicates.Bands.of(similarity)
    for _ in range(400):
        size = int(rng.integers(1, 60))
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        keep = int(rng.integers(-(-size * similarity // 100), size + 1))
        extra = max(0, keep * 100 // similarity - size)
        other = np.concatenate([one[:keep], rng.integers(0, 1 << 63, int(rng.integers(0, extra + 1)), dtype=np.uint64)])
        if 100 * keep < similarity * len(np.union1d(one, other)):
            continue
        sets = [np.sort(one), np.sort(other)]
        common = np.sort(one[: int(rng.integers(0, keep + 1))])
        found, owner = near_duplicates.signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), common, bands)
        assert set(found[owner == 0]) & set(found[owner == 1])


def test_components(spark):
    edges = [(k + 1, k) for k in range(1, 40)] + [(100, 101), (101, 102), (100, 100), (7, 7), (200, 150), (150, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    same_rows(found, [(k, 1) for k in range(1, 41)] + [(100, 100), (101, 100), (102, 100), (150, 150), (200, 150)])


def test_documents_against_all_pairs(spark):
    docs = read(spark, "sf0.001", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    same_rows(near_duplicates.link_groups(docs), expected(rows))


def test_copies_have_no_signatures_of_their_own(spark, monkeypatch):
    seen = []
    rows_of = near_duplicates._signature_rows

    def counted(docs, *rest):
        seen.append(sorted(r.id for r in docs.collect()))
        return rows_of(docs, *rest)

    monkeypatch.setattr(near_duplicates, "_signature_rows", counted)
    rows = [(i, "one two three four five six") for i in range(5, 50)] + [(1, "seven eight nine ten eleven twelve")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    same_rows(near_duplicates.link_groups(docs), [(i, 2, min(i, 5)) for i, _ in rows])
    assert seen == [[1, 5]]
