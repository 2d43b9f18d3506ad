"""Shards: whole groups, equal sizes, gapless slots, and the tree against a sorted list."""

import random
import zlib
from collections import defaultdict

import pytest

from marketlake.llm import bin_packing, queries
from tables import read


def test_tree_finds_the_next_larger_number():
    pick, held = random.Random(1), set()
    tree = bin_packing.RoomTree(1 << 20)
    for _ in range(4000):
        key = pick.randrange(1 << pick.choice([4, 12, 20]))
        if key in held:
            tree.remove(key)
            held.remove(key)
        else:
            tree.add(key)
            held.add(key)
        asked = pick.randrange(1 << 20)
        assert tree.ceiling(asked) == min((k for k in held if k >= asked), default=None)


def plain_best_fit(sizes, capacity):
    room, bins = [], []
    for size in sizes:
        fits = [(left, i) for i, left in enumerate(room) if left >= size]
        if fits:
            bins.append(min(fits)[1])
        else:
            room.append(capacity)
            bins.append(len(room) - 1)
        room[bins[-1]] -= size
    return sorted(left for left in room)


def test_items_enter_the_tightest_bin():
    pick = random.Random(2)
    for _ in range(40):
        sizes = sorted((pick.randrange(1, 130) for _ in range(200)), reverse=True)
        room = defaultdict(lambda: 100)
        for size, place in zip(sizes, bin_packing.best_fit(sizes, 100)):
            room[place] -= size
        assert sorted(room.values()) == plain_best_fit(sizes, 100)


def test_equal_bins_are_nearly_equal():
    pick = random.Random(3)
    sizes = sorted([int(pick.lognormvariate(5, 2)) + 1 for _ in range(5000)] + [4_000_000], reverse=True)
    loads = [0] * 12
    for size, place in zip(sizes, bin_packing.equal_bins(sizes, 12)):
        loads[place] += size
    assert max(loads) == 4_000_000 and max(loads[1:]) - min(loads[1:]) < 0.01 * max(loads[1:])
    assert bin_packing.equal_bins([], 3) == [] and set(bin_packing.equal_bins([5, 5], 1)) == {0}


def checked(rows, texts, overhead=16):
    """Rows are whole: each document once, whole groups, gapless slots; returns bytes per shard."""
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (i is not None, i or 0, len((t or "").encode()) + overhead, zlib.crc32((t or "").encode())) for i, t in texts
    )
    slots, shard_of, loads = defaultdict(list), {}, defaultdict(int)
    text_of = dict(texts)
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        if r.doc_id is not None:
            assert shard_of.setdefault(text_of[r.doc_id] or "", r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return loads


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query(spark, scale):
    docs = read(spark, scale, "documents")
    found = queries.document_shards(spark, docs.inputFiles()[0].rsplit("/", 1)[0])
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    loads = checked(found.collect(), texts)
    groups = defaultdict(int)
    for _, text in texts:
        groups[text or ""] += len((text or "").encode()) + 16
    spread = max(loads.values()) - min(loads.values())
    assert set(loads) == set(range(40)) and spread <= max(0.02 * max(loads.values()), max(groups.values()))


def test_hot_group_capacity_and_odd_rows(spark, scratch):
    texts = [(i, "copy " * 50) for i in range(900)] + [(i, f"text {i} " * (i % 90)) for i in range(900, 3000)]
    texts += [(3000, None), (3001, ""), (None, "lost"), (3002, "x" * 30_000)]
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in texts], "doc_id long, text string, size int, shard string").repartition(5)
    loads = checked(bin_packing.shard_documents(docs, shards=8).collect(), texts)
    hot = 900 * (250 + 16)
    others = [load for load in loads.values() if load < hot]
    assert len(others) == 7 and max(others) - min(others) < 0.05 * max(others)
    loads = checked(bin_packing.shard_documents(docs, capacity=50_000).collect(), texts)
    total = sum(loads.values()) - hot
    assert sorted(loads.values())[-2] <= 50_000 and len(loads) <= 2 + 1.1 * total / 50_000
    bin_packing.write_shards(docs, f"{scratch}/shards", shards=8)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == len(texts) and set(docs.columns) < set(back.columns)
    assert bin_packing.shard_documents(docs.limit(0), shards=3).count() == 0
