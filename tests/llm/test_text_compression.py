import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import text_compression
from tables import read


def trie_of(*texts, floor=1):
    counts = [Counter() for _ in range(text_compression.ORDER + 1)]
    for text in texts:
        raw = b"\n" * text_compression.ORDER + text.encode() + b"\n"
        for end in range(text_compression.ORDER + 1, len(raw) + 1):
            for size, level in enumerate(counts, 1):
                level[int.from_bytes(raw[end - size : end], "big")] += 1
    levels = []
    for level in counts:
        kept = sorted((s, n) for s, n in level.items() if n >= floor)
        levels.append((np.array([s for s, _ in kept], np.uint64), np.array([n for _, n in kept], np.int64)))
    return text_compression.ContextTrie(levels)


def test_probabilities_add_up_to_one():
    texts = ["the then there", "this that", "then the hat is that", "", "aaa aaa aab"]
    for floor in (1, 2, 4):
        trie = trie_of(*texts, floor=floor)
        for context in (b"\n\n\n\n\n", b"\n\n\nth", b" then", b"zzzzz", b"aaaaa", b" the ", b"zz th"):
            base = int.from_bytes(context, "big") << 8
            chances = 10 ** trie.log_probability(np.arange(256, dtype=np.uint64) + np.uint64(base))
            assert math.isclose(chances.sum(), 1, abs_tol=1e-9) and chances.min() > 0


def test_context_strings_normalise_white_space():
    raw = [b"  Ab \t c\n", b"", b" ", b"x", b"yZ  w"]
    data = np.frombuffer(b"".join(raw), np.uint8)
    strings, ends = text_compression.context_strings(data, np.cumsum([0, *map(len, raw)]))
    last = (strings & np.uint64(255)).astype(np.uint8).tobytes()
    assert [last[a:b] for a, b in zip(ends, ends[1:])] == [b"ab c\n", b"\n", b"\n", b"x\n", b"yz w\n"]
    assert int(strings[ends[3]]) == int.from_bytes(b"\n\n\n\n\nx", "big")


def word_scores(rows):
    """The word-frequency score computed from its definition."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    counts = Counter(w for i, ws in split.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total = sum(counts.values())
    scale = math.log10(total + 0.5 * (len(counts) + 1))
    return {i: (len(ws), sum(w in counts for w in ws), total, sum(math.log10(counts[w] + 0.5) - scale for w in ws))
            for i, ws in split.items()}


def test_strings_are_counted_in_parts_of_a_batch(spark, monkeypatch):
    texts = [("some words here " * 9, True), ("other words", False), (None, True), ("some words", True)] * 5
    rows = spark.createDataFrame(texts, "text string, training boolean").coalesce(1)
    whole = sorted(map(tuple, text_compression.key_counts(rows).collect()))
    monkeypatch.setattr(text_compression, "COUNTED_BYTES", 100)
    assert sorted(map(tuple, text_compression.key_counts(rows).collect())) == whole


def test_scores_of_documents(spark):
    docs = read(spark, "sf0.01", "documents").select("doc_id", "text").union(
        spark.createDataFrame([(10_001, None), (10_002, ""), (10_003, " \n "), (10_004, "The " * 50_000)], "doc_id long, text string")
    )
    rows = [tuple(r) for r in docs.collect()]
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    found = text_compression.score_texts(docs, fold != 1).collect()
    expected = word_scores(rows)
    assert len(found) == len(rows)
    for r in found:
        tokens, known, total, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held_out = [r for r in found if not r.training and r.doc_id < 10_000]
    size = sum(len(t.encode()) for i, t in rows if i in {r.doc_id for r in held_out})
    assert -sum(r.score for r in held_out) * math.log2(10) / size < 2.6  # bits a byte; plain text takes 8


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    twice = text_compression.score_texts(rows, F.lit(True)).where("doc_id = 1").collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    untrained = text_compression.score_texts(rows, F.lit(None).cast("boolean")).where("doc_id is null").first()
    assert untrained.train_tokens == 0 and math.isclose(untrained.score, -2 * math.log10(256))
    assert text_compression.score_texts(rows.limit(0), F.lit(True)).count() == 0


def test_rare_strings_of_a_large_corpus_count(spark):
    # A made-up sentence that occurs once beside megabytes of other text.
    rare = "quick zephyrs vex bold jackdaws"
    rows = [(1, "the " * 800_000, True), (2, rare, True), (3, rare, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = text_compression.score_texts(docs, F.col("learn")).where("doc_id = 3").first()
    trie = trie_of("the " * 1000, rare)
    strings, _ = text_compression.context_strings(np.frombuffer(rare.encode(), np.uint8), np.array([0, len(rare)]))
    known = trie.log_probability(strings)[6:].sum()  # the first bytes depend on how often texts begin otherwise
    assert found.n_known == found.n_tokens == 6 and known - 6 < found.score <= 0


def test_scores_do_not_depend_on_where_values_are_looked_up(spark):
    docs = read(spark, "sf0.001", "documents").select("doc_id", "text")
    one, other = (
        {r.doc_id: r for r in text_compression.score_texts(docs, F.col("doc_id") % 5 != 1, frequent=n).collect()}
        for n in (10, 1 << 40)
    )
    assert one.keys() == other.keys() and one
    for i, r in one.items():
        assert r[:5] == other[i][:5]
        assert math.isclose(r.score, other[i].score, rel_tol=1e-9)
        assert math.isclose(r.base_score, other[i].base_score, rel_tol=1e-9)


def test_frequent_words_and_end_marks_stay_out_of_the_buckets():
    raw = [b"the word%d" % i for i in range(500)]
    keys, _, strings = text_compression.text_keys(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    distinct, counts = np.unique(keys, return_counts=True)
    top = counts >= 100
    values, rare = text_compression.FrequentValues(distinct[top], counts[top], np.log10(counts[top])).find(keys)
    sizes = counts[np.searchsorted(distinct, keys)]
    assert (sizes[strings:] == 500).sum() == 1000  # "the" and the end mark of each text
    assert np.array_equal(rare, np.flatnonzero(sizes < 100))
    assert np.allclose(values, np.where(sizes >= 100, np.log10(sizes), 0))
