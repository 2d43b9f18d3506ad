import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import packing, queries
from marketlake.llm.tokens import Encoder, tokenizer_path
from tables import read


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference(plain=False):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    if plain:
        tokenizer.encode_special_tokens = True
    return tokenizer


ODD = [None, "", " ", "  a  b\n\n c\t d ", "x y  z\x1c!\x1c? \x85", "<|endoftext|> it's we'll 12² éé",
       "\r\n\r\nA\r", "\U0001f600 \U0001f600\U0001f600", "word " * 30_000, "n" * 3000]


def random_texts(n, seed=5):
    """Short texts of white space of all kinds, letters, signs and special tokens, made up for the test."""
    parts = [" "] * 6 + list("\n\t\r\x0b\x0c\x1c\x85\xa0\u2003\u3000\u200b\u180eab!'s1\u00e9\u6f22") + ["<|endoftext|>", "  ", " \xa0 "]
    pick = random.Random(seed)
    return ["".join(pick.choices(parts, k=pick.randrange(15))) for _ in range(n)]


@pytest.mark.parametrize("plain", [False, True])
def test_words_give_the_same_ids_as_whole_texts(plain):
    encoder, tokenizer = Encoder(tokenizer_path(), plain), reference(plain)
    texts = [text or "" for text in ODD] + random_texts(3000) + ["a \xa0 \xa0 b", "word " * 300_000, "\xe9" * 5000 + " <|endoftext|>"]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(tokenizer, text)


def test_lengths_are_binary_digits():
    for n in range(1, 5000, 7):
        lengths = packing.piece_lengths(n, 256)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(k & (k - 1) == 0 and k <= 256 for k in lengths)
        assert max([lengths.count(k) for k in lengths if k < 256], default=1) == 1


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD)] + [(3, ODD[3], "own"), (None, "b", "own")],
                                 "doc_id long, text string, ids string")
    rows = packing.pack(docs.where("doc_id != 3"), tokenizer_path()).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    tokenizer = reference()
    for i, text in enumerate(ODD):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        if i != 3:
            ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
            assert ids == plain_ids(tokenizer, text) + [0]
            assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) // 4 and r.offset == 0 for r in mine)
    by_id = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.length for r in by_id] == sorted((r.length for r in rows), reverse=True)
    assert packing.pack(docs, tokenizer_path()).where("doc_id = 3 and start = 0").count() == 2
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_buckets_hold_one_length_each(spark, scratch):
    docs = read(spark, "sf0.001", "documents")
    sequences = packing.pack(docs, tokenizer_path())
    packing.write_buckets(sequences, f"{scratch}/buckets")
    back = spark.read.parquet(f"{scratch}/buckets")
    assert back.where("octet_length(ids) != 4 * length").count() == 0
    assert back.count() == sequences.count()


def test_query_columns(spark):
    path = read(spark, "sf0.001", "documents").inputFiles()[0].rsplit("/", 1)[0]
    found = queries.packed_sequences(spark, path)
    tokenizer = reference()
    texts = {r.doc_id: r.text for r in read(spark, "sf0.001", "documents").collect()}
    for row in found.collect():
        ids = np.array(plain_ids(tokenizer, texts[row.doc_id]) + [0], "<u4")
        assert row.doc_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert found.where("ids_crc32 < 0 or length > 1024").count() == 0


def test_remembered_words_take_bounded_memory():
    encoder = Encoder(tokenizer_path())
    tracemalloc.start()
    try:
        for part in range(8):
            # Words made up for the test, all of them different.
            encoder.encode(" ".join(f"w{part}x{n}" for n in range(100_000)))
        assert tracemalloc.get_traced_memory()[0] < 64e6
    finally:
        tracemalloc.stop()
