"""Alignment of two tokenizers against plain Python over their ids."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from test_packing import ODD, random_texts, reference

from marketlake.llm import queries, token_alignment
from marketlake.llm.tokens import token_bytes, tokenizer_path
from tables import read

FILES = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def groups_of(text, first, bytes_of, second):
    """Groups of (first ids, second ids) that end at the same byte, or none."""
    if not text:
        return []
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    a_bytes = [bytes_of[i] for i in a]
    b_bytes = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return []
    ends = []
    for tokens in (a_bytes, b_bytes):
        at = 0
        ends.append([at := at + len(token) for token in tokens])
    found, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        found.append((a[i:k], b[j:m]))
        i, j = k, m
    return found


def expected(rows):
    first, second = reference(plain=True), SentencePieceProcessor(model_file=FILES[1])
    bytes_of = token_bytes(first)
    grouped = [(i, groups_of(text, first, bytes_of, second)) for i, text in rows]
    links = [[(a, b) for left, right in groups for a in left for b in right] for _, groups in grouped]
    count = Counter(pair for pairs in links for pair in set(pairs))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    result = []
    for (i, groups), pairs in zip(grouped, links):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        result.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
            sum(count[pair] == highest[pair[0]] for pair in pairs), sum(count[pair] for pair in pairs),
            hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
        ))
    return result


@pytest.mark.parametrize("known_pairs", [0, 60, 1 << 20])
def test_odd_texts(spark, known_pairs):
    texts = [t for t in ODD if len(t or "") < 10_000] + ["A ▁ b", "▁", "漢字 漢字", "a  b", " a", "a "] + random_texts(400)
    rows = [(i % 300 or None, text) for i, text in enumerate(texts)] + [(7, texts[7])]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], "doc_id long, text string, ids string, pairs string")
    found = token_alignment.align_documents(docs.repartition(3), *FILES, known_pairs=known_pairs)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(1, "word and more. " * 60_000 + "n" * 5000)], "doc_id long, text string")
    row = token_alignment.align_documents(docs, *FILES).first()
    assert row.n_groups > 180_000 and row.groups_sha256
    assert token_alignment.align_documents(docs.limit(0), *FILES).count() == 0


def test_few_aligned_batches_are_held_together(spark, monkeypatch):
    frames, land = [], token_alignment.landed
    monkeypatch.setattr(token_alignment, "landed", lambda *args, **options: frames.append(land(*args, **options)) or frames[-1])
    docs = spark.range(20).selectExpr("id as doc_id", "concat('word ', id) as text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # so each text is a batch
    try:
        assert token_alignment.align_documents(docs, *FILES).count() == 20
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in frames[0].inputFiles()]
    sizes = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(sizes) == 20 and max(sizes) <= token_alignment.ROWS_TOGETHER


def test_query(spark):
    docs = read(spark, "sf0.001", "documents")
    folder = docs.inputFiles()[0].rsplit("/", 1)[0]
    found = queries.aligned_tokens(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected([(r.doc_id, r.text) for r in docs.collect()]))
