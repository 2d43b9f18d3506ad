import hashlib
import re

from marketlake.llm import exact_duplicates
from tables import read, same_rows

SCHEMA = "doc_id long, text string, digest string, copy int"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        plain = re.sub("[\x20\x09-\x0d]+", " ", text or "")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(doc_id)
    out = []
    for digest, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        first = ids.index(keep)
        out += [(i, keep, len(ids), at == first, digest) for at, i in enumerate(ids)]
    return out


def small(spark, rows):
    return spark.createDataFrame([(i, t, "own", 7) for i, t in rows], SCHEMA)


def test_groups_on_odd_rows(spark):
    rows = [(5, "a  b"), (2, "a\n\tb"), (9, "A b"), (1, None), (3, ""), (4, " "), (None, "x"), (None, "x"),
            (8, "x"), (7, "same"), (7, "same"), (6, "é b"), (11, "w " * 50_000), (10, "w " * 50_000)]
    found = exact_duplicates.duplicate_groups(small(spark, rows))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    same_rows(found, expected(rows))


def test_frequent_texts_leave_the_shuffle(spark):
    rows = [(i, "hot" if i % 3 else f"text {i // 2}") for i in range(3000)]
    docs = small(spark, rows)
    keyed = docs.select("doc_id", exact_duplicates.text_digest(docs.text).alias("digest"))
    winners = exact_duplicates.frequent_winners(keyed.withColumnRenamed("doc_id", "id"), 0.01)
    hot = hashlib.sha256(b"hot").hexdigest()
    assert [tuple(r) for r in winners.where(winners.digest == hot).collect()] == [(hot, 1, 2000)]
    assert winners.count() <= 100
    same_rows(exact_duplicates.duplicate_groups(docs, support=0.01), expected(rows))


def test_dropping_keeps_columns_and_one_row_per_text(spark):
    rows = [(5, "a  b"), (2, "a b"), (None, "a b"), (7, "c"), (7, "c"), (1, None), (3, "")]
    kept = exact_duplicates.drop_duplicates(small(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest", "copy"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 7]


def test_empty_table(spark):
    assert exact_duplicates.duplicate_groups(small(spark, [])).count() == 0
    assert exact_duplicates.drop_duplicates(small(spark, [])).count() == 0


def test_whole_table_against_plain_python(spark):
    docs = read(spark, "odd", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    same_rows(exact_duplicates.duplicate_groups(docs), expected(rows))
